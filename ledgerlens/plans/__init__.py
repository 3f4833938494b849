"""End-to-end jobs: each reads its tables from ``data_dir`` and returns one DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` so that a
scheduler, a notebook or a test can run any of them the same way.  Where a
job's result can be stated in SQL, the statement lives beside it in
``plans/sql/<job>.sql`` (DuckDB dialect, one view per input table); the test
suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns."""
    return resources.files("ledgerlens.plans").joinpath("sql", f"{name}.sql").read_text()


def available_sql() -> list[str]:
    folder = resources.files("ledgerlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
