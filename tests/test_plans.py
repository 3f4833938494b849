"""Every job runs on the odd tables and compiles to JVM-only plans."""

from __future__ import annotations

import inspect

import pytest

from ledgerlens.plans import churn, cleaning, experiments, reports, retail, sales

WRITERS = {"sales_extract_cleaning", "clean_extract_export", "quality_report_export",
           "churn_model_training", "experiment_readout", "retail_table_load", "retail_report_run",
           "retail_report_tables", "saved_churn_model_scoring"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _jobs():
    for mod in (retail, sales, experiments, cleaning, churn, reports):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            rest_optional = all(p.default is not p.empty for p in params[2:])
            if ([p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional
                    and sig.return_annotation == "DataFrame"):
                yield pytest.param(fn, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}")


@pytest.mark.parametrize("job", list(_jobs()))
def test_runs_on_odd_rows_without_python_nodes(spark, odd_dir, tmp_path, job):
    kwargs = {"out_dir": str(tmp_path / "out")} if job.__name__ in WRITERS else {}
    df = job(spark, odd_dir, **kwargs)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
