"""The shop's report suite: load the source tables, then run named reports.

``retail_table_load`` stores the four shop tables and registers them for SQL;
orders and order lines are bucketed on ``order_id`` so the reports' joins
and per-order aggregates read them without a shuffle.
``run_reports`` runs the registered reports whose names start with a prefix,
in name order; each result is registered as a view named after the report,
so it can be queried with SQL in turn.  Callers may add their own SQL
statements over the loaded tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import retail as R
from ledgerlens.plans import retail
from ledgerlens.session import run_folder
from ledgerlens.sources.catalog import save_tables
from ledgerlens.sources.snapshots import new_snapshot, publish
from ledgerlens.sources.tables import read_table

SHOP_TABLES = ("shoppers", "product_catalog", "retail_orders", "order_lines")


def _views(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    return spark.table("retail_orders"), spark.table("order_lines"), spark.table("product_catalog")


def _kpis(spark):
    o, l, _ = _views(spark)
    return R.headline_kpis(R.order_totals(o, l))


def _growth(spark):
    o, l, _ = _views(spark)
    return R.monthly_growth(R.monthly_revenue(R.order_totals(o, l))).orderBy("month")


def _top_products(spark):
    o, l, p = _views(spark)
    return R.top_products(R.product_ranking(o, l, p), 10)


def _pareto(spark):
    o, l, p = _views(spark)
    return R.category_pareto(o, l, p).orderBy(F.col("revenue").desc_nulls_last())


def _rfm(spark):
    o, l, _ = _views(spark)
    return R.top_rfm_customers(R.rfm_segments(R.rfm_scores(R.rfm_metrics(o, l))), 25)


def _cohorts(spark):
    o, _, _ = _views(spark)
    return R.cohort_retention(o, 6).orderBy("cohort_month", "month_offset")


# Report name -> builder over the registered shop tables.  Names sort in the
# order the reports are meant to be read.
REPORTS: dict[str, Callable[[SparkSession], DataFrame]] = {
    "01_headline_kpis": _kpis,
    "02_monthly_revenue_growth": _growth,
    "03_top_products": _top_products,
    "03_category_pareto": _pareto,
    "04_rfm_top_customers": _rfm,
    "05_cohort_retention": _cohorts,
}


# Orders and their lines are joined on order_id by nearly every report, so
# both are stored bucketed and sorted on it with the same bucket count.
BUCKET_BY = {"retail_orders": "order_id", "order_lines": "order_id"}


# Reports that are stored as tables, with the columns that tell their rows apart.
REPORT_TABLES: dict[str, tuple[Callable[[SparkSession, str], DataFrame], tuple[str, ...]]] = {
    "headline_kpis": (retail.headline_kpis, ()),
    "monthly_growth": (retail.monthly_growth, ("month",)),
    "top_products": (retail.top_products, ("product_id",)),
    "category_pareto": (retail.category_pareto, ("category",)),
    "top_rfm_customers": (retail.top_rfm_customers, ("customer_id",)),
    "cohort_retention": (retail.cohort_retention, ("cohort_month", "month_offset")),
}


def load_shop_tables(spark: SparkSession, data_dir: str, location: str,
                     buckets: int | None = None) -> DataFrame:
    return save_tables(spark, {t: read_table(spark, data_dir, t) for t in SHOP_TABLES}, location,
                       bucket_by=BUCKET_BY, buckets=buckets)


def run_reports(spark: SparkSession, prefix: str = "",
                extra_sql: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Run every report (built-in or ``extra_sql``) whose name starts with ``prefix``."""
    builders: dict[str, Callable[[SparkSession], DataFrame]] = dict(REPORTS)
    for name, sql in (extra_sql or {}).items():
        builders[name] = lambda s, q=sql: s.sql(q)
    out = {}
    for name in sorted(n for n in builders if n.startswith(prefix)):
        df = builders[name](spark)
        df.createOrReplaceTempView(f"report_{name}")
        out[name] = df
    return out


def retail_table_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    location = out_dir or run_folder(spark, "retail_table_load")
    return load_shop_tables(spark, data_dir, location)


def retail_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      prefix: str = "") -> DataFrame:
    """Load the tables and store the result of every report whose name starts with ``prefix``.

    Results go to ``reports/<name>`` in a new snapshot of ``out_dir`` as Parquet and can
    be queried as ``report_<name>``.  Returns one row per report (run_order, report_name,
    rows, columns), counted from what was stored.
    """
    out = out_dir or run_folder(spark, "retail_report_run")
    retail_table_load(spark, data_dir, f"{out}/tables")
    snapshot = new_snapshot(spark, out)
    index = None
    for order, (name, df) in enumerate(run_reports(spark, prefix).items(), 1):
        path = f"{snapshot}/reports/{name}"
        df.write.parquet(path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(f"report_{name}")
        row = stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(order).alias("run_order"), F.lit(name).alias("report_name"), "rows",
            F.lit(len(df.columns)).alias("columns"))
        index = row if index is None else index.unionByName(row)
    if index is None:
        raise ValueError(f"no report starts with {prefix!r}")
    publish(spark, snapshot)
    return index


def _cells(report: str, table: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row for each value of ``table`` outside ``key``: numbers and texts in columns of their own."""
    item = F.concat_ws("/", *key) if len(key) > 1 else F.col(key[0]).cast("string") if key else F.lit("total")
    cells = []
    for name, kind in table.dtypes:
        if name not in key:
            text = kind == "string"
            cells.append(F.struct(F.lit(name).alias("measure"),
                                  (F.lit(None) if text else F.col(name)).cast("decimal(38,2)").alias("number"),
                                  (F.col(name) if text else F.lit(None)).cast("string").alias("label")))
    return table.select(F.lit(report).alias("report"), item.alias("item"), F.inline(F.array(*cells)))


def retail_report_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = "") -> DataFrame:
    """Store each report whose name starts with ``prefix`` as table ``report_<name>``; return what they hold.

    A name points to the latest result; files of earlier runs stay below ``out_dir``.
    """
    chosen = {name: report for name, report in REPORT_TABLES.items() if name.startswith(prefix)}
    if not chosen:
        raise ValueError(f"no report starts with {prefix!r}")
    save_tables(spark, {f"report_{name}": job(spark, data_dir) for name, (job, _) in chosen.items()},
                out_dir or run_folder(spark, "retail_report_tables"))
    return reduce(DataFrame.unionByName, [_cells(name, spark.table(f"report_{name}"), key)
                                          for name, (_, key) in chosen.items()])
