"""Declared schemas of the input tables and a reader that enforces them.

Money is ``decimal(18,2)`` so that sums are exact and do not depend on how
rows are partitioned.  Every table is stored as Parquet under
``<data_dir>/<name>.parquet``; reading with an explicit schema keeps the
scan from inferring anything and lets Catalyst prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    # online shop
    "shoppers": _schema(("customer_id", L), ("signup_date", D), ("country", S),
                        ("acquisition_channel", S)),
    "product_catalog": _schema(("product_id", L), ("product_name", S), ("category", S),
                               ("unit_price", MONEY)),
    "retail_orders": _schema(("order_id", L), ("customer_id", L), ("order_date", D),
                             ("channel", S), ("status", S)),
    "order_lines": _schema(("order_item_id", L), ("order_id", L), ("product_id", L),
                           ("quantity", I), ("unit_price", MONEY)),
    # subscriber churn
    "subscribers": _schema(("customer_id", S), ("senior_citizen", I), ("partner", S),
                           ("dependents", S), ("tenure_months", I), ("contract", S),
                           ("internet_service", S), ("online_security", S),
                           ("tech_support", S), ("payment_method", S),
                           ("paperless_billing", S), ("monthly_charges", MONEY),
                           ("total_charges", MONEY), ("churn", S)),
    # sales ledger
    "sales_ledger": _schema(("order_id", S), ("order_date", D), ("region", S), ("segment", S),
                            ("category", S), ("sub_category", S), ("quantity", I),
                            ("discount", T.DecimalType(4, 2)), ("sales", MONEY),
                            ("profit", MONEY)),
    # experiment log
    "experiment_sessions": _schema(("user_id", S), ("date", D), ("group", S), ("device", S),
                                   ("converted", I), ("revenue", MONEY),
                                   ("session_start", T.TimestampNTZType()),
                                   ("logged_at", T.TimestampNTZType())),
    # raw CRM extract, every column text
    "crm_extract": _schema(*[(c, S) for c in (
        "order_id", "order_date", "customer_name", "email", "country", "category",
        "quantity", "unit_price", "customer_age")]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_system(spark: SparkSession, path: str):
    """The Hadoop-compatible file system that holds ``path``, and the path on it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _fs_status(spark: SparkSession, path: str):
    fs, p = file_system(spark, path)
    return fs.getFileStatus(p) if fs.exists(p) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    return _fs_status(spark, path) is not None


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream table ``name`` from.

    A table stored as a folder of Parquet files is streamed as that folder;
    a single ``<name>.parquet`` file is streamed from ``data_dir`` with a
    file-name filter, since a file stream reads folders, not files.
    """
    path = table_path(data_dir, name)
    status = _fs_status(spark, path)
    if status is not None and status.isDirectory():
        return path, None
    return data_dir, f"{name}.parquet"
