"""Named, queryable tables: write once, register for SQL by name.

Tables that are joined or aggregated on the same key over and over can be
stored bucketed (and sorted) on that key with one shared bucket count.
Spark then reads them already hash-partitioned, so joins and aggregates on
the key run without a shuffle in every later query.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_tables(spark: SparkSession, tables: Mapping[str, DataFrame], location: str,
                bucket_by: Mapping[str, str] | None = None,
                buckets: int | None = None) -> DataFrame:
    """Store each table as Parquet in a new folder under ``location/<name>`` and
    let its name in the session catalog point there.

    The files of earlier loads stay, for readers that still use them.  A name
    whose files the catalog itself manages is refused, as they would be lost.

    ``bucket_by`` maps table names to the column to bucket and sort them by;
    all bucketed tables share ``buckets`` buckets (default: the session's
    shuffle partition count).  Returns (table_name, row_count) counted from
    what was stored; loading again with the same inputs gives the same tables
    and counts.
    """
    bucket_by = bucket_by or {}
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = None
    load = uuid.uuid4().hex
    for name, df in tables.items():
        path = f"{location.rstrip('/')}/{name}/{load}"
        if spark.catalog.tableExists(name) and any(
                t.name == name and t.isTemporary for t in spark.catalog.listTables()):
            spark.catalog.dropTempView(name)
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"table {name} exists and its files belong to the catalog")
        key = bucket_by.get(name)
        if key:  # one file for each bucket, not one from every task
            df = df.repartition(n_buckets, key)
        w = df.write.mode("overwrite").option("path", path)
        if key:
            w = w.bucketBy(n_buckets, key).sortBy(key)
        w.saveAsTable(name)
        c = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts
