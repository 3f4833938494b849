"""Keyed tables written one micro-batch at a time.

A *batch-upsert table* is a folder of ``batch=<id>`` folders.  Batch ``id``
holds the new values of the keys it touched; the table's content is, per key,
the row of the highest batch that wrote it.  A batch replayed after a failure
adds the same rows to its folder again, which reading by key collapses.

Now and then all batches so far are merged into a snapshot, so that readers
take one merged table and the few batches since.  No file is ever replaced, so
readers are never interrupted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.snapshots import names_in, new_snapshot, publish, published

#: Batches between two merges.
MERGE_EVERY = 20


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Add one batch's rows to a batch-upsert table."""
    df.write.mode("append").parquet(f"{table.rstrip('/')}/batch={batch_id}")


def upsert(df: DataFrame, table: str, batch_id: int, keys: Sequence[str]) -> None:
    """Write one batch, and merge the table after every ``MERGE_EVERY`` batches."""
    write_batch(df, table, batch_id)
    if (batch_id + 1) % MERGE_EVERY == 0:
        merge_batches(df.sparkSession, table, keys)


def merge_batches(spark: SparkSession, table: str, keys: Sequence[str]) -> None:
    """Store the table's present content as its new starting point."""
    content, last = _content(spark, table, keys)
    if content is not None:
        snapshot = new_snapshot(spark, f"{table.rstrip('/')}/_merged", last)
        content.write.parquet(snapshot)
        publish(spark, snapshot)


def _content(spark: SparkSession, table: str, keys: Sequence[str]) -> tuple[DataFrame | None, int]:
    """The latest row of each key, and the number of the last batch."""
    table = table.rstrip("/")
    merged = published(spark, f"{table}/_merged")
    last = int(merged.split("-")[1]) if merged else -1
    fresh = sorted(b for b in (int(n[6:]) for n in names_in(spark, table) if n.startswith("batch=")) if b > last)
    parts = [spark.read.option("basePath", table).parquet(*[f"{table}/batch={b}" for b in fresh])] if fresh else []
    if merged:
        parts.append(spark.read.parquet(f"{table}/_merged/{merged}").withColumn("batch", F.lit(last)))
    if not parts:
        return None, last
    df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in df.columns if c not in (*keys, "batch")]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]), max([last, *fresh])


def read_latest(spark: SparkSession, table: str, keys: Sequence[str],
                schema: str | None = None) -> DataFrame:
    """Per key, the row written by the latest batch.

    Before any batch has been written the table is empty (of ``schema``).
    """
    content, _ = _content(spark, table, keys)
    return spark.createDataFrame([], schema) if content is None else content
