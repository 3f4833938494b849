"""Exact positions and running totals over a global order, without one task.

``Window.orderBy`` with no ``partitionBy`` moves every row to a single task.
That is fine for a few thousand months or categories, but not for customers,
products or model scores.  Here rows are range-partitioned on the full, unique
sort key, sorted and numbered within each range, and frozen with a reliable
checkpoint so that every later branch sees the same ranges.  Per-range totals
(one row per range) become offsets that are joined back.  Inputs of every size
take this path.

The sort key must be total (break ties with an id), otherwise positions of
tied rows are not reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Key:
    """One component of a sort order.

    ``nulls_first`` defaults to Spark's convention: first when ascending,
    last when descending.
    """

    name: str
    ascending: bool = True
    nulls_first: bool | None = None

    def column(self) -> Column:
        c = F.col(self.name)
        nf = self.ascending if self.nulls_first is None else self.nulls_first
        if self.ascending:
            return c.asc_nulls_first() if nf else c.asc_nulls_last()
        return c.desc_nulls_first() if nf else c.desc_nulls_last()


def asc(name: str, nulls_first: bool | None = None) -> Key:
    return Key(name, True, nulls_first)


def desc(name: str, nulls_first: bool | None = None) -> Key:
    return Key(name, False, nulls_first)


def with_running_totals(df: DataFrame, order: list[Key], totals: dict[str, Column],
                        *, ranges: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``totals`` in ``order`` (rows frame).

    ``totals`` maps output names to per-row Columns; ``{"pos": F.lit(1)}``
    gives the 1-based position of each row.  NULLs count as a window counts
    them: a sum is NULL until the first value.  The result has the columns of
    ``df`` plus one column per total.  ``ranges`` defaults to the session's
    shuffle partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [k.column() for k in order]
    vals = {f"_v_{name}": c for name, c in totals.items()}
    # monotonically_increasing_id is taken after the sort, so it keeps the local order
    ranged = (df.select("*", *[c.alias(v) for v, c in vals.items()])
              .repartitionByRange(ranges, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_range = ranged.groupBy("_range").agg(*[F.sum(v).alias(v) for v in vals])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_range", *[F.sum(v).over(before).alias(f"_o{v}") for v in vals])
    local = Window.partitionBy("_range").orderBy("_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0)
    inside = ranged.select("*", *[F.sum(v).over(local).alias(f"_l{v}") for v in vals])
    return inside.join(F.broadcast(offsets), "_range").select(*df.columns, *[
        F.when(F.col(f"_l{v}").isNotNull() | F.col(f"_o{v}").isNotNull(),
               F.coalesce(f"_l{v}", zero) + F.coalesce(f"_o{v}", zero)).alias(name)
        for name, v in zip(totals, vals)])


def with_position(df: DataFrame, order: list[Key], name: str = "pos", **kw) -> DataFrame:
    """1-based position of every row in a total ``order``."""
    return with_running_totals(df, order, {name: F.lit(1).cast("long")}, **kw)


def with_rank(df: DataFrame, value: Key, tiebreak: list[Key], name: str = "rank",
              **kw) -> DataFrame:
    """SQL ``RANK()`` over ``value``: ties share the rank and leave gaps.

    Positions come from the total order ``value, *tiebreak``; the rank of a
    row is the first position of its tie group (NULLs form one group).
    """
    pos = with_position(df, [value, *tiebreak], "_pos", **kw)
    first = pos.groupBy(F.col(value.name).alias("_tied")).agg(F.min("_pos").cast("int").alias(name))
    return pos.join(first, pos[value.name].eqNullSafe(first["_tied"])).select(*df.columns, name)


def with_previous(df: DataFrame, by: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``value`` of the row before, in ``order`` (total, ascending) within each ``by`` group.

    Rows are dealt out by ranges of group and order, so a large group lies in
    many tasks; the last value of each range is carried to the next one.
    ``value`` has no NULLs; the first row of a group gets NULL.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy(by, "_range").orderBy(*order)
    ends = ranged.groupBy(by, "_range").agg(F.max_by(value, F.struct(*order)).alias("_end"))
    carried = ends.select(F.col(by).alias("_by"), F.col("_range").alias("_at"), F.lag("_end").over(
        Window.partitionBy(by).orderBy("_range")).alias("_carried")).where(F.col("_carried").isNotNull())
    local = ranged.withColumn("_before", F.lag(value).over(inside))
    starts = local["_before"].isNull() & local[by].eqNullSafe(carried["_by"]) & (local["_range"] == carried["_at"])
    return local.join(carried, starts, "left").select(*df.columns, F.coalesce("_before", "_carried").alias(name))
