"""The ordering helpers agree with global windows, for one range and for many."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import selection
from ledgerlens.operators.ordering import asc, desc, with_position, with_rank, with_running_totals
from ledgerlens.operators.selection import values_at, with_ntiles

SPLIT = {"ranges": 11}


def _data(spark, n=1000):
    # a heavily repeated value (a third of the rows) and nulls, to exercise ties
    return spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise((F.col("id") * 7919) % 101).alias("v"))


def test_positions_match_row_number(spark):
    df = _data(spark)
    want = df.select("id", F.row_number().over(
        Window.orderBy(F.col("v").desc_nulls_last(), "id")).alias("pos"))
    got = with_position(df, [desc("v", nulls_first=False), asc("id")], **SPLIT).select("id", "pos")
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("ranges", [1, 2, 40])
def test_running_totals_match_window(spark, ranges):
    df = _data(spark)
    w = Window.orderBy(F.col("v").asc_nulls_first(), "id").rowsBetween(Window.unboundedPreceding, 0)
    for value in (F.coalesce("v", F.lit(0)), F.col("v")):
        want = df.select("id", F.sum(value).over(w).alias("s"))
        got = with_running_totals(df, [asc("v"), asc("id")], {"s": value}, ranges=ranges)
        assert sorted(got.select("id", "s").collect(), key=str) == sorted(want.collect(), key=str)


def test_ntile_and_rank_match_sql(spark):
    df = _data(spark, 503)
    want_t = df.select("id", F.ntile(5).over(Window.orderBy("v", "id")).alias("t"))
    got_t = with_ntiles(df, {"t": [asc("v"), asc("id")]}, 5).select("id", "t")
    assert sorted(got_t.collect()) == sorted(want_t.collect())
    want_r = df.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r"))
    got_r = with_rank(df, desc("v", nulls_first=False), [asc("id")], "r", **SPLIT).select("id", "r")
    assert sorted(got_r.collect()) == sorted(want_r.collect())


def test_tile_sizes_differ_by_at_most_one(spark):
    df = _data(spark, 1003)
    sizes = [r["count"] for r in with_ntiles(df, {"t": [asc("id")]}, 5)
             .groupBy("t").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_nothing_stays_cached_and_new_files_are_read(spark, tmp_path):
    path = str(tmp_path / "values")
    for n in (50, 80):  # the second round replaces the files
        files = spark.range(n).withColumn("v", F.col("id") % 7).toPandas()
        tmp_path.joinpath("values").mkdir(exist_ok=True)
        files.to_parquet(f"{path}/part.parquet")
        df = spark.read.parquet(path)
        assert with_rank(df, desc("v"), [asc("id")], "r", **SPLIT).count() == n
        assert with_ntiles(df, {"t": [asc("id")]}, 5).count() == n
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("rows,few", [(0, 2000), (1, 2000), (4, 0), (5, 2000), (6, 0), (998, 0), (998, 30)])
def test_ntiles_of_dates_decimals_and_nulls_in_any_direction(spark, monkeypatch, rows, few):
    monkeypatch.setattr(selection, "FEW_ROWS", few)
    df = spark.range(rows).select(
        (F.xxhash64("id")).alias("id"), F.when(F.col("id") % 5 > 0, F.expr("date'2024-01-31' - cast(id % 9 as int)")).alias("day"),
        F.when(F.col("id") % 7 > 0, (F.pow("id", F.lit(3)) % 1009 - 500).cast("decimal(20,2)")).alias("amount"))
    orders = {"a": [desc("day"), asc("amount"), asc("id")], "b": [asc("amount", nulls_first=False), desc("id")],
              "c": [desc("amount", nulls_first=True), asc("id")]}
    got = with_ntiles(df, orders, 5).select("id", *orders)
    want = df.select("id", *[F.ntile(5).over(Window.orderBy(*[k.column() for k in order])).alias(name)
                             for name, order in orders.items()])
    assert sorted(got.collect()) == sorted(want.collect())


def test_values_at_positions_of_many_groups(spark):
    df = spark.range(5000).select((F.col("id") % 37 % 5).alias("g"), ((F.xxhash64("id") % 100_000) * (F.col("id") % 3)).alias("v"))
    groups = {}
    for g, v in df.collect():
        groups.setdefault(g, []).append(v)
    for bits in (1, 17, 64):
        found = values_at(df, ["g"], "v", lambda n: F.array(F.lit(1), F.floor(n / 2), n, n + 1), bits=bits).collect()
        assert sorted(map(tuple, found)) == sorted(
            (g, p, sorted(v)[p - 1], sum(x < sorted(v)[p - 1] for x in v)) for g, v in groups.items() for p in (1, len(v) // 2, len(v)))
