"""Mixing of sources: the Poisson inversion against its definition, and the resulting shares."""

from __future__ import annotations

from collections import Counter
from math import exp, factorial

from pyspark.sql import functions as F

from ledgerlens.llm.mixing import mix_sources, poisson
from ledgerlens.llm.queries import mixed_documents


def test_inversion(spark):
    rows = [(m, c / 97) for m in (0.01, 0.4, 1.0, 3.7, 20.0) for c in range(97)]
    frame = spark.createDataFrame(rows, "mean double, chance double")
    for r in frame.withColumn("k", poisson(F.col("mean"), F.col("chance"))).collect():
        total, k = exp(-r.mean), 0
        while total <= r.chance:
            k += 1
            total += exp(-r.mean) * r.mean ** k / factorial(k)
        assert r.k == k


def test_shares(spark):
    rows = [(i, "big" if i % 10 else "small", f"t{i}") for i in range(20000)] + [(20001, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("_rate", F.lit("x"))
    got = Counter(r.source for r in mix_sources(docs, {"big": 0.5, "small": 0.5}).collect())
    assert abs(got["big"] / 10000 - 1) < 0.05 and abs(got["small"] / 10000 - 1) < 0.05 and None not in got
    again = mix_sources(docs, {"big": 0.5, "small": 0.5})
    assert again.columns == docs.columns and Counter(r.source for r in again.collect()) == got


def test_clashing_columns_and_high_rates(spark):
    names = ["_rate", "_copies", "_copy", "_order", "row", "key", "order", "rate", "share"]
    rows = [(i, "many") for i in range(30000)] + [(-1, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").select("*", *[F.lit(n).alias(n) for n in names])
    mixed = mix_sources(docs, {"many": 0.5, "one": 0.5})
    assert mixed.columns == docs.columns
    got = Counter(r.source for r in mixed.collect())
    assert abs(got["one"] / 15000 - 1) < 0.05 and abs(got["many"] / 15000 - 1) < 0.05


def test_whole_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    mixed = mixed_documents(spark, odd_dir)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.crossJoin(spark.range(40)).drop("id")).count() == 0
    assert abs(mixed.count() - docs.count()) < 5 * docs.count() ** 0.5


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string")).count() == 0
