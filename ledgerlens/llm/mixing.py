"""Mixing of sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's target size over its present size.  The number comes from a hash
of the document's key, so a rerun of a lost task gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sources whose rates are broadcast (about 10 MB); more are joined by shuffling.
BROADCAST_SOURCES = 100_000
#: The highest mean that one Poisson number is drawn for.
HIGH_RATE = 100


def poisson(mean: Column, chance: Column) -> Column:
    """The smallest ``k`` whose cumulative Poisson probability exceeds ``chance`` (0 to 1), for means up to some hundreds."""
    # beyond this bound the remaining probability is under the resolution of the hash
    most = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.lit(0).alias("n"))

    def step(a: Column, k: Column) -> Column:
        log = a.log + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), (a.sum + F.exp(log)).alias("sum"),
                        (a.n + F.when(a.sum <= chance, 1).otherwise(0)).alias("n"))
    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda a: a.n)


def source_rates(docs: DataFrame, weights: dict[str, float] | None, smoothing: float, source: str) -> DataFrame:
    """Mean number of copies of each source's documents; the total size stays the same."""
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("_size"))
    if weights is None:
        weighted = sizes.withColumn("_weight", F.pow("_size", F.lit(smoothing)))
    else:
        given = docs.sparkSession.createDataFrame([*weights.items()], "_source string, _weight double")
        weighted = sizes.join(given, "_source", "left").fillna(0.0, ["_weight"])
    total = weighted.agg(F.sum("_size"), F.sum("_weight")).first()
    share = (total[0] or 0) / (total[1] or 1.0)
    return weighted.select("_source", (F.col("_weight") * share / F.col("_size")).alias("_rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.7, seed: int = 7,
                source: str = "source", key: str = "doc_id") -> DataFrame:
    """Repeat documents so that sources meet their weights, in a random global order.

    ``weights`` names the share of each source (absent ones get none); without
    it a source's share grows with its size to the power ``smoothing``.
    Documents without a source form a source of their own.  The columns stay
    as they are; equal rows get equal numbers of copies.
    """
    # the caller's columns travel in one, so that no name can clash
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(key).alias("key"))
    rates = source_rates(docs, weights, smoothing, source).filter("_rate > 0")
    known, highest = rates.agg(F.count("*"), F.max("_rate")).first()
    if known <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # a sum of Poisson numbers is one again: high rates are split, so that no row is repeated often at once
    shares = F.ceil(F.col("_rate") / HIGH_RATE).cast("int")
    rated = rows.join(rates, rows["source"].eqNullSafe(rates["_source"])).select(
        "row", "key", (F.col("_rate") / shares).alias("rate"), F.explode(F.sequence(F.lit(1), shares)).alias("share"))
    if (highest or 0) > HIGH_RATE:
        rated = rated.repartition("key", "share")
    mixed = F.when(F.col("share") == 1, F.xxhash64(F.lit(seed), "key")).otherwise(F.xxhash64(F.lit(seed), "key", "share"))
    chance = F.shiftrightunsigned(mixed, 11) * F.lit(2.0 ** -53)
    copies = rated.withColumn("copies", poisson(F.col("rate"), chance)).filter("copies > 0").select(
        "row", "key", "share", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "key", F.col("copy") + (F.col("share") - 1) * 2 * HIGH_RATE)
    return (copies.select("row", order.alias("order")).repartition("order").sortWithinPartitions("order")
            .select("row.*"))
