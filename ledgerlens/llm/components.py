"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hook each node's larger (or smaller) neighbours to the smallest node it knows."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("to"))
    if large:
        both = both.union(links.select(F.col("b").alias("node"), F.col("a").alias("to")))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    hooked = both.join(least, "node")
    if large:
        hooked = hooked.filter("to > node").select(F.col("to").alias("a"), F.col("least").alias("b"))
    else:
        hooked = hooked.select(F.explode(F.array("node", "to")).alias("a"), F.col("least").alias("b"))
    return hooked.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node (``a``, ``b``, any order) to the smallest node it can reach.

    Returns ``node, component`` for every node that is not the smallest of its
    component.  Each round is checkpointed; rounds grow with the logarithm of
    the longest chain.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links, before = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links, before = _star(_star(links, large=True), large=False).checkpoint(), state
