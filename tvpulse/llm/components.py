"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node beside it."""
    pairs = _both_ways(links)
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return pairs.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")


def _with_smallest(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them; expects ``a < b``."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b")
    return moved.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a < b")


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    Takes links ``a``, ``b`` between numbered nodes (order, repeats and loops
    don't matter) and returns one row ``node``, ``component`` for each node that
    has a link to another. Every round replaces links by links to smaller
    nodes and is checkpointed; the number of rounds grows with the logarithm of
    the longest chain. A node with very many links stays cheap because its
    smallest neighbour is an aggregate and the joins can be split.
    """
    now = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    now = now.checkpoint()
    mark = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if state == mark or not state[0]:
            break
        mark = state
        now = _with_smallest(_to_smallest(now).distinct()).distinct().checkpoint()
    return now.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")).unionAll(
        now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
