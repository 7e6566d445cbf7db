"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.tables import stored


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("to").alias("lowest"))


def components(edges: DataFrame) -> DataFrame:
    """For edges ``(a, b)`` between numbered nodes, every node that is not the
    smallest of its component, with that smallest node: ``(node, component)``.

    Every pass hooks each node's larger neighbours, then its smaller ones, to
    the smallest node next to it, until every component is a star. Passes
    grow with the logarithm of the longest chain, not with its length. Null
    ends, loops and repeated edges are ignored.
    """
    star = stored(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        "edges",
    )
    seen = _summary(star)
    while True:
        both = star.union(star.select(F.col("to").alias("node"), F.col("node").alias("to")))
        larger = (
            both.join(_lowest(both), "node")
            .where("to > node")
            .select(F.col("to").alias("node"), F.least("node", "lowest").alias("to"))
            .distinct()
        )
        lowest = _lowest(larger)
        smaller = larger.join(lowest, "node").where("to <> lowest").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        star = stored(smaller.union(lowest.select("node", F.col("lowest").alias("to"))).distinct(), "edges")
        now = _summary(star)
        if now == seen:
            return star.select("node", F.col("to").alias("component"))
        seen = now
