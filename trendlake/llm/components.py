"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendlake.session import stored



def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): node, component (its smallest node).

    Every round first ties each node and its larger neighbours to its smallest neighbour, then
    each node and its smaller neighbours likewise, until only stars are left; the number of
    rounds grows with the logarithm of the longest chain. Rounds are written to the shared
    folder. Links of a node to itself keep the node as a component of its own.
    """
    def tied(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.unionAll(pairs.select("b", "a")) if larger else pairs.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        near = both.join(least, "a")
        moved = near.where("b > a") if larger else near.where("b < a")
        found = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            found = found.unionAll(least.select("a", F.col("least").alias("b")))
        return found.where("a != b").distinct()

    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    def state(pairs: DataFrame) -> tuple:
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = stored(links.where("a != b").select("a", "b").distinct(), "components")
    before = None
    while before != (now := state(pairs)):
        before, pairs = now, stored(tied(tied(pairs, True), False), "components")
    return (nodes.join(pairs.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
