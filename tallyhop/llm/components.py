"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhop.settings import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (two columns of longs).

    Alternates large-star and small-star steps, which link every node to the
    smallest node of its neighbourhood, until nothing changes: a number of
    rounds that grows with the logarithm of the longest path. Each round is
    written to the shared checkpoint folder. Returns node and component, for
    nodes that are not their component's smallest.
    """
    left, right = edges.columns
    links = materialized(edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("component")
    ).distinct())
    before = None
    while True:
        both = links.union(links.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        large = (
            both.join(lowest, "node").where("component > node")
            .select(F.col("component").alias("node"), F.least("low", "node").alias("component")).distinct()
        )
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(lowest, "node").where("component <> low").select(F.col("component").alias("node"), "low")
        links = materialized(small.union(lowest).distinct().toDF("node", "component"))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == before:
            return links
        before = state
