"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import settle


def component_ids(links: DataFrame) -> DataFrame:
    """For each `node` of the links (`one`, `other`), the smallest node connected with it, as `component`.

    Each round points every node to the smallest root next to its tree and then shortens all paths, so that
    trees merge in a number of rounds that grows with the logarithm of the longest chain.
    """
    both = settle(
        links.select(F.col("one").alias("node"), F.col("other").alias("next"))
        .unionByName(links.select(F.col("other").alias("node"), F.col("one").alias("next")))
        .distinct()
    )
    nodes = settle(both.groupBy("node").agg(F.least("node", F.min("next")).alias("component")))
    while True:
        label = nodes.select(F.col("node").alias("next"), F.col("component").alias("near"))
        near = both.join(label, "next").groupBy("node").agg(F.min("near").alias("near"))
        lower = nodes.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        # Let the whole tree under a root follow the smallest neighbour that any of its nodes has found.
        roots = lower.groupBy("component").agg(F.min("lower").alias("lower"))
        merged = settle(
            nodes.join(roots, "component").select("node", "component", F.col("lower").alias("next_component"))
        )
        changed = merged.where("component <> next_component").limit(1).count()
        nodes = merged.select("node", F.col("next_component").alias("component"))
        if not changed:
            return nodes
