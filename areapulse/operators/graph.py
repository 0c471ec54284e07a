"""Groups of connected nodes in a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.sources.workspace import Workspace


def connected_components(nodes: DataFrame, links: DataFrame, workspace: Workspace) -> DataFrame:
    """(node, component) for every row of ``nodes`` (node): the smallest node reachable over ``links`` (a, b).

    Every node points to the smallest node it has heard of.  In each round the
    nodes at both ends of a link tell each other, and the nodes they point to,
    and then everyone follows the pointers one step, so that the distance
    covered doubles; a long chain takes a number of rounds near the logarithm
    of its length.  Each round is written to the workspace.  Links to nodes
    that are not in ``nodes`` are ignored.
    """
    both = workspace.step(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    state = workspace.step(nodes.select("node", F.col("node").alias("component")).distinct())
    while True:
        near, far = (state.select(F.col("node").alias(x), F.col("component").alias(f"c{x}")) for x in "ab")
        news = both.join(near, "a").join(far, "b").where("cb < ca")
        lower = workspace.step(
            news.select(F.explode(F.array("a", "ca")).alias("node"), F.col("cb").alias("low")).groupBy("node").agg(F.min("low").alias("low"))
        )
        if lower.isEmpty():
            return state
        told = state.join(lower, "node", "left").select("node", F.least("component", "low").alias("component"))
        onward = told.select(F.col("node").alias("component"), F.col("component").alias("next"))
        state = workspace.step(told.join(onward, "component").select("node", F.col("next").alias("component")))
