"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.storage import saved


def _to_least(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Tie the neighbours of each node to the least node among them and itself.

    With ``smaller_only`` the neighbours no greater than the node are tied,
    otherwise the greater ones. Both keep every component connected.
    """
    ends = links if smaller_only else links.union(links.select("b", "a"))
    least = ends.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    tied = ends.join(least, "a")
    if smaller_only:
        moved = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    else:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, from links (a, b).

    Union-find for a cluster: alternating rounds hang each node's greater and
    smaller neighbours under the least node known nearby, until every tree is one
    level deep. The number of rounds grows with the logarithm of the longest
    path, and each is a pre-aggregated minimum and a join, so no node's links
    meet in one task. Nodes without links to others are absent from the result.
    """
    links = saved(links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        before = state
        links = saved(_to_least(_to_least(links, False), True), "links")
