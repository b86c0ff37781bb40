"""Connected components of an undirected graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coderank.llm.common import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its smallest node.

    Links are rewired towards the smallest neighbour, first from every node to its larger
    neighbours and then to its smaller ones, until each component is a star around its smallest
    node. The number of links never grows, and a hub costs one aggregated row per task, not a
    gathered list. Links to oneself, repeated links and null ends are ignored; no links give no rows.
    """
    links = stored(_links(F.col(left), F.col(right), links))
    before = None
    while (state := _state(links)) != before:
        before = state
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False))
    pairs = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return pairs.union(links.select(F.col("low"), F.col("low")).distinct())


def _links(a, b, df: DataFrame) -> DataFrame:
    return df.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and a sum of row hashes: equal for two steps only if nothing moved any more."""
    mark = F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
    return tuple(links.agg(F.count(F.lit(1)), mark).first())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node among it and its neighbours."""
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger:
        ends = ends.union(links.select("low", "high"))
    smallest = ends.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.withColumn("least", F.least("node", "least"))
    moved = ends.join(smallest, "node")
    if larger:
        return _links(F.col("other"), F.col("least"), moved.where("other > node"))
    return _links(F.col("other"), F.col("least"), moved).union(smallest.select("node", "least")).distinct()
