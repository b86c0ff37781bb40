"""What depends on what: central symbols, the reach of a change, and declared against real dependencies.

An edge makes its source depend on its target. Weights and distances travel through blocks of vertices, see
:mod:`coderank.operators.graph_blocks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coderank.operators.graph_blocks import BLOCK_VERTICES, Least, Total, at_rest, numbered, with_numbers
from coderank.operators.ranking import rank_within

#: The share of its weight that a symbol hands on to what it depends on.
HANDED_ON = 0.85

#: A distance stands above this bit, and the rank of the changed symbol below it. What no changed symbol reaches is ``FAR``.
DISTANCE_BIT = 32
FAR = 1 << 62


def centrality(vertices: DataFrame, links: DataFrame, tolerance: float = 0.0005, block_vertices: int = BLOCK_VERTICES) -> DataFrame:
    """``(dataset, id, centrality)``: how much of a codebase leans on each vertex; the values of a codebase sum to 1.

    ``links`` ``(dataset, source, target)`` are distinct, without self-loops, and between ``vertices`` ``(dataset, id)``.
    A walk hands on 85% of its weight at each vertex, in equal parts to its links, and begins anew with the rest; where no
    link leaves, it begins anew with all. Such restarts raise all values alike, so it is enough to sum the
    weights of the walks from all vertices and scale the sums. Each vertex begins with weight 1. What the blocks keep back adds up to no
    more than ``tolerance`` for any vertex, so no sum lacks more than that share of it.
    """
    v, blocks = numbered(vertices.select("dataset", "id"), block_vertices)
    pairs = with_numbers(links, v).checkpoint()
    shares = pairs.join(pairs.groupBy("source").agg((HANDED_ON / F.count(F.lit(1))).alias("weight")), "source").select("source", "target", "weight")
    sums = v.join(at_rest(v.select("number", F.lit(1.0).alias("value")), shares, blocks, Total(tolerance / blocks)), "number")
    whole = sums.groupBy("dataset").agg(F.sum("value").alias("all"))
    return sums.join(whole, "dataset").select("dataset", "id", (F.col("value") / F.col("all")).alias("centrality"))


def changed_symbols(nodes: DataFrame) -> DataFrame:
    """``(dataset, id)`` of the symbols whose records ``(dataset, id, code)`` differ in their source; null is empty text."""
    code = F.sha2(F.coalesce("code", F.lit("")).cast("binary"), 256)
    versions = nodes.where("id != ''").select("dataset", "id", code.alias("code")).groupBy("dataset", "id")
    return versions.agg(F.min("code").alias("least"), F.max("code").alias("most")).where("least != most").select("dataset", "id")


def change_impact(changed: DataFrame, links: DataFrame, block_vertices: int = BLOCK_VERTICES) -> DataFrame:
    """``(dataset, id, distance, changed_id)`` of all that depends, directly or through others, on a changed symbol.

    ``changed_id`` is the smallest id among the nearest changed symbols. All changed symbols are searched from at once: the least
    pair of distance and rank among the changed symbols travels against the links.
    """
    ranked = rank_within(changed.select("dataset", "id"), [], ["dataset", "id"]).checkpoint()
    ends = links.select("dataset", F.explode(F.array("source", "target")).alias("id"))
    v, blocks = numbered(ends.unionByName(ranked.select("dataset", "id")).distinct(), block_vertices)
    start = v.join(ranked, ["dataset", "id"], "left").select("number", F.coalesce("rank", F.lit(FAR)).alias("value"))
    back = with_numbers(links, v).select(F.col("target").alias("source"), F.col("source").alias("target"), F.lit(1 << DISTANCE_BIT).alias("weight"))
    reached = at_rest(start, back, blocks, Least()).where(F.col("value") < FAR)
    nearest = reached.select("number", F.shiftright("value", DISTANCE_BIT).alias("distance"), F.col("value").bitwiseAND(F.lit((1 << DISTANCE_BIT) - 1)).alias("rank"))
    return nearest.join(v, "number").join(ranked.select("rank", F.col("id").alias("changed_id")), "rank").select("dataset", "id", "distance", "changed_id")


def actual_dependencies(edges: DataFrame, subcategories: DataFrame) -> DataFrame:
    """``(dataset, source, target, actual)``: edges from members of one subcategory to members of another.

    Nodes with the same memberships form a class. Edges are counted between classes first, so a node in many
    subcategories doesn't multiply its edges.
    """
    members = subcategories.where("id != ''").select("dataset", "id", F.explode("node_ids").alias("node")).where("node != ''")
    classes = members.groupBy("dataset", "node").agg(F.sort_array(F.collect_set("id")).alias("subs"))
    classes = classes.withColumn("class", F.md5(F.to_json("subs").cast("binary"))).checkpoint()
    by_node = classes.select("dataset", "node", "class")
    between = edges.join(by_node.toDF("dataset", "source", "from"), ["dataset", "source"]).join(
        by_node.toDF("dataset", "target", "to"), ["dataset", "target"]).groupBy("dataset", "from", "to").agg(F.count(F.lit(1)).alias("n"))
    names = classes.select("dataset", "class", "subs").dropDuplicates(["dataset", "class"])
    spread = between.join(names.toDF("dataset", "from", "sources"), ["dataset", "from"]).join(names.toDF("dataset", "to", "targets"), ["dataset", "to"])
    spread = spread.select("dataset", "n", F.explode("sources").alias("source"), "targets").select("dataset", "n", "source", F.explode("targets").alias("target"))
    return spread.where("source != target").groupBy("dataset", "source", "target").agg(F.sum("n").alias("actual"))


def dependency_conformance(actual: DataFrame, declared: DataFrame) -> DataFrame:
    """Both counts for each pair of subcategories, and whether the dependency is confirmed, undeclared or unused.

    ``declared`` has one row ``(dataset, source, target)`` for each declaration.
    """
    keys = ["dataset", "source", "target"]
    stated = declared.where("source != target").groupBy(*keys).agg(F.count(F.lit(1)).alias("declared"))
    status = F.when(F.col("actual").isNull(), "unused").when(F.col("declared").isNull(), "undeclared").otherwise("confirmed")
    return actual.join(stated, keys, "full").select(
        *keys, F.coalesce("actual", F.lit(0)).cast("long").alias("actual"), F.coalesce("declared", F.lit(0)).cast("long").alias("declared"), status.alias("status"))
