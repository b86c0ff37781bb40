"""Graph algorithms over all codebases at once.

* :func:`strongly_connected_components` - each round orders the vertices anew and finds, for each vertex, the first one that reaches it and
  the first one that it reaches. Where both are the same vertex, it lies on a cycle with it. Links between vertices
  that differ in one of the two can't lie on a cycle and leave the graph, and the next round starts.
* :func:`dependency_layers` - longest path from a source over the graph with each component collapsed.
* :func:`close_pairs` - pairs of points closer than a radius, by a grid
  equi-join of each point's 3x3 neighbourhood instead of a nested-loop join.

The first two let values travel through blocks of vertices, see :mod:`coderank.operators.graph_blocks`. Every codebase,
whatever its size, takes the same route.
"""

from __future__ import annotations

import logging
from functools import reduce
from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coderank.operators.graph_blocks import BLOCK_BIT, BLOCK_VERTICES, TWIN, Least, at_rest, numbered, with_numbers

log = logging.getLogger("coderank")


def _numbered_graph(vertices: DataFrame, edges: DataFrame, block_vertices: int) -> tuple[DataFrame, DataFrame, int]:
    """Distinct vertices with numbers, the links between two different ones of them, and the number of blocks."""
    v, blocks = numbered(vertices.select("dataset", "id").distinct(), block_vertices)
    return v, with_numbers(edges.where(F.col("source") != F.col("target")), v).checkpoint(), blocks


def _ends(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("source", "target")).alias("number")).distinct()


def _roots(links: DataFrame, blocks: int) -> DataFrame:
    """``(number, root)`` of the vertices on cycles: those that reach each other share a root, which is one of them."""
    found, rounds = [], 0
    while not links.isEmpty():
        # Another order of the vertices in every round, so that no chain of cycles is taken apart one by one.
        order = Random(rounds)
        salt = F.lit(order.getrandbits(32) | order.getrandbits(20) << BLOCK_BIT)
        own = _ends(links).withColumn("value", F.col("number").bitwiseXOR(salt))
        start = own.select(F.explode(F.array("number", F.col("number").bitwiseOR(F.lit(TWIN)))).alias("number"), "value")
        twin = {end: F.col(end).bitwiseOR(F.lit(TWIN)) for end in ("source", "target")}
        both = links.unionByName(links.select(twin["target"].alias("source"), twin["source"].alias("target")))
        first = at_rest(start, both.withColumn("weight", F.lit(0).cast("long")), blocks, Least(), twins=True)
        found.append(first.where("value = twin_value").select("number", F.col("value").bitwiseXOR(salt).alias("root")))
        # Vertices that reach each other are reached from the same vertices and reach the same ones.
        left = first.where("value != twin_value")
        for end in ("source", "target"):
            links = links.join(left.select(F.col("number").alias(end), F.struct("value", "twin_value").alias(f"{end}_first")), end)
        links = links.where("source_first = target_first").select("source", "target").checkpoint()
        rounds += 1
    log.info("components found in %d rounds", rounds)
    nothing = links.select(F.col("source").alias("number"), F.col("target").alias("root")).limit(0)
    roots = reduce(DataFrame.unionByName, found, nothing)
    return roots.join(roots.where("number != root").select("root").distinct(), "root", "left_semi").select("number", "root").checkpoint()


def strongly_connected_components(vertices: DataFrame, edges: DataFrame, block_vertices: int = BLOCK_VERTICES) -> DataFrame:
    """(dataset, id, component, size): component is the smallest id (code-point order) of the SCC.

    ``vertices``: (dataset, id); ``edges``: (dataset, source, target). Self-loops
    and edges to ids outside ``vertices`` do not matter; every vertex gets a row.
    """
    v, links, blocks = _numbered_graph(vertices, edges, block_vertices)
    on_cycles = _roots(links, blocks)
    named = on_cycles.join(v, "number").groupBy("root").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size"))
    return v.join(on_cycles.join(named, "root"), "number", "left").select(
        "dataset", "id", F.coalesce("component", "id").alias("component"), F.coalesce("size", F.lit(1)).alias("size"))


def dependency_layers(vertices: DataFrame, edges: DataFrame, components: DataFrame | None = None, block_vertices: int = BLOCK_VERTICES) -> DataFrame:
    """(dataset, id, layer): longest path ending at the vertex's component from a source component.

    Members of a cycle share a layer and self-loops are ignored. ``components`` are
    searched for unless they are given.
    """
    v, links, blocks = _numbered_graph(vertices, edges, block_vertices)
    if components is None:
        roots = _roots(links, blocks)
    else:
        of_component = Window.partitionBy("dataset", "component")
        roots = v.join(components.select("dataset", "id", "component"), ["dataset", "id"]).select("number", F.min("number").over(of_component).alias("root"))
    # Only members of cycles are named after another vertex, so few ends of links change.
    renamed = roots.where("number != root").checkpoint()
    for end in ("source", "target"):
        links = links.join(renamed.withColumnRenamed("number", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    links = links.where("source != target").checkpoint()
    start = _ends(links).withColumn("value", F.lit(0).cast("long"))
    longest = at_rest(start, links.select("source", "target", F.lit(-1).cast("long").alias("weight")), blocks, Least())
    placed = v.join(renamed, "number", "left").select("dataset", "id", F.coalesce("root", "number").alias("number")).join(longest, "number", "left")
    return placed.select("dataset", "id", F.coalesce(-F.col("value"), F.lit(0)).cast("long").alias("layer"))


def close_pairs(points: DataFrame, radius: float = 60.0, order: list[str] = ("ord", "id")) -> DataFrame:
    """Pairs (a before b) closer than ``radius`` and how far each must move apart.

    ``points``: (dataset, ord, id, x, y). For distance d < radius, b moves by
    (b - a) / d' * (radius - d') / 2 and a by the opposite, where d' is d or 0.001
    when the points coincide. Computed from the input coordinates only.
    """
    r = float(radius)
    pts = points.select("dataset", "ord", "id", "x", "y",
                        F.floor(F.col("x") / r).alias("cx"), F.floor(F.col("y") / r).alias("cy"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    a = pts.select(*[F.col(c).alias(f"a_{c}") for c in ("dataset", "ord", "id", "x", "y")],
                   F.explode(offsets).alias("_off"), "cx", "cy")
    a = a.select("*", (F.col("cx") + F.col("_off.dx")).alias("ncx"), (F.col("cy") + F.col("_off.dy")).alias("ncy"))
    b = pts.select(*[F.col(c).alias(f"b_{c}") for c in ("dataset", "ord", "id", "x", "y", "cx", "cy")])
    joined = a.join(b, on=[a["a_dataset"] == b["b_dataset"], a["ncx"] == b["b_cx"], a["ncy"] == b["b_cy"]])
    before = (F.col("a_ord") < F.col("b_ord")) | ((F.col("a_ord") == F.col("b_ord")) & (F.col("a_id") < F.col("b_id")))
    dx = F.col("b_x") - F.col("a_x")
    dy = F.col("b_y") - F.col("a_y")
    pairs = joined.where(before).select(
        F.col("a_dataset").alias("dataset"), F.col("a_ord").alias("ord_a"), F.col("b_ord").alias("ord_b"),
        dx.alias("_dx"), dy.alias("_dy"))
    pairs = pairs.withColumn("distance", F.sqrt(F.col("_dx") * F.col("_dx") + F.col("_dy") * F.col("_dy")))
    pairs = pairs.where(F.col("distance") < r)
    d1 = F.when(F.col("distance") == 0, F.lit(0.001)).otherwise(F.col("distance"))
    push = (F.lit(r) - d1) / 2
    return pairs.select("dataset", "ord_a", "ord_b", "distance",
                        ((F.col("_dx") / d1) * push).alias("push_x"), ((F.col("_dy") / d1) * push).alias("push_y"))
