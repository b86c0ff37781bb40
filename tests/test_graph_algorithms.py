"""Components, layers and close pairs against brute-force versions."""

from __future__ import annotations

import itertools
import math

from pyspark import RDD

from coderank.operators import graph_algorithms as ga
from coderank.plans import graph as graph_jobs

VERTEX_SCHEMA = "dataset string, id string"
EDGE_SCHEMA = "dataset string, source string, target string"

# Small hand-built graphs: a 3-cycle fed by a chain and feeding a tail, a
# self-loop, parallel edges, an edge to an id that is not a vertex, an isolated
# vertex, non-ASCII ids, two cycles in sequence and a diamond.
VERTICES = [("a", v) for v in ["s", "t", "x", "y", "z", "u", "w", "lone", "é1", "Z"]] + \
           [("b", v) for v in ["p", "q", "r", "m", "n"]] + \
           [("c", v) for v in ["c1", "c2", "c3", "c4", "c5"]]
EDGES = [("a", "s", "t"), ("a", "t", "x"), ("a", "x", "y"), ("a", "y", "z"), ("a", "z", "x"),
         ("a", "z", "u"), ("a", "u", "w"), ("a", "w", "w"), ("a", "u", "w"), ("a", "w", "ghost"),
         ("a", "é1", "s"), ("a", "Z", "é1"),
         ("b", "p", "q"), ("b", "p", "r"), ("b", "q", "m"), ("b", "r", "m"), ("b", "m", "n"), ("b", "p", "n"),
         ("c", "c1", "c2"), ("c", "c2", "c1"), ("c", "c2", "c3"), ("c", "c3", "c4"), ("c", "c4", "c3"),
         ("c", "c4", "c5")]


def brute_force(vertices, edges):
    """{(dataset, id): (component, size, layer)} by reachability sets and memoised longest paths."""
    out = {}
    for ds in sorted({d for d, _ in vertices}):
        vs = sorted({v for d, v in vertices if d == ds})
        adj = {v: set() for v in vs}
        for d, s, t in edges:
            if d == ds and s in adj and t in adj and s != t:
                adj[s].add(t)
        reach = {}
        for v in vs:
            seen, todo = {v}, [v]
            while todo:
                for w in adj[todo.pop()]:
                    if w not in seen:
                        seen.add(w)
                        todo.append(w)
            reach[v] = seen
        comp = {v: min(w for w in vs if w in reach[v] and v in reach[w]) for v in vs}
        size = {c: sum(1 for v in vs if comp[v] == c) for c in set(comp.values())}
        preds = {c: set() for c in size}
        for s in vs:
            for t in adj[s]:
                if comp[s] != comp[t]:
                    preds[comp[t]].add(comp[s])
        memo = {}

        def layer(c):
            if c not in memo:
                memo[c] = max((layer(p) + 1 for p in preds[c]), default=0)
            return memo[c]

        for v in vs:
            out[(ds, v)] = (comp[v], size[comp[v]], layer(comp[v]))
    return out


def _frames(spark, vertices, edges):
    return spark.createDataFrame(vertices, VERTEX_SCHEMA), spark.createDataFrame(edges, EDGE_SCHEMA)


def _results(v, e):
    comps = {(r.dataset, r.id): (r.component, r.size)
             for r in ga.strongly_connected_components(v, e).collect()}
    layers = {(r.dataset, r.id): r.layer for r in ga.dependency_layers(v, e).collect()}
    return comps, layers


def test_components_and_layers_equal_brute_force(spark):
    v, e = _frames(spark, VERTICES, EDGES)
    expected = brute_force(VERTICES, EDGES)
    comps, layers = _results(v, e)
    assert comps == {k: (c, s) for k, (c, s, _) in expected.items()}
    assert layers == {k: lay for k, (_, _, lay) in expected.items()}


def test_graphs_spread_over_several_blocks(spark):
    """Blocks of two vertices at most, so that nearly all links lead from one block to another."""
    v, e = _frames(spark, VERTICES, EDGES)
    expected = brute_force(VERTICES, EDGES)
    comps = ga.strongly_connected_components(v, e, block_vertices=2)
    assert {(r.dataset, r.id): (r.component, r.size) for r in comps.collect()} == {k: (c, s) for k, (c, s, _) in expected.items()}
    layers = {k: lay for k, (_, _, lay) in expected.items()}
    assert {(r.dataset, r.id): r.layer for r in ga.dependency_layers(v, e, comps, block_vertices=2).collect()} == layers


def test_a_long_chain_takes_few_jobs(spark):
    """The number of jobs doesn't follow the depth of a graph that fits one block."""
    links = [("a", f"v{i}", f"v{i + 1}") for i in range(300)]
    v, e = _frames(spark, [("a", f"v{i}") for i in range(301)], links)
    spark.sparkContext.setJobGroup("long-chain", "layers of a chain")
    try:
        layers = {r.id: r.layer for r in ga.dependency_layers(v, e, v.withColumn("component", v["id"])).collect()}
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("long-chain"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert layers == {f"v{i}": i for i in range(301)}
    assert 0 < jobs < 150


def test_blocks_stay_in_place_when_they_outnumber_the_cores(spark, monkeypatch):
    context, deal, dealt_into = spark.sparkContext, RDD.partitionBy, []

    def watched(*args, **kwargs):
        dealt = deal(*args, **kwargs)
        dealt_into.append(dealt.getNumPartitions())
        return dealt

    monkeypatch.setattr(context, "_conf", context.getConf().set("spark.default.parallelism", str(context.defaultParallelism)))
    monkeypatch.setattr(RDD, "partitionBy", watched)
    n = context.defaultParallelism + 1
    v, e = _frames(spark, [("a", f"v{i}") for i in range(n)], [("a", f"v{i}", f"v{i + 1}") for i in range(n - 1)])
    layers = ga.dependency_layers(v, e, v.withColumn("component", v["id"]), block_vertices=1)
    assert {row["id"]: row["layer"] for row in layers.collect()} == {f"v{i}": i for i in range(n)}
    assert set(dealt_into) == {n + 1}


def test_hand_derived_layers(spark):
    v, e = _frames(spark, VERTICES, EDGES)
    layers = {(r.dataset, r.id): r.layer for r in ga.dependency_layers(v, e).collect()}
    # Z -> é1 -> s -> t -> {x, y, z} -> u -> w: the cycle shares layer 4.
    assert [layers[("a", k)] for k in ["Z", "é1", "s", "t", "x", "y", "z", "u", "w", "lone"]] == \
        [0, 1, 2, 3, 4, 4, 4, 5, 6, 0]
    assert [layers[("b", k)] for k in ["p", "q", "r", "m", "n"]] == [0, 1, 1, 2, 3]
    assert [layers[("c", k)] for k in ["c1", "c2", "c3", "c4", "c5"]] == [0, 0, 1, 1, 2]


def test_components_and_layers_of_real_graphs(spark, odd_dir, small_dir):
    for tables_dir in (odd_dir, small_dir):
        verts, simple = graph_jobs._simple_graph(spark, tables_dir)
        rows_v = [(r.dataset, r.id) for r in verts.select("dataset", "id").collect()]
        rows_e = [(r.dataset, r.source, r.target) for r in simple.collect()]
        expected = brute_force(rows_v, rows_e)
        comps, layers = _results(verts, simple)
        assert comps == {k: (c, s) for k, (c, s, _) in expected.items()}, tables_dir
        assert layers == {k: lay for k, (_, _, lay) in expected.items()}, tables_dir


def test_empty_graph(spark):
    v, e = _frames(spark, [], [])
    assert ga.dependency_layers(v, e).count() == 0
    assert ga.strongly_connected_components(v, e).count() == 0


def _pairs_brute_force(points, radius):
    out = {}
    for a, b in itertools.permutations(points, 2):
        if a[0] != b[0] or not (a[1] < b[1] or (a[1] == b[1] and a[2] < b[2])):
            continue
        dx, dy = b[3] - a[3], b[4] - a[4]
        d = math.hypot(dx, dy)
        if d < radius:
            d1 = 0.001 if d == 0 else d
            push = (radius - d1) / 2
            out[(a[0], a[1], b[1])] = (d, dx / d1 * push, dy / d1 * push)
    return out


def test_close_pairs_equal_nested_loop(spark):
    # Points on cell borders, coincident points, negative coordinates and two datasets.
    pts = [("a", 1, "p1", 0.0, 0.0), ("a", 2, "p2", 59.9, 0.0), ("a", 3, "p3", 60.0, 0.0),
           ("a", 4, "p4", 0.0, 0.0), ("a", 5, "p5", -30.0, -30.0), ("a", 6, "p6", 119.0, 61.0),
           ("a", 7, "p7", 150.0, 100.0), ("b", 1, "q1", 0.0, 0.0), ("b", 2, "q2", 42.4, 42.4)]
    df = spark.createDataFrame(pts, "dataset string, ord long, id string, x double, y double")
    got = {(r.dataset, r.ord_a, r.ord_b): (r.distance, r.push_x, r.push_y)
           for r in ga.close_pairs(df, 60.0).collect()}
    want = _pairs_brute_force(pts, 60.0)
    assert got.keys() == want.keys()
    for k in want:
        assert all(math.isclose(g, w, abs_tol=1e-9) for g, w in zip(got[k], want[k])), k


def test_close_pairs_real_layout(spark, small_dir):
    pts = graph_jobs.overlay(spark, small_dir).where("x IS NOT NULL AND y IS NOT NULL") \
        .select("dataset", "ord", "id", "x", "y")
    rows = [tuple(r) for r in pts.collect()]
    want = _pairs_brute_force(rows, 60.0)
    got = {(r.dataset, r.ord_a, r.ord_b) for r in ga.close_pairs(pts, 60.0).collect()}
    assert got == set(want)
