"""Centrality, reach of changes and conformance against direct solutions of small graphs."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from coderank.operators import dependencies as deps
from coderank.plans import dependencies as jobs

LINK = "dataset string, source string, target string"

#: A cycle with a tail, a vertex without links, a hub that all others of its codebase lean on, and one lone vertex.
LINKS = [("a", "x", "y"), ("a", "y", "z"), ("a", "z", "x"), ("a", "z", "end"), ("a", "start", "x"),
         *(("b", f"user{i}", "hub") for i in range(30)), ("b", "hub", "user1")]
LONE = [("a", "alone"), ("c", "only")]


def solved(vertices: list[str], links: list[tuple[str, str]]) -> dict[str, float]:
    """The stationary weights of a walk that begins anew with 15%, from the linear equations."""
    n, at = len(vertices), {v: i for i, v in enumerate(vertices)}
    out = Counter(source for source, _ in links)
    step = np.zeros((n, n))
    for source, target in links:
        step[at[target], at[source]] = 1 / out[source]
    for v in vertices:
        if not out[v]:
            step[:, at[v]] = 1 / n
    return dict(zip(vertices, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


def check_centrality(found: dict, vertices: set[tuple[str, str]], links: list[tuple[str, str, str]]) -> None:
    assert found.keys() == vertices
    for dataset in {d for d, _ in vertices}:
        want = solved(sorted(v for d, v in vertices if d == dataset), [link[1:] for link in links if link[0] == dataset])
        assert abs(sum(found[dataset, v] for v in want) - 1) < 1e-9
        assert all(abs(found[dataset, v] - c) <= 0.001 * c for v, c in want.items())


def test_centrality_solves_the_equations(spark):
    vertices = {(d, v) for d, *ends in LINKS for v in ends} | set(LONE)
    found = deps.centrality(spark.createDataFrame(sorted(vertices), "dataset string, id string"), spark.createDataFrame(LINKS, LINK))
    check_centrality({(r["dataset"], r["id"]): r["centrality"] for r in found.collect()}, vertices, LINKS)


def test_graphs_spread_over_several_blocks(spark):
    """Blocks of four vertices at most, so that most links lead from one block to another."""
    vertices = {(d, v) for d, *ends in LINKS for v in ends} | set(LONE)
    links = spark.createDataFrame(LINKS, LINK)
    found = deps.centrality(spark.createDataFrame(sorted(vertices), "dataset string, id string"), links, block_vertices=4)
    check_centrality({(r["dataset"], r["id"]): r["centrality"] for r in found.collect()}, vertices, LINKS)
    changed = {("a", "end"), ("b", "user1"), ("b", "user2")}
    reached = deps.change_impact(spark.createDataFrame(sorted(changed), "dataset string, id string"), links, block_vertices=4)
    assert {(r["dataset"], r["id"]): (r["distance"], r["changed_id"]) for r in reached.collect()} == nearest_changed(changed, LINKS)


def test_centrality_of_whole_tables(spark, odd_dir):
    edges = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/graph_edges.parquet").select("dataset", "source", "target").collect()]
    links = sorted({e for e in edges if e[1] and e[2] and e[1] != e[2]})
    nodes = {tuple(r) for r in spark.read.parquet(f"{odd_dir}/graph_nodes.parquet").select("dataset", "id").collect() if r["id"]}
    rows = jobs.symbol_centrality(spark, odd_dir).collect()
    check_centrality({(r["dataset"], r["id"]): r["centrality"] for r in rows}, nodes | {(e[0], v) for e in edges for v in e[1:] if v}, links)
    assert all((r["importance"] is not None) == ((r["dataset"], r["id"]) in nodes) for r in rows)


def nearest_changed(changed: set, edges: list) -> dict:
    users = defaultdict(set)
    for dataset, source, target in edges:
        if source and target:
            users[dataset, target].add((dataset, source))
    best = {}
    for start in changed:
        distance, todo = {start: 0}, [start]
        for at in todo:
            for user in users[at] - distance.keys():
                distance[user] = distance[at] + 1
                todo.append(user)
        for v, d in distance.items():
            best[v] = min(best.get(v, (d, start[1])), (d, start[1]))
    return best


def test_reach_of_changes(spark, odd_dir, small_dir):
    edges = [("a", "u", "m"), ("a", "u", "n"), ("a", "m", "b"), ("a", "n", "a"), ("a", "a", "u"), ("a", "top", "u"), ("a", "x", "x"), ("b", "u", "a"), ("a", None, "a"), ("a", "", "a")]
    found = deps.change_impact(spark.createDataFrame([("a", "a"), ("a", "b"), ("a", "x")], "dataset string, id string"),
                               spark.createDataFrame([e for e in edges if e[1]], LINK)).collect()
    assert {r["id"]: (r["distance"], r["changed_id"]) for r in found} == {
        "a": (0, "a"), "b": (0, "b"), "x": (0, "x"), "m": (1, "b"), "n": (1, "a"), "u": (2, "a"), "top": (3, "a")}
    for folder in (odd_dir, small_dir):
        codes = defaultdict(set)
        for r in spark.read.parquet(f"{folder}/graph_nodes.parquet").select("dataset", "id", "code").collect():
            codes[r["dataset"], r["id"]].add(r["code"] or "")
        want = nearest_changed({key for key, own in codes.items() if key[1] and len(own) > 1},
                               [tuple(r) for r in spark.read.parquet(f"{folder}/graph_edges.parquet").select("dataset", "source", "target").collect()])
        rows = jobs.change_impact(spark, folder).collect()
        assert len(rows) == len(want) and {(r["dataset"], r["id"]): (r["distance"], r["changed_id"]) for r in rows} == want


def test_edges_count_for_every_pair_of_subcategories_they_fit(spark):
    subs = [("a", "s1", ["p", "q", "q", None, ""]), ("a", "s2", ["p", "r"]), ("a", "s1", ["r"]), ("a", None, ["p"]), ("a", "s3", None), ("b", "s1", ["p"])]
    edges = [("a", "p", "r"), ("a", "p", "r"), ("a", "q", "p"), ("a", "q", "q"), ("a", "gone", "p"), ("b", "p", "r"), ("a", None, "p")]
    actual = deps.actual_dependencies(spark.createDataFrame(edges, LINK), spark.createDataFrame(subs, "dataset string, id string, node_ids array<string>"))
    declared = spark.createDataFrame([("a", "s1", "s2"), ("a", "s1", "s2"), ("a", "s3", "lost"), ("a", "s3", "s3")], LINK)
    # Members: s1 holds p, q and r, s2 holds p and r. Both p -> r edges fit s1 -> s2 and s2 -> s1; q -> p fits s1 -> s2 only.
    assert sorted(map(tuple, deps.dependency_conformance(actual, declared).collect())) == [
        ("a", "s1", "s2", 3, 2, "confirmed"), ("a", "s2", "s1", 2, 0, "undeclared"), ("a", "s3", "lost", 0, 1, "unused")]
