"""Jobs on what depends on what: central symbols, the reach of changes, and declared against real dependencies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.operators import dependencies as deps
from coderank.operators.graph import simple_edges
from coderank.plans import graph
from coderank.plans.common import scored_symbols
from coderank.sources.tables import read_table, records


def symbol_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of its codebase leans on each symbol, beside the highest importance among the symbol's records."""
    scored = scored_symbols(spark, tables_dir).groupBy("dataset", "id").agg(F.max("importance").alias("importance"))
    edges = read_table(spark, tables_dir, "graph_edges")
    ids = [read_table(spark, tables_dir, "graph_nodes").select("dataset", "id"), *(edges.select("dataset", F.col(end).alias("id")) for end in ("source", "target"))]
    vertices = reduce(DataFrame.unionByName, ids).where("id != ''").distinct()
    links = simple_edges(edges).where("source != target")
    return deps.centrality(vertices, links).join(scored, ["dataset", "id"], "left").select("dataset", "id", "centrality", "importance")


def change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol that depends on one whose source changed between exports, and how far it is from the nearest."""
    changed = deps.changed_symbols(read_table(spark, tables_dir, "graph_nodes"))
    return deps.change_impact(changed, simple_edges(read_table(spark, tables_dir, "graph_edges")))


def dependency_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependencies declared between subcategories beside those that the edges between their members show."""
    actual = deps.actual_dependencies(records(spark, tables_dir, "graph_edges", ["source", "target"]), records(spark, tables_dir, "subcategories", ["id", "node_ids"]))
    declared = [job(spark, tables_dir).select("dataset", "source", "target") for job in (graph.relationship_edges, graph.cross_relationship_edges)]
    return deps.dependency_conformance(actual, declared[0].unionByName(declared[1]))


# Equivalent SQL (DuckDB, tables as views under their names) for the job above.
DEPENDENCY_CONFORMANCE_SQL = f"""
WITH member AS (
  SELECT DISTINCT dataset, id, unnest(node_ids) AS node FROM subcategories WHERE id <> ''),
actual AS (
  SELECT e.dataset, s.id AS source, t.id AS target, count(*) AS n
  FROM (SELECT DISTINCT ON (dataset, ord) * FROM graph_edges) e
  JOIN member s ON s.dataset = e.dataset AND s.node = e.source
  JOIN member t ON t.dataset = e.dataset AND t.node = e.target
  WHERE s.id <> t.id AND s.node <> '' AND t.node <> '' GROUP BY ALL),
declared AS (
  SELECT dataset, source, target, count(*) AS n FROM (
    SELECT dataset, source, target FROM ({graph.RELATIONSHIP_EDGES_SQL})
    UNION ALL SELECT dataset, source, target FROM ({graph.CROSS_RELATIONSHIP_EDGES_SQL}))
  WHERE source <> target GROUP BY ALL)
SELECT dataset, source, target, coalesce(a.n, 0) AS actual, coalesce(d.n, 0) AS declared,
  CASE WHEN a.n IS NULL THEN 'unused' WHEN d.n IS NULL THEN 'undeclared' ELSE 'confirmed' END AS status
FROM actual a FULL JOIN declared d USING (dataset, source, target)
"""
