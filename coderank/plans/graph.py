"""Jobs that assemble, export, search and analyse the code graph of every codebase."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.operators import graph as g
from coderank.operators import graph_algorithms as ga
from coderank.session import run_folder
from coderank.sources.tables import read_table, records

log = logging.getLogger("coderank")

SEARCH_QUERY = "  Parse "


def _nodes(spark, tables_dir, cols=("id", "label")):
    return records(spark, tables_dir, "graph_nodes", list(cols))


def _subcategories(spark, tables_dir):
    return records(spark, tables_dir, "subcategories")


def vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.graph_vertices(_nodes(spark, tables_dir), records(spark, tables_dir, "categories"),
                            _subcategories(spark, tables_dir))


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.all_edges(records(spark, tables_dir, "graph_edges"), _subcategories(spark, tables_dir),
                       records(spark, tables_dir, "c2_relationships"),
                       records(spark, tables_dir, "cross_relationships"))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols, categories and subcategories as one vertex list per dataset."""
    return vertices(spark, tables_dir)


def membership_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A contains edge from each subcategory to each listed member."""
    return g.membership_edges(_subcategories(spark, tables_dir))


def hierarchy_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A contains edge from each subcategory's parent category to it."""
    return g.hierarchy_edges(_subcategories(spark, tables_dir))


def subcategory_name_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subcategory name -> the id it resolves to (the last one carrying the name)."""
    return g.name_index(_subcategories(spark, tables_dir))


def relationship_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named relationships inside a category as edges between subcategory ids."""
    subs = _subcategories(spark, tables_dir)
    return g.resolve_relationships(records(spark, tables_dir, "c2_relationships"), g.name_index(subs),
                                   "from_c2", "to_c2")


def cross_relationship_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named relationships across categories as edges between subcategory ids."""
    subs = _subcategories(spark, tables_dir)
    return g.resolve_relationships(records(spark, tables_dir, "cross_relationships"), g.name_index(subs),
                                   "from_c2", "to_c2")


def all_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base, hierarchy, membership and relationship edges in one list per dataset."""
    return edges(spark, tables_dir)


def simple_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed endpoint pairs of the edge list."""
    return g.simple_edges(edges(spark, tables_dir))


def simple_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the simple graph, unknown edge endpoints added."""
    return g.simple_vertices(vertices(spark, tables_dir), g.simple_edges(edges(spark, tables_dir)))


def _simple_graph(spark, tables_dir):
    simple = g.simple_edges(edges(spark, tables_dir)).checkpoint(eager=True)
    verts = g.simple_vertices(vertices(spark, tables_dir), simple)
    return verts, simple


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutually reachable vertex groups of each code graph, named by their smallest id."""
    verts, simple = _simple_graph(spark, tables_dir)
    return ga.strongly_connected_components(verts, simple)


def dependency_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependency depth of every vertex: longest path from a source, cycles collapsed."""
    verts, simple = _simple_graph(spark, tables_dir)
    return ga.dependency_layers(verts, simple)


def overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = _nodes(spark, tables_dir, ("id", "label", "position", "x", "y"))
    return g.overlay_updates(nodes, records(spark, tables_dir, "node_updates"))


def overlay_node_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node labels and positions after the latest matching update."""
    return overlay(spark, tables_dir)


def close_pairs(spark: SparkSession, tables_dir: str, radius: float = 60.0) -> DataFrame:
    """Pairs of laid-out nodes closer than ``radius`` and the push that separates them."""
    pts = overlay(spark, tables_dir).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return ga.close_pairs(pts, radius)


def export_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vertex tiers in one export shape with display label and position."""
    return g.export_vertices(vertices(spark, tables_dir), overlay(spark, tables_dir))


def export_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All edges in one export shape, containment told from dependency."""
    return g.export_edges(edges(spark, tables_dir))


def file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices grouped under one parent per source file."""
    return g.file_groups(vertices(spark, tables_dir))


def search_graph(spark: SparkSession, tables_dir: str, query: str = SEARCH_QUERY) -> DataFrame:
    """Flags file groups, vertices and edges whose label contains the search text."""
    groups = g.file_groups(vertices(spark, tables_dir)).select("dataset", "kind", "id", "label")
    edge_rows = g.export_edges(edges(spark, tables_dir)).select("dataset", F.lit("edge").alias("kind"), "id", "label")
    return g.search_flags(groups.unionByName(edge_rows), query)


def describe_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display family, kind, file name and markers of every symbol."""
    nodes = _nodes(spark, tables_dir, ("id", "type", "syntax_type", "file_path", "is_abstract", "is_override"))
    return g.describe(nodes)


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex and edge counts per dataset with the ids of its first ten vertices."""
    return g.graph_summary(vertices(spark, tables_dir), edges(spark, tables_dir))


def category_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated, listed and existing member counts of every category and subcategory."""
    return g.category_member_counts(records(spark, tables_dir, "categories"), _subcategories(spark, tables_dir),
                                    read_table(spark, tables_dir, "graph_nodes").select("dataset", "id"))


def build_code_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exported vertex and edge rows of every codebase.

    Writes vertices and edges as Parquet tables partitioned by dataset into
    ``out_dir`` (a new run folder when not given) and logs the vertex and edge
    counts with the first ten vertices of each dataset.
    """
    out_dir = out_dir or run_folder(spark, "code_graph")
    verts = vertices(spark, tables_dir)
    all_e = edges(spark, tables_dir).checkpoint(eager=True)
    ev = g.export_vertices(verts, overlay(spark, tables_dir))
    ee = g.export_edges(all_e)
    # Range-partitioned on (dataset, id): a small codebase lands in one task and
    # one file, a large one spreads over several tasks instead of one.
    ev.repartitionByRange("dataset", "id").write.mode("overwrite").partitionBy("dataset") \
        .parquet(os.path.join(out_dir, "vertices"))
    ee.repartitionByRange("dataset", "id").write.mode("overwrite").partitionBy("dataset") \
        .parquet(os.path.join(out_dir, "edges"))
    summary = g.graph_summary(verts, all_e)
    summary.write.mode("overwrite").parquet(os.path.join(out_dir, "summary"))
    for row in spark.read.parquet(os.path.join(out_dir, "summary")).orderBy("dataset").toLocalIterator():
        log.info("graph %s: %d vertices, %d edges, first %s", row["dataset"], row["vertices"], row["edges"],
                 row["sample"])
    # With their schema: a codebase named 007 would otherwise come back from its folder as a number.
    v_rows = spark.read.schema(ev.schema).parquet(os.path.join(out_dir, "vertices")).select(
        "dataset", F.lit("vertex").alias("kind"), "id", "label", F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("target"), "x", "y", F.lit(None).cast("boolean").alias("is_contains"))
    e_rows = spark.read.schema(ee.schema).parquet(os.path.join(out_dir, "edges")).select(
        "dataset", F.lit("edge").alias("kind"), "id", "label", "source", "target",
        F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"), "is_contains")
    return v_rows.unionByName(e_rows)


# Equivalent SQL (DuckDB, tables as views under their names) stating what the jobs above return.
GRAPH_VERTICES_SQL = """
SELECT dataset, 'node' AS tier, ord, id, label FROM (SELECT DISTINCT ON (dataset, ord) * FROM graph_nodes)
UNION ALL SELECT dataset, 'c1', ord, id, c1_category FROM (SELECT DISTINCT ON (dataset, ord) * FROM categories)
UNION ALL SELECT dataset, 'c2', ord, id, c2_name FROM (SELECT DISTINCT ON (dataset, ord) * FROM subcategories)
"""

_SUBS = "(SELECT DISTINCT ON (dataset, ord) * FROM subcategories)"

MEMBERSHIP_EDGES_SQL = f"""
SELECT s.dataset, s.ord AS sub_ord, CAST(p - 1 AS INTEGER) AS position,
       'c2-' || coalesce(s.id, 'null') || '-to-node-' || coalesce(s.node_ids[p], 'null') AS id,
       s.id AS source, s.node_ids[p] AS target, 'contains' AS label
FROM {_SUBS} s, LATERAL (SELECT unnest(range(1, len(s.node_ids) + 1)) AS p) t
WHERE s.node_ids IS NOT NULL
"""

HIERARCHY_EDGES_SQL = f"""
SELECT dataset, ord AS sub_ord, 'c1-' || coalesce(c1_category_id, 'null') || '-to-c2-' || coalesce(id, 'null') AS id,
       c1_category_id AS source, id AS target, 'contains' AS label
FROM {_SUBS}
"""

SUBCATEGORY_NAME_INDEX_SQL = f"""
SELECT dataset, name, sub_id FROM (
  SELECT dataset, ord, id AS sub_id, coalesce(c2_name, id) AS name FROM {_SUBS})
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, name ORDER BY ord DESC) = 1
"""


def _resolved_sql(table: str) -> str:
    return f"""
WITH idx AS ({SUBCATEGORY_NAME_INDEX_SQL}),
r AS (
  SELECT rel.dataset, rel.ord AS rel_ord, rel.id, coalesce(a.sub_id, rel.from_c2) AS source,
         coalesce(b.sub_id, rel.to_c2) AS target, rel.relationship_type AS label
  FROM (SELECT DISTINCT ON (dataset, ord) * FROM {table}) rel
  LEFT JOIN idx a ON a.dataset = rel.dataset AND a.name = rel.from_c2
  LEFT JOIN idx b ON b.dataset = rel.dataset AND b.name = rel.to_c2)
SELECT * FROM r WHERE source IS NOT NULL AND source <> '' AND target IS NOT NULL AND target <> ''
"""


RELATIONSHIP_EDGES_SQL = _resolved_sql("c2_relationships")
CROSS_RELATIONSHIP_EDGES_SQL = _resolved_sql("cross_relationships")

SIMPLE_GRAPH_EDGES_SQL = f"""
WITH e AS (
  SELECT dataset, source, target FROM (SELECT DISTINCT ON (dataset, ord) * FROM graph_edges)
  UNION ALL SELECT dataset, source, target FROM ({HIERARCHY_EDGES_SQL})
  UNION ALL SELECT dataset, source, target FROM ({MEMBERSHIP_EDGES_SQL})
  UNION ALL SELECT dataset, source, target FROM ({RELATIONSHIP_EDGES_SQL})
  UNION ALL SELECT dataset, source, target FROM ({CROSS_RELATIONSHIP_EDGES_SQL}))
SELECT DISTINCT dataset, source, target FROM e
WHERE source IS NOT NULL AND source <> '' AND target IS NOT NULL AND target <> ''
"""

OVERLAY_NODE_UPDATES_SQL = """
WITH n AS (SELECT DISTINCT ON (dataset, ord) * FROM graph_nodes),
u AS (SELECT * FROM node_updates WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY dataset, id ORDER BY ord DESC) = 1)
SELECT n.dataset, n.ord, n.id,
  CASE WHEN u.id IS NOT NULL THEN coalesce(u.label, n.label) ELSE n.label END AS label,
  CASE WHEN u.id IS NOT NULL THEN u.x ELSE coalesce(n.position.x, n.x) END AS x,
  CASE WHEN u.id IS NOT NULL THEN u.y ELSE coalesce(n.position.y, n.y) END AS y,
  u.id IS NOT NULL AS matched
FROM n LEFT JOIN u ON u.dataset = n.dataset AND u.id = n.id
"""

DESCRIBE_VERTICES_SQL = """
SELECT dataset, ord, id,
  CASE WHEN type IN ('class', 'interface') THEN 'class'
       WHEN type IN ('method', 'function', 'constructor') THEN 'function'
       WHEN type IN ('variable', 'property') THEN 'variable'
       WHEN type = 'file' THEN 'file' WHEN type = 'folder' THEN 'folder' ELSE 'other' END AS family,
  coalesce(syntax_type, type) AS kind,
  CASE WHEN file_path IS NULL THEN NULL ELSE string_split(file_path, '/')[-1] END AS file_name,
  coalesce(is_abstract, false) AS is_abstract, coalesce(is_override, false) AS is_override
FROM (SELECT DISTINCT ON (dataset, ord) * FROM graph_nodes)
"""

CATEGORY_MEMBER_COUNTS_SQL = """
WITH ids AS (SELECT DISTINCT dataset, id FROM graph_nodes WHERE id IS NOT NULL),
r AS (
  SELECT dataset, 'c1' AS tier, ord, id, coalesce(c1_category, id) AS title,
         coalesce(nodes_in_category, 0) AS stated, node_ids
  FROM (SELECT DISTINCT ON (dataset, ord) * FROM categories)
  UNION ALL
  SELECT dataset, 'c2', ord, id, coalesce(c2_name, id), coalesce(node_count, 0), node_ids
  FROM (SELECT DISTINCT ON (dataset, ord) * FROM subcategories)),
m AS (SELECT r.dataset, r.tier, r.ord, unnest(r.node_ids) AS member FROM r),
e AS (SELECT m.dataset, m.tier, m.ord, count(*) AS existing FROM m
      JOIN ids ON ids.dataset = m.dataset AND ids.id = m.member GROUP BY ALL)
SELECT r.dataset, r.tier, r.ord, r.id, r.title, CAST(r.stated AS BIGINT) AS stated,
       CAST(coalesce(len(r.node_ids), 0) AS BIGINT) AS listed, CAST(coalesce(e.existing, 0) AS BIGINT) AS existing
FROM r LEFT JOIN e ON e.dataset = r.dataset AND e.tier = r.tier AND e.ord = r.ord
"""
