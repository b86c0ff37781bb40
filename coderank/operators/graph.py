"""Assembly of one vertex list and one edge list per codebase, and the viewer's data work.

Vertices are symbols (tier ``node``), categories (``c1``) and subcategories
(``c2``). Edges are the exported base edges plus derived ``contains`` edges
(category -> subcategory -> member) and the named subcategory relationships,
resolved to subcategory ids through a name index. Everything is keyed by
``dataset``; lookups are joins, and ordering inside a codebase uses
:func:`~coderank.operators.ranking.rank_within`, never a window over a whole
codebase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coderank.operators.ranking import rank_within

TIERS = ["node", "c1", "c2"]
ORIGINS = ["base", "hierarchy", "membership", "relationship", "cross"]
EDGE_COLUMNS = ["id", "source", "target", "label"]


def _text(c: Column) -> Column:
    """A value inside a composed id; null is written as the text null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def graph_vertices(nodes: DataFrame, categories: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Concatenation of symbol, category and subcategory rows; no deduplication."""
    n = nodes.select("dataset", F.lit("node").alias("tier"), "ord", "id", "label")
    c1 = categories.select("dataset", F.lit("c1").alias("tier"), "ord", "id", F.col("c1_category").alias("label"))
    c2 = subcategories.select("dataset", F.lit("c2").alias("tier"), "ord", "id", F.col("c2_name").alias("label"))
    return n.unionByName(c1).unionByName(c2)


def membership_edges(subcategories: DataFrame) -> DataFrame:
    """One ``contains`` edge from a subcategory to each listed member (repeats kept)."""
    members = subcategories.select("dataset", F.col("ord").alias("sub_ord"), F.col("id").alias("sub_id"),
                                   F.posexplode("node_ids").alias("position", "member"))
    return members.select(
        "dataset", "sub_ord", F.col("position").cast("int").alias("position"),
        F.concat(F.lit("c2-"), _text(F.col("sub_id")), F.lit("-to-node-"), _text(F.col("member"))).alias("id"),
        F.col("sub_id").alias("source"), F.col("member").alias("target"), F.lit("contains").alias("label"))


def hierarchy_edges(subcategories: DataFrame) -> DataFrame:
    """One ``contains`` edge from each subcategory's parent category to it."""
    return subcategories.select(
        "dataset", F.col("ord").alias("sub_ord"),
        F.concat(F.lit("c1-"), _text(F.col("c1_category_id")), F.lit("-to-c2-"), _text(F.col("id"))).alias("id"),
        F.col("c1_category_id").alias("source"), F.col("id").alias("target"), F.lit("contains").alias("label"))


def name_index(subcategories: DataFrame) -> DataFrame:
    """(dataset, name, sub_id): the id of the last subcategory (highest ord) carrying each name.

    A name is ``c2_name``, else the id. The aggregation is partial, so a name
    repeated across a huge codebase never gathers its rows in one place.
    """
    named = subcategories.select("dataset", "ord", "id", F.coalesce("c2_name", "id").alias("name"))
    return (named.where(F.col("name").isNotNull())
            .groupBy("dataset", "name").agg(F.max_by("id", "ord").alias("sub_id")))


def resolve_relationships(rels: DataFrame, index: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """Edges between subcategory ids from relationships between names.

    Each endpoint name resolves through ``index`` within its dataset; an unknown
    name is kept as it is. Rows with a null or empty resolved endpoint are dropped.
    """
    src = index.select("dataset", F.col("name").alias("_from"), F.col("sub_id").alias("_src_id"))
    dst = index.select("dataset", F.col("name").alias("_to"), F.col("sub_id").alias("_dst_id"))
    r = rels.select("dataset", F.col("ord").alias("rel_ord"), "id", F.col("relationship_type").alias("label"),
                    F.col(from_col).alias("_from"), F.col(to_col).alias("_to"))
    r = r.join(src, on=["dataset", "_from"], how="left")
    r = r.join(dst, on=["dataset", "_to"], how="left")
    out = r.select("dataset", "rel_ord", "id",
                   F.coalesce("_src_id", "_from").alias("source"), F.coalesce("_dst_id", "_to").alias("target"),
                   "label")
    return out.where(_non_empty(F.col("source")) & _non_empty(F.col("target")))


def base_edges(edges: DataFrame) -> DataFrame:
    """The exported edges; a null label becomes the empty string."""
    return edges.select("dataset", "ord", "id", "source", "target", F.coalesce("label", F.lit("")).alias("label"))


def all_edges(edges: DataFrame, subcategories: DataFrame, relationships: DataFrame,
              cross: DataFrame) -> DataFrame:
    """Base, hierarchy, membership, relationship and cross edges with ``origin`` and ``seq``.

    ``seq`` numbers edges inside (dataset, origin) in source order: ord, then list
    position, from 1. Duplicates, parallel, self and dangling edges stay.
    """
    index = name_index(subcategories)
    parts = [
        base_edges(edges).select("dataset", F.lit("base").alias("origin"), F.col("ord").alias("_o1"),
                                 F.lit(0).alias("_o2"), *EDGE_COLUMNS),
        hierarchy_edges(subcategories).select("dataset", F.lit("hierarchy").alias("origin"),
                                              F.col("sub_ord").alias("_o1"), F.lit(0).alias("_o2"), *EDGE_COLUMNS),
        membership_edges(subcategories).select("dataset", F.lit("membership").alias("origin"),
                                               F.col("sub_ord").alias("_o1"), F.col("position").alias("_o2"),
                                               *EDGE_COLUMNS),
        resolve_relationships(relationships, index, "from_c2", "to_c2").select(
            "dataset", F.lit("relationship").alias("origin"), F.col("rel_ord").alias("_o1"),
            F.lit(0).alias("_o2"), *EDGE_COLUMNS),
        resolve_relationships(cross, index, "from_c2", "to_c2").select(
            "dataset", F.lit("cross").alias("origin"), F.col("rel_ord").alias("_o1"), F.lit(0).alias("_o2"),
            *EDGE_COLUMNS),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    ranked = rank_within(union, ["dataset", "origin"], [F.col("_o1").asc(), F.col("_o2").asc()], name="seq")
    return ranked.select("dataset", "origin", "seq", *EDGE_COLUMNS)


def simple_edges(edges: DataFrame) -> DataFrame:
    """Distinct (dataset, source, target) pairs with non-empty endpoints; self-loops stay."""
    return (edges.where(_non_empty(F.col("source")) & _non_empty(F.col("target")))
            .select("dataset", "source", "target").distinct())


def simple_vertices(vertices: DataFrame, simple: DataFrame) -> DataFrame:
    """Distinct non-empty vertex ids (``known``) plus edge endpoints not among them."""
    known = (vertices.where(_non_empty(F.col("id"))).select("dataset", "id").distinct()
             .withColumn("known", F.lit(True)))
    ends = (simple.select("dataset", F.col("source").alias("id"))
            .unionByName(simple.select("dataset", F.col("target").alias("id"))).distinct())
    unknown = ends.join(known, on=["dataset", "id"], how="left_anti").withColumn("known", F.lit(False))
    return known.unionByName(unknown)


def latest_updates(updates: DataFrame) -> DataFrame:
    """The update with the highest ord per (dataset, id), by partial aggregation."""
    return (updates.where(F.col("id").isNotNull())
            .groupBy("dataset", "id")
            .agg(F.max_by(F.struct("label", "x", "y"), "ord").alias("_u"))
            .select("dataset", "id", F.col("_u.label").alias("_u_label"), F.col("_u.x").alias("_u_x"),
                    F.col("_u.y").alias("_u_y"), F.lit(True).alias("matched")))


def overlay_updates(nodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Node records with the latest matching update applied.

    With an update: its label when not null (else the record's), and its x and y.
    Without: the record's label and its position members, else its flat x and y.
    Updates matching no node are ignored.
    """
    latest = latest_updates(updates)
    j = nodes.join(latest, on=["dataset", "id"], how="left")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    return j.select(
        "dataset", "ord", "id",
        F.when(matched, F.coalesce("_u_label", "label")).otherwise(F.col("label")).alias("label"),
        F.when(matched, F.col("_u_x")).otherwise(F.coalesce(F.col("position.x"), F.col("x"))).alias("x"),
        F.when(matched, F.col("_u_y")).otherwise(F.coalesce(F.col("position.y"), F.col("y"))).alias("y"),
        matched.alias("matched"))


def export_vertices(vertices: DataFrame, overlay: DataFrame) -> DataFrame:
    """One shape for all tiers: node label and position from ``overlay``; a null label becomes the id."""
    ov = overlay.select("dataset", "ord", F.col("label").alias("_ov_label"), F.col("x").alias("_x"),
                        F.col("y").alias("_y"), F.lit("node").alias("tier"))
    j = vertices.join(ov, on=["dataset", "tier", "ord"], how="left")
    label = F.when(F.col("tier") == "node", F.col("_ov_label")).otherwise(F.col("label"))
    return j.select("dataset", "tier", "ord", "id", F.coalesce(label, F.col("id")).alias("label"),
                    F.coalesce("_x", F.lit(0.0)).alias("x"), F.coalesce("_y", F.lit(0.0)).alias("y"))


def export_edges(edges: DataFrame) -> DataFrame:
    """Adds ``is_contains``; a null or empty id becomes '<source>-><target>'."""
    fallback = F.concat(_text(F.col("source")), F.lit("->"), _text(F.col("target")))
    return edges.select("dataset", "origin", "seq",
                        F.when(_non_empty(F.col("id")), F.col("id")).otherwise(fallback).alias("id"),
                        "source", "target", "label",
                        F.coalesce(F.col("label") == "contains", F.lit(False)).alias("is_contains"))


def file_of(vid: Column) -> Column:
    """The second colon-separated part of an id, or 'unknown' when missing or empty."""
    part = F.split_part(F.coalesce(vid, F.lit("")), F.lit(":"), F.lit(2))
    return F.when(part == "", F.lit("unknown")).otherwise(part)


def file_groups(vertices: DataFrame) -> DataFrame:
    """Member rows under one ``file::<file>`` parent per (dataset, file), plus the parent rows."""
    members = vertices.select(
        "dataset", F.lit("member").alias("kind"), "tier", "ord", "id",
        F.when(_non_empty(F.col("label")), F.col("label")).otherwise(F.col("id")).alias("label"),
        F.concat(F.lit("file::"), file_of(F.col("id"))).alias("parent"),
        F.lit(None).cast("long").alias("members"), file_of(F.col("id")).alias("_file"))
    parents = members.groupBy("dataset", "_file").agg(F.count(F.lit(1)).alias("members")).select(
        "dataset", F.lit("parent").alias("kind"), F.lit(None).cast("string").alias("tier"),
        F.lit(None).cast("long").alias("ord"), F.concat(F.lit("file::"), F.col("_file")).alias("id"),
        F.col("_file").alias("label"), F.lit(None).cast("string").alias("parent"), "members")
    return members.drop("_file").unionByName(parents)


def search_flags(elements: DataFrame, query: str) -> DataFrame:
    """Adds ``matched``: the lower-cased label (or the id when the label is null or empty)
    contains the trimmed, lower-cased query; an empty query matches everything."""
    q = query.strip().lower()
    text = F.when(_non_empty(F.col("label")), F.col("label")).otherwise(F.col("id"))
    hit = F.lit(True) if q == "" else F.coalesce(F.lower(text).contains(q), F.lit(False))
    return elements.withColumn("matched", hit)


FAMILIES = [("class", ["class", "interface"]), ("function", ["method", "function", "constructor"]),
            ("variable", ["variable", "property"]), ("file", ["file"]), ("folder", ["folder"])]


def describe(nodes: DataFrame) -> DataFrame:
    """Display family, kind, file name and abstract / override markers of each symbol."""
    fam = F.lit("other")
    for name, types in reversed(FAMILIES):
        fam = F.when(F.col("type").isin(types), F.lit(name)).otherwise(fam)
    return nodes.select(
        "dataset", "ord", "id", fam.alias("family"),
        F.coalesce("syntax_type", "type").alias("kind"),
        F.substring_index(F.col("file_path"), "/", -1).alias("file_name"),
        F.coalesce(F.col("is_abstract"), F.lit(False)).alias("is_abstract"),
        F.coalesce(F.col("is_override"), F.lit(False)).alias("is_override"))


def graph_summary(vertices: DataFrame, edges: DataFrame, sample: int = 10) -> DataFrame:
    """Vertex and edge counts per dataset and the ids of its first vertices (tier, then ord)."""
    tier_order = F.when(F.col("tier") == "node", 0).when(F.col("tier") == "c1", 1).otherwise(2)
    first = rank_within(vertices.select("dataset", "id", tier_order.alias("_t"), "ord"), ["dataset"],
                        [F.col("_t").asc(), F.col("ord").asc()], name="_pos").where(F.col("_pos") <= sample)
    samples = first.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "id"))).alias("_s"))
    samples = samples.select("dataset", F.transform("_s", lambda s: s["id"]).alias("sample"))
    nv = vertices.groupBy("dataset").agg(F.count(F.lit(1)).alias("vertices"))
    ne = edges.groupBy("dataset").agg(F.count(F.lit(1)).alias("edges"))
    return (nv.join(ne, "dataset", "full_outer").join(samples, "dataset", "left")
            .select("dataset", F.coalesce("vertices", F.lit(0)).alias("vertices"),
                    F.coalesce("edges", F.lit(0)).alias("edges"),
                    F.coalesce("sample", F.array().cast("array<string>")).alias("sample")))


def category_member_counts(categories: DataFrame, subcategories: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Stated, listed and existing member counts of every category and subcategory.

    ``existing`` counts listed elements equal to some node id of the dataset
    (repeats counted); it comes from a join of the exploded lists with the
    distinct node ids, then a sum per row.
    """
    c1 = categories.select("dataset", F.lit("c1").alias("tier"), "ord", "id",
                           F.coalesce("c1_category", "id").alias("title"),
                           F.coalesce("nodes_in_category", F.lit(0)).alias("stated"), "node_ids")
    c2 = subcategories.select("dataset", F.lit("c2").alias("tier"), "ord", "id",
                              F.coalesce("c2_name", "id").alias("title"),
                              F.coalesce("node_count", F.lit(0)).alias("stated"), "node_ids")
    rows = c1.unionByName(c2)
    listed = rows.select("dataset", "tier", "ord", "id", "title", "stated",
                         F.coalesce(F.size("node_ids"), F.lit(0)).cast("long").alias("listed"))
    listed = listed.withColumn("listed", F.greatest(F.col("listed"), F.lit(0)))
    members = rows.select("dataset", "tier", "ord", F.explode("node_ids").alias("member"))
    ids = node_ids.where(F.col("id").isNotNull()).select("dataset", F.col("id").alias("member")).distinct()
    existing = (members.join(ids, on=["dataset", "member"], how="left_semi")
                .groupBy("dataset", "tier", "ord").agg(F.count(F.lit(1)).alias("existing")))
    out = listed.join(existing, on=["dataset", "tier", "ord"], how="left")
    return out.select("dataset", "tier", "ord", "id", "title", F.col("stated").cast("long"), "listed",
                      F.coalesce("existing", F.lit(0)).cast("long").alias("existing"))
