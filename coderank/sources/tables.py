"""Explicit schemas and readers for the exported analysis tables.

Every table carries ``dataset`` (the analysed codebase) and, except for the hand
labels, ``ord``: the position of the row in its source array. Rows equal in their
key columns (``dataset, ord`` and for run outputs also ``output``) are delivered
copies of one record; :func:`records` keeps one of each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSITION = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    "graph_nodes": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("ord", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("syntax_type", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("is_abstract", T.BooleanType()),
        T.StructField("is_override", T.BooleanType()),
        T.StructField("position", POSITION),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("extra_json", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]),
    "graph_edges": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("ord", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("label", T.StringType()),
    ]),
    "categories": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("ord", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("c1_category", T.StringType()),
        T.StructField("nodes_in_category", T.LongType()),
        T.StructField("node_ids", T.ArrayType(T.StringType())),
    ]),
    "subcategories": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("ord", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("c1_category_id", T.StringType()),
        T.StructField("c2_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("node_count", T.LongType()),
        T.StructField("node_ids", T.ArrayType(T.StringType())),
    ]),
    "c2_relationships": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("ord", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("relationship_type", T.StringType()),
        T.StructField("from_c2", T.StringType()),
        T.StructField("to_c2", T.StringType()),
        T.StructField("c1_category_id", T.StringType()),
    ]),
    "cross_relationships": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("ord", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("relationship_type", T.StringType()),
        T.StructField("from_c1", T.StringType()),
        T.StructField("from_c2", T.StringType()),
        T.StructField("to_c1", T.StringType()),
        T.StructField("to_c2", T.StringType()),
    ]),
    "symbol_labels": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("human_label", T.StringType()),
        T.StructField("labeler", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]),
    "node_updates": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("ord", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "run_outputs": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("ord", T.LongType()),
        T.StructField("id", T.StringType()),
    ]),
}

# Columns that identify one record; equal keys are delivered copies.
RECORD_KEYS: dict[str, list[str]] = {
    "graph_nodes": ["dataset", "ord"],
    "graph_edges": ["dataset", "ord"],
    "categories": ["dataset", "ord"],
    "subcategories": ["dataset", "ord"],
    "c2_relationships": ["dataset", "ord"],
    "cross_relationships": ["dataset", "ord"],
    "node_updates": ["dataset", "ord"],
    "run_outputs": ["dataset", "output", "ord"],
}

# The two outputs a ranking run emits.
RUN_OUTPUTS = ["rankings_json", "scores_csv"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one table by name with its explicit schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def distinct_records(df: DataFrame, name: str) -> DataFrame:
    """Keeps one row of each delivered copy; the copies are equal in every column."""
    return df.dropDuplicates(RECORD_KEYS[name])


def records(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Reads a table, keeps the listed columns (plus its key) and one row per record."""
    df = read_table(spark, tables_dir, name)
    if columns is not None:
        keys = RECORD_KEYS.get(name, [])
        df = df.select(*dict.fromkeys(keys + columns))
    if name in RECORD_KEYS:
        df = distinct_records(df, name)
    return df
