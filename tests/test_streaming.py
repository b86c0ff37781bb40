"""Streaming jobs against their batch definitions, over inputs that arrive in several files.

The tables are copied into folders of part files (later parts hold the late and
repeated records), streamed one file per micro-batch, and resumed from the same
state folder to show that a rerun on the same input changes nothing.
"""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F
from coderank.streaming import jobs

PARTS = 4


def _split_tables(spark, src: str, names: list[str]) -> str:
    """A table folder whose tables are folders of PARTS part files, written in ord order."""
    out = tempfile.mkdtemp(prefix="coderank-stream-in-")
    for name in names:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        # Records are dealt by ord, so copies and re-exports of a symbol fall into different parts.
        df.withColumn("_part", F.pmod(F.col("ord"), F.lit(PARTS))).repartition(PARTS, "_part").drop("_part") \
            .write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_latest_symbol_upsert_equals_batch_definition(spark, odd_dir):
    tables = _split_tables(spark, odd_dir, ["graph_nodes"])
    state = tempfile.mkdtemp(prefix="coderank-stream-state-")
    got = jobs.latest_symbol_upsert(spark, tables, state, max_files_per_trigger=1)
    nodes = spark.read.parquet(os.path.join(odd_dir, "graph_nodes.parquet"))
    want = jobs._latest_per_key(nodes.where(F.col("id").isNotNull()).select(*jobs.UPSERT_COLUMNS))
    assert _rows(got, jobs.UPSERT_COLUMNS) == _rows(want, jobs.UPSERT_COLUMNS)
    # Every key once, and no key with a null id.
    assert got.count() == got.select("dataset", "id").distinct().count()
    assert got.where(F.col("id").isNull()).count() == 0
    again = jobs.latest_symbol_upsert(spark, tables, state, max_files_per_trigger=1)
    assert _rows(again, jobs.UPSERT_COLUMNS) == _rows(want, jobs.UPSERT_COLUMNS)


def test_late_record_never_replaces_newer(spark):
    base = tempfile.mkdtemp(prefix="coderank-stream-late-")
    schema = ("dataset string, ord bigint, id string, label string, code string, type string, file_path string, "
              "extracted_at timestamp")
    new, old = datetime.datetime(2026, 5, 2), datetime.datetime(2026, 4, 28)
    first = [("d", 1, "code:a.py:f:1", "new", "x = 1", "function", "a.py", new)]
    # A late re-export stamped days earlier, and an exact copy of the first record.
    late = [("d", 0, "code:a.py:f:1", "old", "x = 0", "function", "a.py", old),
            ("d", 1, "code:a.py:f:1", "new", "x = 1", "function", "a.py", new)]
    folder = os.path.join(base, "graph_nodes.parquet")
    for rows in (first, late):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    state = tempfile.mkdtemp(prefix="coderank-stream-state-")
    got = jobs.latest_symbol_upsert(spark, base, state, max_files_per_trigger=1).collect()
    assert [(r.ord, r.label) for r in got] == [(1, "new")]
