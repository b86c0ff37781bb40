"""Structured Streaming jobs: incremental features, latest-record upsert, output reconciliation.

Each job runs its stream until everything available has been read
(``availableNow``) and returns the resulting table. Checkpoints, state and tables
live in ``state_dir`` - by default a new folder under the session's checkpoint
root; pass the same folder again to resume a stopped stream. Keyed jobs keep
their current values in the stream's state store (RocksDB when the session sets
it, as the recommended settings do) and write only changed keys per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.functions.text import text_features
from coderank.operators import reconcile as rc
from coderank.operators.syntax import SYNTAX_SCHEMA, syntax_struct
from coderank.session import run_folder
from coderank.sources.tables import RUN_OUTPUTS, records
from coderank.streaming.tables import ChangeLog, stream_table

FEATURE_COLUMNS = ["dataset", "ord", "parse_status", "loc", "complexity", "num_funcs", "num_params", "num_calls",
                   "num_returns", "num_assigns", "num_imports", "doc_len", "keyword_matches", "one_liner",
                   "has_type_annotations"]
UPSERT_COLUMNS = ["dataset", "id", "ord", "label", "code", "type", "file_path", "extracted_at"]
UPSERT_SCHEMA = ("dataset string, id string, ord bigint, label string, code string, type string, "
                 "file_path string, extracted_at timestamp")
ID_COUNT_SCHEMA = "dataset string, output string, id string, rows bigint"


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def streaming_symbol_features(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Text and syntax features of node exports as they arrive, appended once per record.

    Copies of a record (same dataset and ord) are dropped by the stream's
    deduplication state whenever they arrive; the file sink commits each
    micro-batch exactly once, so a resumed stream neither loses nor repeats rows.
    """
    state_dir = state_dir or run_folder(spark, "stream_features")
    nodes = stream_table(spark, tables_dir, "graph_nodes", max_files_per_trigger).select("dataset", "ord", "code")
    # A micro-batch may be a single file; parsing costs far more than moving the
    # text, so each batch is spread over all cores before the parser.
    nodes = nodes.repartition(spark.sparkContext.defaultParallelism)
    feats = nodes.select("dataset", "ord", syntax_struct(F.coalesce(F.col("code"), F.lit(""))).alias("_m"),
                         *[c.alias(n) for n, c in text_features(F.col("code")).items()])
    feats = feats.select("dataset", "ord", *[F.col("_m")[f.name].alias(f.name) for f in SYNTAX_SCHEMA.fields],
                         "loc", "keyword_matches", "one_liner", "has_type_annotations")
    once = feats.dropDuplicates(["dataset", "ord"]).select(*FEATURE_COLUMNS)
    out = os.path.join(state_dir, "features")
    _run(once.writeStream.format("parquet").option("path", out).outputMode("append"),
         os.path.join(state_dir, "checkpoint"))
    return spark.read.parquet(out).select(*FEATURE_COLUMNS)


def _latest_per_key(df: DataFrame) -> DataFrame:
    """One row per (dataset, id): greatest extracted_at, then greatest ord."""
    best = F.max_by(F.struct(*UPSERT_COLUMNS), F.struct("extracted_at", "ord"))
    return df.groupBy("dataset", "id").agg(best.alias("_r")).select("_r.*")


def latest_symbol_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A current table holding the latest export of every (dataset, id), merged batch by batch.

    A streaming aggregation keeps, per key, the row with the greatest
    (extracted_at, ord) in its state store; each micro-batch upserts only the
    keys it touched. A late record never beats the stored row and exact copies
    change nothing.
    """
    state_dir = state_dir or run_folder(spark, "stream_upsert")
    log = ChangeLog(spark, os.path.join(state_dir, "current"), UPSERT_SCHEMA, ["dataset", "id"])
    nodes = stream_table(spark, tables_dir, "graph_nodes", max_files_per_trigger).select(*UPSERT_COLUMNS)
    latest = _latest_per_key(nodes.where(F.col("id").isNotNull()))
    _run(latest.writeStream.outputMode("update").foreachBatch(log.write), os.path.join(state_dir, "checkpoint"))
    return log.current().select(*UPSERT_COLUMNS)


def streaming_output_reconcile(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Reconciliation counts of ranking outputs, maintained as output ids stream in.

    The stream's state keeps one row count per (dataset, output, id); each
    micro-batch writes the counts it changed. The current counts are then
    reconciled with the static input ids exactly as the batch verification does.
    """
    state_dir = state_dir or run_folder(spark, "stream_reconcile")
    keys = ["dataset", "output", "id"]
    log = ChangeLog(spark, os.path.join(state_dir, "id_counts"), ID_COUNT_SCHEMA, keys)
    outputs = stream_table(spark, tables_dir, "run_outputs", max_files_per_trigger)
    # Copies of one output row (same dataset, output, ord) count once.
    outputs = outputs.dropDuplicates(["dataset", "output", "ord"]).select(*keys)
    counts = outputs.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    _run(counts.writeStream.outputMode("update").foreachBatch(log.write), os.path.join(state_dir, "checkpoint"))
    id_counts = log.current()
    inputs = records(spark, tables_dir, "graph_nodes", ["id"])
    result = rc.reconcile_outputs(inputs, id_counts, RUN_OUTPUTS, weight="rows")
    return result.select("dataset", "output", "input_rows", "output_rows", "missing_ids", "extra_ids",
                         "passes", "dataset_passes")
