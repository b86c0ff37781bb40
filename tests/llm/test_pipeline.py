"""The stages in a row on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_the_last_one_packs_all_that_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns and 0.5 * before < docs.count() <= before
    pieces = corpus_pipeline.run(spark, small_dir)
    assert pieces.select("doc_id").distinct().count() == docs.count()
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("tokens"))
    assert whole.where("n != tokens").count() == 0
