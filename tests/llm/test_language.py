"""Language identification on held-out documents, and its odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from coderank.llm import language


def test_held_out_accuracy(spark, mid_dir):
    found = language.document_languages(spark, mid_dir).join(
        spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert total > 150 and right > 0.97


def test_odd_texts(spark):
    rows = [(i, text, lang, 0) for i, (text, lang) in enumerate([
        ("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("", "en"), ("12 34 !", "en"), ("x" * 100_000, None),
        ("the cat and the dog", "en")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = language.identify_languages(docs, language.learn_languages(docs)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found][:5] == ["en", "de", "und", "und", "und"]
    assert found[5]["lang_pred"] in ("en", "de") and all(0 <= r["score"] <= 1 for r in found)
    nothing = language.learn_languages(docs.where("lang is null"))
    assert {r["lang_pred"] for r in language.identify_languages(docs, nothing).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), None).count() == 0
