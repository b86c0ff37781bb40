"""Toxicity on held-out labelled documents, and its odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from coderank.llm import toxicity


def test_held_out_quality(spark, large_dir):
    found = toxicity.document_toxicity(spark, large_dir).where("held_out")
    rows = found.join(spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id").select("toxic", "score", "predicted").toPandas()
    right = ((rows["toxic"] == 1) & (rows["predicted"] == 1)).sum()
    assert len(rows) > 500
    assert right / (rows["toxic"] == 1).sum() > 0.8 and right / (rows["predicted"] == 1).sum() > 0.9


def test_risk_finds_the_toxic_part_of_unlabelled_rows():
    rng = np.random.default_rng(3)
    toxic = rng.random(3000) < 0.2
    rows = np.stack([toxic & (rng.random(3000) < 0.9), rng.random(3000) < 0.5], axis=1).astype(np.uint8)
    weight, base = toxicity.fit(rows, np.flatnonzero(toxic)[:200], np.arange(3000), 0.2)
    assert weight[0] + base > 0 > base and abs(weight[1]) < 1.5


def test_odd_rows(spark):
    rows = [(i, t, 0) for i, t in enumerate([None, "", "some words"] * 20 + ["you awful lout"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i >= 60), 1) for i in range(0, 80, 2)] + [(62, 0, 1), (None, 1, 1), (5, None, 1)],
                                   "doc_id long, toxic int, text int")
    kept = toxicity.remove_toxic(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(60))
    assert toxicity.remove_toxic(docs, labels.where("toxic = 0")).count() == 80
    assert toxicity.remove_toxic(docs.limit(0), labels).count() == 0
    assert docs.select(F.count(toxicity.toxicity(docs, None))).first()[0] == 80
