"""Winnowing against a plain search for the smallest hash of each window, and its match guarantee."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from coderank.llm import winnowing


def test_marks_are_the_rightmost_smallest_hashes_of_all_windows(monkeypatch):
    rng = random.Random(7)
    for _ in range(50):
        text = "".join(rng.choices("ab é🎉", k=rng.randrange(16, 120)))
        monkeypatch.setattr(winnowing, "WINDOW", 1)
        every = winnowing.marks(text)
        monkeypatch.setattr(winnowing, "WINDOW", 16)
        windows = [every[i:i + 16] for i in range(max(1, len(every) - 15))]
        kept = {min(((h, -at) for h, at in window.tolist())) for window in windows}
        assert winnowing.marks(text).tolist() == sorted(([h, -at] for h, at in kept), key=lambda m: m[1])
        assert every[:, 1].tolist() == list(range(len(text) - 15)) or len(set(every[:, 0].tolist())) < len(text) - 15


def test_a_shared_passage_leaves_a_common_mark():
    rng = random.Random(8)
    letters = "abcdefghij "
    for _ in range(100):
        passage = "".join(rng.choices(letters, k=winnowing.GRAM + winnowing.WINDOW - 1))
        a, b = ("".join(rng.choices(letters, k=rng.randrange(80))) + passage + "".join(rng.choices(letters, k=30)) for _ in range(2))
        assert set(winnowing.marks(a)[:, 0]) & set(winnowing.marks(b)[:, 0])


def test_next_document_and_edited_text(spark):
    rng = random.Random(9)
    rows = [(i * i, "".join(rng.choices("abc é", k=rng.choice([0, 1, 2, 3, 20, 300])))) for i in range(60)] + [(-5, None)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fingerprint int").repartition(4)
    ordered = sorted(rows, reverse=True)
    expected = {}
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 3
        expected[doc_id] = (len(text), hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest())
    for stretches in (1, 7, 200):
        found = winnowing.edit_resistance(docs, stretches).collect()
        assert {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in found} == expected and len(found) == len(rows)
    long = [r for r in found if r["n_chars"] == 300]
    assert 0.3 < np.mean([r["near_edited"] for r in long]) < 0.7 and np.mean([r["near_next"] for r in long]) < 0.1


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "same text " * 9)] * 3 + [(2, "same text " * 9)], "doc_id long, text string")
    found = winnowing.edit_resistance(docs, 3).collect()
    assert len(found) == 4 and {r["near_next"] for r in found} == {1.0}
    assert winnowing.edit_resistance(docs.limit(0), 3).count() == 0
    assert winnowing.fingerprints(docs).where("doc_id = 2").first()["marks"][0]["position"] >= 0
