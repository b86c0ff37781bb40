"""Runs of repeated words against a comparison of every word with the one each period on."""

from __future__ import annotations

import hashlib
import random
import time
from fractions import Fraction

import numpy as np
import pytest

from coderank.llm import periodic_runs as runs


def every_run(words: list, least_words: int, least_times: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // least_times + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at + period - start
                if length >= max(least_words, least_times * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least_words, least_times", [(24, 3), (6, 3), (4, 2), (9, 4)])
def test_runs_equal_a_full_comparison(least_words, least_times):
    rng = random.Random(least_words)
    total = 0
    for _ in range(400):
        words: list[int] = []
        while len(words) < 90:
            unit = rng.choices(range(rng.choice([1, 2, 3, 9])), k=rng.randrange(1, 12))
            words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 60)]
        expected = every_run(words, least_words, least_times)
        assert runs.periodic_runs(np.array(words), least_words, least_times) == expected
        total += len(expected)
    assert total > 200


def test_long_repetitions_take_little_time():
    began = time.perf_counter()
    assert runs.periodic_runs(np.zeros(200_000, dtype=np.int64)) == [(0, 200_000, 1)]
    assert runs.periodic_runs(np.arange(200_000) % 7_000) == [(0, 200_000, 7_000)]
    assert time.perf_counter() - began < 30


def test_texts_without_their_repetitions(spark):
    # Made up for the test: a null and an empty text, odd white space, nested repetitions and a repeated row.
    texts = [None, "", " \n", "one two", "x " + "buy now ! " * 20 + "end", ("a b " * 13 + "c ") * 4, " ".join("ab" * 30),
             "z\t" * 23, "z\x0b" * 24, "z\x0b" * 24]
    docs = spark.createDataFrame([(i, text, "own", 1.5) for i, text in enumerate(texts)], "doc_id long, text string, found_runs string, runs double")
    found = {r["doc_id"]: r for r in runs.with_periodic_runs(docs).collect()}
    summary = {r["doc_id"]: r for r in runs.run_summary(docs).collect()}
    assert len(found) == len(summary) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = every_run(words, 24, 3)
        dropped = {at for start, length, period in expected for at in range(start + period, start + length)}
        kept = b" ".join(word for at, word in enumerate(words) if at not in dropped)
        assert (found[i]["text"], found[i]["found_runs"]) == (text, "own")
        assert [tuple(run) for run in found[i]["runs"]] == expected and found[i]["collapsed"].encode() == kept
        best = min(expected, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in expected)
        assert tuple(summary[i]) == (i, len(expected), *best, 1000 * best[1] // best[2] if expected else None,
                                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())
    assert found[4]["collapsed"] == "x buy now ! end"
    assert runs.run_summary(docs.limit(0)).count() == 0
