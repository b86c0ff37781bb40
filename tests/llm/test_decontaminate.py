"""Benchmark matches against a search for every window in every document."""

from __future__ import annotations

import random
import re

from coderank.llm import decontaminate


def plain_words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_matches(text, items):
    words = plain_words(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    hit |= set(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def made_rows():
    rng = random.Random(4)
    items = [(str(i), " ".join(rng.choices("abcde", k=rng.choice([1, 3, 9, 10, 11, 25])))) for i in range(12, 30)]
    items += [("short", "Zebra, crossing!"), ("none", None), ("blank", "--"), ("twin", items[0][1])]
    docs = [None, "", "...", "zebra CROSSING", "a zebra-crossing é", "zebra and crossing"]
    for _ in range(60):
        words = rng.choices(["a", "b", "c", "d", "e", "x"], k=rng.randrange(60))
        source = rng.choice(items[:18])[1].split()
        at = rng.randrange(len(source))
        docs.append(" ".join(words[:30] + source[at:at + rng.randrange(30)] + words[30:]))
    return list(enumerate(docs)), items


def test_matches_equal_a_search_for_every_window(spark, monkeypatch):
    docs, items = made_rows()
    table = spark.createDataFrame([(i, t, "?") for i, t in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {i: plain_matches(t, items) for i, t in docs}
    for limit in (decontaminate.AUTOMATON_BYTES, 100):
        monkeypatch.setattr(decontaminate.passage_sets, "__defaults__", (10, limit))
        found = decontaminate.benchmark_matches(table, benchmark).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected


def test_passages_are_cut_and_mostly_copied_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    filler = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"{filler}. {item.upper()}! End", 1), (2, item, 2), (3, None, None), (4, filler, 4)],
                                 "doc_id long, text string, n_chars long")
    benchmark = spark.createDataFrame([("i", item)], "item_id string, text string")
    kept = decontaminate.remove_benchmark_passages(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: f"{filler}. ! End", 3: None, 4: filler}


def test_empty_benchmark_matches_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = decontaminate.benchmark_matches(docs, spark.createDataFrame([], "item_id string, text string")).first()
    assert (row["n_words"], row["n_hit"], row["items"]) == (2, 0, [])


def test_items_without_an_id_are_found_but_not_named(spark):
    docs = spark.createDataFrame([(1, "a zebra crossing b"), (2, None), (2, "zebra")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "Zebra, crossing!"), ("7", "b")], "item_id string, text string")
    found = decontaminate.benchmark_matches(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found) == [(1, 4, 3, ["7"]), (2, 0, 0, []), (2, 1, 0, [])]
    assert decontaminate.benchmark_matches(docs.limit(0), benchmark).count() == 0
