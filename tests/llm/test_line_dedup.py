"""Repeated lines against a comparison of every line with all before it."""

from __future__ import annotations

import random

from coderank.llm import line_dedup


def runs(line: str) -> set[tuple[str, ...]]:
    words = line.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def plain_result(rows):
    seen, result = [], {}
    for doc_id, text in sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            own = runs(line)
            if not own or not any(len(own & other) >= 0.8 * len(own | other) for other in seen):
                kept.append(line)
            if own:
                seen.append(own)
        result[doc_id] = "\n".join(kept)
    return result


def test_result_equals_a_comparison_of_all_lines(spark):
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(400)]
    originals = [rng.choices(vocabulary, k=rng.choice([3, 5, 6, 12, 40, 60])) for _ in range(40)]
    rows = []
    for doc_id in range(150):
        lines = []
        for _ in range(rng.randrange(6)):
            words = list(rng.choice(originals[:3] if rng.random() < 0.5 else originals))
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            lines.append((" " * rng.randrange(1, 3)).join(words[rng.choice([0, 0, 1]):]))
        rows.append((doc_id * 7 % 151, "\n".join(lines)))
    rows += [(500, None), (501, ""), (502, "\n\n"), (503, "a b c d e f\nA B c d e f\na b c d e f")]
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in rows], "doc_id long, text string, at int, kept_id int, kept_lines string").repartition(5)
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == plain_result(rows) | {500: None}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in line_dedup.remove_repeated_lines(docs).collect()))) == [
        "(1, 'a b c d e f')", "(1, 'a b c d e f')", "(2, '')", "(None, 'a b c d e f')"]
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_and_lines_without_spaces(spark):
    chinese = "这是一个用来测试重复段落的句子，它没有空格。"
    lines = ["All rights reserved.", "a\tb\tc\td\te\tf", chinese, "", "one"]
    rows = [(1, "\n".join(lines)), (2, "\n".join(lines)), (3, f"all  rights reserved.\nrights reserved.\na b c d e f\n{chinese}好\n \none two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()} == {1: rows[0][1], 2: "", 3: "rights reserved.\n \none two"}


def test_a_very_long_word_stays(spark):
    rows = [(1, "x" * 1_000_000), (2, "x" * 1_000_000 + " a b c d"), (3, " " + "x" * 1_000_000 + "  a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()} == dict(rows[:2]) | {3: ""}


def test_how_rare_a_run_is_counts_every_document(spark, monkeypatch):
    # Made up for the test: a hundred documents of one line, all the same run of words.
    lines = spark.range(100).selectExpr("id AS doc_id", "'one two three four five' AS text")
    seen = []
    counted = line_dedup.rarity
    monkeypatch.setattr(line_dedup, "rarity", lambda rows: seen.append(rows.count()) or counted(rows))
    line_dedup.unlike_earlier(lines, line_dedup.first_lines(lines))
    assert seen == [100]
