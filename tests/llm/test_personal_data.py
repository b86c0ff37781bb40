"""Personal data against Python's own patterns. All addresses, numbers and names here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from coderank.llm import personal_data


def plain_spans(text: str | None) -> list[str]:
    text = text or ""

    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        worth = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits(s)))]
        return sum(w - 9 * (w > 9) for w in worth) % 10 == 0

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(s)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, form, fulfils in kinds for m in re.finditer(form, text) if fulfils(m.group())]


def test_spans_equal_those_of_python(spark, small_dir):
    rng = random.Random(11)
    parts = ["a@b.com", "_x@y.co.uk", "@", ".", "1.2.3.4", "256.1.1.1", "0255.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 1234-567", "+1", " ", "-", "\n", "é🎉", "7", "99999999999", "word", "%", "(("]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(800)] + [None, "", "5" * 60_000, "a" * 60_000 + "@", "a@b" + ".c" * 20_000]
    texts += [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, base int")
    found = personal_data.find_personal_data(docs).collect()
    assert {r["doc_id"]: [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["base"]] for r in found} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_words_that_only_stand_by_one_address_are_marked(spark):
    texts = [f"Number {'abcdefgh'[i]} by Zebulon at z@example.org today" for i in range(5)] + [f"today by {c * 3}, someone else" for c in "abcdefghijklmnopqrst"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    words = {(r["doc_id"], s["value"]) for r in found.collect() for s in r["revealing"]}
    assert {w for _, w in words} >= {"Zebulon"} and {w for _, w in words}.isdisjoint({"today", "by"})
    assert {i for i, w in words if w == "Zebulon"} == set(range(5)) and found.count() == len(texts) + 1
    clean = docs.limit(1).join(found.dropDuplicates(["doc_id"]), "doc_id").select(personal_data.sanitised(F.col("text"), F.concat("base", "revealing"))).first()[0]
    assert "[email]" in clean and "Zebulon" not in clean and clean.endswith("today")


def test_a_word_that_reveals_an_address_named_once_is_marked_in_every_text(spark):
    texts = ["Write to Quillon, z@example.org, about the garden", "Quillon? Nobody knows", "Quillon and z@example.org again"]
    texts += [f"the garden is open, write about {c * 3} to all" for c in "abcdefghijklmnopqrstuvwxyz"] + ["Only Vexley uses +49 30 1234567 on Sunday"]
    texts += ["see you on Sunday, only then"] * 50
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    words = {(r["doc_id"], s["value"], s["start"]) for r in found for s in r["revealing"]}
    assert words >= {(0, "Quillon", 9), (1, "Quillon", 0), (2, "Quillon", 0), (29, "Vexley", 5)}
    assert {w.lower() for _, w, _ in words}.isdisjoint({"the", "garden", "write", "about", "to", "sunday", "on", "only"})


def test_no_documents(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_counts_and_listed_spans_of_a_table(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    for row in personal_data.document_personal_data(spark, small_dir).collect():
        spans = plain_spans(texts[row["doc_id"]])
        assert [row[f"n_{kind}"] for kind in personal_data.KINDS] == [sum(s.startswith(kind) for s in spans) for kind in personal_data.KINDS]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [s for s in row["spans"].split(",") if s and not s.startswith("word:")] == spans
