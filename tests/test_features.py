"""Text features, syntax metrics and exact rounding against hand-derived cases and plain Python."""

from __future__ import annotations

import random
import time
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coderank.functions import text
from coderank.functions.rounding import python_round
from coderank.functions.text import code_snippet, text_features
from coderank.operators.features import spread_for_parsing
from coderank.operators.syntax import syntax_struct

# (code, status, loc, complexity, funcs, params, calls, returns, assigns, imports, doc_len,
#  keywords, one_liner, annotations), derived by hand from the counting rules.
CASES = [
    ("", "empty", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0),
    ("# settings", "ok", 1, 1, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0),
    ("def get_x(self):\n    return self.x", "ok", 2, 1, 1, 1, 0, 1, 0, 0, 0, 1, 1, 1),
    ("    def f(a, b):\n        return a", "wrapped", 2, 1, 2, 0, 0, 1, 0, 0, 0, 0, 1, 1),
    ("async def f(a):\n    async with a:\n        await g()", "ok", 3, 1, 0, 0, 1, 0, 0, 0, 0, 0, 1, 1),
    ("def f(a, /, b, *c, d):\n    'doc'", "ok", 2, 1, 1, 1, 0, 0, 0, 0, 3, 0, 1, 0),
    ("if a and b and c:\n    x = 1\nelif d:\n    x += 1", "ok", 4, 5, 0, 0, 0, 0, 2, 0, 0, 0, 0, 1),
    ("try:\n    import a, b\nexcept E:\n    from c import d", "ok", 4, 3, 0, 0, 0, 0, 0, 2, 0, 0, 0, 1),
    ("class C:\n    'doc'\n    x: int = 1", "ok", 3, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1),
    ("f = lambda a, b: str(len(a))", "ok", 1, 1, 0, 2, 2, 0, 1, 0, 0, 2, 1, 1),
    ("a = 1\n\n\nb = 2", "ok", 2, 1, 0, 0, 0, 0, 2, 0, 0, 0, 0, 0),
    ("def parse(", "failed", 1, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0),
]

SYNTAX_NAMES = ["parse_status", "complexity", "num_funcs", "num_params", "num_calls", "num_returns",
                "num_assigns", "num_imports", "doc_len"]
TEXT_NAMES = ["loc", "keyword_matches", "one_liner", "has_type_annotations"]


def _spark_features(spark, codes):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "i int, code string")
    out = df.select("i", syntax_struct(F.coalesce("code", F.lit(""))).alias("m"),
                    *[c.alias(n) for n, c in text_features(F.col("code")).items()])
    rows = {r["i"]: r for r in out.collect()}
    return [rows[i] for i in range(len(codes))]


def test_spark_features_match_hand_derived(spark):
    got = _spark_features(spark, [c[0] for c in CASES])
    for case, row in zip(CASES, got):
        code, status, loc, cx, funcs, params, calls, rets, assigns, imports, doc, kw, one, ann = case
        m = row["m"]
        assert (m.parse_status, m.complexity, m.num_funcs, m.num_params, m.num_calls, m.num_returns,
                m.num_assigns, m.num_imports, m.doc_len) == (status, cx, funcs, params, calls, rets, assigns,
                                                             imports, doc), code
        assert (row["loc"], row["keyword_matches"], row["one_liner"], row["has_type_annotations"]) == (
            loc, kw, one, ann), code


ALPHABET = st.sampled_from(list("abcdefghijklmnopstu_ :()->\n\r\t\x0b\x0c\x1c\x1d\x1e\x1f\x85\u2028\u2029 "
                                "\u00a0\u3000éßİıſKgesj0123"))


def test_snippet_cut_at_1000_characters(spark):
    texts = ["é" * 999, "é" * 1000, "é" * 1001, None, "a\r\nb"]
    df = spark.createDataFrame([(t,) for t in texts], "code string")
    got = [r[0] for r in df.select(code_snippet("code")).collect()]
    assert got == ["é" * 999, "é" * 1000, "é" * 1000 + "...", "", "a\r\nb"]


def test_python_round_matches_python(spark):
    rng = random.Random(7)
    values = [rng.random() for _ in range(3000)]
    values += [(k + 0.5) / 10_000 for k in range(0, 10_000, 3)]
    values += [0.0, 1.0, 0.00005, 0.03125, 0.99995, 0.5, 1e-9, 0.12345, 0.6789500000000001]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r["i"]: r["r"] for r in df.select("i", python_round(F.col("v"), 4).alias("r")).collect()}
    bad = [(v, got[i], round(v, 4)) for i, v in enumerate(values) if got[i] != round(v, 4)]
    assert not bad, bad[:5]


def test_parser_ships_by_value():
    # Executors run the parser without an installed copy of the package.
    from pyspark import cloudpickle

    from coderank.operators import syntax

    assert syntax.__name__ in cloudpickle.list_registry_pickle_by_value()


def test_counting_lines_takes_time_in_proportion_to_the_text(spark):
    lines = 300_000
    start = time.monotonic()
    # Made up for the test: a very long source file of short lines.
    row = spark.range(1).select(F.repeat(F.lit("x = get(1)\n\n"), lines).alias("code")).select(text.loc("code"), text.keyword_matches("code")).first()
    assert tuple(row) == (lines, lines)
    assert time.monotonic() - start < 60


def test_rows_are_dealt_evenly_before_parsing_and_copies_stay_together(spark):
    # Made-up records, each delivered twice, that all lie in the first of many partitions.
    rows = spark.range(4_000).selectExpr("'d' AS dataset", "id % 2000 AS ord", "'x = 1' AS code")
    table = rows.coalesce(1).union(rows.limit(0).repartition(2 * spark.sparkContext.defaultParallelism))
    dealt = spread_for_parsing(table).withColumn("part", F.spark_partition_id())
    sizes = [r["count"] for r in dealt.groupBy("part").count().collect()]
    assert max(sizes) < sum(sizes) / spark.sparkContext.defaultParallelism
    assert dealt.groupBy("ord").agg(F.count_distinct("part").alias("parts")).where("parts > 1").isEmpty()
