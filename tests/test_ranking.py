"""Scores, ranks, extremes, top-k, median band, candidates and weak labels against plain Python.

The brute force reads whole tables with DuckDB, scores every record in Python
and sorts in Python; the Spark jobs must agree row for row.
"""

from __future__ import annotations

import collections
import os
import statistics
import duckdb
import pytest

from coderank.operators.labeling import DEFAULT_LABEL_RULES

SCORE_KEYS = ["importance", "triviality", "loc", "complexity", "num_funcs", "num_params", "num_calls",
              "num_returns", "num_assigns", "num_imports", "doc_len", "keyword_matches", "one_liner",
              "has_type_annotations"]


def _median_band(rows, k=50):
    med = statistics.median([f["importance"] for f in rows])
    ordered = sorted(rows, key=lambda f: (abs(f["importance"] - med), f["rank"]))[:k]
    return med, ordered


def _candidates(rows):
    med, middle = _median_band(rows)
    bands = [("top", rows[:50]), ("middle", middle), ("bottom", rows[-50:])]
    seen, out = set(), []
    for band, members in bands:
        for f in members:
            if f["id"] in seen:
                continue
            seen.add(f["id"])
            out.append((band, f))
    return out


def _weak(f, r=DEFAULT_LABEL_RULES):
    label, ident = (f["label"] or "").lower(), (f["id"] or "").lower()
    if (f["label"] is not None and any(t in label for t in r.utility_label_terms)) or f["one_liner"] == 1 \
            or f["loc"] <= 3 or f["keyword_matches"] >= 2:
        return "utility"
    if (f["label"] is not None and any(t in label for t in r.core_label_terms)) or f["complexity"] >= 6 \
            or f["loc"] >= 20:
        return "core"
    if f["id"] is not None and any(t in ident for t in r.utility_id_terms):
        return "utility"
    if f["id"] is not None and any(t in ident for t in r.core_id_terms):
        return "core"
    return None


def test_weak_label_rule_order(spark):
    # Made-up candidate rows covering each rule and boundary.
    rows = [("n1", "Router", 500, 30.0, 2, "utility"), ("n2", "Abstract", 30, 1.0, 0, "utility"),
            ("n3", "flush", 3, 1.0, 0, "utility"), ("n4", "flush", 20, 1.0, 1, "core"),
            ("n5", "flush", 4, 6.0, 0, "core"), ("utils/n6", "wrapper", 4, 1.0, 0, "core"),
            ("routing/utils/n7", "flush", 4, 1.0, 0, "utility"), ("routing/n8", "flush", 4, 1.0, 0, "core"),
            ("models/n9", "flush", 19, 5.0, 1, None)]
    df = spark.createDataFrame([(i, lab, loc, cx, kw, 0) for i, lab, loc, cx, kw, _ in rows],
                               "id string, label string, loc bigint, complexity double, keyword_matches bigint, "
                               "one_liner int")
    from coderank.operators.labeling import weak_label
    got = {r["id"]: r["human_label"] for r in weak_label(df).collect()}
    assert got == {r[0]: r[5] for r in rows}
