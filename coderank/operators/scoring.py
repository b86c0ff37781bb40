"""Per-codebase min-max norms and the heuristic triviality / importance score."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coderank.functions.rounding import python_round
from coderank.operators.features import NORMALISED


def min_max(df: DataFrame, cols: list[str] = NORMALISED, by: list[str] = ("dataset",)) -> DataFrame:
    """Adds ``<c>_norm = (v - min) / (max - min)`` with min and max taken per group.

    A range below 1e-12 (a constant column) gives 0.0. The statistics are one row
    per group, computed with partial aggregation; adaptive execution broadcasts
    them when small and falls back to a shuffle join otherwise.
    """
    by = list(by)
    stats = df.groupBy(*by).agg(*[agg for c in cols for agg in
                                  (F.min(F.col(c).cast("double")).alias(f"_min_{c}"),
                                   F.max(F.col(c).cast("double")).alias(f"_max_{c}"))])
    out = df.join(stats, on=by, how="left")
    norms = {}
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        span = hi - lo
        norms[f"{c}_norm"] = F.when(F.abs(span) < F.lit(1e-12), F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - lo) / span)
    out = out.withColumns(norms)
    return out.drop(*[f"_{k}_{c}" for c in cols for k in ("min", "max")])


@dataclass(frozen=True)
class HeuristicRules:
    """Weights, terms and thresholds of the heuristic score.

    The weights add up to 0.95 and are used as they are. Norms of features in
    ``inverted`` enter as ``1 - norm``; the others enter as ``norm``.
    """

    weights: tuple = (("loc", 0.35), ("complexity", 0.20), ("num_calls", 0.05), ("num_params", 0.05),
                      ("keyword_matches", 0.20), ("doc_len", 0.05), ("num_imports", 0.05))
    inverted: frozenset = frozenset({"loc", "complexity", "num_calls", "num_params", "doc_len", "num_imports"})
    one_liner_bonus: float = 0.10
    one_liner_max_calls: int = 1
    one_liner_max_complexity: float = 2.0
    # Label and id terms that mark short but central code.
    critical_label_terms: tuple = ("__init__", "decorator", "on_event", "setup", "configure", "mount")
    critical_id_terms: tuple = ("applications", "routing", "endpoints", "schemas", "models")
    critical_discount: float = 0.15
    design_discount: float = 0.08
    documented_doc_len: int = 80
    digits: int = 4


DEFAULT_RULES = HeuristicRules()


def _contains_any(text: Column, terms) -> Column:
    lowered = F.lower(text)
    cond = F.lit(False)
    for t in terms:
        cond = cond | F.coalesce(lowered.contains(t), F.lit(False))
    return cond


def base_triviality(rules: HeuristicRules = DEFAULT_RULES) -> Column:
    """Weighted sum of the norms, added in the order of ``rules.weights``."""
    total = None
    for feature, weight in rules.weights:
        norm = F.col(f"{feature}_norm")
        term = F.lit(weight) * ((F.lit(1.0) - norm) if feature in rules.inverted else norm)
        total = term if total is None else total + term
    return total


def adjusted_triviality(rules: HeuristicRules = DEFAULT_RULES) -> Column:
    """The three ordered, clamped adjustments on the raw features, then a clamp to [0, 1]."""
    score = base_triviality(rules)
    short = ((F.col("one_liner") == 1) & (F.col("num_calls") <= rules.one_liner_max_calls)
             & (F.col("complexity") <= rules.one_liner_max_complexity))
    score = F.when(short, F.least(F.lit(1.0), score + F.lit(rules.one_liner_bonus))).otherwise(score)
    critical = _contains_any(F.col("label"), rules.critical_label_terms) | _contains_any(
        F.col("id"), rules.critical_id_terms)
    score = F.when(critical, F.greatest(F.lit(0.0), score - F.lit(rules.critical_discount))).otherwise(score)
    designed = (F.col("has_type_annotations") == 1) | (F.col("doc_len") > rules.documented_doc_len)
    score = F.when(designed, F.greatest(F.lit(0.0), score - F.lit(rules.design_discount))).otherwise(score)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), score))


def heuristic_scores(df: DataFrame, rules: HeuristicRules = DEFAULT_RULES) -> DataFrame:
    """Adds ``triviality`` (rounded like Python) and ``importance = round(1 - triviality)``."""
    # The unrounded score is its own column: rounding reads its input several times,
    # and a column reference keeps the expression tree from being repeated.
    out = df.withColumn("_score", adjusted_triviality(rules))
    out = out.withColumn("triviality", python_round(F.col("_score"), rules.digits))
    out = out.withColumn("_complement", F.lit(1.0) - F.col("triviality"))
    out = out.withColumn("importance", python_round(F.col("_complement"), rules.digits))
    return out.drop("_score", "_complement")
