"""Labelling sample and the rule-based weak labels.

The sample takes the top, middle (nearest the median) and bottom bands of each
codebase's ranking. The weak labeller is an ordered cascade of rules written as
one native ``CASE`` expression; the first matching rule decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coderank.operators.ranking import group_sizes, near_median

BANDS = ["top", "middle", "bottom"]


def label_candidates(ranked: DataFrame, n_top: int = 50, n_mid: int = 50, n_bottom: int = 50,
                     rank_col: str = "rank") -> DataFrame:
    """Top, middle and bottom bands per dataset; each id keeps its first occurrence.

    Bands are concatenated top, middle, bottom; an id already taken by an earlier
    band (or earlier in the same band) is dropped and not refilled. Null ids are
    one value. ``dist_med`` is set for the middle band only; ``band_position`` is
    the row's place inside its band.
    """
    for n in (n_top, n_mid, n_bottom):
        if n < 0:
            raise ValueError("band sizes must not be negative")
    sized = ranked.join(group_sizes(ranked), "dataset")
    top = (sized.where(F.col(rank_col) <= n_top)
           .withColumns({"band": F.lit("top"), "band_position": F.col(rank_col),
                         "dist_med": F.lit(None).cast("double")}))
    bottom = (sized.where(F.col(rank_col) > F.col("n") - n_bottom)
              .withColumns({"band": F.lit("bottom"),
                            "band_position": F.col(rank_col) - (F.col("n") - n_bottom),
                            "dist_med": F.lit(None).cast("double")}))
    middle = (near_median(ranked, k=n_mid, rank_col=rank_col).drop("median")
              .withColumnRenamed("position", "band_position").withColumn("band", F.lit("middle")))
    cols = ranked.columns + ["band", "band_position", "dist_med"]
    bands = top.select(*cols).unionByName(middle.select(*cols)).unionByName(bottom.select(*cols))
    band_order = F.when(F.col("band") == "top", 0).when(F.col("band") == "middle", 1).otherwise(2)
    # At most n_top + n_mid + n_bottom rows per dataset reach this window.
    first = Window.partitionBy("dataset", "id").orderBy(band_order, F.col("band_position"))
    return (bands.withColumn("_occurrence", F.row_number().over(first))
            .where(F.col("_occurrence") == 1).drop("_occurrence"))


# Columns a labelling sheet always carries, in order.
SHEET_COLUMNS = ["id", "label", "importance", "triviality", "loc", "complexity", "num_calls", "num_params",
                 "doc_len", "keyword_matches", "one_liner", "has_type_annotations"]


def labeling_sheet(df: DataFrame) -> DataFrame:
    """Adds any missing sheet column as null and an empty ``human_label``; drops nothing."""
    missing = {c: F.lit(None).cast("string") for c in SHEET_COLUMNS if c not in df.columns}
    if "human_label" not in df.columns:
        missing["human_label"] = F.lit(None).cast("string")
    return df.withColumns(missing) if missing else df


@dataclass(frozen=True)
class LabelRules:
    """Terms and thresholds of the weak-label cascade."""

    utility_label_terms: tuple = ("avg", "calc", "convert", "decode", "encode", "format", "from_", "has_",
                                  "helper", "is_", "join", "len", "parse", "print", "replace", "split",
                                  "str", "sum", "to_", "util", "validate")
    core_label_terms: tuple = ("api", "app", "dispatch", "endpoint", "handler", "include", "middleware",
                               "model", "mount", "process", "register", "request", "response", "route",
                               "router", "run", "schema", "shutdown", "startup")
    utility_id_terms: tuple = ("utils", "helpers")
    core_id_terms: tuple = ("applications", "routing", "endpoints")
    utility_max_loc: int = 3
    utility_min_keywords: int = 2
    core_min_complexity: float = 6.0
    core_min_loc: int = 20


DEFAULT_LABEL_RULES = LabelRules()


def _has_any(text: Column, terms) -> Column:
    lowered = F.lower(text)
    cond = F.lit(False)
    for t in terms:
        cond = cond | F.coalesce(lowered.contains(t), F.lit(False))
    return cond


def _true(cond: Column) -> Column:
    """A null condition does not match."""
    return F.coalesce(cond, F.lit(False))


def weak_label(df: DataFrame, rules: LabelRules = DEFAULT_LABEL_RULES) -> DataFrame:
    """Sets ``human_label`` to ``utility``, ``core`` or null (uncertain) by the first matching rule."""
    label, ident = F.col("label"), F.col("id")
    rule1 = (_has_any(label, rules.utility_label_terms) | _true(F.col("one_liner") == 1)
             | _true(F.col("loc") <= rules.utility_max_loc)
             | _true(F.col("keyword_matches") >= rules.utility_min_keywords))
    rule2 = (_has_any(label, rules.core_label_terms) | _true(F.col("complexity") >= rules.core_min_complexity)
             | _true(F.col("loc") >= rules.core_min_loc))
    rule3 = _has_any(ident, rules.utility_id_terms)
    rule4 = _has_any(ident, rules.core_id_terms)
    decided = (F.when(rule1, F.lit("utility")).when(rule2, F.lit("core"))
               .when(rule3, F.lit("utility")).when(rule4, F.lit("core"))
               .otherwise(F.lit(None).cast("string")))
    return df.withColumn("human_label", decided)


def label_counts(labelled: DataFrame, by: list[str] = ("dataset",)) -> DataFrame:
    """Total, core, utility and uncertain counts."""
    return labelled.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("human_label") == "core").alias("core"),
        F.count_if(F.col("human_label") == "utility").alias("utility"),
        F.count_if(F.col("human_label").isNull()).alias("uncertain"))


def uncertain_rows(labelled: DataFrame) -> DataFrame:
    """Rows no rule decided, for manual review."""
    return labelled.where(F.col("human_label").isNull())
