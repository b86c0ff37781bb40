"""Building blocks shared by the jobs: scored and ranked symbol records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.functions.text import code_snippet
from coderank.operators.features import FEATURES, NORMALISED, spread_for_parsing, symbol_features
from coderank.operators.ranking import rank_by_importance
from coderank.operators.scoring import DEFAULT_RULES, HeuristicRules, heuristic_scores, min_max
from coderank.sources.tables import read_table

SCORE_OUTPUT = ["dataset", "ord", "id", "label", "importance", "triviality"] + FEATURES
NORM_COLUMNS = [f"{c}_norm" for c in NORMALISED]


def node_rows(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """graph_nodes rows with the listed columns (copies not yet removed).

    Rows that carry source text are dealt evenly over all cores (see :func:`spread_for_parsing`).
    """
    df = read_table(spark, tables_dir, "graph_nodes").select(*dict.fromkeys(["dataset", "ord"] + columns))
    return spread_for_parsing(df) if "code" in columns else df


def scored_symbols(spark: SparkSession, tables_dir: str, extra: list[str] = (),
                   rules: HeuristicRules = DEFAULT_RULES, keep_status: bool = False,
                   snippet: bool = False) -> DataFrame:
    """One row per graph_nodes record with the twelve features, ten norms and both scores.

    Only ``code`` travels to the Python parser; copies are removed after the
    features, on narrow rows. The features are checkpointed once: the per-dataset
    statistics and the rows they are joined back to both read them, so each
    record is parsed exactly once.
    """
    cols = ["id", "label", "code"] + [c for c in extra if c not in ("id", "label", "code")]
    nodes = node_rows(spark, tables_dir, cols)
    if snippet:
        nodes = nodes.withColumn("code_snippet", code_snippet("code"))
    feats = symbol_features(nodes, keep_code="code" in extra, keep_status=keep_status).checkpoint(eager=True)
    return heuristic_scores(min_max(feats), rules)


def ranked_symbols(spark: SparkSession, tables_dir: str, extra: list[str] = (),
                   rules: HeuristicRules = DEFAULT_RULES) -> DataFrame:
    """:func:`scored_symbols` (score columns only) with ``rank`` inside each dataset."""
    scored = scored_symbols(spark, tables_dir, extra=extra, rules=rules)
    return rank_by_importance(scored.select(*dict.fromkeys(SCORE_OUTPUT + list(extra))))


def rank_nodes(nodes: DataFrame, rules: HeuristicRules = DEFAULT_RULES) -> DataFrame:
    """Scores and ranks ``nodes`` ``(dataset, ord, id, label, code)``, one row for each record, wherever they come from."""
    feats = symbol_features(spread_for_parsing(nodes), keep_status=False, dedupe_keys=None).checkpoint(eager=True)
    scored = heuristic_scores(min_max(feats), rules)
    return rank_by_importance(scored.select(*SCORE_OUTPUT))
