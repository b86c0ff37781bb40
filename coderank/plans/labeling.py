"""Jobs that sample symbols for labelling and label them by rule."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.operators.labeling import label_candidates, label_counts as count_labels, labeling_sheet
from coderank.operators.labeling import uncertain_rows, weak_label
from coderank.plans.common import SCORE_OUTPUT, ranked_symbols
from coderank.session import run_folder
from coderank.sources import files

log = logging.getLogger("coderank")

CANDIDATE_COLUMNS = ["dataset", "ord", "id", "label", "importance", "rank", "band", "dist_med", "human_label"]


def candidate_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score column of the sampled candidates, with ``band``, ``dist_med`` and an empty label."""
    return labeling_sheet(label_candidates(ranked_symbols(spark, tables_dir)))


def select_label_candidates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The top, middle and bottom 50 of each dataset as a labelling sheet, written as CSV."""
    out_dir = out_dir or run_folder(spark, "label_candidates")
    sheet = candidate_sheet(spark, tables_dir).checkpoint(eager=True)
    files.write_table(sheet, os.path.join(out_dir, "label_candidates.csv"),
                      SCORE_OUTPUT + ["rank", "band", "dist_med", "human_label"])
    return sheet.select(*CANDIDATE_COLUMNS)


def labelled_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weak_label(candidate_sheet(spark, tables_dir))


def weak_label_candidates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels the candidate sheet by the rule cascade.

    Writes the labelled sheet and the uncertain rows (also when there are none) as
    CSV into ``out_dir`` and logs the total, core, utility and uncertain counts.
    """
    out_dir = out_dir or run_folder(spark, "weak_labels")
    labelled = labelled_candidates(spark, tables_dir).checkpoint(eager=True)
    sheet_cols = SCORE_OUTPUT + ["rank", "band", "dist_med", "human_label"]
    files.write_table(labelled, os.path.join(out_dir, "labels.csv"), sheet_cols)
    files.write_table(uncertain_rows(labelled), os.path.join(out_dir, "uncertain_labels.csv"), sheet_cols)
    totals = count_labels(labelled, by=[]).first()
    log.info("weak labels: %d total, %d core, %d utility, %d uncertain",
             totals["total"], totals["core"], totals["utility"], totals["uncertain"])
    return labelled.select("dataset", "ord", "id", "label", "human_label")


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weak-label counts per dataset."""
    return count_labels(labelled_candidates(spark, tables_dir))


def uncertain_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates no rule decided, with the score columns a reviewer needs."""
    return uncertain_rows(labelled_candidates(spark, tables_dir)).select(
        "dataset", "ord", "id", "label", "importance", "loc", "complexity", "keyword_matches", "one_liner")
