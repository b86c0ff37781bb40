"""From raw documents to packed training sequences.

Toxic documents go, repeated lines are taken out, of near-copies one document stays, benchmark passages are cut out,
and what is left is packed. Each stage reads what the one before it wrote, so a run can be inspected stage by stage and a
lost executor repeats only its own part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coderank.llm.common import read_columns
from coderank.llm.decontaminate import remove_benchmark_passages
from coderank.llm.line_dedup import remove_repeated_lines
from coderank.llm.packing import TOKENIZER, pack
from coderank.llm.simhash import keep_first_of_each_group
from coderank.llm.toxicity import remove_toxic
from coderank.session import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a classifier learned from the table ``labels`` doesn't hold for toxic."""
    return remove_toxic(docs, read_columns(spark, tables_dir, "labels", "doc_id", "toxic"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without lines that an earlier document has too."""
    return remove_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with nearly the same fingerprint."""
    return keep_first_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without passages from the table ``benchmark``."""
    return remove_benchmark_passages(docs, read_columns(spark, tables_dir, "benchmark", "item_id", "text"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to a new shared folder and read again."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
