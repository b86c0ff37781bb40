"""What the text operators share: reading a table, storing a result, and stable row folds."""

from __future__ import annotations

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.session import checkpoint_root, run_folder


_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in _LOWER)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters (in lower case), digits and non-ASCII characters; a null text has none."""
    return (text or b"").translate(SPACED).split()


#: Python parts words at these four characters too, which Unicode doesn't count as white space.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def between_spaces(text: str | None) -> list[str]:
    """What Unicode's white space parts; the ends may be empty. A null text has nothing."""
    text = text or ""
    return _WHITE_SPACE.split(text) if _SEPARATORS.search(text) else text.split()


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a table; whatever else the table carries is not read."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet").select(*columns)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps and lost executors reread it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


#: Deletes the shuffle files of a job when it ends, not when Spark next looks for unused ones.
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder. Its shuffle files go at once, so that the steps of a job don't add up on disk."""
    spark = df.sparkSession
    path, before = run_folder(spark, "step"), spark.conf.get(_DELETE_SHUFFLES, "false")
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DELETE_SHUFFLES, before)
    return spark.read.parquet(path)


def fold(key: str, folds: int) -> Column:
    """The fold from 0 to ``folds - 1`` of a row: CRC-32 of its key as text, so it never changes between runs."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
