"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and of each ``WINDOW`` successive hashes the smallest is kept, the
rightmost of equal ones, with its position. Any passage of ``GRAM + WINDOW - 1`` characters that two
texts share therefore leaves a common mark in both, wherever it stands.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coderank.llm.common import read_columns

#: Both are powers of two, so hashes and minima of long runs are put together from those of their halves.
GRAM = 16
WINDOW = 16

_BASE = 0x9E3779B97F4A7C15
_POSITION = np.uint64(0xFFFFFFFF)


def marks(text: str | None) -> np.ndarray:
    """The fingerprint of a text: rows of hash and position in characters, in the order of the text.

    A text shorter than ``GRAM`` is hashed as a whole, at position 0; a null or empty text has no marks.
    """
    if not text:
        return np.empty((0, 2), dtype=np.int64)
    hashes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if len(hashes) < GRAM:
        return np.array([[xxhash.xxh32_intdigest(text.encode("utf-8", "surrogatepass")), 0]])
    size = 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + hashes[size:]
        size *= 2
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(_BASE) & ~_POSITION
    lowest = hashes | _POSITION - np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size < min(WINDOW, len(lowest) + size - 1):
        step = min(size, WINDOW - size, len(lowest) - 1)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    kept = lowest[np.r_[True, lowest[1:] != lowest[:-1]]]
    return np.stack([kept >> np.uint64(32), _POSITION - (kept & _POSITION)], axis=1).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of common hashes among all hashes of two fingerprints; 1 for two without any."""
    a, b = np.unique(a[:, 0]), np.unique(b[:, 0])
    common = len(np.intersect1d(a, b, assume_unique=True))
    total = len(a) + len(b) - common
    return common / total if total else 1.0


def digest(found: np.ndarray) -> str:
    """A fingerprint as 32 hexadecimal digits; equal texts have equal ones."""
    return xxhash.xxh3_128_hexdigest(found.tobytes())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, marks)``: hash and position of every mark of each whole text. A null text has none."""

    @F.pandas_udf("array<struct<hash:long,position:long>>")
    def marked(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"hash": h, "position": at} for h, at in marks(text).tolist()] for text in texts], dtype=object)

    return docs.select("doc_id", marked("text").alias("marks"))


def with_next_text(docs: DataFrame, stretches: int) -> DataFrame:
    """``(doc_id, text, next_text)``, where the next document is that of the next smaller ``doc_id``.

    The smallest is followed by the largest. The ids are cut into about ``stretches`` stretches of equal size, and the
    first document of each is also sent to the stretch before it, so no task has to see all rows in order.
    Repeated ids follow each other in the order of their texts; a null id counts as the smallest.
    """
    shares = [i / stretches for i in range(1, stretches)]
    bounds = docs.agg(F.percentile_approx("doc_id", F.lit(shares or [0.5]), 100 * stretches)).first()[0] or []
    edges = F.array(*map(F.lit, sorted(set(bounds)))).cast("array<long>")
    placed = docs.select("doc_id", "text", F.size(F.filter(edges, lambda edge: edge < F.col("doc_id"))).alias("stretch"))
    first = placed.groupBy("stretch").agg(F.max("doc_id").alias("first_id")).orderBy("stretch").collect()
    before = [(row["first_id"], first[(i + 1) % len(first)]["stretch"]) for i, row in enumerate(first)]
    before = docs.sparkSession.createDataFrame(before, "first_id long, before int")
    sent = placed.join(F.broadcast(before), F.col("doc_id") == F.col("first_id"), "left").select(
        "doc_id", "text", F.explode(F.array_compact(F.array(
            F.struct("stretch", F.lit(False).alias("follows")),
            F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("stretch"), F.lit(True).alias("follows"))),
        ))).alias("at"))
    order = Window.partitionBy("at.stretch").orderBy("at.follows", F.desc("doc_id"), "text")
    return sent.withColumn("next_text", F.lead("text").over(order)).where("not at.follows").drop("at")


def edit_resistance(docs: DataFrame, stretches: int) -> DataFrame:
    """How well fingerprints recognise a text whose last third was overwritten with the next document's beginning."""

    @F.pandas_udf("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    def compared(texts: pd.Series, following: pd.Series) -> pd.DataFrame:
        known = lru_cache(maxsize=2)(marks)
        rows = []
        for text, after in zip(texts, following):
            text, after = text or "", after or ""
            cut = len(text) // 3
            edited = text[:len(text) - cut] + after[:cut]
            own, changed = known(text), marks(edited)
            rows.append((len(text), hashlib.sha256(edited.encode()).hexdigest(), digest(own), digest(changed),
                         likeness(own, changed), likeness(own, known(after))))
        return pd.DataFrame(rows, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next_text(docs, stretches).select("doc_id", compared("text", "next_text").alias("found")).select("doc_id", "found.*")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's winnowing fingerprint, and its likeness to an edited copy and to the next document."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return edit_resistance(docs, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
