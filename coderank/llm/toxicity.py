"""Toxicity scores from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic documents too, so taking it for clean would teach the wrong thing. With the
share of toxic documents known, the risk on clean text is what is left of the risk on unlabelled text once the toxic
part is taken off. That difference is kept from falling below zero, where the model would only
memorise its examples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.llm.common import fold, read_columns, stored, words_of

#: Documents that the classifier is fitted on: about so many confirmed and unlabelled ones at most.
CONFIRMED = 4_000
UNLABELLED = 12_000

#: A feature is a word or its first bytes. It is used if confirmed examples have it by so many deviations more often.
PREFIXES = range(4, 9)
LEAST_DEVIATION = 4.0
FEATURES = 2_000

STEPS = 400
BATCH = 1_024
RATE = 0.05
DECAY = 1e-5

FOLDS = 5
HELD_OUT_FOLD = 0
THRESHOLD = 0.5

REMEMBERED = 500_000


def word_features(word: bytes) -> list[int]:
    """Hashes of the word as a whole and of each of its beginnings."""
    parts = [word + b"$", *(word[:size] for size in PREFIXES if size <= len(word))]
    return [xxhash.xxh32_intdigest(part) for part in parts]


def distinct_words(text: str | None) -> set[bytes]:
    return set(words_of((text or "").lower().encode()))


@dataclass
class Classifier:
    """Weights of the chosen features, and of a text without any."""

    weight: dict[int, float]
    base: float

    def __post_init__(self) -> None:
        self.known: dict[bytes, tuple[int, ...]] = {}

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, from 0 to 1, by which features it has at least once."""
        words = distinct_words(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = tuple(f for f in word_features(word) if f in self.weight)
        found = set().union(*map(self.known.__getitem__, words))
        return float(1 / (1 + np.exp(-self.base - sum(self.weight[f] for f in sorted(found)))))


def fit(rows: np.ndarray, confirmed: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic classifier with the least non-negative positive-unlabelled risk.

    ``rows`` holds 0 or 1 for each feature; ``confirmed`` and ``unlabelled`` are row numbers, and ``prior`` is
    the share of toxic documents among the unlabelled. The steps follow the gradient with moments (Adam).
    """
    rng = np.random.default_rng(0)
    theta = np.zeros(rows.shape[1] + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)

    def slope(x: np.ndarray, toxic: bool) -> tuple[float, np.ndarray]:
        """Mean logistic loss of taking the rows for toxic (or clean), and its gradient."""
        z = x @ theta[:-1] + theta[-1]
        z = -z if toxic else z
        by_row = (-1 if toxic else 1) / (1 + np.exp(-z)) / len(x)
        return float(np.logaddexp(0, z).mean()), np.append(by_row @ x, by_row.sum())

    for step in range(1, STEPS + 1):
        p = rows[rng.choice(confirmed, min(BATCH, len(confirmed)), replace=False)].astype(np.float32)
        u = rows[rng.choice(unlabelled, min(2 * BATCH, len(unlabelled)), replace=False)].astype(np.float32)
        (_, found), (toxic_as_clean, wrong), (all_as_clean, rest) = slope(p, True), slope(p, False), slope(u, False)
        gradient = prior * found + (rest - prior * wrong if all_as_clean > prior * toxic_as_clean else 0)
        gradient += DECAY * np.append(theta[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta -= RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    cut = least_error_cut(*(rows[part] @ theta[:-1] + theta[-1] for part in (confirmed, unlabelled)), prior)
    return theta[:-1], float(theta[-1] - cut)


def least_error_cut(confirmed: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """Where to part toxic from clean so that the estimated share of errors is least; in the widest such gap.

    Errors are the toxic rows below the cut, and the unlabelled ones above it less the toxic ones among them.
    """
    values = np.unique(np.concatenate([confirmed, unlabelled]))
    if len(values) < 2:
        return 0.0
    above = [1 - np.searchsorted(np.sort(part), values[1:]) / len(part) for part in (confirmed, unlabelled)]
    error = above[1] - 2 * prior * above[0]
    best = np.flatnonzero(error <= error.min() + 1e-12)
    widest = best[np.argmax(np.diff(values)[best])]
    return float(values[widest] + values[widest + 1]) / 2


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """A classifier from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic); None without toxic and clean labels.

    Labels give the confirmed examples and the share of toxic documents, nothing else. Both samples are
    chosen by the hash of their ids. A document with several labels is toxic if one of them says so.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_toxic, n_labelled = labels.agg(F.count_if(F.col("toxic") == 1), F.count(F.lit(1))).first()
    if not 0 < n_toxic < n_labelled:
        return None

    def chance(seed: int):
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000

    @F.pandas_udf("array<long>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique([f for word in distinct_words(text) for f in word_features(word)]).astype(np.int64) for text in texts], dtype=object)

    toxic = labels.where("toxic = 1").where(chance(1) < CONFIRMED / n_toxic).select(F.col("doc_id").alias("toxic_id"))
    rows = docs.select("doc_id", "text", (chance(2) < UNLABELLED / max(docs.count(), 1)).alias("unlabelled"))
    rows = rows.join(F.broadcast(toxic), F.col("doc_id") == F.col("toxic_id"), "left")
    rows = rows.where("unlabelled or toxic_id is not null").select(
        "doc_id", "unlabelled", F.col("toxic_id").isNotNull().alias("confirmed"), features("text").alias("features"))
    rows = stored(rows)
    n_confirmed, n_unlabelled = rows.agg(F.count_if("confirmed"), F.count_if("unlabelled")).first()
    if not n_confirmed or not n_unlabelled:
        return None
    expected = F.col("u") * (n_confirmed / n_unlabelled)
    counts = rows.select("confirmed", "unlabelled", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("confirmed").alias("p"), F.count_if("unlabelled").alias("u"))
    chosen = counts.withColumn("deviation", (F.col("p") - expected) / F.sqrt(expected + 1)).where(F.col("deviation") >= LEAST_DEVIATION)
    chosen = np.array([r["feature"] for r in chosen.orderBy(F.desc("deviation"), "feature").limit(FEATURES).collect()], dtype=np.int64)

    @F.pandas_udf("binary")
    def present(found: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(np.isin(chosen, own)).tobytes() for own in found], dtype=object)

    sample = rows.select("doc_id", "confirmed", "unlabelled", present("features").alias("bits")).toPandas().sort_values("doc_id", kind="stable")
    bits = np.frombuffer(b"".join(sample["bits"]), dtype=np.uint8).reshape(len(sample), -1)
    weight, base = fit(np.unpackbits(bits, axis=1, count=len(chosen)), np.flatnonzero(sample["confirmed"]),
                       np.flatnonzero(sample["unlabelled"]), n_toxic / n_labelled)
    return Classifier(dict(zip(chosen.tolist(), weight.tolist())), base)


def toxicity(docs: DataFrame, classifier: Classifier | None):
    """The score of column ``text`` as a column of ``docs``, 0 for every text if nothing was learned.

    A null or empty text gets the score of a text without any toxic word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) if shared.value else 0.0 for text in texts], dtype="float64")

    return scored("text")


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below ``THRESHOLD``, with all their columns."""
    return docs.where(toxicity(docs, learn_toxicity(docs.select("doc_id", "text"), labels)) < THRESHOLD)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labelled ones."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, tables_dir, "labels", "doc_id", "toxic")
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    classifier = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, classifier).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
