"""Language identification by the nearest of several centroids per language.

A text is the vector of its character runs of one to three bytes, weighted by TF-IDF and scaled to length one. The
texts of each language are clustered by cosine, since one language is written in more than one way (prose,
tables, capitals); a text belongs to the language of the centroid nearest to it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.llm.common import fold, read_columns, words_of

#: Labelled documents that centroids are fitted on, in all languages together. More are sampled down to about this.
FIT_DOCUMENTS = 4_000
CENTROIDS = 4
ROUNDS = 12

#: A text further from its centroid than all but this share of the fitted texts is marked as rejected.
REJECTED_SHARE = 0.001

FOLDS = 4
HELD_OUT_FOLD = 2
UNKNOWN = "und"

_DIMENSIONS = 4096
_BATCH = 256


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed run of one to three bytes occurs in the words of a text, in lower case."""
    letters = np.frombuffer(b" %s " % b" ".join(words_of((text or "").lower().encode())), dtype=np.uint8).astype(np.uint32)
    runs = [letters, letters[:-1] << 8 | letters[1:] | 1 << 24, letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:] | 2 << 24]
    return np.bincount(np.concatenate(runs) * np.uint32(2654435761) >> np.uint32(20), minlength=_DIMENSIONS)


@dataclass
class Centroids:
    """Fitted centroids: the weight of each dimension, and for each centroid its language and farthest member."""

    weight: np.ndarray
    centre: np.ndarray
    language: np.ndarray
    reach: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row of counts, and the cosine between them."""
        cosine = scaled(np.log1p(counts.astype(np.float32)) * self.weight) @ self.centre.T
        best = cosine.argmax(axis=1)
        return best, cosine[np.arange(len(best)), best].clip(0, 1)


def scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_centroids(counts: np.ndarray, languages: np.ndarray) -> Centroids:
    """Cluster the rows of each language; the first centre is its mean, each further one the row farthest from all."""
    weight = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    rows = scaled(np.log1p(counts.astype(np.float32)) * weight)
    centres, names, reach = [], [], []
    for name in sorted(set(languages)):
        own = rows[languages == name]
        centre = scaled(own.mean(axis=0, keepdims=True))
        while len(centre) < min(CENTROIDS, len(own)):
            centre = np.vstack([centre, own[(own @ centre.T).max(axis=1).argmin()]])
        for _ in range(ROUNDS):
            member = (own @ centre.T).argmax(axis=1)
            centre = scaled(np.stack([own[member == k].mean(axis=0) if (member == k).any() else centre[k] for k in range(len(centre))]))
        near = (own @ centre.T).max(axis=1)
        centres.append(centre)
        names += [name] * len(centre)
        reach += [np.quantile(near, REJECTED_SHARE)] * len(centre)
    return Centroids(weight, np.concatenate(centres), np.array(names, dtype=object), np.array(reach))


def learn_languages(labelled: DataFrame, limit: int = FIT_DOCUMENTS) -> Centroids | None:
    """Centroids from ``(doc_id, text, lang)``, or None if no row has both a text and a language.

    Each language gives about ``limit / languages`` documents at most, chosen by the hash of their ids.
    """
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, limit / len(sizes) / n)))

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([np.minimum(gram_counts(text), 65535).astype("<u2").tobytes() for text in texts], dtype=object)

    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    rows = labelled.where(chance < share[F.col("lang")]).select("doc_id", "lang", counted("text").alias("counts")).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["doc_id", "lang"], kind="stable")
    return fit_centroids(np.frombuffer(b"".join(rows["counts"]), dtype="<u2").reshape(-1, _DIMENSIONS), rows["lang"].to_numpy())


def identify_languages(docs: DataFrame, centroids: Centroids | None) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` from 0 to 1, and whether the text is too far from all centroids.

    A null text or one without a letter is ``und`` with score 0, as is any text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(centroids)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identified(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        readable = [i for i, text in enumerate(texts) if model and text and any(map(str.isalpha, text))]
        language, score, rejected = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        for start in range(0, len(readable), _BATCH):
            at = readable[start:start + _BATCH]
            best, cosine = model.nearest(np.stack([gram_counts(texts.iloc[i]) for i in at]))
            language[at], score[at], rejected[at] = model.language[best], cosine, cosine < model.reach[best]
        return pd.DataFrame({"lang_pred": language, "score": score, "rejected": rejected})

    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in ("lang_pred", "score", "rejected")]
    return docs.select(F.struct("*").alias("row"), identified("text").alias("found")).select(*kept, "found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of the labelled ones."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
