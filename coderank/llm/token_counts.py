"""Token counts of byte-level BPE, merged for whole batches of pre-tokens at once.

A batch of pre-tokens is one flat array of symbols with the number of the pre-token beside each.
In every step each pre-token merges its pair of lowest rank, all pre-tokens at the same time, until no pair of any
of them has a rank. What is counted is the symbols that are left.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.llm.common import read_columns

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 1024

#: Texts whose new words are merged together, and words whose counts a worker remembers.
BATCH_TEXTS = 128
REMEMBERED = 1_000_000

#: The split pattern of byte-level BPE; white space is Unicode's.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

_NOT_APART = 1 << 40
_NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it can be seen, else the next one from U+0100 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in seen else next(hidden)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the tokenizer described by a ``tokenizers`` JSON text would, without special tokens added."""

    def __init__(self, description: str):
        tokenizer = json.loads(description)
        number, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
        special = [token["content"] for token in tokenizer["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.of_byte = np.array([number[s] for s in byte_symbols()], dtype=np.int64)
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in merges]
        keys = np.array([number[a] << 20 | number[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = np.append(keys[order], _NO_RANK), np.append(order, _NO_RANK)
        self.merged = np.array([number[a + b] for a, b in pairs], dtype=np.int64)
        self.known: dict[str, int] = {}

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """The number of tokens of each text; a null text has none."""
        parts = [self.special.split(text) if self.special and text else [text or ""] for text in texts]
        words = [[part.split(" ") for part in text] for text in parts]
        self._learn({word for text in words for part in text for word in part[1:]})
        totals = [sum(self._part(part, cut) for part, cut in zip(*both)) + len(both[0]) - 1 for both in zip(parts, words)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return totals

    def _part(self, text: str, words: list[str]) -> int:
        """Tokens of a text without special tokens, by word if single spaces part its words."""
        first = words[0]
        if first and not first[-1].isspace():
            total = sum(map(self.known.__getitem__, words[1:]))
            if total < _NOT_APART:
                return total + int(self.merge(PRE_TOKEN.findall(first)).sum())
        return int(self.merge(PRE_TOKEN.findall(text)).sum())

    def _learn(self, words: set[str]) -> None:
        """Count the tokens of each new word behind a space; one with white space at an end can't be counted alone."""
        new = [word for word in words if word not in self.known]
        apart = [word for word in new if word and not word[0].isspace() and not word[-1].isspace()]
        self.known.update(dict.fromkeys(new, _NOT_APART))
        pieces = [PRE_TOKEN.findall(" " + word) for word in apart]
        distinct = {piece: i for i, piece in enumerate(dict.fromkeys(p for word in pieces for p in word))}
        counts = self.merge(list(distinct)).tolist()
        self.known.update((word, sum(counts[distinct[p]] for p in own)) for word, own in zip(apart, pieces))

    def merge(self, pre_tokens: list[str]) -> np.ndarray:
        """The number of symbols left of each pre-token."""
        encoded = [p.encode() for p in pre_tokens]
        left = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        symbol = self.of_byte[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(encoded)), left)
        while len(symbol) > 1:
            pair = symbol[:-1] << 20 | symbol[1:]
            at = np.searchsorted(self.pairs, pair)
            rank = np.where((self.pairs[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], _NO_RANK)
            start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(np.append(rank, _NO_RANK), start)
            size = np.diff(np.append(start, len(owner)))
            joins = np.append((rank == np.repeat(lowest, size)[:-1]) & (rank != _NO_RANK), False)
            joins = _every_other(joins)
            symbol = np.where(joins, self.merged[np.where(joins, np.append(rank, 0), 0)], symbol)
            np.subtract.at(left, owner[joins], 1)
            stays = ~np.r_[False, joins[:-1]] & np.repeat(lowest != _NO_RANK, size)
            symbol, owner = symbol[stays], owner[stays]
        return left


@lru_cache(maxsize=1)
def token_counter(description: str) -> TokenCounter:
    """One for all tasks of a worker, so that words counted in one task serve the next."""
    return TokenCounter(description)


def _every_other(joins: np.ndarray) -> np.ndarray:
    """Of pairs that overlap, as in a run of one symbol, only the first, third and so on are joined."""
    place = np.arange(len(joins))
    before = np.maximum.accumulate(np.where(joins, -1, place))
    return joins & ((place - before) % 2 == 1)


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every whole text, by the byte-level BPE in the JSON file ``tokenizer``.

    A null text counts as empty. Special tokens written out in a text count as one token each.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(shared.value)
        for texts in batches:
            parts = (counter.count(texts[i:i + BATCH_TEXTS]) for i in range(0, len(texts), BATCH_TEXTS))
            yield pd.Series([n for part in parts for n in part], dtype="int64")

    size = F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long"))
    return docs.select("doc_id", size.alias("n_bytes"), counted("text").alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a model's context of 1,024 tokens."""
    counts = token_counts(read_columns(spark, tables_dir, "documents", "doc_id", "text"),
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
