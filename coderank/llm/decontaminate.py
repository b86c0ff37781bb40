"""Benchmark decontamination with a suffix automaton over all test items.

The automaton accepts every run of words that occurs in some item. Training text is streamed through
it word by word; the automaton keeps the length of the longest run that ends at the current word, so a copied
passage is found at whatever place and length it was copied.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.llm.common import SPACED, read_columns, words_of

#: Words of an item that must occur in a row; a shorter item must occur as a whole.
WINDOW_WORDS = 10

#: A document goes as a whole if more than this share of its words lies in benchmark passages.
MAX_COVERAGE = 0.5

#: UTF-8 bytes of benchmark text in one automaton. A larger benchmark is dealt out over several, one after the other.
AUTOMATON_BYTES = 32_000_000

_WORD = re.compile(b"[^ ]+")


class Passages:
    """All windows of a set of items, as a generalised suffix automaton over word numbers."""

    def __init__(self, items: Iterable[tuple[str, bytes | None]], window: int = WINDOW_WORDS):
        self.number: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        texts = [(item, [self.number.setdefault(w, len(self.number)) for w in words_of(text)]) for item, text in items]
        texts = [(item, words) for item, words in texts if words]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((min(window, len(words)) for _, words in texts), default=1)
        self._mark(texts, window)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` behind the run that ``last`` stands for; the state of the longer run is returned."""
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1)
        while last != -1 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last == -1:
            self.link[new] = 0
        else:
            after = self.step[last][word]
            self.link[new] = after if self.length[after] == self.length[last] + 1 else self._split(last, word, after)
        return new

    def _state(self, step: dict[int, int], length: int, link: int = 0) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, last: int, word: int, old: int) -> int:
        """Give the shorter runs of state ``old`` a state of their own."""
        new = self._state(dict(self.step[old]), self.length[last] + 1, self.link[old])
        self.link[old] = new
        while last != -1 and self.step[last].get(word) == old:
            self.step[last][word] = new
            last = self.link[last]
        return new

    def _mark(self, texts: list[tuple[str, list[int]]], window: int) -> None:
        """Note at each state which items have a window among its runs, and the next such state up its links."""
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, words in texts:
            size = min(window, len(words))
            for _, state, length in self._follow(words):
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)
        self.marked = [-1] * len(self.length)
        for state in np.argsort(self.length, kind="stable")[1:]:
            up = self.link[state]
            self.marked[state] = int(state) if state in self.windows else self.marked[up]

    def _follow(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its position, the automaton's state, and how many words up to it match."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            yield at, state, length

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items whose windows occur.

        Words that no item has end every match, so only the stretches between them are followed.
        """
        hit = np.zeros(len(words) + 1, dtype=np.int32)
        items: set[str] = set()
        known = np.fromiter((self.number.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        edge = np.flatnonzero(np.diff(np.r_[False, known >= 0, False]))
        for start, end in edge.reshape(-1, 2)[np.diff(edge.reshape(-1, 2)).ravel() >= self.shortest]:
            for at, state, length in self._follow(known[start:end].tolist()):
                state = self.marked[state] if length >= self.shortest else -1
                while state > 0:
                    for size, owners in self.windows[state].items():
                        if size <= length:
                            items |= owners
                            hit[start + at + 1 - size] += 1
                            hit[start + at + 1] -= 1
                    state = self.marked[self.link[state]]
        return np.cumsum(hit[:-1]) > 0, items


def passage_sets(benchmark: DataFrame, window: int = WINDOW_WORDS, limit: int = AUTOMATON_BYTES) -> Iterator[Passages]:
    """Automata over all items of ``(item_id, text)``, each of about ``limit`` bytes of text at most."""
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // limit
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        yield Passages(((row["item_id"], bytes(row["text"] or b"")) for row in rows.toLocalIterator()), window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)``: how much of each document lies in benchmark passages, and of which items.

    A passage is ``window`` successive words of an item, or a shorter item as a whole; items without words match
    nothing, and those without an id are not named. ``items`` is sorted. A null or wordless text has zero words and no items.
    """
    found = F.struct(F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    for passages in passage_sets(benchmark, window):
        found = _search(docs.sparkSession, passages)(F.col("text").cast("binary"), found)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.n_words", "found.n_hit", "found.items")


def _search(spark: SparkSession, passages: Passages):
    """A column function that adds one automaton's findings to those of the automata before it."""
    shared = spark.sparkContext.broadcast(passages)

    @F.pandas_udf("n_words long, n_hit long, hits binary, items array<string>")
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, hits, known in zip(texts, before["hits"], before["items"]):
            words = words_of(text)
            hit, items = shared.value.find(words)
            if hits is not None:
                hit |= np.unpackbits(np.frombuffer(hits, dtype=np.uint8), count=len(words)).astype(bool)
                items = items.union(known)
            rows.append((len(words), int(hit.sum()), np.packbits(hit).tobytes(), sorted(items - {None})))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "hits", "items"])

    return search


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                              max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents without benchmark passages.

    A document of which more than ``max_coverage`` lies in passages goes; from the others the passages are cut
    out of ``text``, again if the words around a cut form another one. All columns stay; a null text stays null.
    """
    for passages in passage_sets(benchmark, window):
        docs = docs.mapInArrow(_cleaner(docs.sparkSession.sparkContext.broadcast(passages), max_coverage), docs.schema)
    return docs


def _cleaner(shared: Broadcast, max_coverage: float):
    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            texts = [t if t is None else without_passages(t, shared.value, max_coverage) for t in texts]
            stays = pa.array([t is not False for t in texts], pa.bool_())
            kept = pa.array([t or None if t is False else t for t in texts], pa.binary())
            yield batch.set_column(at, batch.schema.field(at), kept.cast(batch.schema.field(at).type)).filter(stays)

    return clean


def without_passages(text: bytes, passages: Passages, max_coverage: float = MAX_COVERAGE) -> bytes | bool:
    """The text with every benchmark passage cut out, or False if they cover more of it than is allowed."""
    words = words_of(text)
    hit, _ = passages.find(words)
    if hit.sum() > max_coverage * len(words):
        return False
    while hit.any():
        places = [match.span() for match in _WORD.finditer(text.translate(SPACED))]
        edges = np.flatnonzero(np.diff(np.r_[False, hit, False])).reshape(-1, 2)
        cuts = [0, *(at for first, end in edges for at in (places[first][0], places[end - 1][1])), len(text)]
        text = b"".join(text[start:end] for start, end in zip(cuts[::2], cuts[1::2]))
        hit, _ = passages.find(words_of(text))
    return text


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document was copied from benchmark items, with a digest of the items concerned."""
    found = benchmark_matches(read_columns(spark, tables_dir, "documents", "doc_id", "text"),
                              read_columns(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
