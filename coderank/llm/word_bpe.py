"""BPE with word ends: texts to token ids and back, merged in rounds over many words at once.

The symbols of all new words of a batch lie in one flat array. In each round every word joins its pair of lowest rank,
which a binary search over the sorted keys of all mergeable pairs finds. Words that are met again are looked up.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coderank.llm.common import between_spaces, read_columns
from coderank.llm.token_counts import byte_symbols

TOKENIZER = "word_bpe_49k.json"

#: Texts whose new words are merged together, words that a worker remembers, and bytes from which a word is long.
BATCH_TEXTS = 256
REMEMBERED = 100_000
LONG = 200

#: What is merged for itself: a clitic, a run of letters, a digit or a run of other characters.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

_NO_RANK = np.iinfo(np.int64).max


def pieces_of(word: str) -> list[str]:
    """What is merged for itself, composed and in lower case. Only a capital sigma is lowered by its neighbours, so it goes first."""
    word = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
    return [word] if word.isalpha() else PIECE.findall(word)


class WordBpe:
    """Encodes as the ``tokenizers`` library does with a given JSON description.

    It serves byte-level descriptions that compose and lower-case a text, drop its white space and mark the end of each
    word by a suffix. Special tokens written out in a text become their ids; none are added.
    """

    def __init__(self, description: str):
        tokenizer = json.loads(description)
        number, merges, end = (tokenizer["model"][key] for key in ("vocab", "merges", "end_of_word_suffix"))
        self.special = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in tokenizer["added_tokens"]}
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if marks else None
        self.inside = np.array([number[s] for s in byte_symbols()])
        self.final = np.array([number[s + end] for s in byte_symbols()])
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in merges]
        keys = np.array([number[a] << 32 | number[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], _NO_RANK), np.append(order, _NO_RANK)
        self.joined = np.array([number[a + b] for a, b in pairs])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; a null text has none."""
        parted = [self._words(text or "") for text in texts]
        self._learn(set().union(*parted))
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in parted]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        return encoded

    def _words(self, text: str) -> list[str]:
        """What white space and special tokens part, special tokens included."""
        if self.marks and self.marks.search(text):
            return [word for part in self.marks.split(text) for word in ([part] if part in self.special else between_spaces(part))]
        return between_spaces(text)

    def _learn(self, words: set[str]) -> None:
        """Bring the ids of all these words into ``known``."""
        new = []
        for word in words.difference(self.known):
            ids = self.special.get(word) or self.older.get(word)
            if ids is None:
                new.append(word)
            else:
                self.known[word] = ids
        pieces = list(map(pieces_of, new))
        distinct = {piece: i for i, piece in enumerate(dict.fromkeys(piece for own in pieces for piece in own))}
        ids = self.merge([piece.encode() for piece in distinct])
        self.known.update((word, b"".join([ids[distinct[piece]] for piece in own])) for word, own in zip(new, pieces))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, whose bytes belong together whatever they are."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbol, ends = self.inside[text], np.cumsum(sizes) - 1
        symbol[ends] = self.final[text[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        long = np.repeat(sizes >= LONG, sizes)
        left = np.full(len(text), -1)
        for part, merged in ((~long, self._by_word), (long, self._by_rank)):
            at, ids = merged(symbol[part], owner[part])
            left[np.flatnonzero(part)[at]] = ids
        kept = left >= 0
        stops = 4 * np.cumsum(np.bincount(owner[kept], minlength=len(words)))
        flat = left[kept].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]

    def _rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``_NO_RANK``."""
        key = first << 32 | second
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_RANK)

    def _by_word(self, symbol: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and ids of the symbols that are left if each round joins the lowest pair of every word."""
        place = np.arange(len(symbol))
        done = []
        while len(symbol):
            rank = np.append(np.where(owner[:-1] == owner[1:], self._rank(symbol[:-1], symbol[1:]), _NO_RANK), _NO_RANK)
            start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(owner))))
            open_ = lowest != _NO_RANK
            done.append((place[~open_], symbol[~open_]))
            at = np.flatnonzero(open_ & (rank == lowest))
            at = at[_every_other(at, at + 1)]
            symbol[at] = self.joined[rank[at]]
            open_[at + 1] = False
            symbol, owner, place = symbol[open_], owner[open_], place[open_]
        return tuple(map(np.concatenate, zip(*done))) if done else (place, symbol)

    def _by_rank(self, symbol: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for long words: each round joins one pair wherever it stands, and looks at its neighbours only.

        A joined pair only makes pairs of higher rank, so there are never more rounds than ranks.
        """
        size = len(symbol)
        place = np.arange(size + 1)
        symbol, owner = np.append(symbol, 0), np.append(owner, -1)
        # The place after the last one stands for the end of every word.
        after = np.where(owner == np.roll(owner, -1), np.roll(place, -1), size)
        before = np.where(owner == np.roll(owner, 1), np.roll(place, 1), size)
        rank = np.full(size + 1, _NO_RANK)
        waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        ranks: list[int] = []
        alive = np.ones(size + 1, dtype=bool)

        def look_at(places: np.ndarray) -> None:
            places = places[places < size]
            found = np.where(after[places] < size, self._rank(symbol[places], symbol[after[places]]), _NO_RANK)
            rank[places] = found
            order = np.argsort(found, kind="stable")
            values, starts = np.unique(found[order], return_index=True)
            for value, group in zip(values.tolist(), np.split(places[order], starts[1:])):
                if value != _NO_RANK:
                    if value not in waiting:
                        heapq.heappush(ranks, value)
                    waiting[value].append(group)

        look_at(np.arange(size))
        while ranks:
            lowest = heapq.heappop(ranks)
            at = np.unique(np.concatenate(waiting.pop(lowest)))
            at = at[alive[at] & (rank[at] == lowest)]
            at = at[_every_other(at, after[at])]
            gone = after[at]
            symbol[at], alive[gone], after[at] = self.joined[lowest], False, after[gone]
            before[after[at]] = at
            look_at(np.union1d(at, before[at]))
        at = np.flatnonzero(alive[:size])
        return at, symbol[at]


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which pairs to join, given the places of both symbols: in a run that overlap, the first, third and so on."""
    number = np.arange(len(at))
    overlaps = np.append(False, after[:-1] == at[1:])[:len(at)]
    return (number - np.maximum.accumulate(np.where(overlaps, 0, number))) % 2 == 0


@lru_cache(maxsize=1)
def word_bpe(description: str) -> WordBpe:
    """One for all tasks of a worker, so that words learnt in one task serve the next."""
    return WordBpe(description)


@lru_cache(maxsize=1)
def token_names(description: str) -> list[str | None]:
    """The text of each token, by id."""
    tokenizer = json.loads(description)
    names = {i: name for name, i in tokenizer["model"]["vocab"].items()} | {t["id"]: t["content"] for t in tokenizer["added_tokens"]}
    return [names.get(i) for i in range(max(names) + 1)]


def decode(ids: bytes, names: list[str | None]) -> str:
    """The texts of the tokens, parted by spaces. Numbers that no token has are passed over."""
    numbers = np.frombuffer(ids, "<u4")
    return " ".join(filter(None, map(names.__getitem__, numbers[numbers < len(names)].tolist())))


def with_token_ids(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of the column ``text`` as little-endian 32-bit numbers in the binary column ``ids``.

    ``tokenizer`` is a ``tokenizers`` JSON file of the kind that :class:`WordBpe` serves. A null or empty text has no
    ids. Texts are encoded whole, however long, and repeated rows each for themselves. Other columns stay, but for one
    that is already named ``ids``, which is replaced.
    """
    return _with_column(docs, tokenizer, text, ids, "binary", lambda description: word_bpe(description).encode)


def with_decoded_text(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids from :func:`with_token_ids` stand for; without ids it is empty."""
    def decoder(description: str) -> Callable[[list[bytes | None]], list[str]]:
        names = token_names(description)
        return lambda column: [decode(own or b"", names) for own in column]

    return _with_column(docs, tokenizer, ids, text, "string", decoder)


def _with_column(docs: DataFrame, tokenizer: str, source: str, target: str, kind: str, changing: Callable) -> DataFrame:
    """``docs`` with the column ``target`` made from ``source``, a few rows at a time, so that long texts don't add up."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    arrow = pa.binary() if kind == "binary" else pa.string()

    def mapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = changing(shared.value)
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                made = pa.array(change(part.column(source).to_pylist()), arrow)
                stays = [name for name in part.schema.names if name != target]
                yield pa.RecordBatch.from_arrays([*map(part.column, stays), made], [*stays, target])

    stays = StructType([field for field in docs.schema if field.name != target])
    return docs.mapInArrow(mapped, stays.add(target, kind))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, with checksums of its ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = with_token_ids(read_columns(spark, tables_dir, "documents", "doc_id", "text"), tokenizer).drop("text")
    return with_decoded_text(docs, tokenizer).select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
