"""Packing of tokenised documents into training sequences, by minimum bin slack.

Full windows are cut from long documents first. What remains of each document waits in a pool. The longest
remainder opens a sequence, and a subset-sum search over the pool's lengths, held as a bit set, finds those that come
closest to filling the rest.
Only where the pool has no exact filling is a further document cut.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coderank.llm.common import between_spaces, read_columns
from coderank.llm.token_counts import byte_symbols
from coderank.llm.word_bpe import pieces_of

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

#: Remainders that a task keeps to choose from, and words after which a worker forgets those it hasn't met since as many.
POOL_DOCUMENTS = 2_000
REMEMBERED = 400_000
BATCH_TEXTS = 128

#: The character that stands for each byte.
BYTES = dict(enumerate(byte_symbols()))

COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Token ids of texts as little-endian 32-bit numbers, put together from those of remembered words.

    It serves byte-level tokenizers that lower the case, drop white space and never merge across what ``pieces_of`` parts.
    The ids of a text are then those of its words in a row, and a word goes through the tokenizer's model when it is new.
    """

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_bytes = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.known: dict[str | bytes, bytes] = {}
        self.older: dict[str | bytes, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens added; a null text has none."""
        texts = [text or "" for text in texts]
        parted = [between_spaces(text) for text in texts]
        marked = any(mark in text for mark in self.special for text in texts)
        known, older = self.known, self.older
        for word in set().union(*parted).difference(known):
            ids = older.get(word)
            known[word] = self._learn(word, marked) if ids is None else ids
        encoded = [b"".join(map(known.__getitem__, words)) for words in parted]
        if len(known) > REMEMBERED:
            self.known, self.older = {}, known
        return encoded

    def _learn(self, word: str, marked: bool) -> bytes:
        """The ids of a new word. Only if its batch is ``marked`` can a special token be written out in it."""
        if marked and any(mark in word for mark in self.special):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        pieces = pieces_of(word)
        return self._piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self._piece, pieces))

    def _piece(self, piece: str) -> bytes:
        """The ids of what is merged for itself. One of ASCII is also a word, so it may be known; others are kept by their bytes."""
        key = piece if piece.isascii() else piece.encode()
        ids = self.known.get(key) or self.older.get(key)
        if ids is None:
            symbols = piece if key is piece and piece.isprintable() else piece.encode().decode("latin-1").translate(BYTES)
            ids = b"".join([self.id_bytes[token.id] for token in self.model.tokenize(symbols)])
        self.known[key] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(description: str) -> WordIds:
    """One for all tasks of a worker, so that words learnt in one task serve the next."""
    return WordIds(description)


def closest_filling(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``capacity`` from below.

    ``lengths`` maps a length to the number of pieces that have it. Bit n of a set says that n can be reached;
    the search ends once the capacity can be, and goes back through the sets for the counts.
    """
    mask = (1 << capacity + 1) - 1
    reached = 1
    before: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        for _ in range(min(lengths[length], capacity // length)):
            grown = reached | reached << length & mask
            if grown == reached:
                break
            before.append((length, reached))
            reached = grown
        if reached >> capacity:
            break
    rest = reached.bit_length() - 1
    taken: dict[int, int] = defaultdict(int)
    for length, earlier in reversed(before):
        if not earlier >> rest & 1:
            taken[length] += 1
            rest -= length
    return dict(taken)


class Packer:
    """Deals the token ids of one document after the other into sequences without padding."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.pool: dict[int, deque] = defaultdict(deque)
        self.waiting = 0

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        """Pieces ``(doc_id, start, length, crc, doc_tokens, sequence, offset)`` that are settled by this document."""
        tokens = len(ids) // 4
        whole = tokens - tokens % self.capacity
        for start in range(0, whole, self.capacity):
            yield from self._sequence([(doc_id, start, tokens, ids[4 * start:4 * (start + self.capacity)])])
        self._keep((doc_id, whole, tokens, ids[4 * whole:]))
        if self.waiting >= POOL_DOCUMENTS:
            yield from self.settle(POOL_DOCUMENTS // 2)

    def settle(self, left: int = 0) -> Iterator[tuple]:
        """Fill sequences until only ``left`` remainders wait; the last ones are cut at powers of two."""
        while self.waiting > left:
            pieces = [self._take(max(self.pool))]
            room = self.capacity - len(pieces[0][3]) // 4
            taken = closest_filling({n: len(held) for n, held in self.pool.items() if n <= room}, room)
            pieces += [self._take(length) for length, count in taken.items() for _ in range(count)]
            room = self.capacity - sum(len(piece[3]) for piece in pieces) // 4
            if room and self.waiting:
                doc_id, start, tokens, ids = self._take(max(self.pool))
                pieces.append((doc_id, start, tokens, ids[:4 * room]))
                self._keep((doc_id, start + room, tokens, ids[4 * room:]))
            yield from self._sequence(pieces) if not room or self.waiting else self._last(pieces)

    def _keep(self, piece: tuple) -> None:
        if piece[3]:
            self.pool[len(piece[3]) // 4].append(piece)
            self.waiting += 1

    def _take(self, length: int) -> tuple:
        held = self.pool[length]
        piece = held.popleft()
        if not held:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def _last(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Sequences of falling powers of two, which need no padding."""
        while pieces:
            room = 1 << (sum(len(piece[3]) for piece in pieces) // 4).bit_length() - 1
            now = []
            while room:
                doc_id, start, tokens, ids = pieces.pop(0)
                now.append((doc_id, start, tokens, ids[:4 * room]))
                if len(ids) > 4 * room:
                    pieces.insert(0, (doc_id, start + room, tokens, ids[4 * room:]))
                room -= len(now[-1][3]) // 4
            yield from self._sequence(now)

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, tokens, ids in pieces:
            yield doc_id, start, len(ids) // 4, zlib.crc32(ids), tokens, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``capacity`` tokens.

    ``capacity`` is a power of two, and ``tokenizer`` the JSON file of a tokenizer that drops white space.
    ``end_id`` follows each document, so a null or empty text is one token. Every token lies in one piece, and
    ``ids_crc32`` is the checksum of the piece's ids. A document without a ``doc_id`` is packed like any other, and so is
    each of several equal rows. Each task packs the documents it reads, without a shuffle;
    ``sequence_id`` holds the task's partition in its upper bits. Every sequence is full or a power of two long.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(shared.value)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                doc_ids, texts = (column.to_pylist() for column in batch.slice(at, BATCH_TEXTS).columns)
                yield rows([p for doc_id, own in zip(doc_ids, words.encode(texts)) for p in packer.add(doc_id, own + end)])
        yield rows(list(packer.settle()))

    names = [field.split(" ")[0] for field in COLUMNS.split(", ")]

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        columns = zip(*pieces) if pieces else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, COLUMNS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
