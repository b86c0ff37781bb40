"""Near-duplicate documents by SimHash fingerprints, matched through Golay-code keys.

Two fingerprints that differ in at most four of their 64 bits agree fully in one of five blocks.
Of the other four blocks, taken as two pairs, one pair holds at most two of the differences. The
perfect binary Golay code turns that into an equality: any two 23-bit words at most two bits apart
have a common codeword within four bits of both. So each fingerprint emits, for every block and
pair, the block's value together with the indices of all codewords near the pair. Fingerprints that
meet under a key are compared bit by bit, and the links found are joined into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.llm.common import read_columns, stored
from coderank.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: First bit and width of the five blocks of a fingerprint.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101

#: Fingerprints under one key that a task compares at once; a larger group is dealt out in blocks.
GROUP_ROWS = 20_000

#: Up to so many fingerprints under a key, all are compared at once with their neighbours.
SHORT_RUN = 32

_BYTE_PLACE = np.arange(8) * 256
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed number.

    Words are cut at ASCII white space after lower-casing A to Z, and every run of
    ``shingle_words`` words is hashed, repeats included. A bit is set if it is set in more than half of the
    hashes. A text with fewer words is one shingle; a null or blank text gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(run, HASH_SEED) for run in map(b" ".join, runs)], dtype="<u8")
    seen = (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel()
    ones = (np.bincount(seen, minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: the SimHash of every document's whole text."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("bits"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits, component_id)``: every document with the group of near-copies it belongs to.

    Documents are linked if their fingerprints differ in at most ``MAX_BITS`` bits; a group is all that links
    reach, named by its smallest ``doc_id``. Texts without words share the fingerprint zero and are
    linked like any others. Repeated rows stay; an empty table gives no rows.
    """
    marked = stored(fingerprints(docs, shingle_words))
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(_links(distinct), "a", "b")
    named = distinct.join(groups, distinct["first_id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def keep_first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near-copies: of each group the one with the smallest ``doc_id`` stays.

    Documents without a ``doc_id`` cannot be told apart or put in order, so all of them stay, and none of them takes another's place.
    """
    named = docs.where("doc_id is not null")
    kept = near_duplicates(named).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return named.join(kept, named["doc_id"] == kept["kept_id"], "left_semi").unionAll(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-copies it belongs to."""
    found = near_duplicates(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


# --- keys --------------------------------------------------------------------------------------


def golay_remainders() -> np.ndarray:
    """The 11-bit remainder of every 12-bit message, shifted to the top of a 23-bit word."""
    rest = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY << (bit - 11))
    return rest


def near_codewords() -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from 23-bit words to the indices of all codewords within four bits.

    It returns two arrays: the position of the word, and the 12-bit index of one of its one or six codewords.
    """
    rest = golay_remainders()
    single = 1 << np.arange(23, dtype=np.int64)
    errors = [np.zeros(1, dtype=np.int64)]
    for _ in range(4):
        grown = (errors[-1][:, None] | single)[errors[-1][:, None] < single]
        errors.append(grown)
    errors = np.concatenate(errors)
    syndromes = rest[errors >> 11] ^ (errors & 2047)
    errors = errors[np.argsort(syndromes, kind="stable")]
    count = np.bincount(syndromes, minlength=2048)
    start = np.cumsum(count) - count

    def decode(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        syndrome = rest[words >> 11] ^ (words & 2047)
        many = count[syndrome]
        at = np.repeat(np.arange(len(words)), many)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)
        return at, (words[at] ^ errors[start[syndrome[at]] + nth]) >> 11

    return decode


def match_keys(bits: np.ndarray, decode: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each exact block and each pair of the others: positions in ``bits``, and their keys."""
    bits = bits.astype(np.uint64)
    block = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in BLOCKS]
    for exact in range(5):
        others = [block[(exact + k) % 5] for k in range(1, 5)]
        for half in range(2):
            pair = (others[2 * half] << 13 | others[2 * half + 1]) & ((1 << 23) - 1)
            at, index = decode(pair)
            yield at, (2 * exact + half) << 25 | block[exact][at] << 12 | index


# --- links -------------------------------------------------------------------------------------

_FOUND = "a long, b long, key long, bits long"


def _links(distinct: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most ``MAX_BITS`` apart, by the first document of each."""
    def keyed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = near_codewords()
        for frame in frames:
            bits, first = frame["bits"].to_numpy(), frame["first_id"].to_numpy()
            for at, keys in match_keys(bits, decode):
                yield pd.DataFrame({"key": keys, "bits": bits[at], "first_id": first[at]})

    def grouped(rows: DataFrame, limit: int | None) -> DataFrame:
        rows = rows.repartition("key").sortWithinPartitions("key", "bits")
        return rows.mapInPandas(lambda frames: links_by_key(frames, limit), _FOUND)

    found = stored(grouped(distinct.mapInPandas(keyed, "key long, bits long, first_id long"), GROUP_ROWS))
    large = found.where("key is not null").select("key", "bits", F.col("a").alias("first_id"))
    blocks = large.groupBy("key").agg(F.ceil(F.count(F.lit(1)) * 2 / GROUP_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks"))
    met = large.join(blocks, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "bits", "first_id")
    return found.where("key is null").select("a", "b").union(grouped(met, None).select("a", "b"))


def links_by_key(frames: Iterable[pd.DataFrame], limit: int | None) -> Iterator[pd.DataFrame]:
    """Link the fingerprints under each key; the rows arrive in the order of their keys.

    A key may go on in the next frame, so its rows are held back until another key follows. Once more than
    ``limit`` rows are held, the key's rows are passed on unlinked, with the key, for a finer division.
    """
    held = np.empty((3, 0), dtype=np.int64)
    passed = None
    for frame in frames:
        rows = np.concatenate([held, frame[["key", "bits", "first_id"]].to_numpy(dtype=np.int64).T], axis=1)
        if passed is not None:
            end = np.searchsorted(rows[0], passed, side="right")
            yield _unlinked(rows[:, :end])
            rows = rows[:, end:]
        if not rows.shape[1]:
            held = rows
            continue
        start = np.searchsorted(rows[0], rows[0, -1])
        yield _linked(rows[:, :start])
        held = rows[:, start:]
        passed = None
        if limit is not None and held.shape[1] > limit:
            yield _unlinked(held)
            passed, held = held[0, -1], held[:, :0]
    yield _linked(held)


def _unlinked(rows: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"a": rows[2], "b": pd.array([None] * rows.shape[1], dtype="Int64"), "key": rows[0], "bits": rows[1]})


def _linked(rows: np.ndarray) -> pd.DataFrame:
    """Links among rows of equal key: all close pairs of a short run, a spanning forest of a long one."""
    key, bits, first = rows
    bits = bits.astype(np.uint64)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, dtype=np.int64)
    sizes = np.diff(np.r_[starts, len(key)])
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    pairs = [np.empty((2, 0), dtype=np.int64)]
    at = np.flatnonzero(short)
    for step in range(1, int(min(SHORT_RUN, sizes.max(initial=1)))):
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= MAX_BITS]
        pairs.append(np.stack([first[near], first[near + step]]))
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        pairs.append(first[start + spanning_links(bits[start:start + size])])
    a, b = np.unique(np.sort(np.concatenate(pairs, axis=1), axis=0), axis=1)
    nothing = pd.array([None] * len(a), dtype="Int64")
    return pd.DataFrame({"a": a, "b": b, "key": nothing, "bits": nothing})


def spanning_links(bits: np.ndarray) -> np.ndarray:
    """Positions of linked pairs, one fewer than fingerprints in each connected group.

    Each fingerprint is compared only with those that nothing has reached yet, so copies that lie close
    together are dealt with at once.
    """
    links = [np.empty((2, 0), dtype=np.int64)]
    left = np.arange(len(bits))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= MAX_BITS
            reached, left = left[near], left[~near]
            links.append(np.stack([np.full(len(reached), at), reached]))
            queue.extend(reached)
    return np.concatenate(links, axis=1)
