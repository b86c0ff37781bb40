"""The prefix trie of a corpus of conversations: which openings are shared, by how many, and what sharing saves.

Conversations are dealt into shards of bounded size. A shard keeps one bit for each of its conversations: for every
position and turn, a bitset says who has that turn there. A depth-first walk intersects a node's bitset with those of
the next position, which gives the children, how many conversations pass through them and which end there. The nodes of
all shards are then put together by a checksum of the path that leads to them. However many conversations share an
opening, a shard sends one row for it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coderank.llm.common import stored

#: A shard is closed at the end of the conversation with which it has this many turns.
SHARD_TURNS = 50_000

#: Ids of conversations that are written into one text together, at most.
LISTED_TOGETHER = 4096

NODE = "key binary, parent int, last int, depth long, conv_id long, n_convs long, n_chars long, inner boolean, ended array<long>"


def shard_nodes(conversations: list[tuple[int, list[bytes], list[int]]]) -> list[tuple]:
    """The nodes of some conversations' trie in depth-first order, as rows of ``NODE``.

    A conversation is its id, the checksums of its turns and their sizes; ids ascend. ``parent`` and ``last`` are the
    numbers of the node above and of the last node below.
    """
    holders: dict[tuple[int, bytes | None], int] = defaultdict(int)
    for number, (_, turns, _) in enumerate(conversations):
        for position, turn in enumerate([*turns, None]):
            holders[position, turn] |= 1 << number
    nodes: list[list] = []
    waiting = [((1 << len(conversations)) - 1, 0, b"", -1)]
    while waiting:
        members, depth, key, parent = waiting.pop()
        ended = members & holders.get((depth, None), 0)
        first_id, _, sizes = conversations[_lowest(members)]
        node = len(nodes)
        nodes.append([key, parent, node, depth, first_id, members.bit_count(), sizes[depth - 1] if depth else 0, members != ended,
                      [conversations[number][0] for number in _numbers(ended)]])
        rest = members ^ ended
        while rest:
            turn = conversations[_lowest(rest)][1][depth]
            child = rest & holders[depth, turn]
            rest ^= child
            waiting.append((child, depth + 1, hashlib.blake2b(key + turn, digest_size=16).digest(), node))
    for node in reversed(nodes[1:]):
        above = nodes[node[1]]
        above[2] = max(above[2], node[2])
    return list(map(tuple, nodes))


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _numbers(bits: int) -> Iterator[int]:
    """The numbers of the set bits, ascending."""
    octets = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), dtype=np.uint8)
    return iter(np.flatnonzero(np.unpackbits(octets, bitorder="little")).tolist())


def _shards(shard_turns: int, frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of each shard of a partition whose turns are in order."""
    names = [field.split(" ")[0] for field in NODE.split(", ")]
    shard = TaskContext.get().partitionId() << 32
    held: list[tuple[int, list[bytes], list[int]]] = []
    size = 0

    def closed() -> pd.DataFrame:
        nodes = pd.DataFrame(shard_nodes(held), columns=names)
        nodes.insert(0, "node", np.arange(len(nodes)))
        nodes.insert(0, "shard", shard)
        return nodes

    for frame in frames:
        for conv_id, turn, chars in zip(frame["conv_id"].tolist(), frame["turn_key"], frame["n_chars"].tolist()):
            if not held or held[-1][0] != conv_id:
                if size >= shard_turns:
                    yield closed()
                    shard, held, size = shard + 1, [], 0
                held.append((conv_id, [], []))
            if turn is not None:
                held[-1][1].append(turn)
                held[-1][2].append(int(chars))
            size += 1
    if held:
        yield closed()


def trie_parts(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of every shard's own trie, with the columns of ``NODE`` behind ``shard`` and ``node``."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("turn_key"),
        F.char_length(text).cast("long").alias("n_chars"))
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(known, allowMissingColumns=True)
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "turn_key").drop("turn")
    return dealt.mapInPandas(partial(_shards, shard_turns), f"shard long, node int, {NODE}")


def _summed(nodes: pd.DataFrame) -> pd.DataFrame:
    """What one shard adds to each of its nodes. A node counts in the shard of its smallest member only."""
    nodes = nodes.sort_values("node")
    parent, last = nodes["parent"].to_numpy(), nodes["last"].to_numpy()
    counts = (nodes["conv_id"] == nodes["first_id"]).to_numpy()
    children = np.bincount(parent[counts & (parent >= 0)], minlength=len(nodes))

    def below(values: np.ndarray) -> np.ndarray:
        own = np.where(counts, values, 0)
        total = np.cumsum(own)
        return total[last] - total + own

    first = nodes["first_id"].to_numpy()
    return pd.DataFrame({
        "key": nodes["key"], "conv_id": first, "depth": nodes["depth"],
        "parent_conv_id": pd.Series(first[parent], index=nodes.index, dtype="Int64").where(parent >= 0),
        "n_convs": nodes["all_convs"], "n_children": children, "n_leaves": below(~nodes["any_inner"].to_numpy()),
        "saved_tokens": below(((nodes["all_convs"] - 1) * nodes["n_chars"]).to_numpy())})


def trie_nodes(parts: DataFrame) -> DataFrame:
    """One row for each node of the whole trie, put together from :func:`trie_parts`.

    ``conv_id`` is the smallest conversation that passes through the node, so that ``(conv_id, depth)`` names it and
    ``parent_conv_id`` its parent. ``n_leaves`` counts the nodes without children below it, itself included, and
    ``saved_tokens`` the characters that need not be processed again if its subtree's shared turns are processed once.
    """
    same = Window.partitionBy("key")
    whole = parts.drop("ended").select("*", F.min("conv_id").over(same).alias("first_id"), F.sum("n_convs").over(same).alias("all_convs"),
                                       F.max("inner").over(same).alias("any_inner"))
    sums = whole.groupBy("shard").applyInPandas(_summed, "key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
                                                         "n_children long, n_leaves long, saved_tokens long")
    return sums.groupBy("key").agg(*(F.any_value(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id", "n_convs")),
                                   *(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")))


def _digests(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The checksum of each node's list, whose parts follow each other."""
    key = digest = None
    for frame in frames:
        done = []
        for own, ids in zip(frame["key"], frame["ids"]):
            if digest is None or own != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def end_digests(parts: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` of each node where conversations end: SHA-256 of their ids, ascending, parted by commas.

    A list can name a great part of all conversations, so it is read in stretches and never held whole.
    """
    ends = parts.select("key", F.explode("ended").alias("conv_id"))
    listed = ends.groupBy("key", F.floor(F.col("conv_id") / LISTED_TOGETHER).alias("stretch")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return listed.repartition("key").sortWithinPartitions("key", "stretch").drop("stretch").mapInPandas(_digests, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The trie of the conversations in ``turns`` ``(conv_id, turn, role, text)``, one row for each node.

    Each distinct sequence of first turns is a node, from the empty one, which all share. Turns are ordered by ``turn``,
    null first; those of equal ``turn`` by a checksum of role and text, so repeated rows are repeated turns. A null role
    or text is empty. ``conversations`` may name further ones in ``conv_id`` that have no turns. Rows without a
    ``conv_id`` belong to no conversation. Without conversations there are no nodes. Other columns are not read.
    """
    parts = stored(trie_parts(turns, conversations, shard_turns))
    nodes, ends = trie_nodes(parts), end_digests(parts)
    return nodes.join(ends, "key", "left").drop("key").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
