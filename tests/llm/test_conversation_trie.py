"""The trie of conversations against one built from all prefixes of all conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from coderank.llm import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def every_node(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    rows = []
    for path, own in members.items():
        below = [other for other in members if other[:len(path)] == path]
        ends = ",".join(str(conv_id) for conv_id in own if conversations[conv_id] == path)
        rows.append((own[0], len(path), members[path[:-1]][0] if path else None, len(own),
                     sum(len(other) == len(path) + 1 for other in below),
                     sum(not any(deeper[:-1] == other for deeper in members if deeper) for other in below),
                     sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [1, 7, 50_000])
def test_nodes_equal_those_of_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "LISTED_TOGETHER", 5)
    rng = random.Random(shard_turns)
    # Made-up turns of few kinds, so that conversations share openings, contain each other and are equal.
    kinds = [("user", "hi"), ("user", ""), ("", "user"), ("bot", "hé🎉"), ("bot", "well then")]
    conversations = {rng.randrange(-10, 10**12) if i % 3 else i: tuple(rng.choices(kinds, weights=[9, 1, 1, 3, 3], k=rng.randrange(6)))
                     for i in range(120)}
    rows = [(conv_id, turn or None, role or None, text or None, "x")
            for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(4)
    names = spark.createDataFrame([(conv_id,) for conv_id in conversations] * 2, "conv_id long")
    found = conversation_trie.conversation_trie(turns, names, shard_turns).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == every_node(conversations)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_trie.conversation_trie(spark.createDataFrame([], schema)).count() == 0
    # Made-up turns: without an id, repeated, and one conversation of very many turns.
    rows = [(None, 0, "user", "lost"), (1, 0, "user", "a"), (1, 0, "user", "a"), *((2, i, "user", "a") for i in range(20_000))]
    found = conversation_trie.conversation_trie(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 20_001
    shared = {r["depth"]: r["n_convs"] for r in found if r["depth"] < 5}
    assert shared == {0: 2, 1: 2, 2: 2, 3: 1, 4: 1}
    assert [r["saved_tokens"] for r in found if r["depth"] == 0] == [2]
