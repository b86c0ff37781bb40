"""SimHash grouping against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import xxhash

from coderank.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_words_two_bits_apart_share_a_codeword():
    decode = simhash.near_codewords()
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    other = words ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
    near = [{}, {}]
    for side, values in enumerate((words, other)):
        for at, index in zip(*decode(values)):
            near[side].setdefault(at, set()).add(index)
    assert all(near[0][i] & near[1][i] for i in range(3000))
    assert max(map(len, near[0].values())) == 6


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    decode = simhash.near_codewords()
    rng = random.Random(2)
    for _ in range(60):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        keys = [set(np.concatenate([k for _, k in simhash.match_keys(np.array([x], dtype=np.uint64), decode)])) for x in (a, b)]
        assert keys[0] & keys[1]


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([2, 5, 40, 300]))
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 6])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\t".join(copy).upper())
    texts += [None, "", " \n", "É É", "é é", "one"]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bits string")).collect()
    bits = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r["doc_id"]: r["bits"] % (1 << 64) for r in found} == bits
    assert {r["doc_id"]: r["component_id"] for r in found} == plain_groups(bits)
    kept = simhash.keep_first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, bits string"))
    assert kept.columns == ["doc_id", "text", "bits"]
    assert {r["doc_id"] for r in kept.collect()} == set(plain_groups(bits).values())


def test_documents_without_an_id_stay(spark):
    rows = [(None, "one of a kind"), (None, "the same words"), (1, "the same words"), (2, "the same words")]
    kept = simhash.keep_first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, rows[:3]))


def test_large_group_is_passed_on_and_linked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 40)
    base = 0x0123456789ABCDEF
    near = [base] + [base ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(i)]
    rows = [(i, b) for i, b in enumerate(near)] + [(5000, base ^ (0xFFFFF << 40))]
    links = simhash._links(spark.createDataFrame(rows, "first_id long, bits long"))
    groups = {r["node"]: r["component"] for r in simhash.connected_components(links, "a", "b").collect()}
    assert groups == {i: 0 for i in range(len(near))}


def test_run_that_spans_frames_is_linked():
    frames = [pd.DataFrame({"key": [1, 2], "bits": [0, 0], "first_id": [1, 2]}),
              pd.DataFrame({"key": [2, 3], "bits": [1, 1], "first_id": [3, 4]})]
    found = pd.concat(simhash.links_by_key(frames, 100))
    assert found[["a", "b"]].to_numpy().tolist() == [[2, 3]]


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
