"""Token counts and packed pieces against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from coderank.llm import packing, token_counts


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(small_dir, spark) -> list[str | None]:
    rng = random.Random(5)
    texts = [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    texts += [None, "", " ", "a", "  two  spaces ", "x \n y\n\n z ", "tab\t tab", "aaaaaaaaaaaaa aaaa", "it's I'LL we'd 's",
              "<|endoftext|>", "a<|endoftext|>b <|endoftext|>", "<|startoftext|> x", "é ü 漢字    x 🎉🎉 é ́a",
              "12345 1/2 ½ ²", "\x1c\x1d a \x85b", "..." * 50, "ab" * 3000, "İI ΑΣ ς"]
    alphabet = "aab e'st\n\t .,0٣é"
    return texts + ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(400)]


def test_counts_equal_the_library(spark, small_dir):
    texts = odd_texts(small_dir, spark)
    library = Tokenizer.from_file(tokenizer_file(token_counts.TOKENIZER))
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = token_counts.token_counts(docs, tokenizer_file(token_counts.TOKENIZER)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == expected


def test_every_token_lies_in_one_piece_of_a_full_sequence(spark, small_dir):
    texts = odd_texts(small_dir, spark)
    library = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(3)
    pieces = packing.pack(docs, tokenizer_file(packing.TOKENIZER)).collect()
    after, sequences = defaultdict(int), defaultdict(int)
    for piece in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids[piece["doc_id"]]
        assert piece["start"] == after[piece["doc_id"]] and piece["doc_tokens"] == len(own)
        after[piece["doc_id"]] += piece["length"]
        cut = own[piece["start"]:piece["start"] + piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(cut, dtype="<u4").tobytes())
    assert after == {i: len(own) for i, own in ids.items()}
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == sequences[piece["sequence_id"]]
        sequences[piece["sequence_id"]] += piece["length"]
    assert all(n <= 2048 and n.bit_count() == 1 for n in sequences.values())


def test_parts_of_words_are_merged_once():
    with open(tokenizer_file(packing.TOKENIZER), encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    model, merged = words.model, []

    class Watched:
        def tokenize(self, symbols: str) -> list:
            merged.append(symbols)
            return model.tokenize(symbols)

    words.model = Watched()
    texts = ["née née, Née.", "née! plain plain, <|endoftext|>née"]
    assert words.encode(texts) == [np.array(words.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert len(merged) == len(set(merged)) == 5


def test_filling_is_the_closest_of_all():
    rng = random.Random(6)
    for _ in range(200):
        pieces = rng.choices(range(1, 40), k=rng.randrange(1, 9))
        taken = packing.closest_filling({n: pieces.count(n) for n in pieces}, 50)
        sums = [sum(c) for k in range(len(pieces) + 1) for c in combinations(pieces, k)]
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= 50)
        assert all(k <= pieces.count(n) for n, k in taken.items())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, tokenizer_file(packing.TOKENIZER)).count() == 0
    assert token_counts.token_counts(docs, tokenizer_file(token_counts.TOKENIZER)).count() == 0


def test_documents_without_an_id_leave_other_ids_whole(spark):
    large = 1152921504606846977
    docs = spark.createDataFrame([(None, "one"), (large, "two " * 3000), (large, None)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack(docs, tokenizer_file(packing.TOKENIZER)).collect()
    assert {p["doc_id"] for p in pieces} == {None, large}
    assert sum(p["length"] for p in pieces) == 2 + 3001 + 1
