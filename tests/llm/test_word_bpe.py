"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from coderank.llm import word_bpe


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


def expected(library: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = library.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, dtype="<u4").tobytes(), library.decode(ids, skip_special_tokens=False)


#: Made up for the test: special tokens, odd white space, letters that change when lowered, and marks to compose.
ODD = [None, "", " ", "\n\t ", "a", "It's I'LL we'd 's 'S", "<|endoftext|>", "a<|endoftext|>B <|startoftext|><|endoftext|>",
       "<|ENDOFTEXT|>", "ΑΣ ΣΑΣ. İI ǅ ß ẞ", "é ́a ẛ̣ Å", "x\x1cy\x1d z\x1e", "a\u0085b c d​e",
       "12345 1/2 ½ ²", "漢字かな ไทย 🎉🎉 👩‍👩‍👧", "...!!!" * 40, "\x00\x00", "snake_case_name(x)[0]"]


def test_ids_and_texts_equal_the_library(library):
    rng = random.Random(3)
    alphabet = "aaabetxs' .\n0é́Σ漢\x1f"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(1000)]
    with open(tokenizer_file(), encoding="utf-8") as file:
        description = file.read()
    encoded, names = word_bpe.WordBpe(description).encode(texts), word_bpe.token_names(description)
    assert [(ids, word_bpe.decode(ids, names)) for ids in encoded] == [expected(library, text) for text in texts]


def test_very_long_words_equal_the_library(library):
    rng = random.Random(4)
    with open(tokenizer_file(), encoding="utf-8") as file:
        bpe = word_bpe.WordBpe(file.read())
    words = ["".join(rng.choices(letters, k=size)) for letters in ("a", "ab", "etaoinshr", "é漢a") for size in (199, 200, 1000, 30_000)]
    assert bpe.encode(words) == [expected(library, word)[0] for word in words]
    million = "".join(rng.choices("etaoinshrdlu", k=1_000_000))
    assert len(bpe.encode([million])[0]) // 4 == len(library.encode(million, add_special_tokens=False).ids)


def test_forgotten_words_are_learnt_again(library, monkeypatch):
    monkeypatch.setattr(word_bpe, "REMEMBERED", 3)
    with open(tokenizer_file(), encoding="utf-8") as file:
        bpe = word_bpe.WordBpe(file.read())
    texts = ["one two", "three four five", "one six", "seven eight two nine", "one two three <|endoftext|>"]
    assert [bpe.encode([text])[0] for text in texts] == [expected(library, text)[0] for text in texts]


def test_whole_table(spark, library, small_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = word_bpe.document_token_ids(spark, small_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        ids, text = expected(library, texts[row["doc_id"]])
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_odd_rows_and_clashing_columns(spark, library):
    rows = [(i % 5 or None, text, "kept") for i, text in enumerate(ODD * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    found = word_bpe.with_decoded_text(word_bpe.with_token_ids(docs, tokenizer_file()), tokenizer_file(), text="again").collect()
    assert sorted((str(r["text"]), bytes(r["ids"]), r["again"], r["decoded"]) for r in found) == sorted(
        (str(text), *expected(library, text), "kept") for text in ODD * 2)
    empty = word_bpe.with_token_ids(docs.limit(0), tokenizer_file())
    assert empty.count() == 0 and "ids" in empty.columns
