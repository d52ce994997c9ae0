"""Tokens must equal those of the tokenizers library on the same vocabulary file."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from txrisk.llm.bpe import WordBpe, bpe_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " \n\t", "Hello  World's 123 ünï\n", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "ΑΣ ΣΑΣ İstanbul é",
    "a" * 5000, "ab" * 3000, "日本語のテキスト 🙂🙂 \x00\x1c\x85​﻿½²", "x-=+" * 400, "mississippi banana bananas anananas",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_matches_library_on_random_words(library):
    with open(PATH, encoding="utf-8") as file:
        coder = WordBpe(file.read())
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("aabcdehinorstéß'1 ", k=rng.randint(1, 30))) for _ in range(50)) for _ in range(100)]
    for text, (ids, decoded) in zip(texts, coder.encode_batch(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == library.decode(want, skip_special_tokens=False)


def test_column_values(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "text AS ids", "1 AS n_tokens")
    got = {r.doc_id: r for r in bpe_tokens(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (got[i].ids, got[i].decoded, got[i].n_tokens) == (ids, decoded, len(ids)), text
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table(spark):
    assert bpe_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
