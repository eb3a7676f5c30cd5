"""Encoding and decoding equal the tokenizers library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from hopscope.llm import bpe

# Made up for the test: odd white space, controls, special-token names, long and repeated texts.
ODD = [None, "", " ", "  ", "\n", "a", " a", "a ", "a b", "a  b", "a \n b", "a\n\n\nb", "a\x1fb c", "a!\x1c\x1d b",
       "x  y", "x    y", "don't  we'll 's", "<|endoftext|>", "a  <|endoftext|> b<|endoftext|>c",
       "<|startoftext|> x", "é ́x", "ΣΣ OΣ", "\U0001f600 \U0001f600\U0001f600", "a\r\nb\tc\x0bd\x85e",
       "word " * 3000, "x" * 5000, "same text", "same text"]


def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice("ab'! \n\té 1\x1e") for _ in range(rng.randint(1, 40))) for _ in range(300)]
    return ODD + made


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_equals_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids, repr(text)
        assert found[i].n_tokens == len(ids)
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_digests(spark, scratch_dir):
    spark.createDataFrame([(7, "Two words")], "doc_id long, text string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    row = bpe.token_digests(spark, scratch_dir).first()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = library.encode("Two words", add_special_tokens=False).ids
    assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
