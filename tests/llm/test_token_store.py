"""Stored tokens come back whole, in order, and one by one."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from hopscope.llm import token_store


def test_round_trip(spark, scratch_dir):
    rng = np.random.default_rng(1)
    texts = {i: rng.integers(0, [200, 60_000, 2**32][i % 3], n).tolist()
             for i, n in zip(range(90, 0, -7), [0, 1, 2, 7, 8, 9, 600, 5000, 70_000, 3, 0, 4, 513])}
    rows = [(i, np.array(x, "<u4").tobytes(), 0) for i, x in texts.items()] + [(1000, None, 0)]
    encoded = spark.createDataFrame(rows, "doc_id long, ids binary, part int").repartition(4)
    path = f"{scratch_dir}/store"
    token_store.write_tokens(encoded, path, end_id=2)
    texts[1000] = []
    start = 0
    found = {r.doc_id: r for r in token_store.read_tokens(spark, path).collect()}
    for i in sorted(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == texts[i] + [2]
        assert (found[i].start, found[i].n_tokens) == (start, len(texts[i]) + 1)
        start += len(texts[i]) + 1
    stored = spark.read.parquet(path).collect()
    assert sorted(i for row in stored for i in row.doc_ids) == sorted(texts)
    for row in stored:
        for doc_id in row.doc_ids:
            ids = texts[doc_id] + [2]
            for at in {*range(min(600, len(ids))), *rng.integers(0, len(ids), 50).tolist()}:
                assert token_store.token_at(row, doc_id, at) == ids[at]


def test_rows_of_few_tokens_and_no_end(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_store, "ROW_TOKENS", 10)
    ids = [[7] * 4, [], [1, 300, 7], [9] * 25, [], [5, 5], []]
    rows = [(i, np.array(x, "<u4").tobytes()) for i, x in enumerate(ids)] + [(3, np.array([9] * 25, "<u4").tobytes())]
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1), f"{scratch_dir}/store")
    found = token_store.read_tokens(spark, f"{scratch_dir}/store").orderBy("doc_id", "start").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == [*ids[:4], ids[3], *ids[4:]]
    assert [r.start for r in found] == [0, 4, 4, 7, 32, 57, 57, 59]


def test_checksums_of_stored_documents(spark, tiny_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in token_store.stored_token_checksums(spark, tiny_dir).collect()}
    assert found.keys() == texts.keys()
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2], "<u4")
        assert found[i][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, scratch_dir):
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, ids binary"), f"{scratch_dir}/store")
    assert token_store.read_tokens(spark, f"{scratch_dir}/store").count() == 0
