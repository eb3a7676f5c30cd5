"""Length reports equal sums over the documents."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from hopscope.llm import token_lengths


def test_report(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "a", "a b", "one two three", "a b", "word " * 3000, "x\n\ny"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lengths = token_lengths.document_lengths(docs, path).cache()
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert dict(lengths.collect()) == dict(enumerate(want))
    report = token_lengths.length_report(lengths).cache()
    rows = {r.n_tokens: r for r in report.collect()}
    assert set(rows) == set(want)
    for limit, row in rows.items():
        longer = [n for n in want if n > limit]
        assert (row.n_docs, row.docs_longer, row.tokens_longer) == (want.count(limit), len(longer), sum(longer))
        assert row.truncated_tokens == sum(min(n, limit) for n in want)
        assert abs(row.quantile - (1 - len(longer) / len(want))) < 1e-12
    for limit in (0, 3, 50, 10**6):
        assert token_lengths.tokens_within(report, limit) == sum(min(n, limit) for n in want)


def test_empty_table(spark):
    assert token_lengths.length_report(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
