"""Removed lines equal a comparison of all lines with all earlier ones."""

from __future__ import annotations

import random
import re

from hopscope.llm import line_dedup


def slow(texts):
    earlier, gone = [], {}
    for i, text in enumerate(texts):
        for k, line in enumerate(text.split("\n") if text is not None else []):
            words = re.findall(r"[^\x20\x09-\x0D]+", line)
            runs = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))}
            if words:
                if any(len(runs & e) >= 0.8 * len(runs | e) for e in earlier):
                    gone.setdefault(i, []).append(k)
                earlier.append(runs)
    return gone


def test_all_pairs(spark):
    rng = random.Random(11)  # made up for the test
    words = [f"w{i}" for i in range(300)] + ["é", "#"]
    bases = [[rng.choice(words) for _ in range(rng.randint(4, 70))] for _ in range(25)]
    bases.append(["a"] * 30)

    def line():
        made = list(rng.choice(bases)) if rng.random() < 0.7 else [rng.choice(words) for _ in range(rng.randint(0, 30))]
        for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
            if made:
                made[rng.randrange(len(made))] = rng.choice(words)
        return rng.choice([" ", "  "]).join(made)

    texts = [None, "", "\n\n", "the same five words here", "the same five words here", *("\n".join(
        line() for _ in range(rng.randint(1, 12))) for _ in range(120))]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, line int").repartition(3)
    want = slow(texts)
    assert {r.doc_id: r.removed for r in line_dedup.removed_lines(docs).collect()} == {
        i: want.get(i, []) for i in range(len(texts))}
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    for row in cleaned.collect():
        text, gone = texts[row.doc_id], want.get(row.doc_id, [])
        assert row.text == (text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone))


def test_copies_of_short_lines_go(spark):
    # Made up for the test.
    texts = ["Read more\n\nShare", "Share\nRead  more\nRead more now\n", "more Read\nRead\nmore\n\n a b c d\na b c d e\na b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.removed for r in line_dedup.removed_lines(docs).collect()} == {0: [], 1: [0, 1], 2: [6]}


def test_empty_table(spark):
    assert line_dedup.removed_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
