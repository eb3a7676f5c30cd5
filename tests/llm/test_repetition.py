"""Repetition counts equal brute force over all passages."""

from __future__ import annotations

import random
import re

from hopscope.llm import repetition


def slow(text, least=repetition.PASSAGE_WORDS):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    longest = [max([next((k for k in range(len(words)) if max(i, j) + k >= len(words) or words[i + k] != words[j + k]),
                         0) for j in range(len(words)) if j != i], default=0) for i in range(len(words))]
    cover = lambda least, size: len({p for i, m in enumerate(longest) if m >= least for p in range(i, i + size(m))})
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            cover(3, lambda m: 3), cover(least, lambda m: m), max(longest, default=0))


def test_counts(spark):
    # Made up for the test.
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a", "a a a a a a a", "x\n\nx\n \n x\nx", "# é|<> $\x1cb c", "a b " * 60]
    for _ in range(60):
        part = " ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 40)))
        texts.append(rng.choice([" ", "\n", "  "]).join([part, "q r s " * rng.randint(0, 4), part, part[:9]]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = {r.doc_id: r for r in repetition.judge(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:8] == slow(text), repr(text)
    assert not any(rows[i].kept for i in range(8))
    assert repetition.keep_good(docs).columns == docs.columns


def test_each_limit_rejects_texts_that_pass_the_base_rule(spark):
    def text(n_words, passage, times):
        # Made up for the test: words that occur once, and one passage several times.
        own = [f"w{i}" for i in range(n_words - passage * times)]
        step = len(own) // times
        return " ".join(" ".join([*(f"p{i}" for i in range(passage)), *own[k * step:(k + 1) * step if k < times - 1 else None]])
                        for k in range(times))

    texts = {"covered": text(300, 20, 4), "long": text(1000, 60, 2), "both": text(300, 60, 2), "neither": text(300, 20, 2)}
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    rows = dict(zip(texts, repetition.judge(docs).orderBy("doc_id").collect()))
    assert not any(r.base_failed for r in rows.values())
    assert {k: (r.n_words, r.n_covered_words, r.longest_repeat) for k, r in rows.items()} == {
        "covered": (300, 80, 20), "long": (1000, 120, 60), "both": (300, 120, 60), "neither": (300, 40, 20)}
    assert [k for k, r in rows.items() if r.kept] == ["neither"]


def test_empty_table(spark):
    assert repetition.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
