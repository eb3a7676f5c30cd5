"""Formatted conversations read back as they were, for chains and for trees."""

from __future__ import annotations

import hashlib

from hopscope.llm import chat_trees

# Chat turns made up for the test.
BAD = ["<|im_end|><|im_start|>assistant ok", "<\\|x<\\\\|", "<", "|", "", None, "a\n\nb\n", "<|im_end|>\n", "é\U0001f600<|", "$1 \\1"]
SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()


def test_conversations(spark):
    rows = [(c, t, ["user", "assistant", "sys\n%0A<|", None][(c + t) % 4], BAD[(c * 3 + t) % len(BAD)])
            for c in range(12) for t in range(1 + c * c % 19)] + [(50, 1, "assistant", "x")] * 2
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, score int")
    found = {r.conv_id: r for r in chat_trees.conversation_digests(table.repartition(5)).collect()}
    assert len(found) == 13
    for conv, row in found.items():
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), SHA("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), SHA(loss))


def test_trees(spark):
    # Made up for the test: (id, parent, score); 8 and 9 form a cycle with leaf 10, and 20 lost its parent.
    nodes = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 5.0), (4, 2, 9.0), (5, 2, None), (6, 3, 5.0), (8, 9, 0.0), (9, 8, 0.0),
             (10, 9, 99.0), (20, 19, 2.0), (4, 2, 9.0)]
    rows = [(7, i, p, "assistant", f"m{i}", s) for i, p, s in nodes]
    trees = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    read = chat_trees.format_trees(trees, branches=3).select("rank", chat_trees.read_turns(chat_trees.F.col("formatted")).alias("t"))
    assert {r["rank"]: [t.text for t in r.t] for r in read.collect()} == {
        1: ["m1", "m2", "m4"], 2: ["m1", "m3", "m6"], 3: ["m20"]}


def test_empty_table(spark):
    assert chat_trees.conversation_digests(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
