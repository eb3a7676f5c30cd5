"""Found spans equal a plain scan, and words that give an address away are found.

All names, addresses and numbers are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from hopscope.llm import private_data as pd

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "a@b.c_d@e.f", "a@b.c@d.e x@y", "é\U0001f600 me@mail.example.com, you@example.", "1.2.3.4.5.6.7.8", "256.1.1.1 000255.0.0.1",
    "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111 1111  1111 1111 0", "+1 (555) 010-4477 call", "+1 2 3", "+12345678901234567",
    "me@a.b" * 3, "4111111111111111 +44 20 7946 0018 8.8.8.8\nx@y.zz", "%@a-b.c-d.", "@", "+", "0000000000000000",
]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def good(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".") if kind == "ip"),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def slow(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if good(k, m[0])] for k, p in KINDS.items()}


def found_in(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    return docs, pd.find_private(docs.select("doc_id", "text"))


def test_entities_equal_a_plain_scan(spark):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice("ab1289.. -+@()_é\n") for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    texts += ["".join(rng.choice("0123456789 -") for _ in range(22)) for _ in range(1000)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, email int")
    for row in pd.find_entities(docs).collect():
        assert {k: [(s.start, s.end) for s in row[k]] for k in KINDS} == slow(texts[row.doc_id]), texts[row.doc_id]


def test_very_long_runs(spark):
    texts = ["a" * 2_000_000, "7" * 2_000_000, "a." * 500_000 + "@x", "a@b" + ".c" * 500_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: len(r.email) for r in pd.find_entities(docs).collect()} == {0: 0, 1: 0, 2: 0, 3: 1}


def test_revealing_words(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choice(["red", "blue", "green", "pale", "dark", "warm"]) for _ in range(n))
    texts = [f"{filler(4)} Quillon {filler(3)} q@mail.example.com {filler(4)}" for _ in range(8)]
    texts += ["write to unique words here z@mail.example.com or never"] * 8  # copies of one passage
    texts += [filler(12) for _ in range(200)] + ["Then Quilloné and Quillon, left"]
    docs, found = found_in(spark, texts)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    assert {w.value for r in rows.values() for w in r.word} == {"Quillon"}
    assert [(w.start, w.end) for w in rows[len(texts) - 1].word] == [(18, 25)]
    clean = {r.doc_id: r.text for r in pd.sanitise(docs, found).collect()}
    assert clean[len(texts) - 1] in ("Then Quilloné and , left", "Then Quilloné and <name>, left")
    assert "<email>" in clean[0] and "@" not in clean[0] and clean[100] == texts[100]


def test_query_columns(spark, scratch_dir):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for row in pd.private_spans(spark, scratch_dir).collect():
        spans = slow(TEXTS[row.doc_id])
        text = ",".join(f"{k}:{s}:{e}" for k in KINDS for s, e in spans[k])
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(len(spans[k]) for k in KINDS)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest() and row.spans == text


def test_empty_table(spark):
    assert found_in(spark, [])[1].count() == 0
