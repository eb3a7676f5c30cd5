"""Fingerprints and components equal a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from hopscope.llm import simhash
from tests.test_components import union_find


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    # Made up for the test.
    rng = random.Random(1)
    base = [rng.choice(["the", "A", "Éa", "of", "ox", "by"]) + str(rng.randrange(50)) for _ in range(400)]
    texts = [None, "", " \n", "one", "one two", "a b c", "A b\tc", " ".join(base), " ".join(base)]
    texts += [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 400, 20)]
    texts += ["\x1ca b", "a b c d"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, bits int")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints
    edges = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = union_find(edges)
    assert {i: r.component_id for i, r in rows.items()} == {i: want.get(i, i) for i in range(len(texts))}
    assert simhash.keep_first(docs).columns == docs.columns


def test_links_keep_components_whole(spark):
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [s ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)))
             for s in seeds for _ in range(6)]
    bits = sorted({int(x) for x in flips})
    rows = [(i, int(np.uint64(b).view(np.int64))) for i, b in enumerate(bits)]
    links = simhash.near_links(spark.createDataFrame(rows, "id long, bits long")).collect()
    assert all((bits[r.a] ^ bits[r.b]).bit_count() <= 3 for r in links)
    edges = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 3]
    assert union_find([(r.a, r.b) for r in links]) == union_find(edges)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
