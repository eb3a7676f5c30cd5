"""Clusters equal a plain integer version, odd vectors included."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from hopscope.llm import centroids as ct

DIM = 4
SCHEMA = "vec_id long, embedding array<float>, distance int, cluster string"


def slow(rows, clusters, rounds):
    kept = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), i, [math.floor(1024 * x) for x in v]) for i, v in rows
                  if v and len(v) == DIM and all(x is not None and math.isfinite(x) for x in v))
    middle = [v for _, _, v in kept[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))
    for _ in range(rounds):
        groups = {}
        for _, _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        middle = [[sum(x) // len(x) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(middle)]
    return middle, {i: near(v)[::-1] for _, i, v in kept}


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_same_as_plain_version(spark, rounds):
    rng = random.Random(5)
    # Made up for the test: eighths are exact as floats, and repeated vectors leave clusters empty.
    rows = [(i, [rng.randint(-9, 9) / 8 for _ in range(DIM)]) for i in range(300)] + [(1000 + i, [0.5] * DIM) for i in range(200)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 3), (2003, [1.0, None, 1.0, 1.0]), (2004, [math.nan] * DIM), (2005, [math.inf] * DIM)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(5)
    found = ct.cluster_vectors(table, clusters=12, rounds=rounds, dimensions=DIM)
    middle, assigned = slow(rows, 12, rounds)
    assert found.centroids == middle
    assert {r.vec_id: (r.cluster, r.distance) for r in found.assigned.collect()} == assigned


def test_huge_components_and_few_vectors(spark):
    table = spark.createDataFrame([(1, [3e38, 0.0, 0.0, 0.0], 0, ""), (2, [-3e38, 0.0, 0.0, 0.0], 0, "")], SCHEMA)
    found = ct.cluster_vectors(table, clusters=8, rounds=3, dimensions=DIM)
    assert sorted(c[0] for c in found.centroids) == [-ct.LARGEST, ct.LARGEST]
    assert [r.distance for r in found.assigned.collect()] == [0, 0]


def test_query_totals(spark, scratch_dir):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(64)]) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = ct.vectors_by_cluster(spark, scratch_dir).collect()
    assert len(found) == 60 and {r.inertia for r in found} == {sum(r.distance for r in found)}
    for row in found:
        assert row.cluster_inertia == sum(r.distance for r in found if r.cluster == row.cluster)


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert ct.vectors_by_cluster(spark, scratch_dir).count() == 0
