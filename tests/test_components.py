"""Components equal those of a plain union-find."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hopscope.operators import components
from hopscope.operators.components import connected_components, with_values
from hopscope.plans.network import islands_of


def union_find(edges):
    up = {}

    def root(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            up[high] = low
    return {x: root(x) for x in list(up)}


CHAIN = [(i, i + 1) for i in range(40)]
MADE = random.Random(3)
CASES = {
    "none": [],
    "odd": [(1, 1), (None, 2), (3, None), (5, 4), (4, 5), (4, 5)],
    "chain": CHAIN,
    "hub": [(99, i) for i in range(50)],
    "random": [(MADE.randrange(200), MADE.randrange(200)) for _ in range(120)],
}


@pytest.mark.parametrize("name", CASES)
def test_components(spark, name):
    edges = spark.createDataFrame(CASES[name], "a long, b long")
    rows = connected_components(edges).collect()
    assert len({r.id for r in rows}) == len(rows)
    assert {r.id: r.component for r in rows} == union_find(CASES[name])


@pytest.mark.parametrize("name", ["hub", "random"])
def test_components_with_few_rows_per_key(spark, monkeypatch, name):
    monkeypatch.setattr(components.with_values, "__defaults__", (3,))
    rows = connected_components(spark.createDataFrame(CASES[name], "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == union_find(CASES[name])
    assert len(rows) == len(union_find(CASES[name]))


def test_rows_of_one_key_are_dealt_over_tasks(spark):
    rows = spark.range(2000).selectExpr("IF(id < 1900, 7, id) AS a", "id AS b")
    values = rows.groupBy("a").agg(F.max("b").alias("value"), F.count(F.lit(1)).alias("n"))
    found = with_values(rows, values.hint("merge"), "a", "b", most=100).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = found.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.a, r.b, r.value) for r in got) == sorted((7, b, 1899) if b < 1900 else (b, b, b) for b in range(2000))
    assert max(Counter(r.task for r in got).values()) < 1000


def test_islands(spark):
    # Made-up follows: a chain, a repeat, a self-loop and a user without followers.
    rows = [(1, 2), (3, 2), (3, 2), (7, 7), (8, None), (9, 10)]
    found = islands_of(spark.createDataFrame(rows, "src long, dst long")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 1), (8, 8, 1), (9, 9, 2), (10, 9, 2)}
    assert len(found) == 7
