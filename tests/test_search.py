"""The search loop with frontiers too large to broadcast."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from hopscope.operators.search import PlacedEdges, hop_distances, row_bytes


def _above(plan: str, scan: str) -> list[str]:
    """Names of the operators between a scan and the join over it."""
    lines = plan.split("\n+- == Initial Plan ==")[0].splitlines()
    at = next(i for i, line in enumerate(lines) if re.search(scan, line))
    depth, names = len(lines[at]) - len(lines[at].lstrip(" :+-")), []
    for line in reversed(lines[:at]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            depth = indent
            if "Join" in line:
                return names
            names.append(line.strip(" :+-"))
    return names


def test_wide_round_moves_only_the_frontier(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.range(4000).select(
            F.when(F.col("id") < 1000, 1).otherwise(F.col("id") % 50 + 2).cast("bigint").alias("src"),
            (F.col("id") + 100).alias("dst"))
        placed = PlacedEdges(edges, [], per_slice=100)
        frontier = spark.range(1, 30).select("id", F.lit(0).alias("dist"))
        reached = placed.joined(frontier).select("f.id", "g.dst")
        expected = edges.where(F.col("src") < 30).select("src", "dst")
        assert sorted(map(tuple, reached.collect())) == sorted(map(tuple, expected.collect()))
        between = _above(reached._jdf.queryExecution().executedPlan().toString(), r"InMemoryTableScan \[src#\w+, dst#")
        assert between and not [name for name in between if "Exchange" in name or "Sort" in name]
        hub_tasks = placed.edges.where("src = 1").select(F.spark_partition_id()).distinct().count()
        assert hub_tasks > 1
        placed.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_wide_and_broadcast_rounds_agree(spark):
    edges = spark.createDataFrame(
        [("a", 1, 2), ("a", 2, 3), ("a", 1, 3), ("b", 1, 4), ("b", 4, 5), ("b", 5, 1), ("b", 5, None)],
        "graph string, src int, dst int")
    seeds = spark.createDataFrame([("a", 1, 0), ("b", 1, 0)], "graph string, id int, dist long")
    answers = [sorted(map(tuple, hop_distances(edges, seeds, keys=["graph"], edge_keys=["graph"],
                                               broadcast_rows=rows).distances.collect())) for rows in (0, 1000)]
    assert answers[0] == answers[1] == [("a", 1, 0), ("a", 2, 1), ("a", 3, 1), ("b", 1, 0), ("b", 4, 1), ("b", 5, 2)]


def test_row_size_counts_text(spark):
    df = spark.createDataFrame([("x" * 4000, 1), (None, 1)], "id string, dist long")
    assert [r[0] for r in df.select(row_bytes(df)).collect()] == [4032, 32]


def test_search_from_few_ids_needs_no_join_in_its_rounds(spark, monkeypatch):
    def joined(*_):
        raise AssertionError("a round scanned all edges row by row")

    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 3), (3, 1), (5, 1), (6, None), (3, 4)], "src long, dst long")
    seeds = spark.createDataFrame([(1, 3), (9, 3)], "id long, dist long")
    want = [hop_distances(edges, seeds, max_dist=most, broadcast_rows=1000) for most in (None, 4)]
    monkeypatch.setattr("hopscope.operators.search.FrontierJoin.joined", joined)
    for most, other in zip((None, 4), want, strict=True):
        found = hop_distances(edges, seeds, max_dist=most)
        assert sorted(map(tuple, found.distances.collect())) == sorted(map(tuple, other.distances.collect()))
        assert (found.level_sizes, found.first_level, found.rounds) == (other.level_sizes, other.first_level, other.rounds)
