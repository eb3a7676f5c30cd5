"""Snapshot shape, degrees and celebrity reach, checked against DuckDB statements."""

from __future__ import annotations

import re

import pytest

from hopscope.plans import network as nw
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name,sql", [
    ("graph_summary", nw.GRAPH_SUMMARY_SQL),
    ("duplicate_edges", nw.DUPLICATE_EDGES_SQL),
    ("follower_only_vertices", nw.FOLLOWER_ONLY_SQL),
    ("user_degrees", nw.USER_DEGREES_SQL),
    ("degree_distribution", nw.DEGREE_DISTRIBUTION_SQL),
    ("top_followed_users", nw.TOP_FOLLOWED_SQL),
    ("mutual_follows", nw.MUTUAL_FOLLOWS_SQL),
    ("hot_user_reach", nw.HOT_USER_REACH_SQL),
    ("hot_user_distance_histogram", nw.HOT_USER_HISTOGRAM_SQL),
    ("approx_reach_size", nw.APPROX_REACH_SIZE_SQL),
    ("reverse_reach_to_user", nw.REVERSE_REACH_SQL),
])
def test_network_matches_sql(spark, small_dir, name, sql):
    assert_same_rows(getattr(nw, name)(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("hub_followers", [nw.HUB_FOLLOWERS, 20, 3])
def test_two_hop_audience_any_hub_threshold(spark, small_dir, hub_followers):
    follows = spark.read.parquet(f"{small_dir}/follows.parquet")
    assert_same_rows(nw.two_hop_counts(follows, hub_followers), small_dir, nw.TWO_HOP_SQL)


def test_two_hop_paths_are_shuffled_once(spark):
    rows = [(1, i) for i in range(2, 30)] + [(i, i + 1) for i in range(2, 30)]
    counts = nw.two_hop_counts(spark.createDataFrame(rows, "src long, dst long"), 5)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(v#" in plan
    assert not re.search(r"hashpartitioning\(u#\d+L?, v#", plan)
    assert {r.id: r.within_2 for r in counts.collect()}[2] == 2
