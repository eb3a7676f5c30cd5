"""The flagship search and its reports, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from hopscope.plans import hops
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["tiny_dir", "small_dir"])
def test_follower_hops_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = hops.follower_hops_from_user(spark, data_dir)
    assert_same_rows(df, data_dir, hops.FOLLOWER_HOPS_SQL, ["id", "dist", "color", "followers"])


@pytest.mark.parametrize("name,sql", [
    ("seed_state", hops.SEED_STATE_SQL),
    ("follower_adjacency_table", hops.FOLLOWER_ADJACENCY_SQL),
    ("hop_limited_reach", hops.HOP_LIMITED_REACH_SQL),
    ("distance_histogram", hops.DISTANCE_HISTOGRAM_SQL),
    ("unreachable_users", hops.UNREACHABLE_USERS_SQL),
    ("bfs_round_progress", hops.BFS_ROUND_PROGRESS_SQL),
    ("bfs_round_history", hops.BFS_ROUND_HISTORY_SQL),
    ("encode_result_lines", hops.ENCODE_RESULT_LINES_SQL),
])
def test_hop_reports_match_sql(spark, small_dir, name, sql):
    df = getattr(hops, name)(spark, small_dir)
    assert_same_rows(df, small_dir, sql)
