"""Saved-state readers and operators, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from hopscope.plans import saved_searches as ss
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name,sql", [
    ("parse_saved_state", ss.PARSED_STATE_SQL.replace(
        "SELECT search_id, path, line_no,\n       CASE", "SELECT search_id, path, line_no,\n       CASE")),
    ("encode_state_lines", ss.ENCODE_STATE_SQL),
    ("frontier_vertices", ss.FRONTIER_SQL),
    ("expand_frontier", ss.EXPAND_SQL),
    ("settle_frontier", ss.SETTLE_SQL),
    ("bfs_step", ss.BFS_STEP_SQL),
    ("color_counts", ss.COLOR_COUNTS_SQL),
    ("state_fingerprint", ss.STATE_FINGERPRINT_SQL),
    ("edges_from_checkpoint", ss.EDGES_FROM_CHECKPOINT_SQL),
])
@pytest.mark.parametrize("which", ["tiny_dir", "small_dir"])
def test_saved_state_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(ss, name)(spark, data_dir), data_dir, sql)


def test_malformed_lines_partition_the_visible_lines(spark, small_dir):
    sql = ("SELECT search_id, path, line_no, line FROM (" + ss.MALFORMED_STATE_SQL + ")")
    assert_same_rows(ss.malformed_saved_state(spark, small_dir), small_dir, sql)
