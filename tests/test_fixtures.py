"""Hand-traced expectations on small graphs built by the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from hopscope.plans import edge_files as ef
from hopscope.plans import hops
from hopscope.sources import state_text

# The five-user sample graph: 1->2 1->4 2->3 2->4 3->5 4->3 4->2 4->5 5->3 5->1.
SAMPLE = [("1", "2"), ("1", "4"), ("2", "3"), ("2", "4"), ("3", "5"), ("4", "3"), ("4", "2"),
          ("4", "5"), ("5", "3"), ("5", "1")]

# Per round from user 1: id -> (dist, colour).
SAMPLE_ROUNDS = [
    {"1": (0, "GRAY"), "2": (None, "WHITE"), "3": (None, "WHITE"), "4": (None, "WHITE"), "5": (None, "WHITE")},
    {"1": (0, "BLACK"), "2": (1, "GRAY"), "3": (None, "WHITE"), "4": (1, "GRAY"), "5": (None, "WHITE")},
    {"1": (0, "BLACK"), "2": (1, "BLACK"), "3": (2, "GRAY"), "4": (1, "BLACK"), "5": (2, "GRAY")},
    {"1": (0, "BLACK"), "2": (1, "BLACK"), "3": (2, "BLACK"), "4": (1, "BLACK"), "5": (2, "BLACK")},
]
SAMPLE_FOLLOWERS = {"1": ["2", "4"], "2": ["3", "4"], "3": ["5"], "4": ["2", "3", "5"], "5": ["1", "3"]}

# Distances to users 1..5 and rounds to completion, from each source.
SAMPLE_FROM = {
    "1": ([0, 1, 2, 1, 2], 3), "2": ([3, 0, 1, 1, 2], 4), "3": ([2, 3, 0, 3, 1], 4),
    "4": ([2, 1, 1, 0, 1], 3), "5": ([1, 2, 1, 2, 0], 3),
}

# Edge cases: a repeated edge, a self-loop, follower-only 3 and 8, and user 7 whom nobody reaches.
EDGE_CASES = [("1", "2"), ("1", "2"), ("1", "1"), ("1", "10"), ("2", "3"), ("10", "3"), ("7", "8"),
              ("7", "1")]


def _lines(spark, edges):
    rows = [("g", i + 1, f"{a}\t{b}") for i, (a, b) in enumerate(edges)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def _by_id(df):
    return {r.id: (r.dist, r.color) for r in df.collect()}


@pytest.mark.parametrize("source", sorted(SAMPLE_FROM))
def test_sample_graph_every_source(spark, source):
    lines = _lines(spark, SAMPLE)
    search = hops.search_from(ef.et.tab_edges(lines).select("src", "dst"), source)
    dist = {r.id: r.dist for r in search.distances.collect()}
    expected, rounds = SAMPLE_FROM[source]
    assert [dist[str(i)] for i in range(1, 6)] == expected
    assert search.rounds == rounds


def test_sample_graph_progress(spark):
    lines = _lines(spark, SAMPLE)
    search = hops.search_from(ef.et.tab_edges(lines).select("src", "dst"), "1")
    assert search.result.level_sizes == [1, 2, 2, 0]


def test_edge_cases_from_user_1(spark):
    got = _by_id(ef.text_search(_lines(spark, EDGE_CASES), "1"))
    assert got == {"1": (0, "BLACK"), "2": (1, "BLACK"), "3": (2, "BLACK"), "7": (None, "WHITE"),
                   "10": (1, "BLACK")}


def test_edge_cases_from_user_7(spark):
    rows = ef.text_search(_lines(spark, EDGE_CASES), "7")
    got = _by_id(rows)
    assert got == {"1": (1, "BLACK"), "2": (2, "BLACK"), "3": (3, "BLACK"), "7": (0, "BLACK"),
                   "8": (1, "BLACK"), "10": (2, "BLACK")}
    followers = {r.id: list(r.followers) for r in rows.collect()}
    assert followers["1"] == ["1", "10", "2", "2"]
    assert followers["3"] == [] and followers["8"] == []


@pytest.mark.parametrize("source", ["3", "99"])
def test_edge_cases_source_not_a_user(spark, source):
    with pytest.warns(UserWarning):
        got = _by_id(ef.text_search(_lines(spark, EDGE_CASES), source))
    assert got == {"1": (None, "WHITE"), "2": (None, "WHITE"), "7": (None, "WHITE"),
                   "10": (None, "WHITE")}


def test_numeric_ids_sort_numerically(spark):
    follows = spark.createDataFrame([(int(a), int(b), None) for a, b in EDGE_CASES],
                                    "src bigint, dst bigint, since timestamp")
    rows = {r.id: list(r.followers) for r in hops.follower_hops(follows, 1).collect()}
    assert rows[1] == [1, 2, 2, 10]


def test_declared_user_without_follower(spark):
    # A user exported with no follower still gets a row and can be a source.
    lines = spark.createDataFrame([("g", 1, "5\t"), ("g", 2, "6\t5")],
                                  "path string, line_no bigint, line string")
    assert _by_id(ef.text_search(lines, "5")) == {"5": (0, "BLACK"), "6": (None, "WHITE")}
    assert _by_id(ef.text_search(lines, "6")) == {"5": (1, "BLACK"), "6": (0, "BLACK")}


STATE_LINES = [
    ("/s/input-bfs/part-0", 1, "1\t0|GRIS|2,4", ("1", 0, "GRAY", ["2", "4"], 0)),
    ("/s/input-bfs/part-0", 2, "2\t2147483647|BLANCO|3,4", ("2", None, "WHITE", ["3", "4"], 0)),
    ("/s/output-bfs-3/part-0", 3, "2\t9223372036854775807|BLANCO|3,4", ("2", None, "WHITE", ["3", "4"], 3)),
    ("/s/output-bfs-3/part-0", 4, "3\t2|NEGRO|", ("3", 2, "BLACK", [], 3)),
    ("/s/state-4/part-1", 5, "3\t2|GRIS|null", ("3", 2, "GRAY", [], 4)),
    ("/s/state-4/part-1", 6, "x\t1|GRIS|a,,b,null,a", ("x", 1, "GRAY", ["a", "b", "a"], 4)),
]
BAD_STATE_LINES = ["", "no tab here", "1\tzero|GRIS|", "1\t1|GRAY|2", "1\t1|GRIS", "\t1|GRIS|2",
                   "1\t1|GRIS|2|3", "1\t 1|GRIS|2"]


def test_state_lines_parse(spark):
    rows = [(7, p, n, line) for p, n, line, _ in STATE_LINES]
    rows += [(7, "/s/state-4/part-2", 100 + i, line) for i, line in enumerate(BAD_STATE_LINES)]
    rows += [(7, "/s/output-bfs-3/_temporary/0/part-0", 1, "9\t0|GRIS|")]
    lines = spark.createDataFrame(rows, "search_id bigint, path string, line_no bigint, line string")
    parsed = {r.line_no: (r.id, r.dist, r.color, list(r.followers), r.round)
              for r in state_text.parse_state_lines(lines).collect()}
    assert parsed == {n: want for _, n, _, want in STATE_LINES}
    bad = sorted(r.line_no for r in state_text.malformed_state_lines(lines).collect())
    assert bad == [100 + i for i in range(len(BAD_STATE_LINES))]


def test_state_lines_round_trip(spark):
    rows = [(7, p, n, line) for p, n, line, _ in STATE_LINES]
    lines = spark.createDataFrame(rows, "search_id bigint, path string, line_no bigint, line string")
    parsed = state_text.parse_state_lines(lines)
    again = state_text.parse_state_lines(state_text.encode_state(parsed).join(
        lines.select("line_no", "path"), ["line_no", "path"]).select("search_id", "path", "line_no", "line"))
    first = {r.line_no: (r.id, r.dist, r.color, sorted(r.followers)) for r in parsed.collect()}
    second = {r.line_no: (r.id, r.dist, r.color, list(r.followers)) for r in again.collect()}
    assert first == second


def test_state_writer_rejects_unwritable_ids(spark, scratch_dir):
    state = spark.createDataFrame([("a,b", 0, "GRAY", ["c"])],
                                  "id string, dist bigint, color string, followers array<string>")
    with pytest.raises(Exception):
        state_text.write_state(state, f"{scratch_dir}/out")


def test_state_writer_one_sorted_file(spark, scratch_dir):
    import os

    state = spark.createDataFrame([("b", None, "WHITE", ["c", "a"]), ("a", 0, "GRAY", []),
                                   ("10", 1, "BLACK", ["a"])],
                                  "id string, dist bigint, color string, followers array<string>")
    state_text.write_state(state.repartition(3), f"{scratch_dir}/out")
    files = [f for f in os.listdir(f"{scratch_dir}/out") if f.startswith("part-")]
    assert len(files) == 1
    text = open(f"{scratch_dir}/out/{files[0]}").read().splitlines()
    assert text == ["10\t1|NEGRO|a", "a\t0|GRIS|", "b\t2147483647|BLANCO|a,c"]
    with pytest.raises(Exception):
        state_text.write_state(state, f"{scratch_dir}/out")


def test_edge_and_state_files(spark, scratch_dir):
    import os

    from hopscope.sources import edge_text

    folder = os.path.join(scratch_dir, "edges")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0"), "w") as out:
        out.write("".join(f"{a}\t{b}\n" for a, b in SAMPLE))
    edges = edge_text.read_edge_files(spark, folder, id_type="long")
    assert sorted((r.src, r.dst) for r in edges.collect()) == sorted((int(a), int(b)) for a, b in SAMPLE)
    with open(os.path.join(folder, "part-1"), "w") as out:
        out.write("7 8\n")
    with pytest.raises(Exception, match="malformed edge line 1"):
        edge_text.read_edge_files(spark, folder).collect()
    assert edge_text.read_edge_files(spark, folder, on_malformed="drop").count() == len(SAMPLE)
    assert edge_text.read_edge_files(spark, folder, dialect="whitespace").count() == len(SAMPLE) + 1

    run = os.path.join(scratch_dir, "bfs", "run-42", "output-bfs-2")
    os.makedirs(run)
    with open(os.path.join(run, "part-r-00000"), "w") as out:
        out.write("1\t0|NEGRO|2\n2\t1|GRIS|null\n3\t2147483647|BLANCO|\n")
    rows = {r.id: (r.search_id, r.round, r.dist, r.color, list(r.followers))
            for r in state_text.read_state_files(spark, os.path.join(scratch_dir, "bfs")).collect()}
    assert rows == {"1": (42, 2, 0, "BLACK", ["2"]), "2": (42, 2, 1, "GRAY", []),
                    "3": (42, 2, None, "WHITE", [])}
    kept = {r.id: list(r.followers) for r in state_text.read_state_files(
        spark, os.path.join(scratch_dir, "bfs"), drop_null_artifact=False).collect()}
    assert kept["2"] == ["null"]
    with pytest.raises(Exception, match="no number: null"):
        state_text.read_state_files(spark, os.path.join(scratch_dir, "bfs"), drop_null_artifact=False,
                                    id_type="long").collect()
    typed = state_text.read_state_files(spark, os.path.join(scratch_dir, "bfs"), id_type="long")
    assert {r.id: list(r.followers) for r in typed.collect()} == {1: [2], 2: [], 3: []}
