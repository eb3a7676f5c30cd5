"""Jobs that write their results: folders, single files, quarantines and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hopscope.plans import edge_files as ef
from hopscope.plans import hops
from hopscope.plans import saved_searches as ss
from hopscope.sources.state_text import encode_state, parse_state_lines, write_state
from tests.oracle import assert_same_rows, rows_of_spark


def _part_files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def test_history_restarts_from_every_round(spark, tiny_dir, scratch_dir):
    follows = spark.read.parquet(f"{tiny_dir}/follows.parquet")
    search = hops.search_from(follows, 1)
    path = os.path.join(scratch_dir, "history")
    hops.write_round_history(hops.round_history(search), path)
    assert sorted(os.listdir(path))[-1] == f"round={search.rounds}"
    final = rows_of_spark(hops.follower_hops(follows, 1).select("id", "dist", "color", "followers"))
    for k in range(search.rounds + 1):
        resumed = hops.resume_from_round(follows, path, k)
        assert rows_of_spark(resumed.select("id", "dist", "color", "followers")) == final, k


@pytest.mark.parametrize("source", [1, -5])
def test_search_resumed_from_all_rounds_together(spark, tiny_dir, source):
    sql = hops.SAVED_STATE_RESUME_SQL.replace("WHERE id = 1", f"WHERE id = {source}")
    assert_same_rows(hops.saved_state_resume_rows(spark, tiny_dir, source), tiny_dir, sql)


def test_prepare_job_writes_seeded_state(spark, tiny_dir, scratch_dir):
    lines = spark.read.parquet(f"{tiny_dir}/edge_lines.parquet")
    out, bad = os.path.join(scratch_dir, "input-bfs"), os.path.join(scratch_dir, "bad")
    state = ef.run_prepare(lines, "1", out, quarantine_path=bad)
    files = _part_files(out)
    assert len(files) == 1
    text = spark.read.text(out).select(F.col("value").alias("line"))
    back = parse_state_lines(text.select(F.lit(1).cast("bigint").alias("search_id"),
                                         F.lit(out + "/part-0").alias("path"),
                                         F.monotonically_increasing_id().alias("line_no"), "line"))
    assert rows_of_spark(back.select("id", "dist", "color", "followers")) == rows_of_spark(state)
    assert spark.read.parquet(bad).count() == ef.et.whitespace_malformed(lines).count()


def test_state_writer_one_file_per_search(spark, scratch_dir):
    state = spark.createDataFrame(
        [(1, "b", None, "WHITE", ["a"]), (1, "a", 0, "GRAY", ["b"]), (2, "z", 1, "BLACK", [])],
        "search_id bigint, id string, dist bigint, color string, followers array<string>")
    out = os.path.join(scratch_dir, "states")
    write_state(state.repartition(4), out, by="search_id")
    one = os.path.join(out, "search_id=1")
    files = _part_files(one)
    assert len(files) == 1
    assert open(os.path.join(one, files[0])).read().splitlines() == [
        "a\t0|GRIS|b", "b\t2147483647|BLANCO|a"]


def test_result_export_single_file(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "output-bfs")
    state = hops.follower_hops_from_user(spark, tiny_dir)
    hops.write_result(state, out, single_file=True)
    files = _part_files(out)
    assert len(files) == 1
    lines = open(os.path.join(out, files[0])).read().splitlines()
    assert sorted(lines) == sorted(r.line for r in hops.result_lines(state).collect())


def test_state_without_rounds_and_rerun_of_final_state(spark, scratch_dir):
    # Made-up saved lines whose folder names no round, and one line that cannot be read.
    lines = spark.createDataFrame([(1, "/saved/part-0", 1, "a\t0|GRIS|b"), (1, "/saved/part-0", 2, "b\t2147483647|BLANCO|c"),
                                   (1, "/saved/part-0", 3, "cut")], "search_id long, path string, line_no long, line string")
    assert ss.latest_round(parse_state_lines(lines)).count() == 2
    for _ in range(2):
        final = ss.run_fixpoint_job(spark, lines, f"{scratch_dir}/out", f"{scratch_dir}/final", f"{scratch_dir}/bad")
        assert {r.id: r.dist for r in final.collect()} == {"a": 0, "b": 1, "c": 2}
        assert spark.read.text(f"{scratch_dir}/final").count() == 3
        assert [r.line for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == ["cut"]


def test_fingerprint_of_ids_that_files_reject(spark, scratch_dir):
    state = spark.createDataFrame([(1, "a,b", 0, "GRAY", ["c"])],
                                  "search_id long, id string, dist long, color string, followers array<string>")
    assert encode_state(state, ["search_id"]).count() == 1
    assert encode_state(state, ["search_id"]).collect()[0].line.startswith("a,b")
    with pytest.raises(Exception):
        write_state(state.drop("search_id"), f"{scratch_dir}/rejected")
    write_state(spark.range(50).selectExpr("string(id) id", "0L dist", "'GRAY' color", "array('x') followers").repartition(4),
                f"{scratch_dir}/several", single_file=False)
    assert len([f for f in os.listdir(f"{scratch_dir}/several") if f.startswith("part-")]) > 1
    assert spark.read.text(f"{scratch_dir}/several").count() == 50
