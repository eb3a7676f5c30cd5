"""Streaming jobs over the event feed, split into several files to make several batches."""

from __future__ import annotations

import os


from hopscope.plans import events as ev
from hopscope.streaming import follow_events as fe
from tests.oracle import assert_same_rows, rows_of_spark


def write_feed(spark, tiny_dir, folder, parts=3):
    """The sf0.001 feed copied into ``folder`` as several files, one per batch."""
    events = spark.read.parquet(f"{tiny_dir}/follow_events.parquet")
    for i, part in enumerate(events.randomSplit([1.0] * parts, seed=5)):
        part.write.parquet(f"{folder}/{i:02d}")
    return folder


def _read_batches(spark, path):
    return spark.read.parquet(path + "/batch=*")


def test_ingest_matches_batch_cleaning(spark, tiny_dir, scratch_dir):
    events = write_feed(spark, tiny_dir, f"{scratch_dir}/feed", parts=1) + "/*"
    q = fe.start_ingest(spark, events, f"{scratch_dir}/clean", f"{scratch_dir}/bad",
                        f"{scratch_dir}/ckpt")
    q.awaitTermination()
    got = _read_batches(spark, f"{scratch_dir}/clean")
    assert rows_of_spark(got) == rows_of_spark(ev.ingest_follow_events(spark, tiny_dir))
    assert rows_of_spark(fe.ingest_follow_events(spark, tiny_dir)) == rows_of_spark(got)
    bad = _read_batches(spark, f"{scratch_dir}/bad")
    raw = spark.read.parquet(f"{tiny_dir}/follow_events.parquet")
    assert bad.select("event_id").distinct().count() + got.count() == raw.select("event_id").distinct().count()
    # A restart finds nothing new and writes nothing twice.
    fe.start_ingest(spark, events, f"{scratch_dir}/clean", f"{scratch_dir}/bad",
                    f"{scratch_dir}/ckpt").awaitTermination()
    assert _read_batches(spark, f"{scratch_dir}/clean").count() == got.count()


def test_reach_updates_converge_to_batch_answer(spark, tiny_dir, scratch_dir):
    feed_dir = write_feed(spark, tiny_dir, os.path.join(scratch_dir, "feed"))
    reader_opts = dict(state_dir=f"{scratch_dir}/state", checkpoint_location=f"{scratch_dir}/ckpt")
    q = fe.start_reach_updates(spark, f"{tiny_dir}/follows.parquet", feed_dir + "/*", **reader_opts)
    q.awaitTermination()
    got = fe.latest_reach(spark, f"{scratch_dir}/state")
    assert_same_rows(got, tiny_dir, fe.reach_after_events_sql(ev.APPLY_EVENTS_SQL))
    assert_same_rows(fe.incremental_reach_updates(spark, tiny_dir), tiny_dir,
                     fe.reach_after_events_sql(ev.APPLY_EVENTS_SQL))


def test_hourly_stream_matches_batch(spark, tiny_dir, scratch_dir):
    feed_dir = write_feed(spark, tiny_dir, os.path.join(scratch_dir, "feed"), parts=1)
    q = fe.start_hourly_counts(spark, feed_dir + "/*", f"{scratch_dir}/hourly",
                               f"{scratch_dir}/ckpt")
    q.awaitTermination()
    got = rows_of_spark(spark.read.parquet(f"{scratch_dir}/hourly"))
    want = rows_of_spark(ev.follow_counts_hourly(spark, tiny_dir))
    # Windows still open when the feed ends are not final yet and are not emitted.
    assert got and got <= want
    assert len(want) - len(got) <= 3


def test_update_distances_after_additions_and_removals(spark):
    from hopscope.streaming.follow_events import distances_over, update_distances

    # A made-up graph: a chain 1-2-3-4-5 with a side branch 2-6-7.
    before = [(1, 2), (2, 3), (3, 4), (4, 5), (2, 6), (6, 7)]
    cases = [
        ([(1, 4)], []),            # a shortcut: 4 and 5 get closer
        ([(7, 5), (9, 1)], []),    # no shortcut, and a pair into the source
        ([(6, 5)], []),            # 5 gets closer through the branch
        ([], [(6, 7)]),            # removal on a shortest path: 7 is cut off
        ([], [(3, 2)]),            # removing a pair that was never there
        ([(5, 8)], [(2, 6)]),      # mixed batch
    ]
    schema = "src bigint, dst bigint"
    old_pairs = spark.createDataFrame(before, schema)
    old = distances_over(old_pairs, 1)
    for added, removed in cases:
        after_rows = sorted(set(before + added) - set(removed))
        after = spark.createDataFrame(after_rows, schema)
        changed = spark.createDataFrame([(a, b, True) for a, b in added]
                                        + [(a, b, False) for a, b in removed],
                                        "src bigint, dst bigint, now boolean")
        got = {r.id: r.dist for r in update_distances(after, changed, old, 1).collect()}
        want = {r.id: r.dist for r in distances_over(after, 1).collect()}
        assert got == want, (added, removed)


# Made-up events: (event_id, src, dst, action, event_time, ingested_at, client).
def _feed(spark, folder, files):
    for k, rows in enumerate(files):
        (spark.createDataFrame(rows, "event_id long, src long, dst long, action string, event_time string, "
                                     "ingested_at string, client string")
         .selectExpr("event_id", "src", "dst", "action", "cast(event_time as timestamp_ntz) event_time",
                     "cast(ingested_at as timestamp_ntz) ingested_at", "client")
         .write.parquet(f"{folder}/{k}"))


def _event(number, hour, src=1, dst=2, action="follow"):
    time = f"2026-10-01 {hour:02d}:00:00"
    return (number, src, dst, action, time, time, "web")


def test_ingest_keeps_events_of_a_late_file(spark, scratch_dir):
    feed, files = f"{scratch_dir}/feed", [[_event(1, 9), _event(9, 9, action="block")], [_event(2, 3), _event(1, 9)],
                                          [_event(3, 10), _event(9, 9, action="block"), _event(2, 3)]]
    for k in range(3):
        _feed(spark, f"{feed}/{k}", [files[k]])
        fe.start_ingest(spark, f"{feed}/*/*", f"{scratch_dir}/clean", f"{scratch_dir}/bad",
                        f"{scratch_dir}/ckpt").awaitTermination()
    assert sorted(r.event_id for r in _read_batches(spark, f"{scratch_dir}/clean").collect()) == [1, 2, 3]
    assert [r.event_id for r in _read_batches(spark, f"{scratch_dir}/bad").collect()] == [9]


def test_reach_survives_a_stop_and_ties_across_batches(spark, scratch_dir, monkeypatch):
    follows = f"{scratch_dir}/follows"
    spark.createDataFrame([(1, 3, None)], "src long, dst long, since timestamp_ntz").write.parquet(follows)
    run = lambda: fe.start_reach_updates(spark, follows, f"{scratch_dir}/feed/*/*", f"{scratch_dir}/state",
                                         f"{scratch_dir}/ckpt").awaitTermination()
    _feed(spark, f"{scratch_dir}/feed/0", [[_event(5, 1, 1, 2, "unfollow")]])
    run()
    # The tie on event time goes to the greater id, though its action sorts first.
    _feed(spark, f"{scratch_dir}/feed/1", [[_event(6, 1, 1, 2), _event(7, 2, 3, 4)]])
    write = fe._write_once

    def stop(df, path):
        if "/dist/" in path:
            raise RuntimeError("stopped between the two writes")
        write(df, path)

    monkeypatch.setattr(fe, "_write_once", stop)
    try:
        run()
    except Exception as stopped:
        assert "stopped between" in str(stopped)
    monkeypatch.setattr(fe, "_write_once", write)
    run()
    assert dict(fe.latest_reach(spark, f"{scratch_dir}/state").collect()) == {1: 0, 2: 1, 3: 1, 4: 2}
