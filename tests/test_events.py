"""Event cleaning, application to the snapshot and event reports, against DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque

import pytest

from hopscope.plans import events as ev
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("name,sql", [
    ("ingest_follow_events", ev.CLEAN_EVENTS_SQL),
    ("apply_follow_events", ev.APPLY_EVENTS_SQL),
    ("follows_as_of", ev.FOLLOWS_AS_OF_SQL),
    ("follow_counts_hourly", ev.HOURLY_COUNTS_SQL),
    ("late_follow_events", ev.LATE_EVENTS_SQL),
    ("top_gainers_daily", ev.TOP_GAINERS_SQL),
    ("orphan_unfollows", ev.ORPHAN_UNFOLLOWS_SQL),
    ("follow_history", ev.FOLLOW_HISTORY_SQL),
])
def test_events_match_sql(spark, small_dir, name, sql):
    assert_same_rows(getattr(ev, name)(spark, small_dir), small_dir, sql)


def test_upsert_is_idempotent(spark, tiny_dir, scratch_dir):
    follows = spark.read.parquet(f"{tiny_dir}/follows.parquet")
    events = spark.read.parquet(f"{tiny_dir}/follow_events.parquet")
    once = ev.upsert_follow_events(follows, events, f"{scratch_dir}/v1")
    twice = ev.upsert_follow_events(once, events, f"{scratch_dir}/v2")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_previous_action_spans_days(spark):
    # Made-up events of one pair over three days, and one of another pair.
    t = dt.datetime(2026, 9, 1, 23, 0)
    rows = [(1, 1, 2, "follow", t), (2, 1, 2, "unfollow", t + dt.timedelta(minutes=30)),
            (3, 1, 2, "unfollow", t + dt.timedelta(hours=2)), (4, 1, 2, "follow", t + dt.timedelta(days=2)),
            (5, 1, 2, "unfollow", t + dt.timedelta(days=2)), (6, 3, 4, "unfollow", t)]
    events = spark.createDataFrame(rows, "event_id bigint, src bigint, dst bigint, action string, "
                                         "event_time timestamp_ntz")
    prev = {r.event_id: r.prev for r in ev.previous_actions(events).collect()}
    assert prev == {1: None, 2: "follow", 3: "unfollow", 4: "unfollow", 5: "follow", 6: None}
    follows = spark.createDataFrame([(3, 4, None)], "src bigint, dst bigint, since timestamp_ntz")
    orphans = sorted(r.event_id for r in ev.orphan_unfollows_of(follows, events).collect())
    assert orphans == [3]


def test_open_periods_are_the_current_follows(spark, tiny_dir):
    periods = ev.follow_history(spark, tiny_dir)
    now = ev.apply_follow_events(spark, tiny_dir).select("src", "dst")
    still_open = periods.where("valid_to IS NULL").select("src", "dst")
    assert sorted(still_open.collect()) == sorted(now.collect())


def test_periods_of_one_pair(spark):
    # Made-up events: repeated follows and unfollows change nothing; equal times go by event id.
    t = [dt.datetime(2026, 9, day) for day in range(1, 9)]
    rows = [(1, 1, 2, "follow", t[0]), (2, 1, 2, "unfollow", t[1]), (3, 1, 2, "unfollow", t[2]), (5, 1, 2, "unfollow", t[3]),
            (4, 1, 2, "follow", t[3]), (6, 1, 2, "follow", t[5]), (7, 3, 3, "unfollow", t[0]), (8, 3, 3, "follow", t[1])]
    events = spark.createDataFrame(rows, "event_id bigint, src bigint, dst bigint, action string, event_time timestamp_ntz")
    follows = spark.createDataFrame([(1, 2, None), (1, 2, t[7]), (4, None, t[0])], "src bigint, dst bigint, since timestamp_ntz")
    found = sorted(ev.follow_periods(follows, events).collect(), key=lambda r: (r.src, r.period))
    assert [tuple(r) for r in found] == [(1, 2, 1, t[7], t[1]), (1, 2, 2, t[3], t[3]), (1, 2, 3, t[5], None), (3, 3, 1, t[1], None)]


def test_changed_distances(spark, tiny_dir):
    def hops(sql):
        followers, dist, queue = defaultdict(list), {}, deque()
        for a, b in duck(tiny_dir).execute(sql).fetchall():
            followers[a].append(b)
        if 1 in followers:
            dist, queue = {1: 0}, deque([1])
        while queue:
            a = queue.popleft()
            for b in followers.get(a, ()):
                if b is not None and b not in dist:
                    dist[b] = dist[a] + 1
                    queue.append(b)
        return dist

    before, after = hops("SELECT src, dst FROM follows"), hops("SELECT src, dst FROM (" + ev.APPLY_EVENTS_SQL + ")")
    want = {(i, before.get(i), after.get(i)) for i in before.keys() | after.keys() if before.get(i) != after.get(i)}
    rows = ev.reach_change_since_snapshot(spark, tiny_dir).collect()
    assert want and len(rows) == len(want) and {tuple(r) for r in rows} == want
