"""Follow and unfollow events: cleaning, applying them to the snapshot, and reports.

The feed arrives in ingestion order; some events arrive hours or days late,
about one in seventy is delivered twice, and the action text is not always
clean. :func:`clean_events` keeps each valid event once with a normalised
action. The graph after the events keeps, per follow pair, what its latest
event (by event time, ties by greater event id) says; pairs without events
stay as the snapshot has them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hopscope.functions.time import hour_start, micros_between, plus_hours
from hopscope.operators.search import hop_distances
from hopscope.plans.hops import follower_hops
from hopscope.session import scratch_path
from hopscope.sources.tables import read_table

FOLLOW = "follow"
UNFOLLOW = "unfollow"
ACTIONS = (FOLLOW, UNFOLLOW)

# Leading or trailing white space, Unicode included.
EDGE_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"

# Events count towards an hourly window only if they arrive at most this many
# hours after the window ends.
ALLOWED_LATENESS_HOURS = 1


def normalized_action(action):
    return F.lower(F.regexp_replace(action, EDGE_SPACE, ""))


def with_validity(events: DataFrame) -> DataFrame:
    """Events with the normalised ``action`` and a ``valid`` flag."""
    action = normalized_action(F.col("action"))
    return events.withColumn("action", action).withColumn(
        "valid", F.coalesce(F.col("action").isin(*ACTIONS) & F.col("dst").isNotNull(), F.lit(False)))


def clean_events(events: DataFrame) -> DataFrame:
    """Valid events, each ``event_id`` once, with the normalised action.

    Copies of an event are identical rows, so removing repeated rows keeps
    each event once. That is a hash aggregate whose partial step drops copies
    before the shuffle, and the shuffle is keyed by whole events, which no user
    can skew.
    """
    return (with_validity(events).where(F.col("valid"))
            .select("event_id", "src", "dst", "action", "event_time", "ingested_at", "client")
            .distinct())


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(read_table(spark, data_dir, "follow_events"))


def ingest_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean event table: valid events, each once, late ones included."""
    return _events(spark, data_dir)


def snapshot_pairs(follows: DataFrame) -> DataFrame:
    """Distinct follow pairs of the snapshot with their least known ``since``."""
    return (follows.where(F.col("dst").isNotNull())
            .groupBy("src", "dst").agg(F.min("since").alias("since")))


def latest_events(events: DataFrame) -> DataFrame:
    """Per pair, the event that decides it: latest event time, ties by greater id.

    ``max`` over a struct is a plain aggregate with a partial step, so a hub
    user's many pairs are reduced before the shuffle.
    """
    return (events.groupBy("src", "dst")
            .agg(F.max(F.struct("event_time", "event_id", "action")).alias("last"))
            .select("src", "dst", F.col("last.event_time").alias("event_time"),
                    F.col("last.action").alias("action")))


def apply_events(follows: DataFrame, events: DataFrame) -> DataFrame:
    """The follow graph after the events: ``src, dst, since`` per present pair."""
    snap = snapshot_pairs(follows).withColumn("in_snapshot", F.lit(True))
    last = latest_events(events)
    merged = snap.join(last, ["src", "dst"], "full_outer")
    present = F.when(F.col("action").isNull(), F.col("in_snapshot")).otherwise(
        F.col("action") == FOLLOW)
    return (merged.where(F.coalesce(present, F.lit(False)))
            .select("src", "dst",
                    F.when(F.col("action").isNull(), F.col("since"))
                    .otherwise(F.col("event_time")).alias("since")))


def apply_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current follow graph: the snapshot with every event applied."""
    return apply_events(read_table(spark, data_dir, "follows"), _events(spark, data_dir))


def upsert_follow_events(current: DataFrame, events: DataFrame, out_path: str) -> DataFrame:
    """Merge events into a follows table and write the new version to ``out_path``.

    The result depends only on each pair's latest event, so merging the same
    events again changes nothing.
    """
    merged = apply_events(current, clean_events(events))
    merged.write.mode("errorifexists").parquet(out_path)
    return current.sparkSession.read.parquet(out_path)


def follows_as_of(spark: SparkSession, data_dir: str, moment: str = "2026-10-15 00:00:00") -> DataFrame:
    """The follow graph as it stood at ``moment`` (UTC): events before it applied."""
    events = _events(spark, data_dir).where(
        F.col("event_time") < F.to_timestamp_ntz(F.lit(moment)))
    return apply_events(read_table(spark, data_dir, "follows"), events).select("src", "dst")


def _window_start(ts):
    return hour_start(ts)


def deadline(event_time):
    """Latest ingestion time at which an event still counts for its hourly window."""
    return plus_hours(hour_start(event_time), 1 + ALLOWED_LATENESS_HOURS)


def on_time(events: DataFrame) -> DataFrame:
    """Events ingested at most an hour after the end of their event-time hour."""
    return events.where(F.col("ingested_at") <= deadline(F.col("event_time")))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Per ``src`` and clock hour of event time: follows, unfollows and net."""
    return (on_time(events)
            .groupBy("src", _window_start(F.col("event_time")).alias("window_start"))
            .agg(F.count_if(F.col("action") == FOLLOW).alias("follows"),
                 F.count_if(F.col("action") == UNFOLLOW).alias("unfollows"))
            .select("src", "window_start", F.col("follows").cast("bigint").alias("follows"),
                    F.col("unfollows").cast("bigint").alias("unfollows"),
                    (F.col("follows") - F.col("unfollows")).cast("bigint").alias("net")))


def follow_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_counts(_events(spark, data_dir))


def late_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events that arrived too late for their hourly window, with the delay."""
    late = _events(spark, data_dir).where(F.col("ingested_at") > deadline(F.col("event_time")))
    delay = micros_between(F.col("event_time"), F.col("ingested_at"))
    return late.select("event_id", "src", "event_time", "ingested_at", delay.alias("delay_us"))


def top_gainers_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` users with the greatest net follower gain.

    The rank filter over the day window plans as a group limit that also runs
    before the shuffle, so each task sends at most ``k`` rows per day.
    """
    events = _events(spark, data_dir)
    net = (events.groupBy(F.to_date("event_time").alias("day"), "src")
           .agg(F.sum(F.when(F.col("action") == FOLLOW, 1).otherwise(-1)).alias("net")))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("net").desc(), "src"))
    return (net.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "src",
                    F.col("net").cast("bigint").alias("net")))


def previous_actions(events: DataFrame) -> DataFrame:
    """Events with ``prev``: the action of the same pair's previous event, NULL if none.

    Events are ordered by event time, ties by event id. The order is resolved
    in two levels so that a pair with a huge number of events is never one
    window group: within each pair and UTC day a window gives the previous
    event of the same day, and a small table with one row per pair and day
    gives, for a day's first event, the pair's last action on an earlier day.
    """
    day = F.to_date("event_time")
    dated = events.withColumn("_day", day)
    within = Window.partitionBy("src", "dst", "_day").orderBy("event_time", "event_id")
    per_day = (dated.groupBy("src", "dst", "_day")
               .agg(F.max(F.struct("event_time", "event_id", "action")).alias("_last")))
    across = Window.partitionBy("src", "dst").orderBy("_day")
    carried = per_day.select("src", "dst", "_day",
                             F.lag(F.col("_last.action")).over(across).alias("_before_day"))
    return (dated.withColumn("_prev_same_day", F.lag("action").over(within))
            .join(carried, ["src", "dst", "_day"])
            .withColumn("prev", F.coalesce("_prev_same_day", "_before_day"))
            .drop("_day", "_prev_same_day", "_before_day"))


def orphan_unfollows_of(follows: DataFrame, events: DataFrame) -> DataFrame:
    """Unfollow events whose pair was absent just before them."""
    snap = snapshot_pairs(follows).select("src", "dst", F.lit(True).alias("in_snapshot"))
    with_snap = previous_actions(events).join(snap, ["src", "dst"], "left")
    present = F.when(F.col("prev").isNull(), F.coalesce(F.col("in_snapshot"), F.lit(False))).otherwise(
        F.col("prev") == FOLLOW)
    return (with_snap.where((F.col("action") == UNFOLLOW) & ~present)
            .select("event_id", "src", "dst", "event_time"))


def orphan_unfollows(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_unfollows_of(read_table(spark, data_dir, "follows"), _events(spark, data_dir))


def follow_periods(follows: DataFrame, events: DataFrame) -> DataFrame:
    """Who followed whom from when to when: ``src``, ``dst``, ``period``, ``valid_from``, ``valid_to``.

    ``events`` are clean events. Pairs of the snapshot start present, since their
    least known time. Only events that change a pair begin or end a period, so
    what is left of a pair alternates. Both windows share one shuffle and one
    sort by pair; a pair's steps are read in order and may spill.
    """
    snapshot = follows.where("dst IS NOT NULL").groupBy("src", "dst").agg(F.min("since").alias("event_time")).select(
        "src", "dst", F.lit(0).alias("later"), "event_time", F.lit(None).cast("bigint").alias("event_id"),
        F.lit(FOLLOW).alias("action"))
    steps = snapshot.unionByName(events.select("src", "dst", F.lit(1).alias("later"), "event_time", "event_id", "action"))
    in_order = Window.partitionBy("src", "dst").orderBy("later", "event_time", "event_id")
    changes = steps.withColumn("before", F.lag("action", 1, UNFOLLOW).over(in_order)).where("action <> before")
    return (changes.select("src", "dst", "action", F.ceil(F.row_number().over(in_order) / 2).cast("int").alias("period"),
                           F.col("event_time").alias("valid_from"), F.lead("event_time").over(in_order).alias("valid_to"))
            .where(F.col("action") == FOLLOW).drop("action"))


def follow_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the periods of all follows as a table (by default a new one in the scratch folder) and read it."""
    path = out_path or scratch_path(spark, "follow-history")
    follow_periods(read_table(spark, data_dir, "follows"), _events(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def distances_after_events(follows: DataFrame, events: DataFrame, source=1) -> DataFrame:
    """``id, dist`` from ``source`` over the graph with the events applied."""
    graph = apply_events(follows, events)
    seeds = (graph.where(F.col("src") == F.lit(source))
             .select(F.col("src").alias("id"), F.lit(0).cast("bigint").alias("dist")).distinct())
    return hop_distances(graph.select("src", "dst"), seeds).distances


def reach_change_since_snapshot(spark: SparkSession, data_dir: str, source=1) -> DataFrame:
    """Vertices whose distance from ``source`` changed once the events are applied."""
    follows = read_table(spark, data_dir, "follows")
    before = follower_hops(follows, source).select("id", F.col("dist").alias("dist_before"))
    after = distances_after_events(follows, _events(spark, data_dir), source).select(
        "id", F.col("dist").alias("dist_after"))
    both = before.join(after, "id", "full_outer")
    return both.where(~F.col("dist_before").eqNullSafe(F.col("dist_after"))).select(
        "id", "dist_before", "dist_after")


# DuckDB statements over ``follows`` and ``follow_events`` views, used to check the jobs.
CLEAN_EVENTS_SQL = r"""
SELECT event_id, any_value(src) AS src, any_value(dst) AS dst, any_value(a) AS action,
       any_value(event_time) AS event_time, any_value(ingested_at) AS ingested_at,
       any_value(client) AS client
FROM (SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS a FROM follow_events)
WHERE a IN ('follow', 'unfollow') AND dst IS NOT NULL GROUP BY event_id
"""

APPLY_EVENTS_SQL = (
    "WITH ev AS (" + CLEAN_EVENTS_SQL + "), "
    "snap AS (SELECT src, dst, min(since) AS since FROM follows WHERE dst IS NOT NULL GROUP BY src, dst), "
    "last AS (SELECT src, dst, arg_max(action, (event_time, event_id)) AS action, "
    "max(event_time) AS event_time FROM ev GROUP BY src, dst) "
    "SELECT coalesce(s.src, l.src) AS src, coalesce(s.dst, l.dst) AS dst, "
    "CASE WHEN l.action IS NULL THEN s.since ELSE l.event_time END AS since "
    "FROM snap s FULL JOIN last l ON s.src = l.src AND s.dst = l.dst "
    "WHERE (l.action IS NULL AND s.src IS NOT NULL) OR l.action = 'follow'")

FOLLOWS_AS_OF_SQL = APPLY_EVENTS_SQL.replace(
    "WITH ev AS (" + CLEAN_EVENTS_SQL + "), ",
    "WITH ev AS (SELECT * FROM (" + CLEAN_EVENTS_SQL + ") WHERE event_time < TIMESTAMP '2026-10-15 00:00:00'), "
).replace("CASE WHEN l.action IS NULL THEN s.since ELSE l.event_time END AS since", "1 AS one")
FOLLOWS_AS_OF_SQL = "SELECT src, dst FROM (" + FOLLOWS_AS_OF_SQL + ")"

HOURLY_COUNTS_SQL = (
    "SELECT src, date_trunc('hour', event_time) AS window_start, "
    "count(*) FILTER (WHERE action = 'follow')::BIGINT AS follows, "
    "count(*) FILTER (WHERE action = 'unfollow')::BIGINT AS unfollows, "
    "(count(*) FILTER (WHERE action = 'follow') - count(*) FILTER (WHERE action = 'unfollow'))::BIGINT AS net "
    "FROM (" + CLEAN_EVENTS_SQL + ") WHERE ingested_at <= date_trunc('hour', event_time) + INTERVAL 2 HOUR "
    "GROUP BY ALL")

LATE_EVENTS_SQL = (
    "SELECT event_id, src, event_time, ingested_at, "
    "(epoch_us(ingested_at) - epoch_us(event_time))::BIGINT AS delay_us "
    "FROM (" + CLEAN_EVENTS_SQL + ") WHERE ingested_at > date_trunc('hour', event_time) + INTERVAL 2 HOUR")

TOP_GAINERS_SQL = (
    "SELECT day, rank::INT AS rank, src, net FROM (SELECT day, src, net, row_number() OVER "
    "(PARTITION BY day ORDER BY net DESC, src) AS rank FROM (SELECT event_time::DATE AS day, src, "
    "sum(CASE WHEN action = 'follow' THEN 1 ELSE -1 END)::BIGINT AS net FROM (" + CLEAN_EVENTS_SQL
    + ") GROUP BY ALL)) WHERE rank <= 10")

ORPHAN_UNFOLLOWS_SQL = (
    "WITH ev AS (" + CLEAN_EVENTS_SQL + "), "
    "snap AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL), "
    "o AS (SELECT *, lag(action) OVER (PARTITION BY src, dst ORDER BY event_time, event_id) AS prev FROM ev) "
    "SELECT event_id, src, dst, event_time FROM o WHERE action = 'unfollow' AND "
    "NOT (CASE WHEN prev IS NULL THEN EXISTS (SELECT 1 FROM snap WHERE snap.src = o.src AND "
    "snap.dst = o.dst) ELSE prev = 'follow' END)")

FOLLOW_HISTORY_SQL = (
    "WITH steps AS (SELECT src, dst, 0 AS later, min(since) AS t, NULL::BIGINT AS event_id, 'follow' AS action "
    "FROM follows WHERE dst IS NOT NULL GROUP BY src, dst "
    "UNION ALL SELECT src, dst, 1, event_time, event_id, action FROM (" + CLEAN_EVENTS_SQL + ")), "
    "changes AS (SELECT * FROM steps WINDOW w AS (PARTITION BY src, dst ORDER BY later, t, event_id) "
    "QUALIFY action <> coalesce(lag(action) OVER w, 'unfollow')) "
    "SELECT src, dst, ((row_number() OVER w + 1) // 2)::INT AS period, t AS valid_from, lead(t) OVER w AS valid_to "
    "FROM changes WINDOW w AS (PARTITION BY src, dst ORDER BY later, t, event_id) QUALIFY action = 'follow'")
