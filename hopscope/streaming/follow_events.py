"""The follow-event feed as Structured Streaming jobs.

Three jobs read the feed in arrival order:

* :func:`start_ingest` keeps each valid event once in a clean table and sends
  invalid ones to a quarantine table;
* :func:`start_hourly_counts` emits per-user hourly follow counts, each
  window once, when no on-time event can still change it;
* :func:`start_reach_updates` keeps hop distances from one user current as
  events are applied: a batch that only adds pairs updates just the vertices
  that get closer, and a full search runs only when a removal may lengthen a
  shortest path.

Every job writes each micro-batch to its own folder named by batch id and
skips a batch whose folder already exists, so a restart from the streaming
checkpoint neither loses nor repeats a batch. The functions at the bottom run
a job over the feed gathered so far and return its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopscope.operators.search import hop_distances
from hopscope.plans.events import (ALLOWED_LATENESS_HOURS, FOLLOW, clean_events,
                                   on_time, snapshot_pairs, with_validity)
from hopscope.session import scratch_path
from hopscope.sources.sinks import file_system, folder_exists, write_whole

# Event-time watermark delay of the hourly counts: longer than a window's
# allowed lateness, so no on-time event is ever dropped as late.
HOURLY_WATERMARK = f"{ALLOWED_LATENESS_HOURS + 1} hours"


def read_event_stream(spark: SparkSession, events_path: str, max_files: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame over Parquet files of events."""
    schema = spark.read.parquet(events_path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(events_path)


def _write_once(df: DataFrame, path: str) -> None:
    """Write a batch's rows to ``path`` unless an earlier attempt completed it."""
    write_whole(df.sparkSession, path, lambda attempt: df.write.parquet(attempt))


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches written under ``folder``."""
    fs, base = file_system(spark, folder)
    if not fs.exists(base):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(base)]
    return sorted(int(name.split("=")[1]) for name in names if name.startswith("batch="))


def start_ingest(spark: SparkSession, events_path: str, table_path: str, quarantine_path: str,
                 checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Stream events into a clean deduplicated table and a quarantine table.

    Copies of an event share its id and ingestion time, so a batch drops the
    events that earlier batches hold, reading only rows ingested in the span of
    its own. Nothing is dropped for arriving late, however late its file is.
    """
    events = read_event_stream(spark, events_path)
    columns = ["event_id", "src", "dst", "action", "event_time", "ingested_at", "client"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["event_id"])
        span = batch.agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")).first()
        for folder in (table_path, quarantine_path):
            earlier = [f"{folder}/batch={b}" for b in _batches(spark, folder) if b < batch_id]
            if earlier and span.first is not None:
                seen = (spark.read.schema(batch.select(*columns).schema).parquet(*earlier)
                        .where(F.col("ingested_at").between(F.lit(span.first), F.lit(span.last))))
                fresh = fresh.join(seen.select("event_id"), "event_id", "left_anti")
        marked = with_validity(fresh.withColumn("raw_action", F.col("action")))
        _write_once(marked.where(F.col("valid")).select(*columns), f"{table_path}/batch={batch_id}")
        _write_once(marked.where(~F.col("valid")).withColumn("action", F.col("raw_action")).select(*columns),
                    f"{quarantine_path}/batch={batch_id}")

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation",
                                                                  checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_count_stream(events: DataFrame) -> DataFrame:
    """Windowed follow counts over a stream of raw events, final windows only.

    On-time events are selected by the same rule as the batch report; the
    event-time watermark then only decides when a window is complete.
    Watermarks need zone-aware timestamps, so the wall-clock event time is
    read in the session zone (UTC in :func:`hopscope.session.build_session`).
    """
    valid = (with_validity(events).where(F.col("valid"))
             .withColumn("_event_ts", F.col("event_time").cast("timestamp")))
    deduped = (valid.withWatermark("_event_ts", HOURLY_WATERMARK)
               .dropDuplicates(["event_id", "_event_ts"]))
    counted = on_time(deduped)
    return (counted.groupBy("src", F.window("_event_ts", "1 hour").alias("w"))
            .agg(F.count_if(F.col("action") == FOLLOW).alias("follows"),
                 F.count_if(F.col("action") != FOLLOW).alias("unfollows"))
            .select("src", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("follows").cast("bigint").alias("follows"),
                    F.col("unfollows").cast("bigint").alias("unfollows"),
                    (F.col("follows") - F.col("unfollows")).cast("bigint").alias("net")))


def start_hourly_counts(spark: SparkSession, events_path: str, out_path: str,
                        checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Append each hourly window to ``out_path`` once, when it can no longer change."""
    counts = hourly_count_stream(read_event_stream(spark, events_path))
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint_location))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def distances_over(pairs: DataFrame, source) -> DataFrame:
    """``id, dist`` from ``source`` over present follow pairs."""
    seeds = (pairs.where(F.col("src") == F.lit(source))
             .select(F.col("src").alias("id"), F.lit(0).cast("bigint").alias("dist")).distinct())
    return hop_distances(pairs.select("src", "dst"), seeds).distances


def update_distances(after: DataFrame, changed: DataFrame, dist: DataFrame, source) -> DataFrame:
    """Distances from ``source`` after the pairs in ``changed`` flipped.

    ``changed`` holds ``src, dst, now`` (``now`` true for an added pair);
    ``dist`` the distances before, over the graph that is ``after`` without the
    flips. A removed pair that may lie on a shortest path, or any change of the
    source's own pairs (which decides whether the source is still a user),
    needs a new search over ``after``. Otherwise distances can only shrink:
    the heads of added pairs that shorten a path seed a search bounded by the
    old distances, which settles only vertices that get closer, and those
    replace their old rows. With no such pair the old distances stand.
    """
    d_src = dist.select(F.col("id").alias("src"), F.col("dist").alias("ds"))
    d_dst = dist.select(F.col("id").alias("dst"), F.col("dist").alias("dd"))
    scored = changed.join(d_src, "src", "left").join(d_dst, "dst", "left")
    on_path = ~F.col("now") & F.col("ds").isNotNull() & (F.col("dd") == F.col("ds") + 1)
    if not scored.where(on_path | (F.col("src") == F.lit(source))).isEmpty():
        return distances_over(after, source)
    shortens = (F.col("now") & F.col("ds").isNotNull() & (F.col("src") != F.col("dst"))
                & (F.col("dd").isNull() | (F.col("ds") + 1 < F.col("dd"))))
    seeds = (scored.where(shortens)
             .select(F.col("dst").alias("id"), (F.col("ds") + 1).alias("dist")))
    if seeds.isEmpty():
        return dist
    closer = hop_distances(after.select("src", "dst"), seeds, bound=dist).distances
    return dist.join(closer.select("id"), "id", "left_anti").unionByName(closer)


def start_reach_updates(spark: SparkSession, follows_path: str, events_path: str, state_dir: str,
                        checkpoint_location: str, source=1,
                        available_now: bool = True) -> StreamingQuery:
    """Keep hop distances from ``source`` current while events stream in.

    After batch ``b`` the folder ``state_dir/pairs/batch=b`` holds each
    evented pair's deciding event and ``state_dir/dist/batch=b`` the distances.
    A batch whose changed pairs cannot move any distance reuses the previous
    distances instead of searching again.
    """
    snapshot = snapshot_pairs(spark.read.parquet(follows_path)).select(
        "src", "dst", F.lit(True).alias("in_snapshot"))

    def present(pairs_state: DataFrame | None) -> DataFrame:
        snap = snapshot
        if pairs_state is None:
            return snap.select("src", "dst")
        merged = snap.join(pairs_state, ["src", "dst"], "full_outer")
        keep = F.when(F.col("action").isNull(), F.col("in_snapshot")).otherwise(
            F.col("action") == FOLLOW)
        return merged.where(F.coalesce(keep, F.lit(False))).select("src", "dst")

    def update(batch: DataFrame, batch_id: int) -> None:
        pairs_out = f"{state_dir}/pairs/batch={batch_id}"
        dist_out = f"{state_dir}/dist/batch={batch_id}"
        if folder_exists(spark, dist_out):
            return
        # The last batch before this one with both folders: after a stop between
        # the two writes below, this batch's own pairs are not the state before it.
        done = [b for b in _batches(spark, f"{state_dir}/pairs")
                if b < batch_id and b in _batches(spark, f"{state_dir}/dist")]
        last = F.struct("event_time", "event_id", "action").alias("last")
        prev_pairs = spark.read.parquet(f"{state_dir}/pairs/batch={done[-1]}") if done else None
        fresh = clean_events(batch).select("src", "dst", last)
        if prev_pairs is not None:
            fresh = prev_pairs.select("src", "dst", last).unionByName(fresh)
        pairs_state = (fresh.groupBy("src", "dst").agg(F.max("last").alias("last"))
                       .select("src", "dst", "last.event_time", "last.event_id", "last.action"))
        _write_once(pairs_state, pairs_out)
        pairs_state = spark.read.parquet(pairs_out)
        before = present(prev_pairs)
        after = present(pairs_state)
        if not done:
            dist = distances_over(after, source)
        else:
            prev_dist = spark.read.parquet(f"{state_dir}/dist/batch={done[-1]}")
            added = after.join(before, ["src", "dst"], "left_anti").withColumn("now", F.lit(True))
            removed = before.join(after, ["src", "dst"], "left_anti").withColumn("now", F.lit(False))
            dist = update_distances(after, added.unionByName(removed), prev_dist, source)
        _write_once(dist, dist_out)

    writer = (read_event_stream(spark, events_path).writeStream.foreachBatch(update)
              .option("checkpointLocation", checkpoint_location))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_reach(spark: SparkSession, state_dir: str) -> DataFrame:
    """The distances written for the newest completed batch."""
    done = _batches(spark, f"{state_dir}/dist")
    return spark.read.parquet(f"{state_dir}/dist/batch={max(done)}")


def _table_files(data_dir: str, name: str) -> str:
    """A table's path as a pattern: a stream lists folders or patterns, and a table may be a single file."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def ingest_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed gathered so far into a new clean event table, and return that table."""
    out = scratch_path(spark, "events")
    start_ingest(spark, _table_files(data_dir, "follow_events"), f"{out}/clean", f"{out}/quarantine",
                 f"{out}/progress").awaitTermination()
    return spark.read.parquet(f"{out}/clean/batch=*")


def incremental_reach_updates(spark: SparkSession, data_dir: str, source=1) -> DataFrame:
    """Hop distances from ``source`` after the feed gathered so far has streamed through."""
    out = scratch_path(spark, "reach")
    start_reach_updates(spark, f"{data_dir.rstrip('/')}/follows.parquet", _table_files(data_dir, "follow_events"),
                        out, f"{out}/progress", source).awaitTermination()
    return latest_reach(spark, out)


# DuckDB statement of the converged distances, over ``follows`` and ``follow_events`` views.
def reach_after_events_sql(apply_sql: str) -> str:
    """Least hop counts from user 1 over the graph that ``apply_sql`` returns."""
    return (
        "WITH RECURSIVE g AS (" + apply_sql + "), "
        "edges AS (SELECT DISTINCT src, dst FROM g WHERE src <> dst), "
        "walk(id, dist) USING KEY (id) AS ("
        "  SELECT DISTINCT src, 0::BIGINT FROM g WHERE src = 1 "
        "  UNION "
        "  SELECT e.dst, min(w.dist + 1) FROM walk w JOIN edges e ON e.src = w.id "
        "  LEFT JOIN recurring.walk seen ON seen.id = e.dst WHERE seen.id IS NULL GROUP BY e.dst) "
        "SELECT id, dist FROM walk")

