"""Jobs over saved round-by-round search state (``checkpoint_lines``).

Each saved search has its own graph, carried only by its follower lists, and
text ids. The jobs read the state, check it, advance it by one round, or run
it until a round changes nothing, and write every round as
``run-<search>/output-bfs-<N>`` in the saved text layout so that any round can
be resumed.

Rounds are run by :mod:`hopscope.operators.rounds`, all searches together. They
pass on only what changed; full states are made when folders are written.
"""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.functions.colors import BLACK, GRAY, WHITE, color_rank, rank_color
from hopscope.operators import state as st
from hopscope.operators.rounds import last_changes, spans_of_states, state_changes
from hopscope.session import scratch_path
from hopscope.sources.sinks import append_new_files, file_system, write_whole
from hopscope.sources.state_text import (encode_state, malformed_state_lines, parse_state_lines,
                                         state_line, typed_state_outcomes, write_state)
from hopscope.sources.tables import read_table

log = logging.getLogger(__name__)

KEYS = ["search_id"]

# Vertices of a search in one file of a round folder.
USERS_PER_FILE = 1_000_000


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkpoint_lines")


def parsed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every readable saved-state line."""
    return parse_state_lines(_lines(spark, data_dir))


def parse_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_state(spark, data_dir)


def malformed_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed_state_lines(_lines(spark, data_dir))


def encode_state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows written back as state text (sorted followers, 32-bit infinity)."""
    return encode_state(parsed_state(spark, data_dir))


def frontier_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return (st.frontier(parsed_state(spark, data_dir))
            .select("search_id", "path", "line_no", "id", "dist",
                    F.size("followers").cast("bigint").alias("n_followers")))


def expand_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.expand_frontier(parsed_state(spark, data_dir), KEYS)


def settle_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return (st.settle_frontier(parsed_state(spark, data_dir))
            .select("search_id", "path", "line_no", "id", "dist", "color", "followers"))


def bfs_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.bfs_step(parsed_state(spark, data_dir), KEYS)


def color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.color_counts(parsed_state(spark, data_dir), KEYS)


def state_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.fingerprint(encode_state(parsed_state(spark, data_dir)), KEYS)


def edges_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.edges_of_state(parsed_state(spark, data_dir), KEYS)


def validate_states(parsed: DataFrame, malformed: DataFrame) -> DataFrame:
    """One row per search: is the saved state a consistent round state?"""
    per_id = parsed.groupBy("search_id", "id").agg(F.count(F.lit(1)).alias("rows"))
    dup = per_id.groupBy("search_id").agg(F.max("rows").alias("max_rows"))
    stats = (parsed.groupBy("search_id")
             .agg(F.count(F.lit(1)).alias("n_vertices"),
                  F.count_if(F.col("color") == GRAY).alias("n_gray"),
                  F.count_distinct("round").alias("n_rounds"),
                  F.count_if(F.col("round").isNull()).alias("null_rounds"),
                  F.min("round").alias("round_one"),
                  F.count_if(F.col("dist") == 0).alias("zeros")))
    # Per-row checks need the search's round; compute them with the round attached.
    rounds = stats.select("search_id", F.when((F.col("n_rounds") == 1) & (F.col("null_rounds") == 0),
                                              F.col("round_one")).alias("round"))
    bad_rows = (parsed.drop("round").join(rounds, "search_id")
                .select("search_id",
                        (((F.col("color") == GRAY) & ~F.col("dist").eqNullSafe(F.col("round")))
                         | ((F.col("color") == BLACK) & ~(F.col("dist") < F.col("round")))
                         | ((F.col("color") == BLACK) & F.col("dist").isNull())
                         | ((F.col("color") == WHITE) & F.col("dist").isNotNull())
                         | F.col("round").isNull()).alias("bad"))
                .groupBy("search_id").agg(F.count_if("bad").alias("bad_rows")))
    bad_lines = malformed.groupBy("search_id").agg(F.count(F.lit(1)).alias("n_bad_lines"))
    searches = (stats.select("search_id").unionByName(bad_lines.select("search_id")).distinct())
    out = (searches.join(stats, "search_id", "left").join(rounds, "search_id", "left")
           .join(dup, "search_id", "left").join(bad_rows, "search_id", "left")
           .join(bad_lines, "search_id", "left"))
    n_bad = F.coalesce(F.col("n_bad_lines"), F.lit(0))
    valid = ((n_bad == 0) & F.col("round").isNotNull() & (F.col("max_rows") == 1)
             & (F.col("zeros") == 1) & (F.coalesce(F.col("bad_rows"), F.lit(0)) == 0))
    return out.select("search_id", F.col("round").cast("int").alias("round"),
                      F.coalesce(F.col("n_vertices"), F.lit(0)).cast("bigint").alias("n_vertices"),
                      F.coalesce(F.col("n_gray"), F.lit(0)).cast("bigint").alias("n_gray"),
                      n_bad.cast("bigint").alias("n_bad_lines"),
                      F.coalesce(valid, F.lit(False)).alias("valid"))


def checkpoint_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return validate_states(parse_state_lines(lines), malformed_state_lines(lines))


def latest_round(parsed: DataFrame) -> DataFrame:
    """Rows of each search's latest saved round only (the state to resume from).

    A folder that names no round counts as round 0. The latest round is found by
    a per-search aggregate joined back, not by a window, so a large search is
    never gathered into one task.
    """
    numbered = parsed.withColumn("round", F.coalesce("round", F.lit(0)))
    last = numbered.groupBy("search_id").agg(F.max("round").alias("_last"))
    return numbered.join(last, "search_id").where(F.col("round") == F.col("_last")).drop("_last")


def load_saved_searches_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved searches with numeric ids, loaded into a table file by file."""
    table = scratch_path(spark, "typed-searches")
    append_new_files(_lines(spark, data_dir), table, typed_state_outcomes)
    return spark.read.parquet(table).where(F.col("outcome") == "loaded").select(
        "search_id", "path", "line_no", "round", "id", "dist", "color", "followers")


def bfs_fixpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of every saved search, continued until a round changes nothing.

    Every round's state is written to its own folder on the way, and lines that
    cannot be read are set aside.
    """
    out_dir = scratch_path(spark, "fixpoint")
    return run_fixpoint_job(spark, _lines(spark, data_dir), f"{out_dir}/rounds", quarantine_dir=f"{out_dir}/rejected").select(
        "search_id", "id", "dist", "color", "followers")


def fixpoint_round_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the round folders of :func:`run_fixpoint_job` hold: each search's state after each round."""
    out_dir = scratch_path(spark, "fixpoint")
    run_fixpoint_job(spark, _lines(spark, data_dir), out_dir)
    return written_states(spark, out_dir).select("search_id", "round", "id", "dist", "color", "followers")


def restart_summary(saved: DataFrame) -> DataFrame:
    """What restarting each search does: rounds until no vertex is GRAY, reach and the unreached.

    ``saved`` has the rows of each search's latest round. Nothing is written but the changes.
    """
    changes = state_changes(saved, st.edges_of_state(saved, KEYS), KEYS)
    further = last_changes(changes, KEYS)
    reach = (changes.groupBy("search_id", "id").agg(F.count("dist").alias("n")).groupBy("search_id")
             .agg(F.count_if(F.col("n") > 0).alias("reached"), F.count_if(F.col("n") == 0).alias("unreached")))
    at_zero = F.when(F.col("dist") == 0, F.col("id"))
    head = saved.groupBy("search_id").agg(F.max("round").alias("round"), F.min(at_zero).alias("a"), F.max(at_zero).alias("b"))
    return (head.join(further, "search_id").join(reach, "search_id")
            .select("search_id", F.col("round").cast("int").alias("round"), F.when(F.col("a") == F.col("b"), F.col("a")).alias("source"),
                    (F.col("round") + F.col("last_change")).cast("int").alias("final_round"), "reached", "unreached"))


def restart_stopped_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved search: the saved round, source, final round, reached and unreached."""
    return restart_summary(latest_round(parsed_state(spark, data_dir)))


# ---------------------------------------------------------------------------
# Round-by-round jobs that write every round.


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = file_system(spark, src)
    _, hdst = file_system(spark, dst)
    fs.mkdirs(hdst.getParent())
    if not fs.rename(hsrc, hdst):
        raise RuntimeError(f"could not move {src} to {dst}")


def _round_folder(out_dir: str, search_id: int, round_no: int) -> str:
    return f"{out_dir.rstrip('/')}/run-{search_id}/output-bfs-{round_no}"


def read_round_folders(spark: SparkSession, out_dir: str, folders: list[str] | None = None) -> DataFrame:
    """State lines written by :func:`run_rounds`, as ``search_id, path, line_no, line``.

    ``path`` starts at the search's folder, so the names above it play no part.
    Only ``folders`` are read, if given.
    """
    raw = spark.read.text(folders or f"{out_dir.rstrip('/')}/run-*/output-bfs-*")
    path = F.regexp_extract(F.col("_metadata.file_path"), r"/(run-[0-9]+/output-bfs-[0-9]+/[^/]*)$", 1)
    return raw.select(F.regexp_extract(path, r"^run-([0-9]+)/", 1).cast("bigint").alias("search_id"), path.alias("path"),
                      F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def written_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed rows of all round folders in ``out_dir``."""
    return parse_state_lines(read_round_folders(spark, out_dir))


def final_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed rows of each search's last round folder; the other folders are not read."""
    fs, pattern = file_system(spark, f"{out_dir.rstrip('/')}/run-*/output-bfs-*")
    last: dict[str, tuple[int, str]] = {}
    for found in fs.globStatus(pattern) or []:
        path = found.getPath()
        run, number = path.getParent().getName(), int(path.getName().rsplit("-", 1)[1])
        last[run] = max(last.get(run, (-1, "")), (number, path.toString()))
    return parse_state_lines(read_round_folders(spark, out_dir, [path for _, path in last.values()]))


def _write_rounds(states: DataFrame, files: DataFrame, out_dir: str) -> None:
    """Write the rounds in ``states``, each search and round to its own folder ``run-S/output-bfs-N``.

    ``states`` has the line of a vertex as ``value`` with the rounds ``first`` to
    ``until`` that it belongs to. Rounds are dealt over the tasks as well as vertices.

    One job writes them to a staging folder; then each folder is renamed into
    place, earlier rounds first. A rename is atomic, so a round folder is complete
    or absent, and after a stop the written rounds have no gap. ``files``
    (``search_id, files``) says over how many files a search's vertices are dealt.
    """
    spark = states.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The files of a round go to tasks next to each other, so that no two become one file.
    piece = F.pmod(F.xxhash64("id"), F.col("files"))
    task = F.pmod(F.pmod(F.xxhash64("search_id", "round"), F.lit(tasks)) + piece, F.lit(tasks)).cast("int")
    (states.join(files, "search_id").withColumn("round", F.explode(F.sequence("first", "until")))
     .repartitionById(tasks, task).sortWithinPartitions("search_id", "round", "id")
     .select("search_id", "round", "value")
     .write.mode("errorifexists").partitionBy("search_id", "round").text(staging))
    fs, pattern = file_system(spark, f"{staging}/search_id=*/round=*")
    found = [f.getPath() for f in fs.globStatus(pattern) or []]
    number = lambda name: int(name.split("=")[1])
    for search_id, round_no, path in sorted((number(p.getParent().getName()), number(p.getName()), p.toString()) for p in found):
        _rename(spark, path, _round_folder(out_dir, search_id, round_no))


def run_rounds(state: DataFrame, out_dir: str, max_rounds: int | None = None, at_once: int = 20,
               least_files: int = 1) -> None:
    """Advance every search round by round, writing each round, until one changes nothing.

    ``state`` has columns ``search_id, round, id, dist, color, followers``. The
    round that shows that nothing changed is written too, so a finished search
    ends in two equal folders. Up to ``at_once`` rounds are worked out before their
    folders are written by one job; then the searches that are not finished go
    on from what was written. ``max_rounds`` stops all searches early. A round
    folder has one file for every ``USERS_PER_FILE`` vertices, or ``least_files``.
    """
    spark = state.sparkSession
    state = state.persist(StorageLevel.MEMORY_AND_DISK)  # read from text once, not for every use
    done = 0
    while max_rounds is None or done < max_rounds:
        steps = at_once if max_rounds is None else min(at_once, max_rounds - done)
        changes = state_changes(state, st.edges_of_state(state, KEYS), KEYS, most_steps=steps)
        vertices = state.groupBy("search_id", "id").agg(
            F.sort_array(F.flatten(F.collect_list("followers"))).alias("followers"), F.count(F.lit(1)).alias("n"))
        heads = state.groupBy("search_id").agg(F.max("round").alias("round"), F.count(F.lit(1)).alias("n"))
        # Rows of one id are merged by the first round, which is a change as well.
        merged = vertices.where(F.col("n") > 1).select("search_id").distinct().withColumn("merged", F.lit(1))
        path = scratch_path(spark, "round-heads")
        last_change = F.greatest("last_change", F.coalesce("merged", F.lit(0)))
        (heads.join(last_changes(changes, KEYS), "search_id").join(merged, "search_id", "left")
         .select("search_id", "round", F.greatest(F.lit(least_files), F.ceil(F.col("n") / USERS_PER_FILE)).alias("files"),
                 F.least(last_change + 1, F.lit(steps)).alias("last"), (last_change >= steps).alias("unfinished")).write.parquet(path))
        heads = spark.read.parquet(path)
        empty = F.array().cast(state.schema["followers"].dataType)
        states = (spans_of_states(changes, heads.select("search_id", "last"), KEYS)
                  .join(vertices.drop("n"), ["search_id", "id"], "left").join(heads.select("search_id", "round"), "search_id")
                  .withColumn("followers", F.coalesce("followers", empty))
                  .select("search_id", "id", (F.col("round") + F.col("first")).alias("first"),
                          (F.col("round") + F.col("until")).alias("until"), state_line().alias("value")))
        _write_rounds(states, heads.select("search_id", "files"), out_dir)
        done += steps
        going = heads.where("unfinished").select("search_id", (F.col("round") + F.col("last")).alias("round"))
        if going.isEmpty():
            break
        state.unpersist()
        state = final_states(spark, out_dir).join(going, ["search_id", "round"]).persist(StorageLevel.MEMORY_AND_DISK)
    state.unpersist()


def states_by_round(parsed: DataFrame) -> DataFrame:
    """One row per search, round and id (least distance, darkest colour, all followers)."""
    return (parsed.groupBy("search_id", "round", "id")
            .agg(F.min("dist").alias("dist"), F.max(color_rank(F.col("color"))).alias("rank"),
                 F.sort_array(F.flatten(F.collect_list("followers"))).alias("followers"))
            .select("search_id", "round", "id", "dist", rank_color(F.col("rank")).alias("color"),
                    "followers"))


def resume_state(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(to_run, finished)``: the state each search resumes from, and searches already done.

    A search resumes from its latest written round, else from its saved one,
    which counts as round 0 if its folder names none.
    It is finished when its latest written round equals the round before it
    (same row count and digest), so a rerun of a completed job writes nothing.
    Round folders are complete by construction (see :func:`_write_round`), and
    files under ``_``-prefixed folders are never read.
    """
    saved = latest_round(parse_state_lines(lines))
    if not _has_rounds(spark, out_dir):
        return saved, saved.limit(0)
    written = written_states(spark, out_dir)
    rounds = states_by_round(saved.unionByName(written))
    last = rounds.groupBy("search_id").agg(F.max("round").alias("_last"))
    tagged = rounds.join(last, "search_id")
    current = tagged.where(F.col("round") == F.col("_last")).drop("_last")
    previous = tagged.where(F.col("round") == F.col("_last") - 1).drop("_last")
    fp_now = st.fingerprint(encode_state(current, keys=KEYS), KEYS)
    fp_before = st.fingerprint(encode_state(previous, keys=KEYS), KEYS)
    done = (fp_now.join(fp_before, ["search_id", "n", "fingerprint"])
            .join(written.select("search_id").distinct(), "search_id", "left_semi")
            .select("search_id"))
    return (current.join(done, "search_id", "left_anti"),
            current.join(done, "search_id", "left_semi"))


def _has_rounds(spark: SparkSession, out_dir: str) -> bool:
    fs, _ = file_system(spark, out_dir)
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/run-*/output-bfs-*")
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def run_fixpoint_job(spark: SparkSession, lines: DataFrame, out_dir: str,
                     final_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Continue every saved search to its fixed point, writing each round's folder.

    A rerun after a stop resumes each search from its latest written round, so
    no round is repeated or lost, and a finished search is left alone. With
    ``final_dir`` the final state of every search is also written there, one
    sorted file per search (``search_id=S``), and with ``quarantine_dir`` the
    lines that cannot be read; a rerun leaves either folder as it is once
    complete. Returns the final state.
    """
    if quarantine_dir:
        write_whole(spark, quarantine_dir, lambda attempt: malformed_state_lines(lines).write.parquet(attempt))
    to_run, _ = resume_state(spark, lines, out_dir)
    if to_run.isEmpty():
        final = to_run
    else:
        run_rounds(to_run, out_dir)
    if _has_rounds(spark, out_dir):
        final = final_states(spark, out_dir)
    if final_dir:
        write_whole(spark, final_dir, lambda attempt: write_state(final, attempt, by="search_id"))
    return final


# DuckDB statements over a ``checkpoint_lines`` view, used to check the jobs.
PARSED_STATE_SQL = r"""
WITH v AS (
  SELECT *, strpos(line, chr(9)) AS tab FROM checkpoint_lines
  WHERE NOT regexp_matches(path, '(^|/)[_.]')),
d AS (
  SELECT *, CASE WHEN tab > 1 THEN substr(line, 1, tab - 1) END AS id_text,
         CASE WHEN tab > 0 THEN string_split(substr(line, tab + 1), '|') END AS rest
  FROM v),
t AS (
  SELECT *, CASE WHEN regexp_matches(rest[1], '^-?[0-9]+$') THEN TRY_CAST(rest[1] AS BIGINT) END AS d0,
         CASE rest[2] WHEN 'BLANCO' THEN 'WHITE' WHEN 'GRIS' THEN 'GRAY' WHEN 'NEGRO' THEN 'BLACK' END AS c
  FROM d),
ok AS (SELECT *, (id_text IS NOT NULL AND len(rest) = 3 AND d0 IS NOT NULL AND c IS NOT NULL) AS good FROM t)
SELECT search_id, path, line_no,
       CASE WHEN regexp_extract(path, '(^|/)(input-bfs|output-bfs-([0-9]+)|state-([0-9]+))/[^/]*$', 2) = 'input-bfs' THEN 0
            ELSE TRY_CAST(coalesce(nullif(regexp_extract(path, '(^|/)(input-bfs|output-bfs-([0-9]+)|state-([0-9]+))/[^/]*$', 3), ''),
                                   nullif(regexp_extract(path, '(^|/)(input-bfs|output-bfs-([0-9]+)|state-([0-9]+))/[^/]*$', 4), '')) AS INT) END AS round,
       id_text AS id,
       CASE WHEN d0 IN (2147483647, 9223372036854775807) THEN NULL ELSE d0 END AS dist,
       c AS color,
       list_filter(string_split(rest[3], ','), lambda x: x <> '' AND x <> 'null') AS followers
FROM ok WHERE good
"""

MALFORMED_STATE_SQL = PARSED_STATE_SQL.replace(
    "SELECT search_id, path, line_no,\n       CASE WHEN regexp_extract", "SELECT search_id, path, line_no, line, good,\n       CASE WHEN regexp_extract"
).replace("FROM ok WHERE good", "FROM ok WHERE NOT good")

MALFORMED_STATE_LINES_SQL = ("SELECT search_id, path, line_no, line FROM ("
                             + MALFORMED_STATE_SQL + ")")

ENCODE_STATE_SQL = (
    "WITH p AS (" + PARSED_STATE_SQL + ") SELECT search_id, path, line_no, "
    "id || chr(9) || coalesce(dist::VARCHAR, '2147483647') || '|' || "
    "CASE color WHEN 'WHITE' THEN 'BLANCO' WHEN 'GRAY' THEN 'GRIS' ELSE 'NEGRO' END || '|' || "
    "array_to_string(list_sort(followers), ',') AS line FROM p")

FRONTIER_SQL = ("WITH p AS (" + PARSED_STATE_SQL + ") SELECT search_id, path, line_no, id, dist, "
                "len(followers)::BIGINT AS n_followers FROM p WHERE color = 'GRAY'")

EXPAND_SQL = ("WITH p AS (" + PARSED_STATE_SQL + ") SELECT search_id, unnest(followers) AS id, "
              "dist + 1 AS dist, 'GRAY' AS color FROM p WHERE color = 'GRAY'")

SETTLE_SQL = ("WITH p AS (" + PARSED_STATE_SQL + ") SELECT search_id, path, line_no, id, dist, "
              "CASE WHEN color = 'GRAY' THEN 'BLACK' ELSE color END AS color, followers FROM p")

_NUMBERS = "regexp_full_match(id, '[0-9]{1,18}') AND len(list_filter(followers, lambda x: NOT regexp_full_match(x, '[0-9]{1,18}'))) = 0"
TYPED_SEARCHES_SQL = (
    "WITH p AS (" + PARSED_STATE_SQL + ") SELECT search_id, path, line_no, round, id::BIGINT AS id, dist, color, "
    "list_sort(list_transform(followers, lambda x: x::BIGINT)) AS followers FROM p WHERE " + _NUMBERS)

BFS_STEP_SQL = (
    "WITH p AS (" + PARSED_STATE_SQL + "), "
    "r AS (SELECT search_id, id, dist, CASE color WHEN 'WHITE' THEN 0 WHEN 'GRAY' THEN 2 ELSE 2 END AS rk, "
    "followers FROM p UNION ALL SELECT search_id, unnest(followers), dist + 1, 1, NULL FROM p "
    "WHERE color = 'GRAY') "
    "SELECT search_id, id, min(dist) AS dist, CASE max(rk) WHEN 2 THEN 'BLACK' WHEN 1 THEN 'GRAY' "
    "ELSE 'WHITE' END AS color, list_sort(flatten(coalesce(list(followers) FILTER (WHERE followers "
    "IS NOT NULL), []))) AS followers FROM r GROUP BY search_id, id")

COLOR_COUNTS_SQL = (
    "WITH p AS (" + PARSED_STATE_SQL + ") SELECT s.search_id, c.color, "
    "(SELECT count(*) FROM p WHERE p.search_id = s.search_id AND p.color = c.color)::BIGINT AS n "
    "FROM (SELECT DISTINCT search_id FROM p) s, (VALUES ('WHITE'), ('GRAY'), ('BLACK')) c(color)")

STATE_FINGERPRINT_SQL = (
    "WITH e AS (" + ENCODE_STATE_SQL + ") SELECT search_id, count(*)::BIGINT AS n, "
    "sum(('0x' || substr(md5(line), 1, 15))::BIGINT)::DECIMAL(38,0) AS fingerprint "
    "FROM e GROUP BY search_id")

EDGES_FROM_CHECKPOINT_SQL = ("WITH p AS (" + PARSED_STATE_SQL + ") SELECT search_id, id AS src, "
                             "unnest(followers) AS dst FROM p")
