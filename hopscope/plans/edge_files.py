"""Jobs over exported edge-list text files (``edge_lines``).

The search scripts read tab-separated text keyed by exact text ids; the
preparation job reads the first two white-space separated tokens; the
prototype split on four spaces. These jobs read each dialect, quarantine what
does not parse, load typed numeric edges, and run the text-keyed search from
a source id to completion.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.functions.colors import INFINITY_32
from hopscope.operators.state import init_state
from hopscope.operators.adjacency import build_adjacency
from hopscope.operators.shared_search import reach_by_distance
from hopscope.plans.hops import hop_state, result_lines, search_from
from hopscope.plans.saved_searches import final_states, run_rounds
from hopscope.session import scratch_path
from hopscope.sources import edge_text as et
from hopscope.sources.sinks import folder_exists, write_lines
from hopscope.sources.state_text import parse_state_lines, write_state
from hopscope.sources.tables import read_table

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines")


def read_edges_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    return et.tab_edges(_lines(spark, data_dir))


def read_edges_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return et.whitespace_edges(_lines(spark, data_dir))


def read_edges_four_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return et.four_space_edges(_lines(spark, data_dir))


def malformed_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return et.tab_malformed(_lines(spark, data_dir))


def load_edge_files_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return et.load_typed_edges(_lines(spark, data_dir))


def edge_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return et.edge_file_inventory(_lines(spark, data_dir))


def text_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return et.text_id_collisions(_lines(spark, data_dir))


def seeded_state(edges: DataFrame, source: str) -> DataFrame:
    """Seed state of a text-keyed graph: one row per user, the source GRAY at 0."""
    return init_state(build_adjacency(edges.select("src", "dst")), source).select(
        "id", "dist", "color", "followers")


def prepare_seeded_state(spark: SparkSession, data_dir: str, source: str = "1") -> DataFrame:
    """Seeded state from the whitespace dialect (exact text ids, sorted followers)."""
    return seeded_state(et.whitespace_edges(_lines(spark, data_dir)), source)


def run_prepare(lines: DataFrame, source: str, out_path: str,
                quarantine_path: str | None = None, single_file: bool = False) -> DataFrame:
    """Write seeded state text ``ID<TAB>DIST|COLOR|F1,F2`` to a new folder, in one file or several.

    Lines with fewer than two tokens go to ``quarantine_path`` with their path
    and line number. Returns the state that was written.
    """
    state = seeded_state(et.whitespace_edges(lines), source)
    if quarantine_path:
        et.whitespace_malformed(lines).write.mode("errorifexists").parquet(quarantine_path)
    write_state(state, out_path, infinity=INFINITY_32, single_file=single_file)
    return state


@dataclass
class SearchReport:
    """What a search job did."""

    rounds: int
    source_is_user: bool
    result: DataFrame


def run_two_phases(lines: DataFrame, out_dir: str, source: str = "1", files: int = 8) -> SearchReport:
    """Prepare seeded state files from edge text, then search from those files until a round changes nothing.

    Everything goes to the new folder ``out_dir``: the seeded state to
    ``run-0/input-bfs``, each round's state to ``run-0/output-bfs-N``, all in
    ``files`` part files with each user in one, and lines that give no edge to
    ``rejected``. Fails if the folder exists. The result is what the last round's
    folder holds.
    """
    spark = lines.sparkSession
    if folder_exists(spark, out_dir):
        raise FileExistsError(out_dir)
    edges = et.layout_safe_edges(lines)
    lines.join(edges.select("path", "line_no"), ["path", "line_no"], "left_anti").write.parquet(f"{out_dir}/rejected")
    prepared = f"{out_dir}/run-0/input-bfs"
    write_state(seeded_state(edges, source).repartition(files, "id"), prepared, single_file=False)
    seeded = parse_state_lines(spark.read.text(prepared).select(
        F.lit(0).cast("bigint").alias("search_id"), F.lit("run-0/input-bfs/part").alias("path"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")))
    if seeded.isEmpty():
        return SearchReport(0, False, seeded.select("id", "dist", "color", "followers"))
    run_rounds(seeded, out_dir, least_files=files)
    result = final_states(spark, out_dir)
    rounds = result.agg(F.max("round")).first()[0]
    log.info("search from %r finished after %d rounds", source, rounds)
    return SearchReport(rounds, not seeded.where(F.col("dist") == 0).isEmpty(), result.select("id", "dist", "color", "followers"))


def two_phase_edge_search(spark: SparkSession, data_dir: str, source: str = "1") -> DataFrame:
    """Both phases over ``edge_lines``: the finished state, one row per user and reached vertex."""
    return run_two_phases(_lines(spark, data_dir), scratch_path(spark, "two-phases"), source).result


def rounds_by_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``source, rounds``: how many rounds a search from each distinct ``source`` runs, the empty last one included."""
    sources = sources.distinct()
    users = edges.select(F.col("src").alias("source")).distinct()
    depth = (reach_by_distance(edges.select("src", "dst"), sources.join(users, "source", "left_semi"))
             .groupBy("source").agg(F.max("dist").alias("depth")))
    return sources.join(depth, "source", "left").select("source", (F.coalesce("depth", F.lit(0)) + 1).cast("int").alias("rounds"))


def edge_file_search_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds of the main search job for its default source and for every source that requests name, as typed."""
    asked = read_table(spark, data_dir, "bfs_requests").select("source").where(F.col("source").isNotNull())
    default = spark.range(1).select(F.lit("1").alias("source"))
    return rounds_by_source(et.tab_edges(_lines(spark, data_dir)), asked.unionByName(default))


def text_search(lines: DataFrame, source: str) -> DataFrame:
    """Finished text-keyed search over tab-dialect edges: ``id, dist, color, followers``."""
    edges = et.tab_edges(lines).select("src", "dst")
    return hop_state(search_from(edges, source))


def bfs_from_edge_file(spark: SparkSession, data_dir: str, source: str = "1") -> DataFrame:
    """The main search job's rows: every vertex's hop distance from ``source``."""
    return text_search(_lines(spark, data_dir), source)


def bfs_from_edge_file_single_output(spark: SparkSession, data_dir: str,
                                     source: str = "1") -> DataFrame:
    """The revised search job's rows; equal to the main job's."""
    return text_search(_lines(spark, data_dir), source)


def run_text_search(lines: DataFrame, source: str, out_path: str, *,
                    quarantine_path: str | None = None, single_file: bool = False) -> SearchReport:
    """Search job: read tab edges, search to completion, write tuple text lines.

    Malformed lines go to ``quarantine_path``. The output folder must not
    exist. ``single_file`` writes exactly one output file. Returns the number
    of rounds a round-by-round search runs, which the log also reports.
    """
    if quarantine_path:
        et.tab_malformed(lines).write.mode("errorifexists").parquet(quarantine_path)
    edges = et.tab_edges(lines).select("src", "dst")
    search = search_from(edges, source)
    state = hop_state(search)
    write_lines(result_lines(state), out_path, single_file=single_file)
    log.info("search from %r finished after %d rounds", source, search.rounds)
    return SearchReport(search.rounds, search.source_is_user, state)


# DuckDB statements over an ``edge_lines`` view, used to check the jobs.
TAB_EDGES_SQL = r"""
SELECT path, line_no, f[1] AS src, nullif(f[2], '') AS dst
FROM (SELECT path, line_no, string_split(line, chr(9)) AS f FROM edge_lines)
WHERE len(f) = 2 AND f[1] <> ''
"""

MALFORMED_EDGE_LINES_SQL = r"""
SELECT path, line_no, line, len(f)::INT AS n_fields
FROM (SELECT path, line_no, line, string_split(line, chr(9)) AS f FROM edge_lines)
WHERE len(f) <> 2 OR f[1] = ''
"""

WHITESPACE_EDGES_SQL = r"""
SELECT path, line_no, t[1] AS src, t[2] AS dst
FROM (SELECT path, line_no, regexp_extract_all(line, '[^ \t\r\n\f]+') AS t FROM edge_lines)
WHERE len(t) >= 2
"""

FOUR_SPACE_EDGES_SQL = r"""
SELECT path, line_no, f[1] AS src, f[2] AS dst
FROM (SELECT path, line_no, string_split(line, '    ') AS f FROM edge_lines)
WHERE len(f) = 2 AND f[1] <> '' AND f[2] <> ''
"""

LOAD_TYPED_SQL = (
    "SELECT path, line_no, src::BIGINT AS src, dst::BIGINT AS dst FROM (" + TAB_EDGES_SQL + ") "
    "WHERE regexp_matches(src, '^[0-9]{1,18}$') AND (dst IS NULL OR regexp_matches(dst, '^[0-9]{1,18}$'))")

EDGE_FILE_INVENTORY_SQL = r"""
WITH l AS (SELECT path, line_no, line, string_split(line, chr(9)) AS f FROM edge_lines),
k AS (SELECT *, (len(f) = 2 AND f[1] <> '') AS edge FROM l)
SELECT path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE edge)::BIGINT AS edges,
       count(*) FILTER (WHERE edge AND f[2] = '')::BIGINT AS declared,
       count(*) FILTER (WHERE line = '')::BIGINT AS blank,
       count(*) FILTER (WHERE NOT edge)::BIGINT AS malformed,
       (count(*) - count(DISTINCT line))::BIGINT AS repeated
FROM k GROUP BY path
"""

SEEDED_STATE_SQL = (
    "SELECT src AS id, CASE WHEN src = '1' THEN 0 END::BIGINT AS dist, "
    "CASE WHEN src = '1' THEN 'GRAY' ELSE 'WHITE' END AS color, "
    "list_sort(list(dst)) AS followers FROM (" + WHITESPACE_EDGES_SQL + ") GROUP BY src")

TEXT_SEARCH_SQL = (
    "WITH RECURSIVE t AS (" + TAB_EDGES_SQL + "), "
    "edges AS (SELECT DISTINCT src, dst FROM t WHERE dst IS NOT NULL AND src <> dst), "
    "adj AS (SELECT src AS id, coalesce(list(dst ORDER BY dst) FILTER (WHERE dst IS NOT NULL), "
    "[]::VARCHAR[]) AS followers FROM t GROUP BY src), "
    "walk(id, dist) USING KEY (id) AS ("
    "  SELECT id, 0::BIGINT FROM adj WHERE id = '1' "
    "  UNION "
    "  SELECT e.dst, min(w.dist + 1) FROM walk w JOIN edges e ON e.src = w.id "
    "  LEFT JOIN recurring.walk seen ON seen.id = e.dst WHERE seen.id IS NULL GROUP BY e.dst) "
    "SELECT coalesce(a.id, w.id) AS id, w.dist, "
    "CASE WHEN w.dist IS NULL THEN 'WHITE' ELSE 'BLACK' END AS color, "
    "coalesce(a.followers, []::VARCHAR[]) AS followers FROM adj a FULL JOIN walk w ON a.id = w.id")

_LAYOUT_SAFE = "NOT regexp_matches(src || dst, '[,|]') AND src <> 'null' AND dst <> 'null'"
TWO_PHASE_SQL = TEXT_SEARCH_SQL.replace(TAB_EDGES_SQL, "SELECT * FROM (" + WHITESPACE_EDGES_SQL + ") WHERE " + _LAYOUT_SAFE)

SEARCH_ROUNDS_SQL = (
    "WITH RECURSIVE t AS (" + TAB_EDGES_SQL + "), edges AS (SELECT DISTINCT src, dst FROM t WHERE dst IS NOT NULL AND src <> dst), "
    "asked AS (SELECT '1' AS source UNION SELECT source FROM bfs_requests WHERE source IS NOT NULL), "
    "walk(source, id, dist) USING KEY (source, id) AS ("
    "  SELECT source, source, 0::BIGINT FROM asked WHERE source IN (SELECT src FROM t) "
    "  UNION "
    "  SELECT w.source, e.dst, min(w.dist + 1) FROM walk w JOIN edges e ON e.src = w.id "
    "  LEFT JOIN recurring.walk seen ON seen.source = w.source AND seen.id = e.dst WHERE seen.id IS NULL GROUP BY w.source, e.dst) "
    "SELECT a.source, (coalesce(max(w.dist), 0) + 1)::INT AS rounds FROM asked a LEFT JOIN walk w USING (source) GROUP BY a.source")
