"""Hop distances from one user over the follower snapshot, and reports on them.

The flagship job answers: how many hops does a post by user ``s`` need to
reach every other user? Edges are the ``follows`` rows with a follower; users
are the distinct ``src`` values. The result has one row per user plus every
follower-only vertex that is reached, with the least hop count (NULL when out
of reach), a colour (BLACK reached, WHITE not) and the user's sorted followers.
If ``s`` is not a user nothing is reached, as in the round-by-round job, which
never seeds a vertex without an adjacency row.
"""

from __future__ import annotations

import logging
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.functions.colors import (BLACK, GRAY, INFINITY_64, TEXT_BLACK, TEXT_WHITE,
                                       WHITE, color_after)
from hopscope.operators.adjacency import build_adjacency, follower_adjacency, source_seed
from hopscope.operators.search import SearchResult, hop_distances
from hopscope.session import scratch_path
from hopscope.sources.sinks import write_lines
from hopscope.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass
class HopSearch:
    """A finished search from one source over a follows-shaped table."""

    follows: DataFrame
    source: object
    result: SearchResult

    @property
    def distances(self) -> DataFrame:
        """``(id, dist)`` of every reached vertex."""
        return self.result.distances

    @property
    def source_is_user(self) -> bool:
        return bool(self.result.level_sizes) and self.result.level_sizes[0] > 0

    @property
    def greatest_distance(self) -> int | None:
        sizes = self.result.level_sizes
        nonzero = [i for i, n in enumerate(sizes) if n > 0]
        return nonzero[-1] if nonzero else None

    @property
    def rounds(self) -> int:
        """Rounds a round-by-round search runs to completion: greatest distance + 1,
        or 1 when the source is not a user."""
        d = self.greatest_distance
        return 1 if d is None else d + 1


def search_from(follows: DataFrame, source=1, max_dist: int | None = None) -> HopSearch:
    """Run the search from ``source``; warn when the source is not a user."""
    seeds = source_seed(follows, source)
    result = hop_distances(follows.select("src", "dst"), seeds, max_dist=max_dist)
    search = HopSearch(follows, source, result)
    if not search.source_is_user:
        message = f"source {source!r} is not a user: it has no row, so nothing is reached"
        log.warning(message)
        warnings.warn(message, stacklevel=2)
    return search


def hop_state(search: HopSearch, rounds: int | None = None,
              with_followers: bool = True) -> DataFrame:
    """Search state after ``rounds`` rounds (or at completion when None).

    One row per user plus each reached vertex; users are shuffled once, by
    the adjacency aggregate, and joined to the narrow distance table.
    """
    if with_followers:
        users = build_adjacency(search.follows.select("src", "dst"))
    else:
        users = search.follows.select(F.col("src").alias("id")).distinct()
    dist = search.distances
    if rounds is not None:
        dist = dist.where(F.col("dist") <= rounds)
    joined = users.join(dist, "id", "full_outer")
    if rounds is None:
        color = F.when(F.col("dist").isNull(), F.lit(WHITE)).otherwise(F.lit(BLACK))
    else:
        color = color_after(F.col("dist"), rounds)
    cols = [F.col("id"), F.col("dist").cast("bigint").alias("dist"), color.alias("color")]
    if with_followers:
        empty = F.array().cast(users.schema["followers"].dataType)
        cols.append(F.coalesce(F.col("followers"), empty).alias("followers"))
    return joined.select(*cols)


def follower_hops(follows: DataFrame, source=1) -> DataFrame:
    """Flagship result: ``id, dist, color, followers`` for every vertex."""
    return hop_state(search_from(follows, source))


def follower_hops_from_user(spark: SparkSession, data_dir: str, source=1) -> DataFrame:
    """Flagship job over ``<data_dir>/follows.parquet``."""
    return follower_hops(read_table(spark, data_dir, "follows"), source)


def seed_state(spark: SparkSession, data_dir: str, source=1) -> DataFrame:
    """Starting state: the source is GRAY at 0, every other user WHITE."""
    adj = build_adjacency(read_table(spark, data_dir, "follows").select("src", "dst"))
    is_source = F.col("id") == F.lit(source)
    return adj.select(
        "id",
        F.when(is_source, F.lit(0)).cast("bigint").alias("dist"),
        F.when(is_source, F.lit(GRAY)).otherwise(F.lit(WHITE)).alias("color"),
        "followers")


def follower_adjacency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One adjacency row per user, with list length and distinct count."""
    return follower_adjacency(read_table(spark, data_dir, "follows"))


def hop_limited_reach(spark: SparkSession, data_dir: str, source=1, k: int = 2) -> DataFrame:
    """State after ``k`` rounds: who is within ``k`` hops, and who waits at ``k``."""
    follows = read_table(spark, data_dir, "follows")
    search = search_from(follows, source, max_dist=k)
    return hop_state(search, rounds=k, with_followers=False)


def distance_histogram(spark: SparkSession, data_dir: str, source=1) -> DataFrame:
    """How many vertices sit at each hop distance; NULL counts the unreached users."""
    follows = read_table(spark, data_dir, "follows")
    state = hop_state(search_from(follows, source), with_followers=False)
    return state.groupBy("dist").agg(F.count(F.lit(1)).alias("n"))


def unreachable_users(spark: SparkSession, data_dir: str, source=1) -> DataFrame:
    """Users a post by ``source`` never reaches, with their follower-row counts."""
    follows = read_table(spark, data_dir, "follows")
    search = search_from(follows, source)
    counts = follows.groupBy(F.col("src").alias("id")).agg(
        F.count("dst").alias("n_followers"))
    return counts.join(search.distances, "id", "left_anti")


def bfs_round_progress(spark: SparkSession, data_dir: str, source=1) -> DataFrame:
    """Frontier size after each round, rounds counted from 1; the last is 0."""
    follows = read_table(spark, data_dir, "follows")
    search = search_from(follows, source)
    rounds = spark.range(1, search.rounds + 1).select(F.col("id").cast("int").alias("round"))
    sizes = (search.distances.where(F.col("dist") >= 1)
             .groupBy(F.col("dist").cast("int").alias("round"))
             .agg(F.count(F.lit(1)).alias("frontier_size")))
    return (rounds.join(sizes, "round", "left")
            .select("round", F.coalesce("frontier_size", F.lit(0)).cast("bigint")
                    .alias("frontier_size")))


def round_history(search: HopSearch) -> DataFrame:
    """State after every round 0..R, R being the rounds to completion.

    Derived in closed form from the final distances: a user has a row in every
    round, a follower-only vertex from the round that reaches it on.
    """
    r = search.rounds
    users = search.follows.select(F.col("src").alias("id")).distinct().withColumn("user", F.lit(True))
    vertices = users.join(search.distances, "id", "full_outer")
    first = F.when(F.col("user"), F.lit(0)).otherwise(F.col("dist").cast("int"))
    rows = vertices.select("id", "dist", F.explode(F.sequence(first, F.lit(r))).alias("round"))
    color = color_after(F.col("dist"), F.col("round"))
    return rows.select(
        F.col("round").cast("int").alias("round"), "id",
        F.when(F.col("dist") <= F.col("round"), F.col("dist")).cast("bigint").alias("dist"),
        color.alias("color"))


def bfs_round_history(spark: SparkSession, data_dir: str, source=1) -> DataFrame:
    """The flagship search's state after every round."""
    return round_history(search_from(read_table(spark, data_dir, "follows"), source))


def write_round_history(history: DataFrame, path: str) -> None:
    """Write the history as Parquet partitioned by round, one folder per round."""
    history.write.mode("errorifexists").partitionBy("round").parquet(path)


def resume_rounds(follows: DataFrame, saved: DataFrame) -> DataFrame:
    """Finish the search from each saved round, all of them in one run.

    ``saved`` has rows ``round, id, dist, color`` as :func:`write_round_history`
    writes them. A round's GRAY vertices are its frontier, and its BLACK ones are
    settled and never expanded again. Columns of the result: ``start_round``,
    ``id``, ``dist`` and ``color``, which is never GRAY.
    """
    saved = saved.select(F.col("round").cast("int").alias("start_round"), "id", "dist", "color")
    reached = ["start_round", "id", "dist"]
    found = hop_distances(follows.select("src", "dst"), saved.where(F.col("color") == GRAY).select(*reached), keys=["start_round"],
                          settled=saved.where(F.col("color") == BLACK).select(*reached)).distances
    waiting = saved.where(F.col("color") == WHITE).select("start_round", "id")
    return waiting.join(found, ["start_round", "id"], "full_outer").select(
        *reached, F.when(F.col("dist").isNull(), F.lit(WHITE)).otherwise(F.lit(BLACK)).alias("color"))


def resume_from_round(follows: DataFrame, history_path: str, round_no: int) -> DataFrame:
    """Finish the search from the state written for ``round_no``; equals the search run from the start.

    Only that round's folder is read.
    """
    saved = follows.sparkSession.read.parquet(history_path).where(F.col("round") == round_no)
    adjacency = build_adjacency(follows.select("src", "dst"))
    empty = F.array().cast(adjacency.schema["followers"].dataType)
    return (resume_rounds(follows, saved).join(adjacency, "id", "left")
            .select("id", "dist", "color", F.coalesce("followers", empty).alias("followers")))


def saved_state_resume_rows(spark: SparkSession, data_dir: str, source=1) -> DataFrame:
    """Write the state after every round of the flagship search, then finish the search from each of them."""
    follows = read_table(spark, data_dir, "follows")
    path = scratch_path(spark, "history")
    write_round_history(round_history(search_from(follows, source)), path)
    return resume_rounds(follows, spark.read.parquet(path))


def result_lines(state: DataFrame) -> DataFrame:
    """Tuple text of a finished search: ``('ID', 'DIST|COLOR|F1,F2')``."""
    dist = F.coalesce(F.col("dist").cast("string"), F.lit(str(INFINITY_64)))
    color = F.when(F.col("color") == BLACK, F.lit(TEXT_BLACK)).otherwise(F.lit(TEXT_WHITE))
    line = F.concat(F.lit("('"), F.col("id").cast("string"), F.lit("', '"), dist, F.lit("|"),
                    color, F.lit("|"), F.array_join(F.col("followers"), ","), F.lit("')"))
    return state.select("id", line.alias("line"))


def encode_result_lines(spark: SparkSession, data_dir: str, source=1) -> DataFrame:
    """The flagship result as one tuple text line per vertex."""
    return result_lines(follower_hops_from_user(spark, data_dir, source))


def write_result(state: DataFrame, path: str, single_file: bool = False) -> None:
    """Export a finished search as tuple text lines to a new folder."""
    write_lines(result_lines(state), path, single_file=single_file)


# DuckDB statement of the flagship result, over a ``follows`` view: least hop
# counts from user 1 by a keyed recursive walk that only admits unseen vertices.
FOLLOWER_HOPS_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL AND src <> dst),
adj AS (SELECT src AS id, coalesce(list(dst ORDER BY dst) FILTER (WHERE dst IS NOT NULL),
                                   []::BIGINT[]) AS followers
        FROM follows GROUP BY src),
walk(id, dist) USING KEY (id) AS (
  SELECT id, 0::BIGINT FROM adj WHERE id = 1
  UNION
  SELECT e.dst, min(w.dist + 1) FROM walk w JOIN edges e ON e.src = w.id
  LEFT JOIN recurring.walk seen ON seen.id = e.dst
  WHERE seen.id IS NULL GROUP BY e.dst)
SELECT coalesce(a.id, w.id) AS id, w.dist,
       CASE WHEN w.dist IS NULL THEN 'WHITE' ELSE 'BLACK' END AS color,
       coalesce(a.followers, []::BIGINT[]) AS followers
FROM adj a FULL JOIN walk w ON a.id = w.id
"""

SEED_STATE_SQL = """
SELECT src AS id, CASE WHEN src = 1 THEN 0 END::BIGINT AS dist,
       CASE WHEN src = 1 THEN 'GRAY' ELSE 'WHITE' END AS color,
       coalesce(list(dst ORDER BY dst) FILTER (WHERE dst IS NOT NULL), []::BIGINT[]) AS followers
FROM follows GROUP BY src
"""

FOLLOWER_ADJACENCY_SQL = """
SELECT id, followers, len(followers)::BIGINT AS n_followers,
       len(list_distinct(followers))::BIGINT AS n_distinct
FROM (SELECT src AS id,
             coalesce(list(dst ORDER BY dst) FILTER (WHERE dst IS NOT NULL), []::BIGINT[])
               AS followers
      FROM follows GROUP BY src)
"""

# Distances from user 1 limited to two hops, with the state colours after two rounds.
HOP_LIMITED_REACH_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL AND src <> dst),
users AS (SELECT DISTINCT src AS id FROM follows),
walk(id, dist) USING KEY (id) AS (
  SELECT id, 0::BIGINT FROM users WHERE id = 1
  UNION
  SELECT e.dst, min(w.dist + 1) FROM walk w JOIN edges e ON e.src = w.id
  LEFT JOIN recurring.walk seen ON seen.id = e.dst
  WHERE seen.id IS NULL AND w.dist < 2 GROUP BY e.dst)
SELECT coalesce(u.id, w.id) AS id, w.dist,
       CASE WHEN w.dist IS NULL THEN 'WHITE' WHEN w.dist = 2 THEN 'GRAY' ELSE 'BLACK' END AS color
FROM users u FULL JOIN walk w ON u.id = w.id
"""

DISTANCE_HISTOGRAM_SQL = (
    "WITH hops AS (" + FOLLOWER_HOPS_SQL + ") SELECT dist, count(*)::BIGINT AS n FROM hops GROUP BY dist")

UNREACHABLE_USERS_SQL = (
    "WITH hops AS (" + FOLLOWER_HOPS_SQL + ") "
    "SELECT src AS id, count(dst)::BIGINT AS n_followers FROM follows "
    "WHERE src IN (SELECT id FROM hops WHERE dist IS NULL) GROUP BY src")

BFS_ROUND_PROGRESS_SQL = (
    "WITH hops AS (" + FOLLOWER_HOPS_SQL + "), "
    "r AS (SELECT coalesce(max(dist), 0) + 1 AS last FROM hops) "
    "SELECT g.round::INT AS round, (SELECT count(*) FROM hops WHERE dist = g.round)::BIGINT "
    "AS frontier_size FROM r, generate_series(1, r.last) AS g(round)")

BFS_ROUND_HISTORY_SQL = (
    "WITH hops AS (" + FOLLOWER_HOPS_SQL + "), "
    "users AS (SELECT DISTINCT src AS id FROM follows), "
    "r AS (SELECT coalesce(max(dist), 0) + 1 AS last FROM hops) "
    "SELECT g.k::INT AS round, h.id, CASE WHEN h.dist <= g.k THEN h.dist END AS dist, "
    "CASE WHEN h.dist IS NULL OR h.dist > g.k THEN 'WHITE' WHEN h.dist = g.k THEN 'GRAY' "
    "ELSE 'BLACK' END AS color "
    "FROM hops h, r, generate_series(0, r.last) AS g(k) "
    "WHERE h.id IN (SELECT id FROM users) OR h.dist <= g.k")

ENCODE_RESULT_LINES_SQL = (
    "WITH hops AS (" + FOLLOWER_HOPS_SQL + ") "
    "SELECT id, '(''' || id::VARCHAR || ''', ''' || coalesce(dist::VARCHAR, '9223372036854775807') "
    "|| '|' || CASE WHEN color = 'BLACK' THEN 'NEGRO' ELSE 'BLANCO' END || '|' "
    "|| array_to_string(followers, ',') || ''')' AS line FROM hops")

SAVED_STATE_RESUME_SQL = (
    "WITH hops AS (" + FOLLOWER_HOPS_SQL + "), r AS (SELECT coalesce(max(dist), 0) + 1 AS last FROM hops) "
    "SELECT g.k::INT AS start_round, h.id, h.dist, h.color FROM hops h, r, generate_series(0, r.last) AS g(k)")
