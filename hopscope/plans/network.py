"""Shape of the follower snapshot: sizes, repeats, degrees and celebrity reach.

Everything here is a handful of aggregates and joins over ``follows``. Counts
of distinct pairs are computed by grouping on the pair first, so a hub user
(one ``src`` holding a large share of all rows) is folded by the partial
aggregate before any shuffle on ``src``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hopscope.operators.components import connected_components, with_values
from hopscope.operators.search import broadcast_bytes, hop_distances
from hopscope.operators.shared_search import reach_by_distance
from hopscope.session import scratch_path
from hopscope.sources.tables import read_table

CELEBRITIES = range(1, 17)


def _follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follows")


def distinct_edges(follows: DataFrame, self_loops: bool = True) -> DataFrame:
    """Distinct ``(src, dst)`` pairs with a follower; optionally without self-loops."""
    e = follows.where(F.col("dst").isNotNull())
    if not self_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e.select("src", "dst").distinct()


def _one_row(metrics: DataFrame, names: list[str]) -> DataFrame:
    """Fold ``(name, value)`` rows into one row with a column per name."""
    return metrics.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).cast("bigint").alias(n)
                         for n in names])


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows, declared users, edges, repeats, self-loops, users, follower-only."""
    follows = _follows(spark, data_dir)
    base = follows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("dst").isNull()).alias("declared"),
        F.count("dst").alias("edges"),
        F.count_if(F.col("src") == F.col("dst")).alias("self_loops"),
        F.count_if(F.col("since").isNull()).alias("null_since"))
    base_rows = base.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("value"))
        for c in base.columns])).alias("m")).select("m.*")
    pairs = distinct_edges(follows).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("distinct_edges").alias("name"), "value")
    kinds = vertex_kinds(follows).agg(
        F.count_if(F.col("is_src")).alias("users"),
        F.count_if(F.col("is_dst") & ~F.col("is_src")).alias("follower_only"))
    kind_rows = kinds.select(F.explode(F.array(
        F.struct(F.lit("users").alias("name"), F.col("users").alias("value")),
        F.struct(F.lit("follower_only").alias("name"), F.col("follower_only").alias("value"))))
        .alias("m")).select("m.*")
    metrics = base_rows.unionByName(pairs).unionByName(kind_rows)
    row = _one_row(metrics, ["rows", "declared", "edges", "distinct_edges", "self_loops", "users",
                             "follower_only", "null_since"])
    return row.select("rows", "declared", "edges", "distinct_edges",
                      (F.col("edges") - F.col("distinct_edges")).alias("repeated_edges"),
                      "self_loops", "users", "follower_only", "null_since")


def vertex_kinds(follows: DataFrame) -> DataFrame:
    """One row per id of the snapshot: whether it is a ``src`` and whether a ``dst``."""
    ids = (follows.select(F.col("src").alias("id"), F.lit(True).alias("s"), F.lit(False).alias("d"))
           .unionByName(follows.where(F.col("dst").isNotNull())
                        .select(F.col("dst").alias("id"), F.lit(False).alias("s"),
                                F.lit(True).alias("d"))))
    return ids.groupBy("id").agg(F.max("s").alias("is_src"), F.max("d").alias("is_dst"))


def duplicate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs recorded more than once, with exact repeats and the span of ``since``."""
    follows = _follows(spark, data_dir).where(F.col("dst").isNotNull())
    per_value = follows.groupBy("src", "dst", "since").agg(F.count(F.lit(1)).alias("k"))
    return (per_value.groupBy("src", "dst")
            .agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("values"),
                 F.min("since").alias("first_since"), F.max("since").alias("last_since"))
            .where(F.col("n") >= 2)
            .select("src", "dst", F.col("n").cast("bigint").alias("n"),
                    (F.col("n") - F.col("values")).cast("bigint").alias("exact_repeats"),
                    "first_since", "last_since"))


def follower_only_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers without a row of their own, with how many users they follow."""
    follows = _follows(spark, data_dir)
    following = (distinct_edges(follows).groupBy(F.col("dst").alias("id"))
                 .agg(F.count(F.lit(1)).alias("following")))
    users = follows.select(F.col("src").alias("id")).distinct()
    return following.join(users, "id", "left_anti").select(
        "id", F.col("following").cast("bigint").alias("following"))


def user_degrees_of(follows: DataFrame) -> DataFrame:
    """Distinct followers and followings of every id, self-loops left out."""
    edges = distinct_edges(follows, self_loops=False)
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("followers"))
    inn = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("following"))
    ids = vertex_kinds(follows).select("id")
    return (ids.join(out, "id", "left").join(inn, "id", "left")
            .select("id", F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
                    F.coalesce("following", F.lit(0)).cast("bigint").alias("following")))


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_degrees_of(_follows(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have each number of followers."""
    return (user_degrees(spark, data_dir).groupBy("followers")
            .agg(F.count(F.lit(1)).cast("bigint").alias("users")))


def top_followed_users(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the most distinct followers, ties by smaller id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition.
    """
    from pyspark.sql.window import Window

    top = user_degrees(spark, data_dir).orderBy(F.col("followers").desc(), "id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("followers").desc(), "id"))
    return top.select(rank.cast("int").alias("rank"), "id", "followers")


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs ``a < b`` who follow each other."""
    edges = distinct_edges(_follows(spark, data_dir), self_loops=False)
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (edges.where(F.col("src") < F.col("dst"))
            .join(back, ["src", "dst"], "left_semi")
            .select(F.col("src").alias("a"), F.col("dst").alias("b")))


# Middle vertices with more followers than this are hubs: two-hop paths through
# them are counted from follower-set summaries instead of being listed.
HUB_FOLLOWERS = 1000
# Numbers that a row with a hub set takes in a broadcast besides the set.
HUB_SET_NUMBERS = 6


def two_hop_counts(follows: DataFrame, hub_followers: int = HUB_FOLLOWERS) -> DataFrame:
    """Exact one-hop and two-hop audience sizes of every user.

    ``within_2(u) = |N1(u) ∪ N2(u) minus u|``. Paths ``u -> w -> v`` through an
    ordinary middle vertex ``w`` are listed (at most ``hub_followers`` per
    edge ``u -> w``) and deduplicated. Paths through a hub ``w`` are never
    listed, because a hub would pair every user it follows with all of its
    followers. Instead each user carries ``H(u)``, the hubs among its
    followers, and each vertex ``M(v)``, the hubs it follows; ``v`` is in the
    hub part ``B(u)`` of ``u``'s audience exactly when ``H(u)`` and ``M(v)``
    overlap. ``|B(u)|`` depends only on ``H(u)``, so it is computed once per
    distinct hub set, from the counts of vertices per distinct ``M``.

    Listed paths are shuffled once, by ``v``: there they meet ``M(v)`` and lose
    their repeats. Only hubs' own followings give ``H``, so it is short and is
    broadcast to the paths if it fits the session's threshold.
    """
    e = distinct_edges(follows, self_loops=False)
    out_deg = e.groupBy(F.col("src").alias("w")).agg(F.count(F.lit(1)).alias("deg"))
    hubs = out_deg.where(F.col("deg") > hub_followers).select("w")

    first = e.select(F.col("src").alias("u"), F.col("dst").alias("w"))
    second_light = (e.join(hubs, e["src"] == hubs["w"], "left_anti")
                    .select(F.col("src").alias("w"), F.col("dst").alias("v")))
    light_paths = (first.join(second_light, "w").where(F.col("u") != F.col("v"))
                   .select("u", "v"))
    listed = e.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(light_paths)

    spark, path, seen = follows.sparkSession, scratch_path(follows.sparkSession, "hub-sets"), Observation()
    (first.join(hubs, "w", "left_semi").groupBy("u").agg(F.sort_array(F.collect_set("w")).alias("H"))
     .observe(seen, F.sum(F.size("H") + HUB_SET_NUMBERS).alias("numbers")).write.parquet(path))
    hub_sets = spark.read.schema(f"u {follows.schema['src'].dataType.simpleString()}, "
                                 f"H array<{follows.schema['dst'].dataType.simpleString()}>").parquet(path)
    short = 8 * (seen.get["numbers"] or 0) <= broadcast_bytes(spark)
    follows_hubs = (e.join(hubs, e["src"] == hubs["w"], "left_semi")
                    .groupBy(F.col("dst").alias("v"))
                    .agg(F.sort_array(F.collect_set("src")).alias("M")))

    in_b = F.coalesce(F.arrays_overlap("H", "M"), F.lit(False))
    outside = (listed.join(follows_hubs.hint("merge"), "v", "left")
               .join(F.broadcast(hub_sets) if short else hub_sets, "u", "left")
               .where(~in_b).select("u", "v").distinct().groupBy("u").agg(F.count(F.lit(1)).alias("outside")))

    classes = follows_hubs.groupBy("M").agg(F.count(F.lit(1)).alias("cnt"))
    distinct_h = hub_sets.select("H").distinct()
    h_members = distinct_h.select("H", F.explode("H").alias("w"))
    m_members = classes.select("M", "cnt", F.explode("M").alias("w"))
    b_size = (h_members.join(m_members, "w").select("H", "M", "cnt").distinct()
              .groupBy("H").agg(F.sum("cnt").alias("b")))
    self_in_b = (hub_sets.join(follows_hubs.withColumnRenamed("v", "u"), "u")
                 .where(F.arrays_overlap("H", "M")).select("u", F.lit(1).alias("self_b")))
    hub_part = (hub_sets.join(b_size, "H", "left").join(self_in_b, "u", "left")
                .select("u", (F.coalesce("b", F.lit(0)) - F.coalesce("self_b", F.lit(0)))
                        .alias("hub_part")))

    within_1 = first.groupBy("u").agg(F.count(F.lit(1)).alias("within_1"))
    users = follows.select(F.col("src").alias("u")).distinct()
    return (users.join(within_1, "u", "left").join(outside, "u", "left").join(hub_part, "u", "left")
            .select(F.col("u").alias("id"),
                    F.coalesce("within_1", F.lit(0)).cast("bigint").alias("within_1"),
                    (F.coalesce("outside", F.lit(0)) + F.coalesce("hub_part", F.lit(0)))
                    .cast("bigint").alias("within_2")))


def two_hop_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the size of its one-hop and two-hop audience."""
    return two_hop_counts(_follows(spark, data_dir))


def celebrity_reach(follows: DataFrame, sources=CELEBRITIES, max_dist: int | None = None) -> DataFrame:
    """``source, dist, n``: vertices at each distance from each of ``sources`` that is a user."""
    wanted = follows.where(F.col("src").isin([int(s) for s in sources])).select(F.col("src").alias("source"))
    return reach_by_distance(follows, wanted, max_dist)


def hot_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users 1 to 16: how many vertices each reaches, and how deep."""
    per = celebrity_reach(_follows(spark, data_dir)).groupBy("source").agg(
        F.sum("n").alias("reached"), F.max("dist").alias("max_dist"))
    sources = spark.createDataFrame([(int(s),) for s in CELEBRITIES], "source bigint")
    return (sources.join(per, "source", "left")
            .select("source", F.coalesce("reached", F.lit(0)).cast("bigint").alias("reached"),
                    F.col("max_dist").cast("bigint").alias("max_dist"),
                    F.coalesce(F.col("max_dist") + 1, F.lit(1)).cast("int").alias("rounds")))


def hot_user_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users 1 to 16: how many vertices sit at each finite distance."""
    return celebrity_reach(_follows(spark, data_dir))


def reverse_reach(follows: DataFrame, target) -> DataFrame:
    """Every id whose posts can reach ``target``, with the least hop count."""
    reversed_edges = follows.where(F.col("dst").isNotNull()).select(
        F.col("dst").alias("src"), F.col("src").alias("dst"))
    present = follows.where((F.col("src") == F.lit(target)) | (F.col("dst") == F.lit(target)))
    seeds = present.select(F.lit(target).cast(follows.schema["src"].dataType).alias("id"),
                           F.lit(0).cast("bigint").alias("dist")).distinct()
    return hop_distances(reversed_edges, seeds).distances


def reverse_reach_to_user(spark: SparkSession, data_dir: str, target=2) -> DataFrame:
    return reverse_reach(_follows(spark, data_dir), target)


def approx_reach_size(spark: SparkSession, data_dir: str, hops: int = 3) -> DataFrame:
    """For users 1 to 16: distinct users within ``hops`` hops, the source left out.

    The bounded search keeps an exact visited set per source, which is cheap
    for a handful of sources, so the estimate carries no sketch error.
    """
    follows = _follows(spark, data_dir)
    near = celebrity_reach(follows, max_dist=hops).where(F.col("dist") >= 1)
    per = near.groupBy("source").agg(F.sum("n").alias("n"))
    sources = spark.createDataFrame([(int(s),) for s in CELEBRITIES], "source bigint")
    return sources.join(per, "source", "left").select(
        "source", F.coalesce("n", F.lit(0)).cast("double").alias("reach_est"))


def islands_of(follows: DataFrame) -> DataFrame:
    """Groups of users that no follow joins: ``id``, ``island`` (its smallest id) and ``size``."""
    pairs = follows.where(F.col("dst").isNotNull()).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    users = follows.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    islands = users.join(connected_components(pairs), "id", "left").select(
        "id", F.coalesce("component", "id").alias("island"))
    sizes = islands.groupBy("island").agg(F.count(F.lit(1)).alias("n")).select("island", F.col("n").alias("value"), "n")
    return with_values(islands, sizes, "island", "id").select("id", "island", F.col("value").alias("size"))


def network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The islands of the follower snapshot."""
    return islands_of(read_table(spark, data_dir, "follows"))


# DuckDB statements over a ``follows`` view, used to check the jobs.
GRAPH_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE dst IS NULL)::BIGINT AS declared,
       count(dst)::BIGINT AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL))::BIGINT
         AS distinct_edges,
       (count(dst) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follows
                                            WHERE dst IS NOT NULL)))::BIGINT AS repeated_edges,
       count(*) FILTER (WHERE src = dst)::BIGINT AS self_loops,
       (SELECT count(DISTINCT src) FROM follows)::BIGINT AS users,
       (SELECT count(*) FROM (SELECT DISTINCT dst FROM follows WHERE dst IS NOT NULL
                              EXCEPT SELECT src FROM follows))::BIGINT AS follower_only,
       count(*) FILTER (WHERE since IS NULL)::BIGINT AS null_since
FROM follows
"""

DUPLICATE_EDGES_SQL = """
SELECT src, dst, count(*)::BIGINT AS n,
       (count(*) - count(DISTINCT since) - max(CASE WHEN since IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS exact_repeats,
       min(since) AS first_since, max(since) AS last_since
FROM follows WHERE dst IS NOT NULL GROUP BY src, dst HAVING count(*) >= 2
"""

FOLLOWER_ONLY_SQL = """
SELECT dst AS id, count(DISTINCT src)::BIGINT AS following FROM follows
WHERE dst IS NOT NULL AND dst NOT IN (SELECT src FROM follows) GROUP BY dst
"""

USER_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL AND src <> dst),
ids AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows WHERE dst IS NOT NULL)
SELECT id, (SELECT count(*) FROM e WHERE e.src = ids.id)::BIGINT AS followers,
       (SELECT count(*) FROM e WHERE e.dst = ids.id)::BIGINT AS following
FROM ids
"""

DEGREE_DISTRIBUTION_SQL = ("SELECT followers, count(*)::BIGINT AS users FROM (" + USER_DEGREES_SQL
                           + ") GROUP BY followers")

TOP_FOLLOWED_SQL = ("SELECT (row_number() OVER (ORDER BY followers DESC, id))::INT AS rank, id, "
                    "followers FROM (" + USER_DEGREES_SQL + ") ORDER BY followers DESC, id LIMIT 100")

MUTUAL_FOLLOWS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL AND src <> dst)
SELECT a.src AS a, a.dst AS b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""

CELEBRITY_DISTANCES_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL AND src <> dst),
walk(source, id, dist) USING KEY (source, id) AS (
  SELECT DISTINCT src, src, 0::BIGINT FROM follows WHERE src BETWEEN 1 AND 16
  UNION
  SELECT w.source, e.dst, min(w.dist + 1) FROM walk w JOIN edges e ON e.src = w.id
  LEFT JOIN recurring.walk seen ON seen.source = w.source AND seen.id = e.dst
  WHERE seen.id IS NULL GROUP BY w.source, e.dst)
SELECT * FROM walk
"""

HOT_USER_REACH_SQL = (
    "WITH d AS (" + CELEBRITY_DISTANCES_SQL + ") SELECT s.source, count(d.id)::BIGINT AS reached, "
    "max(d.dist) AS max_dist, coalesce(max(d.dist) + 1, 1)::INT AS rounds "
    "FROM range(1, 17) s(source) LEFT JOIN d ON d.source = s.source GROUP BY s.source")

HOT_USER_HISTOGRAM_SQL = ("WITH d AS (" + CELEBRITY_DISTANCES_SQL + ") SELECT source, dist, "
                          "count(*)::BIGINT AS n FROM d GROUP BY source, dist")

APPROX_REACH_SIZE_SQL = (
    "WITH d AS (" + CELEBRITY_DISTANCES_SQL + ") SELECT s.source, "
    "count(d.id) FILTER (WHERE d.dist BETWEEN 1 AND 3)::DOUBLE AS reach_est "
    "FROM range(1, 17) s(source) LEFT JOIN d ON d.source = s.source GROUP BY s.source")

REVERSE_REACH_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT dst AS src, src AS dst FROM follows WHERE dst IS NOT NULL AND src <> dst),
walk(id, dist) USING KEY (id) AS (
  SELECT DISTINCT 2::BIGINT, 0::BIGINT FROM follows WHERE src = 2 OR dst = 2
  UNION
  SELECT e.dst, min(w.dist + 1) FROM walk w JOIN edges e ON e.src = w.id
  LEFT JOIN recurring.walk seen ON seen.id = e.dst WHERE seen.id IS NULL GROUP BY e.dst)
SELECT * FROM walk
"""

TWO_HOP_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL AND src <> dst),
two AS (SELECT src AS u, dst AS v FROM e
        UNION SELECT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src WHERE b.dst <> a.src)
SELECT u.id, (SELECT count(*) FROM e WHERE e.src = u.id)::BIGINT AS within_1,
       (SELECT count(*) FROM two WHERE two.u = u.id)::BIGINT AS within_2
FROM (SELECT DISTINCT src AS id FROM follows) u
"""
