"""Level-synchronous breadth-first search as a loop of Spark joins.

One search from a few numeric ids keeps its vertices in blocks (see
:mod:`hopscope.operators.blocks`). All others work as follows.

The search never carries follower lists through its rounds. Everything it
has visited lives in one narrow ``(keys, id, dist)`` table under the session's
checkpoint folder, bucketed by ``keys + id``. Each round reads the frontier
(the rows at the current distance) from that table, joins it to the edges,
removes repeated candidates, anti-joins them against the table and appends the
survivors as the next level. The table then holds the answer: every reached
vertex exactly once, with its least hop count.

Scale notes
-----------
* The frontier is broadcast only when its size, measured by the previous
  round's write, fits the session's broadcast threshold. The first frontier
  beyond it has the edges partitioned by source once, a hub user's over several
  partitions; from then on a round moves only its frontier, never the edges.
* Candidates are deduplicated by a partial aggregate before the shuffle, so a
  vertex followed by many frontier vertices costs one row per map task, not one
  per edge.
* The visited table is bucketed exactly as a shuffle partitions the
  candidates, so the anti-join reads it in place: per round only the
  candidates move, never the (growing) visited set. A search whose visited
  set is bounded small (two vertices per edge, per search) gets only as
  many buckets as the cluster has cores. The join hashes each bucket instead of sorting it, since a bucket
  gains a file every round.
* Each round is one append to the table, which cuts the lineage: a lost
  executor costs at most one round of recomputation, and plans stay the same
  size however many rounds run. The row count comes from an observation inside
  the write job itself.
* Several independent searches (one per value of ``keys``) advance together in
  the same jobs; edges may be shared by all of them (a global graph) or carry
  some of the keys themselves (one graph per search).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hopscope.operators.blocks import Blocks, Rule
from hopscope.session import checkpoint_dir, scratch_path

log = logging.getLogger(__name__)

# Visited rows per bucket of the visited table, about 64 MB of narrow rows.
ROWS_PER_BUCKET = 4_000_000

# Edges of one source in one partition; a source with more is split over several.
EDGES_PER_SLICE = 1_000_000

# Seeds of one search that every block is told of.
MOST_SEEDS_IN_BLOCKS = 1000

# Bytes of a number in a broadcast row, and of the row itself.
_NUMBER_BYTES = 8
_ROW_OVERHEAD = 16


def broadcast_bytes(spark) -> int:
    """The session's broadcast threshold; 0 if broadcasts are disabled."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip()
    if raw.startswith("-"):
        return 0
    utils = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
    return int(raw) if raw.isdigit() else int(utils.byteStringAsBytes(raw))


def row_bytes(df: DataFrame):
    """Bytes a row takes in a broadcast, with the real length of its texts."""
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    size = F.lit(_ROW_OVERHEAD + _NUMBER_BYTES * len(df.columns)).cast("bigint")
    for name in texts:
        size = size + F.coalesce(F.octet_length(name), F.lit(0))
    return size


class PlacedEdges:
    """Edges partitioned by their source, for frontiers too large to broadcast.

    The partitions are sorted and kept, so joining a frontier moves and sorts
    the frontier alone. A source with more than ``per_slice`` edges is dealt
    over several partitions by the hash of the follower, and its frontier row is
    sent to each of them. The list of such sources is short: at most one per
    ``per_slice`` edges.
    """

    def __init__(self, graph: DataFrame, edge_keys: list[str], per_slice: int = EDGES_PER_SLICE):
        self.edge_keys = edge_keys
        source = [*edge_keys, "src"]
        self.hubs = (graph.groupBy(*source)
                     .agg(F.ceil(F.count(F.lit(1)) / per_slice).cast("int").alias("_slices"))
                     .where(F.col("_slices") > 1).persist(StorageLevel.MEMORY_AND_DISK))
        partitions = int(graph.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        piece = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("_slices")), F.lit(0)).cast("int")
        self.edges = (graph.join(self.hubs, source, "left").select(*source, "dst", piece.alias("_slice"))
                      .repartition(partitions, *source, "_slice")
                      .sortWithinPartitions(*source, "_slice").persist(StorageLevel.MEMORY_AND_DISK))

    def joined(self, frontier: DataFrame) -> DataFrame:
        """Frontier rows (alias ``f``) with the edges that leave them (alias ``g``)."""
        hubs = self.hubs.withColumnRenamed("src", "id")
        pieces = F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
        sent = (frontier.join(hubs, [*self.edge_keys, "id"], "left")
                .select(*frontier.columns, pieces.alias("_slice")))
        return sent.alias("f").join(self.edges.alias("g"), on=_leaves(self.edge_keys) + [
            F.col("f._slice") == F.col("g._slice")])

    def release(self) -> None:
        self.edges.unpersist()
        self.hubs.unpersist()


def _leaves(edge_keys: list[str]) -> list:
    """Join condition of a frontier ``f`` and the edges ``g`` that leave it."""
    return [F.col(f"f.{k}") == F.col(f"g.{k}") for k in edge_keys] + [F.col("f.id") == F.col("g.src")]


class FrontierJoin:
    """Joins each round's frontier to the edges that leave it, in the way that fits its size.

    ``graph`` has columns ``edge_keys + [src, dst]``. A frontier is broadcast if
    it fits the session's threshold or, if given, has at most ``broadcast_rows``.
    """

    def __init__(self, graph: DataFrame, edge_keys: list[str], broadcast_rows: int | None = None):
        self.graph, self.edge_keys, self.broadcast_rows = graph, edge_keys, broadcast_rows
        self.most_bytes = broadcast_bytes(graph.sparkSession)
        self.placed: PlacedEdges | None = None

    def joined(self, frontier: DataFrame, n_rows: int, n_bytes: int) -> DataFrame:
        """Frontier rows (alias ``f``) with the edges that leave them (alias ``g``)."""
        small = n_bytes <= self.most_bytes if self.broadcast_rows is None else n_rows <= self.broadcast_rows
        if small:
            return F.broadcast(frontier.alias("f")).join(self.graph.alias("g"), on=_leaves(self.edge_keys))
        self.placed = self.placed or PlacedEdges(self.graph, self.edge_keys)
        return self.placed.joined(frontier)

    def release(self) -> None:
        if self.placed:
            self.placed.release()


@dataclass
class SearchResult:
    """Least hop counts of one or more searches.

    ``distances`` holds one row per search and reached vertex, with columns
    ``keys + [id, dist]``. ``level_sizes[t]`` is the number of vertices
    settled at distance ``first_level + t`` across all searches, and
    ``rounds`` the number of expansion rounds run; a search that runs to
    completion ends with one round that finds nothing new.
    """

    distances: DataFrame
    level_sizes: list[int] = field(default_factory=list)
    first_level: int = 0
    rounds: int = 0


def _materialized(df: DataFrame, name: str, *extra) -> tuple[DataFrame, dict]:
    """Write ``df`` as a table in the checkpoint folder and read it back.

    Used for a search's seeds: the written table cuts their lineage and
    survives the loss of any executor, and their row count (with any ``extra``
    aggregates) is gathered by an observation inside the write job itself.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("n"), *extra).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), obs.get


def hop_distances(edges: DataFrame, seeds: DataFrame, *, keys: list[str] | tuple = (),
                  edge_keys: list[str] | tuple = (), max_dist: int | None = None,
                  limit_col: str | None = None,
                  broadcast_rows: int | None = None,
                  bound: DataFrame | None = None,
                  settled: DataFrame | None = None) -> SearchResult:
    """Least hop counts from the seeds of every search.

    ``edges`` has columns ``edge_keys + [src, dst]``; rows with NULL ``dst``
    and self-loops are ignored, repeats do no harm. ``seeds`` has columns
    ``keys + [id, dist]`` (and ``limit_col`` when given): the vertices each
    search starts from, with their starting distances, which need not be equal.
    ``edge_keys`` must be a subset of ``keys``.

    A vertex's distance is the least over seeds ``g`` of ``dist(g)`` plus the
    number of edges on a path from ``g``. Expansion stops at ``max_dist`` and,
    per search, at the search's ``limit_col`` value: no vertex gets a distance
    beyond it. A frontier is broadcast when it fits the session's broadcast
    threshold or, if given, has at most ``broadcast_rows`` rows. The session
    must have a checkpoint folder.

    ``bound`` (columns ``keys + [id, dist]``) limits the search to
    improvements: a vertex is settled, and expanded, only at a distance
    strictly below its bound. With earlier distances as the bound and the
    heads of new edges as seeds, this updates distances after edges are added
    while touching only the vertices that get closer.

    ``settled`` (columns ``keys + [id, dist]``) has vertices that an earlier run
    has expanded already. They keep their distance, are not expanded again and
    are part of the result.
    """
    keys = list(keys)
    edge_keys = list(edge_keys)
    missing = set(edge_keys) - set(keys)
    if missing:
        raise ValueError(f"edge keys {sorted(missing)} are not search keys")
    checkpoint_dir(seeds.sparkSession)
    if not keys and limit_col is None and broadcast_rows is None and bound is None and settled is None:
        found = _search_in_blocks(edges, seeds, max_dist)
        if found:
            return found
    vkeys = keys + ["id"]
    carry = [limit_col] if limit_col else []

    graph = (edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .select(*edge_keys, "src", "dst")
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return _search(graph, seeds, keys, edge_keys, vkeys, carry, max_dist, limit_col,
                       broadcast_rows, bound, settled)
    finally:
        graph.unpersist()


def _hop_rule(ids: np.ndarray) -> Rule:
    """A vertex's least number of hops from ``ids``, infinite until it is reached."""
    def own(vertices: np.ndarray) -> np.ndarray:
        return np.where(np.isin(vertices, ids), 0.0, np.inf)

    return Rule(combine=np.minimum, own=own, first=own, passed=lambda hops, _: hops + 1,
                note=lambda hops, *_: np.array([np.isfinite(hops).sum()]), sent_as=np.float32)


def _search_in_blocks(edges: DataFrame, seeds: DataFrame, max_dist: int | None) -> SearchResult | None:
    """One search from a few seeds at one distance over bigint ids, with vertices kept in blocks; None for any other."""
    if {edges.schema["src"].dataType, edges.schema["dst"].dataType, seeds.schema["id"].dataType} != {LongType()}:
        return None
    start = seeds.where("id IS NOT NULL AND dist IS NOT NULL").select("id", "dist").distinct().limit(MOST_SEEDS_IN_BLOCKS + 1).collect()
    levels = {int(row.dist) for row in start}
    if len(levels) != 1 or len(start) > MOST_SEEDS_IN_BLOCKS or (max_dist is not None and max(levels) > max_dist):
        return None
    level, ids = levels.pop(), [row.id for row in start]
    rule, sizes = _hop_rule(np.array(ids)), []

    def following_rule(hops: int, notes: np.ndarray) -> Rule | None:
        sizes.append(int(notes.sum()) - sum(sizes))
        log.info("search level %d: %d new vertices", level + hops, sizes[-1])
        return rule if sizes[-1] and level + hops != max_dist else None

    alone = edges.sparkSession.createDataFrame([(i, i) for i in ids], "src bigint, dst bigint")
    graph = Blocks(edges.select("src", "dst").where("dst IS NOT NULL").unionByName(alone))
    try:
        found = graph.spread(rule, following_rule, np.int64)
    finally:
        graph.release()
    reached = found.where(F.col("value") < len(sizes)).select("id", (F.col("value").cast("bigint") + level).alias("dist"))
    return SearchResult(reached, sizes, level, len(sizes) - 1)


class VisitedTable:
    """Everything a search has visited, in a table bucketed by search key and id.

    The table lives under the checkpoint folder. Because it is bucketed the
    same way Spark hash-partitions a shuffle, the anti-join against it reads
    it in place and only the round's candidates are shuffled; rows are only
    ever appended, one write per round.
    """

    def __init__(self, spark, vkeys: list[str], name: str, max_rows):
        self.spark = spark
        self.vkeys = vkeys
        self.path = scratch_path(spark, name)
        self.name = "hopscope_" + self.path.rstrip("/").rsplit("/", 1)[1].replace("-", "_")
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        cores = spark.sparkContext.defaultParallelism
        # As many buckets as the shuffle has partitions once the table can grow
        # large, so the anti-join reads it in place; for a small search no more
        # than the cluster has cores, since every round writes a file per bucket.
        if partitions <= cores:
            self.buckets = max(1, partitions)
        else:
            wanted = max(cores, -(-max_rows() // ROWS_PER_BUCKET))
            self.buckets = min(partitions, wanted)
        self.created = False

    def append(self, df: DataFrame, counted=None) -> tuple[int, int]:
        """Add rows; returns the number of those that are ``counted`` (all, if not given) and their size in a broadcast."""
        obs = Observation(self.name)
        counted = F.lit(True) if counted is None else counted
        writer = (df.observe(obs, F.count_if(counted).alias("n"), F.sum(F.when(counted, row_bytes(df))).alias("bytes"))
                  .write.format("parquet")
                  .bucketBy(self.buckets, *self.vkeys).option("path", self.path))
        writer.mode("append" if self.created else "errorifexists").saveAsTable(self.name)
        self.created = True
        return int(obs.get["n"]), int(obs.get["bytes"] or 0)

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def close(self) -> DataFrame:
        """Forget the catalog entry and return the rows as a plain Parquet read."""
        schema = self.table().schema
        self.drop()
        return self.spark.read.schema(schema).parquet(self.path)

    def drop(self) -> None:
        """Forget the catalog entry; the files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def _search(graph, seeds, keys, edge_keys, vkeys, carry, max_dist, limit_col,
            broadcast_rows, bound, settled) -> SearchResult:
    spark = seeds.sparkSession
    limits = None
    if bound is not None:
        limits = bound.select(*vkeys, F.col("dist").alias("_bound"))

    def improving(df: DataFrame, dist) -> DataFrame:
        if limits is None:
            return df
        return (df.join(limits, vkeys, "left")
                .where(F.col("_bound").isNull() | (dist < F.col("_bound"))).drop("_bound"))

    start = improving(seeds.where(F.col("id").isNotNull() & F.col("dist").isNotNull()),
                      F.col("dist"))
    if limit_col:
        start = start.where(F.col(limit_col).isNull() | (F.col("dist") <= F.col(limit_col)))
    if max_dist is not None:
        start = start.where(F.col("dist") <= max_dist)
    start, bounds = _materialized(
        start.groupBy(*vkeys).agg(F.min("dist").alias("dist"), *[F.first(c).alias(c) for c in carry]),
        "search-seeds", F.min("dist").alias("lo"), F.max("dist").alias("hi"))
    if int(bounds["n"]) == 0:
        found = start.select(*vkeys, "dist")
        return SearchResult(found if settled is None else found.unionByName(settled.select(*found.columns)), [], 0, 0)
    level, hi = int(bounds["lo"]), int(bounds["hi"])
    row = [*vkeys, "dist", *carry]
    n_seeds = int(bounds["n"])

    def max_rows() -> int:
        # Every search visits at most every vertex: two per edge plus its seeds.
        return (n_seeds if keys else 1) * 2 * graph.count() + n_seeds

    visited = VisitedTable(spark, vkeys, "search-visited", max_rows)
    expansion = FrontierJoin(graph, edge_keys, broadcast_rows)
    try:
        if settled is not None:  # stored as negative numbers, which no frontier has
            visited.append(settled.select(*vkeys, (-1 - F.col("dist")).cast("bigint").alias("dist"),
                                          *[F.lit(None).cast(start.schema[c].dataType).alias(c) for c in carry]))
        sizes, rounds = _search_levels(visited, expansion, start, level, hi, row, vkeys, keys, carry, max_dist, limit_col, improving)
        dist = F.when(F.col("dist") < 0, -1 - F.col("dist")).otherwise(F.col("dist"))
        distances = visited.close().select(*vkeys, dist.cast("bigint").alias("dist"))
    finally:
        visited.drop()
        expansion.release()
    return SearchResult(distances, sizes, level, rounds)


def _search_levels(visited, expansion, start, level, hi, row, vkeys, keys, carry, max_dist, limit_col,
                   improving) -> tuple[list[int], int]:
    """Fill the visited table level by level; returns the level sizes and the number of rounds."""
    staggered = hi > level
    n_frontier, n_bytes = visited.append(start.where(F.col("dist") == level).select(*row))
    sizes = [n_frontier]
    rounds = 0

    while True:
        nxt = level + 1
        candidates = None
        if n_frontier > 0 and (max_dist is None or nxt <= max_dist):
            active = visited.table().where(F.col("dist") == level).select(*row)
            if limit_col:
                active = active.where(F.col(limit_col).isNull() | (F.col("dist") < F.col(limit_col)))
            reached = expansion.joined(active, n_frontier, n_bytes)
            candidates = (reached
                          .select(*[F.col(f"f.{k}").alias(k) for k in keys],
                                  F.col("g.dst").alias("id"),
                                  *[F.col(f"f.{c}").alias(c) for c in carry]))
        if staggered and nxt <= hi:
            late = start.where(F.col("dist") == nxt).select(*vkeys, *carry)
            candidates = late if candidates is None else candidates.unionByName(late)
        if candidates is None:
            break
        if carry:
            candidates = candidates.groupBy(*vkeys).agg(*[F.first(c).alias(c) for c in carry])
        else:
            candidates = candidates.distinct()
        candidates = improving(candidates, F.lit(nxt))
        seen = visited.table().select(*vkeys).hint("shuffle_hash")
        fresh = (candidates.join(seen, on=vkeys, how="left_anti")
                 .select(*vkeys, F.lit(nxt).cast("bigint").alias("dist"), *carry))
        n_frontier, n_bytes = visited.append(fresh)
        log.info("search level %d: %d new vertices", nxt, n_frontier)
        level = nxt
        rounds += 1
        sizes.append(n_frontier)
        if n_frontier == 0 and staggered and level < hi:
            # No vertex at this level: jump to the next level that holds seeds.
            rest = int(start.where(F.col("dist") > level).agg(F.min("dist")).first()[0])
            sizes.extend([0] * (rest - level - 1))
            level = rest - 1
    return sizes, rounds
