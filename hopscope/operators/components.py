"""Connected components of a large undirected graph by alternating star contraction.

Each round hangs every vertex's neighbours under the smallest vertex next to
it, first for larger neighbours, then for smaller ones, until only stars are
left. Edges never outgrow the input, no vertex needs all its neighbours in one
task (minima are pre-aggregated, and the edges of a vertex with very many are
dealt over all tasks), and the number of rounds grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hopscope.session import scratch_path

# Rows with one key that a single task may get. The list of keys with more is broadcast: at most one per so many rows.
ROWS_PER_KEY = 100_000
_SLICES = 1024


def with_values(rows: DataFrame, values: DataFrame, key: str, spread: str, most: int = ROWS_PER_KEY) -> DataFrame:
    """``rows`` with the ``value`` of their ``key``, dealt over all tasks even if most of them share one key.

    ``values`` has one row per key: ``key``, ``value`` and ``n``, which is no less
    than the number of rows with that key. Values of keys with more than ``most``
    rows are broadcast, and their rows are dealt by the column ``spread``.
    """
    frequent = F.col("n") > most
    known = values.where(frequent).select(key, F.col("value").alias("_known"))
    piece = F.when(F.col("_known").isNull(), 0).otherwise(F.pmod(F.hash(spread), F.lit(_SLICES)) + 1)
    rest = values.select(key, "value", F.when(frequent, -1).otherwise(0).alias("_slice"))
    return (rows.join(F.broadcast(known), key, "left").withColumn("_slice", piece)
            .join(rest, [key, "_slice"], "left")
            .select(*rows.columns, F.coalesce("_known", "value").alias("value")))


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Write a round's edges, which cuts their lineage, and digest them."""
    path, seen = scratch_path(edges.sparkSession, "components"), Observation()
    edges.observe(seen, F.count(F.lit(1)).alias("n"),
                  F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest")).write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path), (seen.get["n"], seen.get["digest"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each vertex of an edge to its component: columns ``id``, ``component``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-loops do not matter, and rows with a NULL end are ignored.
    ``component`` is the smallest vertex of the component. Vertices without an
    edge to another vertex are left out.
    """
    stars, digest = _written(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("value"), F.count(F.lit(1)).alias("n"))
        large = (with_values(both.where("b > a"), least, "a", "b")
                 .select(F.col("b").alias("a"), F.col("value").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("value"), F.count(F.lit(1)).alias("n"))
        small = (with_values(large, least, "a", "b").where("b <> value")
                 .select(F.col("b").alias("a"), F.col("value").alias("b"))
                 .unionByName(least.select("a", F.col("value").alias("b"))).distinct())
        stars, now = _written(small)
        if now == digest:
            break
        digest = now
    return (stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
