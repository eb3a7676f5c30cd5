"""Group embedding vectors around centroids in exact integer arithmetic.

Components become whole numbers, so sums do not depend on the order in which
Spark adds them and every run gives the same clusters. Distances are built-in
array expressions over the centroids, which are literals of the plan; a round
reads the vectors once, adds up each cluster's columns before any shuffle, and
hands the driver one row per cluster.

Defined cases: vectors with another number of components, or with a missing,
infinite or NaN one, are left out. Components beyond ``LARGEST`` units count as
``LARGEST``, so that a squared distance fits 64 bits; a total distance that does
not is NULL. Fewer vectors than clusters give fewer clusters, and equal vectors
are kept apart by their ids.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.session import scratch_path
from hopscope.sources.tables import read_table

DIMENSIONS = 64
UNITS = 1024  # units of a component of 1.0
LARGEST = 1 << 27


@dataclass
class Clustering:
    """``centroids`` and the vectors (``vec_id``, ``cluster``, ``distance``) assigned to them."""

    centroids: list[list[int]]
    assigned: DataFrame


def whole_units(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``units``, the components as whole numbers, of every usable vector."""
    number = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(number(x)) < float("inf")))
    units = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), number(x) * UNITS))))).cast("int"))
    return (embeddings.where((F.size("embedding") == dimensions) & finite)
            .select("vec_id", units.alias("units")))


def nearest(units: Column, centroids: list[list[int]]) -> Column:
    """The nearest centroid as a struct of ``distance`` (squared) and ``cluster``; ties go to the smaller number."""
    def to(number: int, centroid: list[int]) -> Column:
        squares = F.zip_with(units, F.lit(centroid), lambda a, b: (a - b).cast("long") * (a - b))
        return F.struct(F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x).alias("distance"),
                        F.lit(number).alias("cluster"))

    return F.array_min(F.array(*[to(i, c) for i, c in enumerate(centroids)]))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(r["units"]) for r in vectors.orderBy(place, "vec_id", "units").limit(clusters).collect()]


def cluster_vectors(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3,
                    dimensions: int = DIMENSIONS) -> Clustering:
    """Move ``clusters`` centroids for ``rounds`` rounds, then assign every vector of ``embeddings``.

    A centroid becomes the floor of its vectors' mean, component by component;
    one without vectors stays where it is.
    """
    spark = embeddings.sparkSession
    path = scratch_path(spark, "vectors")
    whole_units(embeddings, dimensions).write.parquet(path)
    vectors = spark.read.parquet(path)
    centroids = first_centroids(vectors, clusters, seed)
    sums = [F.sum(F.get("units", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(dimensions)]
    for _ in range(rounds if centroids else 0):
        moved = list(centroids)
        for row in (vectors.select("units", nearest(F.col("units"), centroids)["cluster"].alias("cluster"))
                    .groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect()):
            moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(dimensions)]
        if moved == centroids:  # later rounds would change nothing either
            break
        centroids = moved
    near = nearest(F.col("units"), centroids) if centroids else F.lit(None).cast("struct<distance:long,cluster:int>")
    return Clustering(centroids, vectors.select("vec_id", near.alias("near")).select(
        "vec_id", F.col("near.cluster").alias("cluster"), F.col("near.distance").alias("distance")))


def vectors_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` with its cluster, distance, total distances and its centroid's digest."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    totals = {r["cluster"]: r["total"] for r in found.assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    most = (1 << 63) - 1
    fits = lambda total: int(total) if total <= most else None
    own = [fits(totals.get(i, 0)) for i in range(len(found.centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    of_cluster = lambda values, kind: F.get(F.array(*[F.lit(v).cast(kind) for v in values]).cast(f"array<{kind}>"), "cluster")
    return found.assigned.select(
        "*", of_cluster(own, "long").alias("cluster_inertia"),
        F.lit(fits(sum(totals.values()))).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
