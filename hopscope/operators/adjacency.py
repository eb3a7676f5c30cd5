"""Adjacency lists and vertex sets of a follower graph.

An edge ``src -> dst`` means that ``dst`` follows ``src``: a post by ``src``
reaches ``dst`` in one hop. A row with a NULL ``dst`` declares a user with no
follower. Users are the distinct ``src`` values; a vertex that only ever
appears as ``dst`` is a follower-only vertex and has no adjacency row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_adjacency(edges: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """One row per user (per ``keys``) with all its followers, sorted.

    Repeats and self-loops are kept; NULL followers are left out, so a user
    whose only rows have a NULL ``dst`` gets an empty array, never NULL. The
    aggregate runs partially before the shuffle, so a hub user costs one
    partial list per map task before the final merge.
    """
    keys = list(keys)
    return (edges.groupBy(*keys, "src")
            .agg(F.sort_array(F.collect_list("dst")).alias("followers"))
            .withColumnRenamed("src", "id"))


def follower_adjacency(follows: DataFrame) -> DataFrame:
    """Adjacency rows with the list length and its number of distinct values."""
    return (build_adjacency(follows)
            .select("id", "followers",
                    F.size("followers").cast("bigint").alias("n_followers"),
                    F.size(F.array_distinct("followers")).cast("bigint").alias("n_distinct")))


def users(edges: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Distinct users (``src`` values), as column ``id``."""
    return edges.select(*keys, F.col("src").alias("id")).distinct()


def source_seed(edges: DataFrame, source, keys: list[str] | tuple = ()) -> DataFrame:
    """The seed row ``(id=source, dist=0)`` if ``source`` is a user, else nothing.

    The equality filter is pushed into the scan, so checking membership reads
    only the row groups that can hold the source.
    """
    return (edges.where(F.col("src") == F.lit(source))
            .select(*keys, F.col("src").alias("id"), F.lit(0).cast("bigint").alias("dist"))
            .distinct())
