"""How a post spreads: from whom each user gets it, and whom to start from.

The cascade tree gives every reached user the one user it first gets the post
from. The campaign job picks accounts whose followers overlap least.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.plans.hops import search_from
from hopscope.session import scratch_path
from hopscope.sources.tables import read_table


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cascade_tree(follows: DataFrame, source=1) -> DataFrame:
    """``id, dist, via, downstream`` of every user that a post by ``source`` reaches.

    ``via`` is the smallest user one hop closer whom ``id`` follows, and
    ``downstream`` the number of users who get the post through ``id``. Counts are
    added up level by level from the deepest; a level reads its own vertices and
    the counts of the one below.
    """
    found = search_from(follows, source)
    dist = found.distances
    edges = follows.select("src", "dst").where(F.col("dst").isNotNull())
    closer = dist.select(F.col("id").alias("src"), (F.col("dist") + 1).alias("dist"))
    via = (edges.join(closer, "src").withColumnRenamed("dst", "id").join(dist, ["id", "dist"])
           .groupBy("id").agg(F.min("src").alias("via")))
    path = scratch_path(follows.sparkSession, "cascade")
    dist.join(via, "id", "left").write.partitionBy("dist").parquet(path)  # a level is one folder
    tree = follows.sparkSession.read.schema("id long, via long, dist long").parquet(path)
    levels, below = [], None
    for level in range(found.greatest_distance or 0, -1, -1):
        row = tree.where(F.col("dist") == level)
        if below is None:
            counted = row.withColumn("downstream", F.lit(0).cast("bigint"))
        else:
            through = below.groupBy(F.col("via").alias("id")).agg(F.sum(F.col("downstream") + 1).alias("n"))
            counted = row.join(through, "id", "left").withColumn("downstream", F.coalesce("n", F.lit(0))).drop("n")
        below = _written(counted.select("id", "dist", "via", "downstream"), "cascade-level")
        levels.append(below)
    tree = levels[0]
    for level in levels[1:]:
        tree = tree.unionByName(level)
    return tree


def post_cascade_tree(spark: SparkSession, data_dir: str, source=1) -> DataFrame:
    """Cascade tree of a post by ``source`` over the follower snapshot."""
    return cascade_tree(read_table(spark, data_dir, "follows"), source)


def select_accounts(follows: DataFrame, picks: int = 10, at_first: int = 100) -> list[tuple[int, int, int, int]]:
    """Pick accounts one by one, each adding the most users that earlier picks do not cover.

    Returns ``(rank, id, new_users, covered)`` of at most ``picks`` accounts;
    ties go to the smaller id. What an account adds is at most its number of
    followers, so picks are made among the accounts with the most followers,
    about ``at_first`` of them, as long as a pick adds more than any other
    account could. Then accounts with fewer followers join in. Users who follow the same of
    these accounts are counted as one row, so a pick does not go through all follows.
    """
    pairs = _written(follows.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "account-followers")
    sizes = _written(pairs.groupBy("src").agg(F.count(F.lit(1)).alias("followers")), "account-sizes")
    least = sizes.orderBy(F.desc("followers")).limit(at_first).agg(F.min("followers")).first()[0]
    chosen: list[tuple[int, int, int, int]] = []
    total = 0
    while least and len(chosen) < picks:
        accounts = sizes.where(F.col("followers") >= least).select("src")
        alike = _written(pairs.join(accounts, "src", "left_semi").groupBy("dst").agg(F.sort_array(F.collect_list("src")).alias("accounts"))
                         .groupBy("accounts").agg(F.count(F.lit(1)).alias("users")), "users-by-accounts")
        while len(chosen) < picks:
            left = alike
            if chosen:
                left = alike.where(~F.arrays_overlap("accounts", F.array(*[F.lit(c[1]) for c in chosen])))
            best = (left.select(F.explode("accounts").alias("src"), "users").groupBy("src").agg(F.sum("users").alias("added"))
                    .orderBy(F.desc("added"), "src").first())
            if best is None or best["added"] < least:
                break
            total += best["added"]
            chosen.append((len(chosen) + 1, best["src"], best["added"], total))
        least = 0 if least == 1 else max(1, least // 4)
    return chosen


def campaign_account_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten accounts to start a campaign from, in order of picking."""
    return spark.createDataFrame(select_accounts(read_table(spark, data_dir, "follows")),
                                 "rank int, id long, new_users long, covered long")
