"""Users ranked by influence: a follower counts for more the more influential and the choosier they are.

Every user hands 85% of their influence to the accounts they follow, in equal
parts; the rest, and the influence of users who follow nobody, goes to everyone
alike. The influences are the state in which this changes nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.operators.blocks import Blocks, Rule
from hopscope.sources.tables import read_table

PASSED_ON = 0.85
# Rounds between two looks at how much influences still change.
ROUNDS_PER_LOOK = 4
# Bytes of a number that are enough while influences still change by more than a share of themselves.
ENOUGH_BYTES = ((2, 0.03), (3, 3e-4))


def _rule(alike: float, width: int = 4) -> Rule:
    """One round in which every user gets ``alike``; influences are counted in averages and sent in ``width`` bytes."""
    def note(values: np.ndarray, following: np.ndarray, before: np.ndarray | None) -> np.ndarray:
        change = np.inf if before is None else np.abs(values / before - 1).max(initial=0)
        return np.array([change, values[following == 0].sum(), len(values)])

    return Rule(combine=np.add, own=lambda ids: np.full(len(ids), alike), first=lambda ids: np.ones(len(ids)), note=note,
                passed=lambda values, following: PASSED_ON * values / np.maximum(following, 1), sent_as=np.float32, width=width)


def influence(follows: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """The influence of every user: ``id``, ``influence``; all add up to 1.

    Follows are placed once, in blocks of followers. Each round moves one packed
    number for each account and block that follows it. Rounds end when no influence
    changes by more than ``tolerance`` of itself; it is then at most about seven
    times ``tolerance`` off.

    Repeated follows count once and self-follows not at all, but their users
    take part; an empty table gives no rows.
    """
    # A follower passes influence to the accounts. Rows without a follower are kept for their user.
    graph = Blocks(follows.select(F.coalesce("dst", "src").alias("src"), F.col("src").alias("dst")))
    width = 2

    def following_rule(_, notes: np.ndarray) -> Rule | None:
        nonlocal width
        change, idle, users = notes[:, 0].max(), notes[:, 1].sum(), notes[:, 2].sum()
        if width == 4 and change <= tolerance:
            return None
        # Every round starts from all influences, so rounding in earlier ones leaves no trace.
        width = max(width, next((w for w, least in ENOUGH_BYTES if change > least), 4))
        return _rule(1 - PASSED_ON + PASSED_ON * idle / users, width)

    try:
        found = graph.spread(_rule(1.0, width), following_rule, keep=lambda number: number % ROUNDS_PER_LOOK == ROUNDS_PER_LOOK - 1)
    finally:
        graph.release()
    n, total = found.agg(F.count(F.lit(1)), F.sum("value")).first()
    if not n:
        return found.select("id", F.col("value").alias("influence"))
    # Packed numbers are rounded: what users have above the least possible influence is scaled so that all add up to 1.
    least = 1 - PASSED_ON
    scale = (n - n * least) / (total - n * least)
    return found.select("id", ((least + (F.col("value") - least) * scale) / n).alias("influence"))


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The influence of all users of the follower snapshot."""
    return influence(read_table(spark, data_dir, "follows"))
