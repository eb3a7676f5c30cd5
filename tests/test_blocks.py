"""What moves when values spread through blocks."""

from __future__ import annotations

from pyspark.sql import functions as F

from hopscope.operators.blocks import Blocks
from hopscope.plans.influence import _rule


def test_a_round_moves_one_number_for_each_block_and_account(spark):
    # 5000 users follow the same three accounts.
    follows = spark.range(5000).select((F.col("id") + 10).alias("src"), F.explode(F.expr("sequence(1L, 3L)")).alias("dst"))
    graph = Blocks(follows)
    sent, _ = graph.rounds(_rule(1.0), lambda number, notes: None)
    assert sent.where("source >= 0").agg(F.sum(F.octet_length("packed"))).first()[0] == 4 * 3 * graph.n_blocks
    graph.release()
