"""Turn reply trees into chat-formatted training conversations.

Every leaf of a tree ends one conversation, the path from the root to it.
Self-joins double the distance they climb, so paths of any length take a
logarithmic number of rounds. A tree's paths are ranked by the sum of their
messages' scores, and the best are formatted.

A turn reads ``<|im_start|>role``, a line end, the text and ``<|im_end|>``. Inside
texts a backslash goes between ``<`` and ``|``, so no text can open or close a
turn, and reading takes it out again.

Defined cases: NULL roles and texts are empty; of repeated message ids in a tree
the first by role and text stays; messages whose parent is missing are roots;
paths that run into a cycle have no root and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopscope.session import scratch_path

_START, _END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _written(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "paths")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_trees(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``): each answers the one before."""
    turns = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "turn", "role", "text")
            .withColumn("message_id", F.row_number().over(turns).cast("long"))
            .select(F.col("conv_id").alias("tree_id"), "message_id",
                    F.expr("nullif(message_id - 1, 0)").alias("parent_id"), "role", "text", F.lit(0.0).alias("score")))


def root_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths: ``tree_id``, ``leaf_id``, ``message_id`` and ``height`` above the leaf."""
    nodes = messages.select("tree_id", "message_id", "parent_id")
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = _written(nodes.join(parents, ["tree_id", "parent_id"], "left_semi")
                     .select("tree_id", "message_id", F.col("parent_id").alias("up")))
    inner = jumps.select("tree_id", F.col("up").alias("message_id")).distinct()
    roots = nodes.join(jumps, ["tree_id", "message_id"], "left_anti").select("tree_id", "message_id")
    paths = _written(nodes.join(inner, ["tree_id", "message_id"], "left_anti")
                     .select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("height")))
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < largest:  # no path is longer than its tree
        higher = paths.join(jumps, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("height") + step).alias("height"))
        paths = _written(paths.unionByName(higher))
        further = jumps.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("top"))
        jumps = _written(jumps.join(further, ["tree_id", "up"]).select("tree_id", "message_id", F.col("top").alias("up")))
        if jumps.isEmpty():
            break
        step *= 2
    rooted = paths.join(roots, ["tree_id", "message_id"], "left_semi").select("tree_id", "leaf_id")
    return paths.join(rooted, ["tree_id", "leaf_id"], "left_semi")


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format each tree's ``branches`` best paths: one row per path.

    ``messages`` has columns ``tree_id``, ``message_id``, ``parent_id``,
    ``role``, ``text`` and ``score``. Columns of the result: ``tree_id``,
    ``leaf_id``, ``rank``, ``formatted`` and ``loss_spans``, the places (from
    0) and lengths of the assistant's texts, in code points. Ties of the score
    go to the smaller leaf.
    """
    filled = messages.select("tree_id", "message_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    once = _written(filled.groupBy("tree_id", "message_id").agg(
        F.min(F.struct("role", "text", "parent_id", "score")).alias("m")).select("tree_id", "message_id", "m.*"))
    full = root_paths(once).join(once, ["tree_id", "message_id"])
    best = Window.partitionBy("tree_id").orderBy(F.desc("total"), "leaf_id")
    chosen = (full.groupBy("tree_id", "leaf_id").agg(F.sum("score").alias("total"))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).drop("total"))
    head = F.concat(F.lit(_START), escape(F.replace(F.replace("role", F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))),
                    F.lit("\n"))
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("height"))
    turns = (full.join(chosen, ["tree_id", "leaf_id"])
             .select("tree_id", "leaf_id", "rank", "height", "role", head.alias("head"), escape(F.col("text")).alias("body"))
             .withColumn("whole", F.concat("head", "body", F.lit(_END + "\n")))
             .withColumn("start", F.sum(F.length("whole")).over(before) - F.length("whole") + F.length("head")))
    span = F.when(F.col("role") == "assistant", F.struct("start", F.length("body").cast("long").alias("length")))
    return turns.groupBy("tree_id", "leaf_id").agg(
        F.first("rank").alias("rank"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("at"), "whole"))),
                                 lambda t: t["whole"]), "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    role = lambda p: unescape(F.substring_index(p, "\n", 1))
    text = lambda p: F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)
    return F.transform(parts, lambda p: F.struct(
        F.replace(F.replace(role(p), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
        unescape(text(p)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(
        formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, write and read them back, and digest turns and loss text of each."""
    kept = _written(format_trees(as_trees(conversations)))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return kept.select(
        F.col("tree_id").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.length("formatted").cast("long").alias("n"),
    ).select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
             F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), F.col("n").alias("formatted_chars"))
