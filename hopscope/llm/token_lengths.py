"""Token counts of a corpus under every context limit, from an exact length histogram.

Documents are aggregated by encoded length. Suffix sums over the histogram then
answer, for each length as a context limit, how many documents are longer, how
many tokens remain after truncation and which quantile the limit is.

Defined cases: NULL and empty texts have length 0; an empty table gives no rows.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopscope.llm import bpe, word_table
from hopscope.sources.tables import read_table


def document_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document, without special tokens around it."""
    ids_of = bpe.word_encoder(docs.sparkSession, tokenizer_path)

    def size(words: pa.Array, counts: np.ndarray) -> pa.Table:
        return pa.table({"n": pc.list_value_length(ids_of(words, counts)["ids"])})

    def finish(rows: pa.Table, codes: np.ndarray, words: pa.Table | None) -> pa.Table:
        sizes = words["n"].to_numpy()[codes] if words is not None else np.zeros(0, np.int64)
        return pa.table({"doc_id": rows["doc_id"],
                         "n_tokens": word_table.sums_by_document(rows, sizes).astype(np.int64)})

    split = word_table.split_corpus(docs, word_table.spaced_pieces)
    return word_table.join_by_position(split, word_table.describe_words(split, size), finish,
                                       "doc_id long, n_tokens long")


def length_report(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, read as a context limit.

    Columns: ``n_tokens``; ``n_docs`` of that length; ``docs_longer`` and
    ``tokens_longer``, documents beyond the limit and their tokens;
    ``truncated_tokens``, what is left of the corpus if every document is cut
    at the limit; ``quantile``, the share of documents within the limit.
    """
    span = F.floor(F.col("n_tokens") / 1024)  # suffix sums within spans of lengths, then over spans
    histogram = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")).withColumn("span", span)
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    tokens = F.col("n_docs") * F.col("n_tokens")
    spans = histogram.groupBy("span").agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t")).select(
        "span", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("span_docs"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("span_tokens"),
        F.sum("d").over(total).alias("all_docs"), F.sum("t").over(total).alias("all_tokens"))
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return histogram.join(spans, "span").select(
        "n_tokens", "n_docs",
        (F.col("span_docs") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("span_tokens") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("tokens_longer"),
        "all_docs", "all_tokens").select(
        "n_tokens", "n_docs", "docs_longer", "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens"))
        .alias("truncated_tokens"), (1 - F.col("docs_longer") / F.col("all_docs")).alias("quantile"))


def tokens_within(report: DataFrame, limit: int) -> int:
    """Tokens left if every document is cut at ``limit``, whether or not that length occurs."""
    row = report.where(F.col("n_tokens") > limit).agg(
        F.sum("n_docs").alias("longer"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens")).first()
    total = report.agg(F.sum(F.col("n_docs") * F.col("n_tokens"))).first()[0] or 0
    return total - (row.tokens or 0) + limit * (row.longer or 0)


def corpus_length_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Report all documents' lengths in byte-level BPE tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return length_report(document_lengths(read_table(spark, data_dir, "documents"), path))
