"""Quality rules on repetition inside a document, from a suffix array over its words.

Suffixes are sorted by doubling: ranks of 1, 2, 4, ... words, many documents at
a time, never across two documents. The common prefixes of neighbours in that
order give, for every word, the longest repeated passage that starts there;
their spans together are what maximal repeated substrings cover.

Defined cases: NULL, empty and blank texts have no words and fail the base rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.llm.word_table import number_words, plain_words, text_blocks
from hopscope.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
PASSAGE_WORDS = 10  # shorter repeats are common phrases
# Passages are made of repeated windows, so this only decides below the share that the base rule allows.
MOST_COVERED = 0.2
LONGEST_REPEAT = 40
_BLOCK_BYTES = 2 << 20
_BLANKS = r"[\x09-\x0D\x20]"
_SYMBOLS = r"[#*$%&|<>]"
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_covered_words long, longest_repeat long")


def longest_repeats(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For every word, the length of the longest passage from it that its document holds elsewhere too.

    ``codes`` are word numbers and ``doc`` the document of each word, ascending.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    key = doc.astype(np.int64) * (int(codes.max()) + 1) + codes
    order = np.argsort(key)
    new = np.concatenate([[True], np.diff(key[order]) != 0])
    starts = np.flatnonzero(new)
    rank = np.empty(n, np.int64)
    rank[order] = starts[np.cumsum(new) - 1]
    levels, width = [rank], 1
    last = np.searchsorted(doc, doc, "right")  # end of each word's document
    while True:
        tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(tied):
            break
        after = np.where(tied + width < last[tied], rank[np.minimum(tied + width, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + after
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        place = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.diff(rank[tied], prepend=-1) != 0, place, 0))
        part = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, place, 0))
        rank = rank.copy()
        rank[tied] += part - group
        levels.append(rank)
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    alike = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right, common = left[alike], right[alike], np.zeros(len(alike), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        a, b = np.minimum(left + common, n - 1), np.minimum(right + common, n - 1)
        inside = (left + common < last[left]) & (right + common < last[right])
        common += np.where(inside & (levels[k][a] == levels[k][b]), 1 << k, 0)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in at least one span."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    flat = lines.flatten()
    worded = pc.match_substring_regex(flat, r"[^\x09-\x0D\x20]").to_numpy(zero_copy_only=False)
    doc, codes = doc[worded], flat.dictionary_encode().indices.to_numpy()[worded].astype(np.int64)
    first = np.unique(doc * (len(flat) + 1) + codes) // (len(flat) + 1)
    return np.bincount(doc, minlength=len(texts)) - np.bincount(first, minlength=len(texts))


def measure(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Counts that the rules judge, one row per document (``SCHEMA``).

    ``n_repeat_words`` are words in three-word windows found twice or more,
    ``n_covered_words`` words in repeated passages of ``passage_words`` or more.
    """

    def run(batches):
        for batch in text_blocks(batches, _BLOCK_BYTES):
            texts = batch.column("text")
            per_doc, codes, words = number_words(texts, plain_words)
            doc = np.repeat(np.arange(len(texts)), per_doc)
            real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
            codes, doc = codes[real], doc[real]
            n, longest = len(codes), longest_repeats(codes, doc)
            count = lambda chosen: np.bincount(doc[chosen], minlength=len(texts))
            window, passage = np.flatnonzero(longest >= 3), np.flatnonzero(longest >= passage_words)
            most = np.zeros(len(texts), np.int64)
            np.maximum.at(most, doc, longest)
            blanks = pc.count_substring_regex(texts, _BLANKS).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (
                batch.column("doc_id"), np.bincount(doc, minlength=len(texts)),
                pc.utf8_length(texts).to_numpy(zero_copy_only=False) - blanks,
                pc.count_substring_regex(texts, _SYMBOLS), _repeated_lines(texts),
                count(covered(window, np.full(len(window), 3), n)),
                count(covered(passage, longest[passage], n)), most)],
                [field.split()[0] for field in SCHEMA.split(", ")])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, SCHEMA)


def judge(docs: DataFrame, most_covered: float = MOST_COVERED, longest_repeat: int = LONGEST_REPEAT) -> DataFrame:
    """The counts of ``measure`` with ``base_failed`` and ``kept``.

    The base rule fails texts under 50 words or with over half their words in
    repeated three-word windows. Of the others, a document is kept if repeated
    passages cover at most ``most_covered`` of its words and none is longer
    than ``longest_repeat`` words.
    """
    failed = F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")
    return measure(docs).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_covered_words") <= most_covered * F.col("n_words"))
        & (F.col("longest_repeat") <= longest_repeat))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its repetition."""
    return judge(read_table(spark, data_dir, "documents"))


def keep_good(docs: DataFrame) -> DataFrame:
    """Documents that pass the rules; all columns stay."""
    bad = judge(docs).where("NOT kept").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
