"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is a row of symbols. A word that training text holds at least twice is one
symbol; any other word is spelled, one symbol for each byte and one for its end,
and so is the end of the text. Every symbol is predicted bit by bit from how
often it followed the symbols before it (``symbol_mixing``). The spelling of new
words is learnt from the words that training text holds once.

All steps are shared out by Spark: words are counted and numbered in groups of a
hash, and symbols are scored in groups of their contexts. Where one symbol comes
before a large share of the text, the one before it also takes part in the hash,
so its context is split into several. Only the counts of ``N_CELLS`` cells of
symbols reach the driver, whatever the size of the corpus.

Training documents are scored without the occurrence at hand in the counts, so
their scores compare with those of held-out documents, except that their other
words and their copies stay in.

Defined cases: NULL and empty texts hold only the end of the document; without
training text all words are spelled, with all bytes equally likely. Repeated rows
give a row each.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.llm import word_table
from hopscope.llm.symbol_mixing import N_CELLS, Mixer, cells, score_symbols
from hopscope.llm.word_table import column, pack, unpack
from hopscope.session import scratch_path
from hopscope.sources.tables import read_table

END, BLANK, FIRST_WORD = 10, 32, 256  # symbols: end of a text, end of a spelled word, first number of a whole word
GROUP_SYMBOLS = 1_000_000  # about so many symbols are scored together
PARTS = 256  # contexts that hold a larger share of all symbols than one in so many are split
_MIX = np.uint64(0x9E3779B97F4A7C15)


def number_symbols(split: DataFrame, buckets: int) -> DataFrame:
    """Number each distinct word once; one row per block and bucket with the block's answers.

    An answer holds the word's count in training text (``n``), its ``size`` in bytes
    with a blank, and its ``symbol``, or its ``spelling`` if it has none. Frequent
    words have low numbers. A bucket's first row also holds the counts of its symbols
    by cell, of its words and of its tokens.
    """

    def answer(group: pa.Table) -> pa.Table:
        parts = [unpack(p) for p in group["payload"].to_pylist()]
        coded = pa.chunked_array([column(p, "word") for p in parts]).combine_chunks().dictionary_encode()
        words, where = coded.dictionary, coded.indices.to_numpy()
        counts = np.bincount(where, np.concatenate([p["n"].to_numpy() for p in parts]), len(words)).astype(np.int64)
        size = pc.binary_length(words).to_numpy()
        counts[size == 0] = 0
        order = pc.sort_indices(pa.table({"n": counts, "word": words}), [("n", "descending"), ("word", "ascending")])
        rank = np.empty(len(words), np.int64)
        rank[order.to_numpy()] = np.arange(len(words))
        whole = counts > 1
        symbol = np.where(whole, FIRST_WORD + rank * buckets + group["bucket"][0].as_py(), 0)
        found = pa.table({"n": counts, "size": size + (size > 0), "symbol": symbol,
                          "spelling": pc.if_else(pa.array(whole), "", words)})
        once = "".join(words.filter(pa.array(counts == 1)).to_pylist()).encode()
        letters = np.bincount(np.frombuffer(once, np.uint8), minlength=256)
        letters[BLANK] += (counts == 1).sum()
        by_cell = (np.bincount(cells(symbol[whole]), counts[whole], N_CELLS)
                   + np.bincount(cells(np.arange(256)), letters, N_CELLS)).astype(np.int64)
        filled, ends = np.flatnonzero(by_cell), np.cumsum([len(p) for p in parts])
        none = [None] * (len(parts) - 1)
        return pa.table({
            "block": group["block"], "bucket": group["bucket"],
            "answers": pa.array([pack(found.take(pa.array(where[end - len(p):end]))) for p, end in zip(parts, ends)], pa.binary()),
            "cells": pa.array([filled, *none], pa.list_(pa.int64())),
            "counts": pa.array([by_cell[filled], *none], pa.list_(pa.int64())),
            "n_words": pa.array([int((counts > 0).sum()), *none], pa.int64()),
            "n_tokens": pa.array([int(counts.sum()), *none], pa.int64())})

    path = scratch_path(split.sparkSession, "symbols")
    (split.where("kind = 'words'").select("bucket", "block", "payload").groupBy("bucket")
     .applyInArrow(answer, "block long, bucket int, answers binary, cells array<long>, counts array<long>, "
                           "n_words long, n_tokens long").write.parquet(path))
    return split.sparkSession.read.parquet(path)


def symbol_stream(n_words: np.ndarray, codes: np.ndarray, answers: pa.Table) -> tuple[np.ndarray, ...]:
    """The symbols of texts in order, their contexts and longer contexts, and how many each text has.

    Whole words and first letters follow the two symbols before them, later letters
    the two and four letters before them.
    """
    known, spelling = answers["symbol"].to_numpy(), column(answers, "spelling")
    letters = pc.binary_length(spelling).to_numpy().astype(np.int64)
    sizes = np.append(np.where(known > 0, 1, letters + (letters > 0)), 1)
    starts = np.cumsum(sizes) - sizes
    every = np.full(sizes.sum(), BLANK, np.int64)
    every[starts[:-1][known > 0]] = known[known > 0]
    every[-1] = END
    inner = np.repeat(starts[:-1] - (np.cumsum(letters) - letters), letters) + np.arange(letters.sum())
    every[inner] = np.frombuffer("".join(spelling.to_pylist()).encode(), np.uint8)

    codes = np.insert(codes, np.cumsum(n_words), len(known))
    size = sizes[codes]
    first = np.cumsum(size) - size
    letter = np.arange(size.sum()) - np.repeat(first, size)
    symbols = every[np.repeat(starts[codes], size) + letter]
    per_text = np.diff(np.append(0, (first + size)[np.cumsum(n_words + 1) - 1]))
    context, longer = np.full(len(symbols), 2 * END), np.full(len(symbols), END)
    context[1:] = 2 * symbols[:-1]
    longer[2:] = symbols[:-2]
    longer[np.cumsum(per_text) - per_text] = END
    inside = np.flatnonzero(letter)
    past = [np.where(letter[inside] >= k, symbols[np.maximum(inside - k, 0)], 0) for k in range(1, 5)]
    context[inside] = 2 * (past[0] + 256 * past[1]) + 1
    longer[inside] = past[2] + 256 * past[3]
    return symbols, context, longer, per_text


def context_parts(below: np.ndarray, buckets: int) -> np.ndarray:
    """For the lowest symbols, into how many parts the context after each is split, as a power of two.

    Of a bucket's words only the first ``PARTS`` can be frequent enough, so higher symbols are never split.
    """
    share = np.diff(below) * PARTS / below[-1]
    return np.ceil(np.log2(np.maximum(share, 1))).astype(np.uint8)[cells(np.arange(FIRST_WORD + (PARTS + 1) * buckets))]


def split_contexts(context: np.ndarray, longer: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Contexts as integers, those after very frequent symbols told apart by some bits of the longer context."""
    found, symbol = context << 8, context >> 1
    hot = np.flatnonzero((symbol < len(parts)) & (context & 1 == 0))
    hot = hot[parts[symbol[hot]] > 0]
    mixed = ((longer[hot].astype(np.uint64) + np.uint64(1)) * _MIX >> np.uint64(40)).astype(np.int64)
    found[hot] |= mixed & (1 << parts[symbol[hot]].astype(np.int64)) - 1
    return found


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """Score every document by a model of those that ``held_out`` (ids to booleans) does not pick.

    Columns: ``doc_id``; ``held_out``; ``n_tokens``, words and the document's
    end; ``n_known``, those in training text; ``train_tokens``; ``base_score``,
    the log10 probability by single-token counts with one added; ``score``, by
    the mixing model; ``bits_per_byte`` of the text under it.
    """
    spark = docs.sparkSession
    split = word_table.split_corpus(docs, lambda texts: word_table.plain_words(pc.ascii_lower(texts)),
                                    counted=lambda ids: ~held_out(ids))

    def pick(batches):
        for batch in batches:
            out = held_out(batch["doc_id"].to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array([int((~out).sum())], pa.int64())], ["n"])

    n_docs = docs.select("doc_id").mapInArrow(pick, "n long").agg(F.sum("n")).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    answers = number_symbols(split, 2 * partitions)
    totals = answers.agg(F.sum("n_words").alias("v"), F.sum("n_tokens").alias("n")).first()
    n, v = (totals.n or 0) + n_docs, (totals.v or 0) + (n_docs > 0)
    by_cell = np.bincount(cells(np.arange(256)), minlength=N_CELLS)
    by_cell[cells(np.array([END]))] += n_docs
    for row in (answers.where("cells is not null").select(F.explode(F.arrays_zip("cells", "counts")).alias("c"))
                .groupBy("c.cells").agg(F.sum("c.counts").alias("n")).collect()):
        by_cell[row.cells] += row.n
    groups = max(partitions, -(-int(by_cell.sum()) // GROUP_SYMBOLS))
    below = np.concatenate([[0], np.cumsum(by_cell)])
    shared = spark.sparkContext.broadcast((below, context_parts(below, 2 * partitions)))

    def follow(rows: pa.Table, codes: np.ndarray, found: pa.Table | None) -> pa.Table:
        if found is None:
            found = pa.table({"n": np.zeros(0, np.int64), "size": np.zeros(0, np.int64), "symbol": np.zeros(0, np.int64),
                              "spelling": pa.array([], pa.string())})
        own, size = found["n"].to_numpy(), found["size"].to_numpy()
        add = lambda values: word_table.sums_by_document(rows, values[codes])
        ids, n_words = rows["doc_id"].to_numpy(), rows["n_words"].to_numpy().astype(np.int64)
        base = np.where(size > 0, np.log10((own + 1) / (n + v + 1)), 0.0)
        texts = pa.table({
            "doc_id": rows["doc_id"], "n_tokens": add((size > 0).astype(np.int64)) + 1,
            "n_known": add((own > 0).astype(np.int64)) + (n_docs > 0), "size": add(size.astype(np.int64)) + 1,
            "base_score": add(base) + np.log10((n_docs + 1) / (n + v + 1))})
        symbols, context, longer, per_text = symbol_stream(n_words, codes, found)
        hashed = split_contexts(context, longer, shared.value[1]).astype(np.uint64) + np.uint64(1)
        group = ((hashed * _MIX >> np.uint64(33)) % np.uint64(groups)).astype(np.min_scalar_type(groups))
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(groups + 1))
        place, training = np.repeat(np.arange(len(rows)), per_text), (~held_out(ids)).astype(np.int64)
        # The same in every attempt of a task, unlike a random number.
        name = int.from_bytes(hashlib.blake2b(ids.tobytes() + codes.tobytes(), digest_size=8).digest()) >> 1
        made = [(name % groups, name, pack(texts), None)]
        for g in np.flatnonzero(np.diff(ends)):
            at = order[ends[g]:ends[g + 1]]
            inside, new = place[at], np.flatnonzero(np.diff(place[at], prepend=-1))
            runs = pa.table({"place": inside[new], "n": np.diff(np.append(new, len(at))),
                             "training": training[inside[new]]})
            made.append((int(g), name, pack(runs), pack(pa.table({
                "symbol": symbols[at], "context": context[at], "longer": longer[at]}), 1)))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*made), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                        names=["part", "slice", "texts", "symbols"])

    def score(group: pa.Table) -> pa.Table:
        rows = group.filter(pc.is_valid(group["symbols"]))
        if not len(rows):
            return group.select(["slice", "texts"]).append_column("places", pa.nulls(len(group), pa.list_(pa.int32()))).append_column(
                "scores", pa.nulls(len(group), pa.list_(pa.float32())))
        runs, parts = ([unpack(p) for p in rows[c].to_pylist()] for c in ("texts", "symbols"))
        symbol, context, longer = (np.concatenate([p[c].to_numpy() for p in parts]).astype(np.int64)
                                   for c in ("symbol", "context", "longer"))
        place, size, training = (np.concatenate([r[c].to_numpy() for r in runs]).astype(np.int64)
                                 for c in ("place", "n", "training"))
        del parts
        found = score_symbols(split_contexts(context, longer, shared.value[1]), longer, symbol,
                              np.repeat(training, size), shared.value[0], Mixer())
        sums = np.add.reduceat(found, np.cumsum(size) - size).astype(np.float32)
        ends = pa.array(np.cumsum([0, *(len(r) for r in runs)]), pa.int32())
        texts = group.filter(pc.is_null(group["symbols"]))
        pa.default_memory_pool().release_unused()
        return pa.table({
            "slice": pa.concat_arrays([column(rows, "slice"), column(texts, "slice")]),
            "texts": pa.concat_arrays([pa.nulls(len(rows), pa.binary()), column(texts, "texts")]),
            "places": pa.concat_arrays([pa.ListArray.from_arrays(ends, pa.array(place, pa.int32())),
                                        pa.nulls(len(texts), pa.list_(pa.int32()))]),
            "scores": pa.concat_arrays([pa.ListArray.from_arrays(ends, pa.array(sums)),
                                        pa.nulls(len(texts), pa.list_(pa.float32()))])})

    def add_up(group: pa.Table) -> pa.Table:
        # Equal slices of a table that holds its rows twice meet here and share their scores.
        same = [unpack(p) for p in group["texts"].to_pylist() if p is not None]
        total = np.zeros(len(same[0]))
        for places, scores in zip(group["places"], group["scores"]):
            if places.is_valid:
                total[places.values.to_numpy()] += scores.values.to_numpy()
        total /= len(same)
        texts = same[0]
        found = pa.table({
            "doc_id": texts["doc_id"], "held_out": held_out(texts["doc_id"].to_numpy()), "n_tokens": texts["n_tokens"],
            "n_known": texts["n_known"], "train_tokens": np.full(len(texts), n, np.int64), "base_score": texts["base_score"],
            "score": total, "bits_per_byte": -total / np.log10(2) / texts["size"].to_numpy()})
        return pa.concat_tables([found] * len(same))

    return (word_table.join_by_position(split, answers.select("block", "bucket", "answers"), follow,
                                        "part int, slice long, texts binary, symbols binary")
            .groupBy("part").applyInArrow(score, "slice long, texts binary, places array<int>, scores array<float>")
            .groupBy("slice").applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                                   "train_tokens long, base_score double, score double, bits_per_byte double"))


def every_seventh(ids: np.ndarray) -> np.ndarray:
    """Hold out the documents whose id's checksum leaves 2 when divided by 7."""
    return np.array([zlib.crc32(str(int(i)).encode()) % 7 == 2 for i in ids], bool)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, a seventh of them held out of training."""
    return score_documents(read_table(spark, data_dir, "documents"), every_seventh)
