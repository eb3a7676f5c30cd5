"""Token files with direct access to every token: directly addressable codes.

An id is cut into chunks of eight bits. Each level stores the chunks of the ids
that reach it and a bitmap of those that go on; a rank directory over the
bitmap finds an id's place in the next level; the last level has neither. So any token of a document is
read with a few lookups, without decoding the tokens before it.

The store is a Parquet table (uncompressed, in ascending ``doc_id`` order over
its files). A row holds the tokens of several documents, about ``ROW_TOKENS``, or
one longer document: ``doc_ids``; ``starts``, each document's first token in the
row and the row's size; per level ``chunks``, ``more`` and ``ranks``; ``part`` and
``offset``, tokens before the row in its part. Within a row ids are numbered by
how often they occur, so that most need one chunk; ``numbered`` lists them.

Defined cases: a document without ids has only its end id, or no token; repeated
``doc_id`` stay apart, in any order; an empty table gives an empty store.
"""

from __future__ import annotations

import os
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopscope.llm import bpe
from hopscope.llm.word_table import pack, unpack
from hopscope.session import scratch_path
from hopscope.sources.tables import read_table

RANK_BYTES = 64  # bitmap bytes between two entries of the rank directory
ROW_TOKENS = 1 << 18
_ROW = pa.schema([
    ("part", pa.int32()), ("offset", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
    ("numbered", pa.binary()), *((name, pa.list_(pa.binary())) for name in ("chunks", "more", "ranks"))])
_SCHEMA = ("part int, offset long, doc_ids array<long>, starts array<long>, numbered binary, "
           "chunks array<binary>, more array<binary>, ranks array<binary>")


def to_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmaps and rank directories of unsigned ids."""
    chunks, more, ranks = [], [], []
    while len(ids):
        high = ids >> 8
        goes_on = high > 0
        bitmap = np.packbits(goes_on, bitorder="little") if goes_on.any() else np.zeros(0, np.uint8)
        counts = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), RANK_BYTES), dtype=np.uint32)
        chunks.append(ids.astype(np.uint8).tobytes())
        more.append(bitmap.tobytes())
        ranks.append((np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes())
        ids = high[goes_on]
    return chunks, more, ranks


def from_levels(chunks: list[bytes], more: list[bytes]) -> np.ndarray:
    """Every number that ``to_levels`` took, in order."""
    ids = np.zeros(len(chunks[0]) if chunks else 0, "<u4")
    reached = np.arange(len(ids))
    for level, (chunk, bitmap) in enumerate(zip(chunks, more)):
        ids[reached] |= np.frombuffer(chunk, np.uint8).astype(np.uint32) << np.uint32(8 * level)
        reached = reached[np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(reached), bitorder="little") > 0]
    return ids


def by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, most frequent first, and every id's place among them."""
    coded = pa.array(ids, pa.uint32()).dictionary_encode()
    where = coded.indices.to_numpy()
    order = np.argsort(-np.bincount(where, minlength=len(coded.dictionary)), kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    return coded.dictionary.to_numpy()[order], place[where]


def token_at(row, doc_id: int, position: int) -> int:
    """The id at a position of a document in a stored row, read without decoding others."""
    doc = row["doc_ids"].index(doc_id)
    start, end = row["starts"][doc:doc + 2]
    if not 0 <= position < end - start:
        raise IndexError(position)
    found, position = 0, start + position
    for level, (chunk, bitmap, ranks) in enumerate(zip(row["chunks"], row["more"], row["ranks"])):
        found |= chunk[position] << (8 * level)
        byte, bit = divmod(position, 8)
        if not bitmap or not bitmap[byte] >> bit & 1:
            break
        block = byte // RANK_BYTES
        before = bitmap[block * RANK_BYTES:byte]
        position = (int.from_bytes(ranks[4 * block:4 * block + 4], "little") + int.from_bytes(before).bit_count()
                    + (bitmap[byte] & ((1 << bit) - 1)).bit_count())
    return int.from_bytes(row["numbered"][4 * found:4 * found + 4], "little")


def _join_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of packed documents in one array, and the number of ids of each."""
    texts = [x or b"" for x in ids.to_pylist()]
    return np.frombuffer(b"".join(texts), "<u4"), np.array([len(x) // 4 for x in texts], np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def write_tokens(encoded: DataFrame, path: str, end_id: int | None = None, doc_ids: DataFrame | None = None) -> None:
    """Write encoded documents (``doc_id``, ``ids``) to a new store, each followed by ``end_id`` if given.

    Documents are dealt out by ranges of ``doc_id`` with about equally many
    documents each. ``doc_ids``, a table with the same ``doc_id`` column, saves
    encoding twice when ``encoded`` is not a written table.
    """
    n = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.percentile_approx("doc_id", [k / n for k in range(1, n + 1)], 10_000 + 10 * n)
    bounds = np.array((encoded if doc_ids is None else doc_ids).agg(shares).first()[0] or [0], np.int64)[:-1]
    end = np.array([] if end_id is None else [end_id], "<u4")

    def scatter(batches):
        for batch in (whole.slice(at, 2048) for whole in batches for at in range(0, whole.num_rows, 2048)):
            part = np.searchsorted(bounds, batch["doc_id"].to_numpy())
            parts, pieces = np.unique(part), []
            for p in parts:
                some = batch.filter(pa.array(part == p))
                ids, sizes = _join_ids(some["ids"])
                numbered, places = by_frequency(ids)
                pieces.append(pickle.dumps((pack(pa.table({"doc_id": some["doc_id"], "size": sizes})),
                                            pack(pa.table({"id": numbered})), pack(pa.table({"place": places})))))
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(pieces, pa.binary())],
                                             ["part", "documents"])

    def place(batches):
        part, docs, lists = None, [], []
        for batch in batches:
            for part, piece in zip(*(c.to_pylist() for c in batch.columns)):
                found, numbered, places = (unpack(x) for x in pickle.loads(piece))
                docs.append(found)
                ids = numbered["id"].to_numpy()[places["place"].to_numpy()] if len(places) else np.zeros(0, "<u4")
                lists.append(_lists(ids.astype("<u4"), found["size"].to_numpy()))
        if not docs:
            return
        docs, lists, offset = pa.concat_tables(docs), pa.chunked_array(lists), 0
        order = np.argsort(docs["doc_id"].to_numpy(), kind="stable")
        doc_ids, sizes = docs["doc_id"].to_numpy()[order], docs["size"].to_numpy()[order] + len(end)
        ends, first = np.cumsum(sizes), 0
        while first < len(order):
            last = max(first + 1, int(np.searchsorted(ends, offset + ROW_TOKENS, "right")))
            starts = np.concatenate([[0], np.cumsum(sizes[first:last])])
            ids = np.empty(starts[-1], "<u4")
            inside = np.ones(len(ids), bool)
            if len(end):
                inside[starts[1:] - 1] = False
                ids[~inside] = end
            ids[inside] = lists.take(pa.array(order[first:last])).combine_chunks().flatten().to_numpy()
            numbered, places = by_frequency(ids)
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("chunks", "more", "ranks"), to_levels(places)), part=part, offset=offset,
                      doc_ids=doc_ids[first:last].tolist(), starts=starts.tolist(),
                      numbered=numbered.astype("<u4").tobytes())], _ROW)
            offset, first = offset + len(ids), last

    (encoded.select("doc_id", "ids").mapInArrow(scatter, "part int, documents binary").repartitionById(n, "part")
     .mapInArrow(place, _SCHEMA).write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store with ``start``, the number of tokens before each, ``n_tokens`` and ``ids``."""
    store = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = store.groupBy("part").agg(F.sum(F.element_at("starts", -1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def gather(batches):
        for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            ids = np.frombuffer(row["numbered"], "<u4")[from_levels(row["chunks"], row["more"])].tobytes()
            starts = np.array(row["starts"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * (len(starts) - 1), pa.int32()),
                 pa.array(row["offset"] + starts[:-1]), pa.array(np.diff(starts)),
                 pa.array([ids[4 * a:4 * b] for a, b in zip(starts, starts[1:])], pa.binary())],
                ["doc_id", "part", "offset", "n_tokens", "ids"])

    rows = store.mapInArrow(gather, "doc_id long, part int, offset long, n_tokens long, ids binary")
    # One row per written partition: its size is bounded by the number of tasks.
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def stored_token_checksums(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                           end_id: int = 2) -> DataFrame:
    """Store all documents' tokens, read the files back and give each document's place and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_tokens(bpe.encode(docs, tokenizer), path, end_id, docs)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
