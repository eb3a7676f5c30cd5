"""Work on each distinct word of a corpus once, then hand results back by position.

Text has far fewer distinct words than words, so anything that costs more than
a table lookup (byte-pair encoding, scoring) should run once per distinct word.
Exploding a corpus to one row per word would shuffle many times its own size,
so words travel packed instead:

1. ``split_corpus`` cuts the texts into words and writes two kinds of rows: per
   block of documents, the word numbers in text order, and per block and word
   bucket, the block's distinct words of that bucket.
2. ``describe_words`` meets all blocks' words of one bucket in one group,
   describes each distinct word once and sends every block its answers.
3. ``join_by_position`` gives each block its answers back, in word order.

A block holds about ``BLOCK_BYTES`` of text and a bucket one hash class of the
vocabulary, so both kinds of group are bounded, and a frequent word costs one
entry per block, not one per occurrence. The written table is bucketed by
block: only words and answers are shuffled, never the texts' word numbers.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscope.session import scratch_path

BLOCK_BYTES = 16 << 20
SLICE_WORDS = 500_000
SPLIT_SCHEMA = "block long, bucket int, kind string, payload binary"

# White space as tokenizers see it: Python's class less four control characters.
_SPACE = r"[^\S\x1c-\x1f]"
_PIECE = re.compile(rf"{_SPACE}*(?:\S|[\x1c-\x1f])+|{_SPACE}+")
# A run of two white-space characters, white space at the end, or the mark below.
_IRREGULAR = r"[\s\pZ\x{85}]([\s\pZ\x{85}]|$)|\x1f"


def pack(table: pa.Table, effort: int = 3) -> bytes:
    """Columns of integers, strings or lists of integers as compressed bytes.

    Strings and lists become sizes and values, integers their byte planes,
    which compress far better than Arrow's offsets and whole integers.
    """
    parts = []
    for name in table.column_names:
        values, sizes = column(table, name), None
        valid = values.is_valid().to_numpy(zero_copy_only=False) if values.null_count else None
        if pa.types.is_string(values.type):
            sizes = pc.binary_length(values).to_numpy()
            values = np.frombuffer("".join(values.to_pylist()).encode(), np.uint8)
        elif pa.types.is_list(values.type):
            sizes, values = pc.list_value_length(values).to_numpy(), values.flatten().to_numpy()
        else:
            values = values.fill_null(0).to_numpy()
        parts.append((name, *(None if x is None else _planes(x) for x in (valid, sizes, values))))
    return zstandard.ZstdCompressor(effort).compress(pickle.dumps((table.schema.remove_metadata(), parts)))


def _planes(values: np.ndarray) -> tuple[str, bytes]:
    if values.dtype.kind in "iu" and len(values) and values.min() >= 0:
        values = values.astype(np.min_scalar_type(values.max()))
    values = np.ascontiguousarray(values)
    return values.dtype.str, values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _whole(planes: tuple[str, bytes]) -> np.ndarray:
    kind = np.dtype(planes[0])
    return np.ascontiguousarray(np.frombuffer(planes[1], np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def unpack(payload: bytes) -> pa.Table:
    """The table that ``pack`` took."""
    schema, parts = pickle.loads(zstandard.ZstdDecompressor().decompress(payload))
    found = []
    for kind, (_, valid, sizes, values) in zip(schema.types, parts):
        values = _whole(values)
        if sizes is not None:
            offsets = pa.array(np.concatenate([[0], np.cumsum(_whole(sizes), dtype=np.int64)]), pa.int32())
            if pa.types.is_string(kind):
                values = pa.Array.from_buffers(kind, len(offsets) - 1, [
                    None, offsets.buffers()[1], pa.py_buffer(values)])
            else:
                values = pa.ListArray.from_arrays(offsets, pa.array(values, kind.value_type))
        found.append(pa.array(values, kind, mask=None if valid is None else ~_whole(valid))
                     if sizes is None else values)
    return pa.Table.from_arrays(found, schema=schema)


def column(table: pa.Table, name: str) -> pa.Array:
    """A column as one contiguous array."""
    found = table[name]
    if isinstance(found, pa.ChunkedArray):
        found = found.combine_chunks()
        if isinstance(found, pa.ChunkedArray):
            found = found.chunk(0) if found.num_chunks else pa.array([], found.type)
    return found


def plain_words(texts: pa.Array) -> pa.ListArray:
    """Words between ASCII white space; empty strings may appear at the ends of a text."""
    return pc.ascii_split_whitespace(texts)


def spaced_pieces(texts: pa.Array) -> pa.ListArray:
    """Words with the white space before them; joined, they give the text back.

    Tokenizers that split at white space never join a word's last letter with
    the space after it, so encoding the pieces one by one equals encoding the text.
    """
    marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x1f "), "\n", "\x1f\n")
    pieces = pc.split_pattern(marked, "\x1f")
    odd = pc.match_substring_regex(texts, _IRREGULAR)
    if not pc.any(odd).as_py():
        return pieces
    slow = [_PIECE.findall(t) for t in texts.filter(odd).to_pylist()]
    where = np.arange(len(texts))
    where[odd.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(slow))
    return pa.concat_arrays([pieces, pa.array(slow, pieces.type)]).take(pa.array(where))


def text_blocks(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text, or one longer text."""
    held, size = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes) + size, 0
        while len(ends) and ends[-1] >= most_bytes:
            cut = start + int(np.searchsorted(ends, most_bytes)) + 1
            held.append(batch.slice(start, cut - start))
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            ends, start, held = ends[cut - start:] - ends[cut - start - 1], cut, []
        if start < batch.num_rows:
            held.append(batch.slice(start))
        size = int(ends[-1]) if len(ends) else 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def number_words(texts: pa.Array, cut: Callable[[pa.Array], pa.ListArray]):
    """Words per text, the number of every word in order, and the words by number.

    Texts are cut a few at a time: only numbers are kept for all of them.
    """
    per_doc, coded = [], []
    for start in range(0, len(texts), 256):
        lists = cut(texts.slice(start, 256))
        per_doc.append(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        coded.append(lists.flatten().dictionary_encode())
    one = pa.chunked_array(coded).unify_dictionaries()
    return (np.concatenate(per_doc), np.concatenate([c.indices.to_numpy() for c in one.chunks]),
            one.chunk(0).dictionary)


def split_corpus(docs: DataFrame, cut: Callable[[pa.Array], pa.ListArray],
                 counted: Callable[[np.ndarray], np.ndarray] | None = None,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write the documents (``doc_id``, ``text``) as word numbers and block vocabularies.

    ``cut`` splits an array of texts into words. ``counted`` picks, by id, the
    documents whose words are tallied; by default all. A NULL text is empty.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * partitions

    def split(batches):
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(text_blocks(batches, block_bytes)):
            per_doc, codes, words = number_words(batch.column("text"), cut)
            ids = batch.column("doc_id")
            tally = codes
            if counted is not None:
                tally = codes[np.repeat(counted(ids.to_numpy(zero_copy_only=False)), per_doc)]
            counts = np.bincount(tally, minlength=len(words))
            hashed = np.array([zlib.crc32(w) for w in words.cast(pa.binary()).to_pylist()], np.int64) % buckets
            # Words are numbered by bucket, so that answers, put together by bucket, are in order;
            # within a bucket they are sorted, which packs better.
            order = pc.sort_indices(words).to_numpy()
            order = order[np.argsort(hashed[order], kind="stable")]
            number_of = np.empty(len(order), np.int64)
            number_of[order] = np.arange(len(order))
            ends = np.searchsorted(hashed[order], np.arange(buckets + 1))
            rows = [(-1, "texts", pickle.dumps((pack(pa.table({"doc_id": ids, "n_words": per_doc})),
                                                pack(pa.table({"code": number_of[codes]})))))]
            for b in range(buckets):
                at = order[ends[b]:ends[b + 1]]
                if len(at):
                    rows.append((b, "words", pack(pa.table({"word": words.take(pa.array(at)), "n": counts[at]}), 9)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + number] * len(rows), pa.int64()),
                 *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.binary())))],
                ["block", "bucket", "kind", "payload"])
            del codes, words, tally, order, number_of, rows
            pa.default_memory_pool().release_unused()

    return write_split(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(split, SPLIT_SCHEMA))


def write_split(rows: DataFrame) -> DataFrame:
    """Write rows of ``SPLIT_SCHEMA`` as a table bucketed by block."""
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "words")
    name = "words_" + path.rsplit("-", 1)[1]
    (rows.write.format("parquet").partitionBy("kind").bucketBy(partitions, "block")
     .option("path", path).option("compression", "none").saveAsTable(name))
    return spark.table(name)


def vocabulary(split: DataFrame) -> DataFrame:
    """The tallied words, packed by bucket (``word``, ``n``), with their number and the sum of their tallies.

    Words that were only seen in documents left out of the tally are missing.
    """

    def gather(group: pa.Table) -> pa.Table:
        parts = pa.concat_tables([unpack(p) for p in group["payload"].to_pylist()])
        parts = parts.filter((pc.field("n") > 0) & (pc.field("word") != "")).combine_chunks()
        words = parts.group_by("word").aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        return pa.table({"bucket": group["bucket"][:1], "n_words": pa.array([len(words)], pa.int64()),
                         "n_tokens": pa.array([pc.sum(words["n"]).as_py() or 0], pa.int64()),
                         "payload": pa.array([pack(words.select(["word", "n"]))], pa.binary())})

    return (split.where("kind = 'words'").select("bucket", "payload").groupBy("bucket")
            .applyInArrow(gather, "bucket int, n_words long, n_tokens long, payload binary"))


def describe_words(split: DataFrame, describe: Callable[[pa.Array, np.ndarray], pa.Table]) -> DataFrame:
    """Describe each distinct word once; one row per block and bucket with the block's answers.

    ``describe`` gets distinct words with their tallies and returns a table
    with a row for each of them.
    """

    def answer(group: pa.Table) -> pa.Table:
        parts = [unpack(p) for p in group["payload"].to_pylist()]
        every = pa.chunked_array([column(p, "word") for p in parts]).combine_chunks()
        coded = every.dictionary_encode()
        where = coded.indices.to_numpy()
        counts = np.bincount(where, np.concatenate([p["n"].to_numpy() for p in parts]), len(coded.dictionary))
        found = describe(coded.dictionary, counts.astype(np.int64)).combine_chunks()
        ends = np.cumsum([len(p) for p in parts])
        payloads = [pack(found.take(pa.array(where[end - len(p):end]))) for p, end in zip(parts, ends)]
        return pa.table({"block": group["block"], "bucket": group["bucket"],
                         "answers": pa.array(payloads, pa.binary())})

    return (split.where("kind = 'words'").select("bucket", "block", "payload")
            .groupBy("bucket").applyInArrow(answer, "block long, bucket int, answers binary"))


def join_by_position(split: DataFrame, answers: DataFrame,
                     finish: Callable[[pa.Table, np.ndarray, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Per block, put the words' answers back in text order and let ``finish`` make its rows.

    ``finish`` gets some of the block's documents (``doc_id``, ``n_words``), the word
    numbers of all of them in order, and the answers by word number.
    """

    def assemble(texts: pa.Table, found: pa.Table) -> pa.Table:
        docs, codes = (unpack(x) for x in pickle.loads(texts["payload"][0].as_py()))
        codes = codes["code"].to_numpy()
        parts = [unpack(p) for p in found.sort_by("bucket")["answers"].to_pylist()]
        words = pa.concat_tables(parts).combine_chunks() if parts else None
        del parts
        ends, start, made = np.cumsum(docs["n_words"].to_numpy(), dtype=np.int64), 0, []
        while start < len(docs):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_WORDS, "right")))
            made.append(finish(docs.slice(start, stop - start), codes[before:ends[stop - 1]], words))
            start = stop
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(made)

    texts = split.where("kind = 'texts'").select("block", "payload")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(assemble, schema)


def sums_by_document(docs: pa.Table, values: np.ndarray) -> np.ndarray:
    """Sum word values (in text order) for each document."""
    ends = np.cumsum(docs["n_words"].to_numpy(), dtype=np.int64)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - docs["n_words"].to_numpy()]
