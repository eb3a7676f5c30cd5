"""Byte-pair encoding of whole corpora, and decoding back to text.

Encoding goes through the distinct-word table of ``word_table``: each distinct
word is encoded once and its ids are joined back by position. Decoding joins
every id with its piece in the vocabulary, whose size is fixed by the tokenizer.
Results equal those of the tokenizers library on the whole text.

Defined cases: a NULL or empty text has no ids and decodes to the empty string;
a special token's name inside a text becomes that token, as in the library.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hopscope.llm import word_table
from hopscope.sources.tables import read_table


def tokenizer_text(path: str) -> str:
    """A tokenizer file's content, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def load_tokenizer(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_encoder(spark: SparkSession, path: str):
    """A function for ``describe_words`` that gives each word's ids."""
    shared = spark.sparkContext.broadcast(tokenizer_text(path))

    def encode(words: pa.Array, _counts: np.ndarray) -> pa.Table:
        tokenizer, ids = load_tokenizer(shared.value), []
        for start in range(0, len(words), 10_000):
            found = tokenizer.encode_batch_fast(words.slice(start, 10_000).to_pylist(), add_special_tokens=False)
            ids.append(pa.array([e.ids for e in found], pa.list_(pa.uint32())))
        return pa.table({"ids": pa.chunked_array(ids, pa.list_(pa.uint32()))})

    return encode


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens``, ``ids``.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(ids, "<u4")``).
    """

    def finish(rows: pa.Table, codes: np.ndarray, words: pa.Table) -> pa.Table:
        if words is None:
            ids, n_tokens = np.empty(0, "<u4"), np.zeros(len(rows), np.int64)
        else:
            lists = word_table.column(words, "ids")
            sizes = pc.list_value_length(lists).to_numpy()
            n_tokens = word_table.sums_by_document(rows, sizes[codes].astype(np.int64))
            ids = lists.take(pa.array(codes)).flatten().to_numpy().astype("<u4")
        offsets = np.concatenate([[0], np.cumsum(n_tokens * 4)])
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
        return pa.table({"doc_id": rows["doc_id"], "n_tokens": n_tokens, "ids": data.cast(pa.binary())})

    split = word_table.split_corpus(docs, word_table.spaced_pieces, lambda doc_ids: np.zeros(len(doc_ids), bool))
    answers = word_table.describe_words(split, word_encoder(docs.sparkSession, tokenizer_path))
    return word_table.join_by_position(split, answers, finish, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text that the library decodes from ``ids``, special tokens included.

    Vocabularies without a decoder give their pieces joined by blanks; ids
    outside the vocabulary add nothing.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_path))
    fields = [f for f in encoded.schema.fields if f.name != "decoded"]

    def look_up(batches):
        tokenizer = load_tokenizer(shared.value)
        size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(size)], pa.large_string())
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                texts = [np.frombuffer(x or b"", "<u4") for x in batch.column("ids").to_pylist()]
                if tokenizer.decoder is None:
                    ids = np.concatenate(texts)
                    known = pieces.take(pa.array(np.where(ids < size, ids, 0)))
                    known = pc.if_else(pa.array(ids < size), known, None)
                    offsets = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
                    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), known)
                    if known.null_count:
                        lists = pa.array([[p for p in x if p is not None] for x in lists.to_pylist()],
                                         lists.type)
                    decoded = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
                else:
                    decoded = pa.array([tokenizer.decode(x, skip_special_tokens=False) for x in texts], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name) for f in fields), decoded], [*(f.name for f in fields), "decoded"])

    schema = encoded.select(*(f.name for f in fields)).withColumn("decoded", F.lit("")).schema
    return encoded.select(*(f.name for f in fields)).mapInArrow(look_up, schema)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document and give digests of both, to compare runs or tokenizers.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the packed ids) and
    ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode(read_table(spark, data_dir, "documents"), path)
    return decode(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
