"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint of 64 bits falls into a ring of four segments. If two
fingerprints differ in at most three bits, some segment starts a chain whose
running differences stay within proportional budgets: none in the first
segment, one in the first two, two in the first three. So fingerprints need
comparing only where a segment and one half of the next are equal, and most of
those pairs fail the chain before all bits are counted.

Defined cases: NULL and empty texts have fingerprint zero and link like any
other; equal fingerprints are one vertex, however many documents share them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.operators.components import connected_components
from hopscope.session import scratch_path
from hopscope.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 3  # the segment budgets below belong to this distance
SEED = 42
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_STEP = 1 << 18  # shingles hashed at a time


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the hashes of all word shingles, repeats included."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    width, ones = min(shingle_words, len(words)), np.zeros(64, np.int64)
    total = len(words) - width + 1
    for start in range(0, total, _STEP):
        part = words[start:start + _STEP + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width))))
        hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def ring_links(turned: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a bucket that a chain allows.

    ``turned`` holds distinct fingerprints, turned so that the chain starts in
    the lowest segment. A search over what is not linked yet gives one link
    per fingerprint at most, and a dense group shrinks with its first members.
    """
    links, left, queue = [], np.arange(1, len(turned)), [0]
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            continue
        at = queue.pop()
        differ = turned[left] ^ turned[at]
        near = np.bitwise_count(differ & np.uint64(0xFFFFFFFF)) <= 1
        near[near] = np.bitwise_count(differ[near] & np.uint64(0xFFFFFFFFFFFF)) <= 2
        near[near] = np.bitwise_count(differ[near]) <= MOST_BITS
        links += [(at, int(x)) for x in left[near]]
        queue += left[near].tolist()
        left = left[~near]
    return links


def near_links(distinct: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (``id``, ``bits``) that keep their components whole."""
    keys = []
    for segment in range(4):
        turned = F.expr(f"shiftleft(bits, {64 - 16 * segment}) | shiftrightunsigned(bits, {16 * segment})"
                        if segment else "bits")
        for half in range(2):
            keys.append(F.struct(F.lit(2 * segment + half).alias("place"),
                                 turned.bitwiseAND(F.lit(0xFFFF | 0xFF << (16 + 8 * half))).alias("part"),
                                 turned.alias("turned")))
    buckets = (distinct.select("id", F.explode(F.array(*keys)).alias("k"))
               .groupBy("k.place", "k.part").agg(F.collect_list(F.struct("id", "k.turned")).alias("members"))
               .where(F.size("members") > 1))

    def link(batches):
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                ids = members.values.field("id").to_numpy()
                turned = members.values.field("turned").to_numpy().view(np.uint64)
                for x, y in ring_links(turned):
                    a.append(ids[x])
                    b.append(ids[y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return buckets.select("members").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    A component holds all documents that links of at most three differing bits
    reach from one another; its id is its smallest ``doc_id``.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("id"))
    found = connected_components(near_links(distinct))
    classes = distinct.join(found, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return marked.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def documents_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_first(docs: DataFrame) -> DataFrame:
    """Documents without later members of their near-duplicate group; all columns stay."""
    later = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
