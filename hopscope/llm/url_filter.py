"""Judge URLs by a list of rules, held in Bloom filter cascades instead of joined.

A rule is a host and the start of a path (``example.net/en/``); it covers the
host and its subdomains. Each URL asks for the keys that could be its rule. A
first Bloom filter holds the listed keys. It wrongly admits some keys, but all
keys the corpus can ask for are known, so a second filter holds those, a third
the listed keys that the second admits, and so on until none is left. The
filters together answer exactly for every URL of the corpus, at a few bits per
listed key, and no page is shuffled.

Defined cases: a NULL url, or one without ``://``, has an empty host and path
and no rule; repeated rules count once; a key listed to allow and to block blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.session import scratch_path
from hopscope.sources.tables import read_table

# Sample rules: host, path and verdict.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BUCKET = 8 * 4096  # bits of one aggregated bitmap
_KEY = "key string, h1 long, h2 long"


def url_parts(url) -> tuple:
    """Host (A-Z lower-cased) and path columns of a URL column."""
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def possible_rules(host: str, path: str, path_sizes: list[int]):
    """The keys that could cover a URL, longest first, then longest host."""
    sizes = ",".join(map(str, sorted(path_sizes))) or "-1"
    return F.expr(f"""
        transform(array_sort(flatten(transform(
            filter(sequence(1, size(split({host}, '[.]'))), i -> {host} <> ''),
            i -> transform(filter(array({sizes}), n -> n >= 0 AND length({path}) >= n),
                           n -> struct(-length(array_join(slice(split({host}, '[.]'), i, 10000), '.')) - n AS size, i,
                                       concat(array_join(slice(split({host}, '[.]'), i, 10000), '.'),
                                              substring({path}, 1, n)) AS key))))), k -> k.key)""")


def _places(h1: np.ndarray, h2: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
    """Bit places of keys in one filter, a row per hash."""
    a = (h1.view(np.uint64) ^ np.uint64(level)) * _MIX
    b = (h2.view(np.uint64) + np.uint64(level)) * _MIX | np.uint64(1)
    a, b = a ^ a >> np.uint64(32), b ^ b >> np.uint64(29)
    return (a + np.arange(hashes, dtype=np.uint64)[:, None] * b) % np.uint64(bits)


def _holds(h1: np.ndarray, h2: np.ndarray, level: int, one: tuple[int, bytes]) -> np.ndarray:
    bits = np.frombuffer(one[1], np.uint8)
    at = _places(h1, h2, level, 8 * len(bits), one[0])
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def listed(filters: list[tuple[int, bytes]], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Whether keys of the corpus, given by their hashes, are on the list."""
    answer = np.zeros(len(h1), bool)
    at = np.arange(len(h1))
    for level, one in enumerate(filters):
        at = at[_holds(h1[at], h2[at], level, one)]
        answer[at] = level % 2 == 0
    return answer


def _filter(keys: DataFrame, n: int, level: int, wrong: float) -> tuple[int, bytes]:
    hashes = max(1, round(-math.log2(wrong)))
    size = -(-math.ceil(n * hashes / math.log(2)) // _BUCKET) * _BUCKET

    def places(batches):
        for batch in batches:
            at = _places(batch["h1"].to_numpy(), batch["h2"].to_numpy(), level, size, hashes).ravel().astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at // _BUCKET), pa.array(at % _BUCKET)], ["bucket", "bit"])

    bits = np.zeros(size // 8, np.uint8)
    for row in (keys.select("h1", "h2").mapInArrow(places, "bucket long, bit long")
                .groupBy("bucket").agg(F.expr("bitmap_construct_agg(bit)").alias("bits")).toLocalIterator()):
        bits[row.bucket * 4096:(row.bucket + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return hashes, bits.tobytes()


def build_cascade(inside: DataFrame, outside: DataFrame) -> list[tuple[int, bytes]]:
    """Filters that tell the keys ``inside`` from those ``outside`` (columns ``key``, ``h1``, ``h2``).

    Their size, and so what is broadcast, follows the smaller first set: about
    1.4 bits times the logarithm of the ratio of both for each listed key.
    """
    filters, keys, others = [], inside, outside
    n, m = keys.count(), others.count()
    while n:
        wrong = min(0.5, n / (m * math.sqrt(2))) if m and not filters else 0.5
        level, one = len(filters), _filter(keys, n, len(filters), wrong)
        filters.append(one)
        shared = keys.sparkSession.sparkContext.broadcast(one)

        def admitted(batches, level=level, shared=shared):
            for batch in batches:
                yield batch.filter(pa.array(_holds(batch["h1"].to_numpy(), batch["h2"].to_numpy(), level, shared.value)))

        path = scratch_path(keys.sparkSession, "admitted")
        others.mapInArrow(admitted, _KEY).write.parquet(path)
        keys, others = keys.sparkSession.read.schema(_KEY).parquet(path), keys
        n, m = keys.count(), n
    return filters


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else NULL) and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``). A URL that is on neither list is allowed.
    """
    spark = pages.sparkSession
    sizes = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    host, path = url_parts(F.col("url"))
    asked = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("keys", possible_rules("host", "path", sizes)))
    hashed = [F.xxhash64("key").alias("h1"), F.xxhash64("key", F.lit(1)).alias("h2")]
    kept = scratch_path(spark, "keys")
    asked.select(F.explode("keys").alias("key")).distinct().select("key", *hashed).write.parquet(kept)
    universe = spark.read.parquet(kept)
    named = rules.select(F.concat("host", "path").alias("key"), "verdict").distinct()
    cascades = {}
    for verdict in ("block", "allow"):
        names = named.where(F.col("verdict") == verdict)
        cascades[verdict] = build_cascade(universe.join(names, "key", "left_semi"), universe.join(names, "key", "left_anti"))
    shared = spark.sparkContext.broadcast(cascades)

    def judge(batches):
        for batch in batches:
            keys, h1, h2 = (batch[n] for n in ("keys", "h1", "h2"))
            h1, h2 = h1.flatten().to_numpy(), h2.flatten().to_numpy()
            blocked, allowed = (listed(shared.value[v], h1, h2) for v in ("block", "allow"))
            ends = np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False))
            hits = np.append(np.flatnonzero(blocked | allowed), len(h1))
            first = hits[np.searchsorted(hits, np.concatenate([[0], ends[:-1]]))] if len(ends) else ends
            found = first < ends
            at = pa.array(np.where(found, first, 0), mask=~found)
            verdict = np.where(found & np.append(blocked, False)[np.where(found, first, 0)], "block", "allow")
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["host"], batch["path"], keys.flatten().take(at), pa.array(verdict, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return asked.select("*", F.transform("keys", lambda k: F.xxhash64(k)).alias("h1"),
                        F.transform("keys", lambda k: F.xxhash64(k, F.lit(1))).alias("h2")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page by the sample rules."""
    return judge_urls(read_table(spark, data_dir, "pages"),
                      spark.createDataFrame(RULES, "host string, path string, verdict string"))
