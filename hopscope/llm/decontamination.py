"""Find documents that hold benchmark items, whole or with their passages reordered.

Seeds are runs of ``SEED_WORDS`` words that a document shares with an item. For
each pair with enough seeds, greedy string tiling covers the item with the
longest passages that both hold, marking them so that none is used twice, and
the covered share of the item decides. Matches of a given length are found by
running Karp-Rabin hashes over the words not yet marked.

The benchmark is worked through in blocks of bounded size against all
documents, so it may have any size. Words are runs of letters and digits,
lower-cased. Defined cases: NULL texts have no words; items of fewer than
``SEED_WORDS`` words match nothing; repeated items are reported each.
"""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.llm.word_table import text_blocks
from hopscope.sources.tables import read_table

SEED_WORDS = 5
LEAST_COVERED = 0.5
BLOCK_CHARS = 8 << 20  # benchmark text per pass over the documents
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> pa.ListArray:
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " ")
    return pc.ascii_split_whitespace(cleaned)


def rolling(codes: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``width`` codes."""
    found = np.zeros(max(0, len(codes) - width + 1), np.uint64)
    for k in range(width if len(found) else 0):
        found = found * _FACTOR + codes[k:k + len(found)].astype(np.uint64) + np.uint64(1)
    return found


class _Windows:
    """Karp-Rabin hashes of the windows of a sequence that hold no marked word, for any width at once.

    Sums of codes times powers of an odd factor give any window's hash by one
    subtraction. Negative codes are marked from the start.
    """

    def __init__(self, codes: np.ndarray):
        self.codes, self.free = codes, codes >= 0
        powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(codes), _FACTOR))])
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
        self.back = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(codes), np.uint64(pow(int(_FACTOR), -1, 2**64))))])

    def of(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the free windows and their hashes."""
        marked = np.concatenate([[0], np.cumsum(~self.free)])
        at = np.flatnonzero(marked[width:] == marked[:len(marked) - width])
        return at, (self.sums[at + width] - self.sums[at]) * self.back[at]


def tiles(item: list[int], text: list[int], least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in item, place in text, length), longest first, none overlapping.

    Matches of equal length go in text order, each to the first place left in
    the item. If unmarked words share a passage, they share all shorter ones, so
    halving finds the greatest shared length; only lengths that occur are
    worked through, and their sum is at most the item's length.
    """
    ours, theirs, made = _Windows(np.array(item, np.int64)), _Windows(np.array(text, np.int64)), []
    most = min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(theirs.of(middle)[1], ours.of(middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        where: dict[int, deque[int]] = defaultdict(deque)
        for i, key in zip(*(x.tolist() for x in ours.of(low))):
            where[key].append(i)
        for j, key in zip(*(x.tolist() for x in theirs.of(low))):
            places = where.get(key)
            # Passages marked at this length are no shorter than a window, so they cover one of its ends.
            while places and not (ours.free[places[0]] and ours.free[places[0] + low - 1]):
                places.popleft()
            if places and theirs.free[j] and theirs.free[j + low - 1]:
                i = places[0]
                if np.array_equal(ours.codes[i:i + low], theirs.codes[j:j + low]):
                    made.append((i, j, low))
                    ours.free[i:i + low] = theirs.free[j:j + low] = False
        most = low - 1
    return made


def _benchmark_blocks(benchmark: DataFrame, block_chars: int):
    """Items in lists of about ``block_chars`` characters, one in memory at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks(docs: DataFrame, benchmark: DataFrame, least_covered: float = LEAST_COVERED,
          block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``least_covered``.

    Columns: ``doc_id``, ``item_id``, ``item_words``, ``covered_words`` and
    ``longest_words``, the longest shared passage.
    """
    schema = "doc_id long, item_id long, item_words int, covered_words int, longest_words int"
    found = docs.sparkSession.createDataFrame([], schema)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    for block in _benchmark_blocks(benchmark, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found = found.unionByName(texts.mapInArrow(_matcher(shared, least_covered), schema))
    return found


def _matcher(shared, least_covered: float):
    def run(batches):
        items = split_words(pa.array([text for _, text in shared.value], pa.string()))
        known = pc.unique(items.flatten())
        known = known.filter(pc.not_equal(known, ""))
        coded = [[c for c in pc.index_in(x.values, known).to_pylist() if c is not None] for x in items]
        seeds = [rolling(np.array(c, np.int64), SEED_WORDS) for c in coded]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        keys = np.concatenate(seeds)
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        for batch in text_blocks(batches, 2 << 20):
            rows = []
            lists = split_words(batch.column("text"))
            ends = np.cumsum(pc.list_value_length(lists).to_numpy())
            codes = pc.fill_null(pc.index_in(lists.flatten(), known), -1).to_numpy().astype(np.int64)
            codes = np.concatenate([codes, np.full(SEED_WORDS, -1)])
            # Only windows of known words can be seeds; few are left after the first two words.
            at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
            at = at[at + SEED_WORDS <= len(codes)]
            for k in range(2, SEED_WORDS):
                at = at[codes[at + k] >= 0]
            doc = np.searchsorted(ends, at, "right")
            inside = at + SEED_WORDS <= ends[np.minimum(doc, len(ends) - 1)] if len(ends) else at > 0
            at, doc = at[inside], doc[inside]
            hashes = np.zeros(len(at), np.uint64)
            for k in range(SEED_WORDS):
                hashes = hashes * _FACTOR + codes[at + k].astype(np.uint64) + np.uint64(1)
            low, high = np.searchsorted(keys, hashes, "left"), np.searchsorted(keys, hashes, "right")
            pairs: dict[tuple[int, int], list[int]] = {}
            for place in np.flatnonzero(high > low):
                for item in set(owner[low[place]:high[place]].tolist()):
                    pairs.setdefault((int(doc[place]), item), []).append(int(at[place]))
            for (d, item), starts in pairs.items():
                needed = least_covered * len(coded[item])
                near = sorted({p for s in starts for p in range(s, s + SEED_WORDS)})
                if len(near) < needed:
                    continue
                text = []  # the shared runs, kept apart by a code that no item has
                for p, q in zip(near, [None, *near]):
                    text += [codes[p]] if q == p - 1 else [-1, codes[p]]
                made = tiles(coded[item], [int(c) for c in text])
                total = sum(n for _, _, n in made)
                if made and total >= needed:
                    rows.append((batch.column("doc_id")[d].as_py(), shared.value[item][0], len(coded[item]), total,
                                 max(n for _, _, n in made)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 3)],
                ["doc_id", "item_id", "item_words", "covered_words", "longest_words"])

    return run


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item; all columns stay."""
    found = leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
