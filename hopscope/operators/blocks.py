"""Values that spread along edges round by round, with vertices kept in blocks.

Vertices are dealt to blocks by a hash of their id. A block has its vertices and the
edges that leave them in packed arrays, which are placed once and stay where they are.
In a round each block works out its vertices' values from what it received, combines
what it has for one and the same vertex, and sends every other block one packed array.
So a round moves one number, without ids, for each receiving vertex and block that sends
to it, and a vertex that many follow costs one number a block.

A vertex that more than ``per_block`` edges leave has a copy in several blocks, each with a
part of its edges; whatever is sent to it goes to all of its copies.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscope.session import scratch_path

EDGES_PER_BLOCK = 1_000_000
# After so many rounds what was sent is written to the checkpoint folder, so that a lost executor costs no more than these.
ROUNDS_PER_CHECKPOINT = 10

_OUTGOING = "block int, source int, ids binary, leaving binary, who binary, starts binary, targets binary"
_BLOCK = "block int, ids binary, leaving binary, who binary, starts binary, targets binary, arrivals binary, counts binary, away binary"
_SENT = "block int, source int, packed binary, note binary"
_OWN = -1


@dataclass
class Rule:
    """How values spread: a vertex's value is ``combine`` of its own and all it is sent.

    ``own`` and ``first`` give the own values and those of the first round for an array of ids,
    ``passed`` what vertices send along each edge, given their values and numbers of leaving edges.
    ``note`` sums a block's values up in a few numbers. Values travel as ``sent_as``;
    of 4-byte floats only the first ``width`` bytes are sent, rounded, for rounds that need no more.
    """

    combine: np.ufunc
    own: Callable
    first: Callable
    passed: Callable
    note: Callable
    sent_as: type
    width: int = 4


def _numbers(packed: bytes | None, dtype=np.int32) -> np.ndarray:
    return np.frombuffer(packed or b"", dtype)


def _packed(values: np.ndarray, rule: Rule) -> bytes:
    values = np.ascontiguousarray(values, rule.sent_as)
    if rule.width == 4:
        return values.tobytes()
    half = np.uint32(1 << 8 * (4 - rule.width) - 1)
    return (values.view(np.uint32) + half).view(np.uint8).reshape(-1, 4)[:, 4 - rule.width:].tobytes()


def _unpacked(packed: bytes, rule: Rule) -> np.ndarray:
    if rule.width == 4:
        return _numbers(packed, rule.sent_as)
    full = np.zeros((len(packed) // rule.width, 4), np.uint8)
    full[:, 4 - rule.width:] = _numbers(packed, np.uint8).reshape(-1, rule.width)
    return full.view(rule.sent_as).ravel()


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = [field.split() for field in schema.split(", ")]
    types = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.table([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, kinds, strict=True)], [name for name, _ in kinds])


def _outgoing(edges: pa.Table) -> pa.Table:
    """A block's different edges sorted by where they lead, and for every other block the ids it will be sent values for."""
    block = edges["block"][0].as_py()
    src, dst, to = (edges[c].to_numpy() for c in ("src", "dst", "to"))
    ids, who = np.unique(src, return_inverse=True)
    leads = src != dst
    who, dst, to = who[leads].astype(np.int32), dst[leads], to[leads]
    order = np.lexsort((who, dst, to))
    who, dst, to = who[order], dst[order], to[order]
    begins = np.r_[True, (dst[1:] != dst[:-1]) | (to[1:] != to[:-1])][:len(who)]
    kept = begins | np.r_[True, who[1:] != who[:-1]][:len(who)]
    who, dst, to, begins = who[kept], dst[kept], to[kept], begins[kept]
    once = who
    if edges["copy"].to_numpy().any():  # an edge to a vertex with copies is there once for each copy, but counts once
        once = np.unique(np.stack([who, dst], axis=1), axis=0)[:, 0]
    leaving = np.bincount(once, minlength=len(ids)).astype(np.int32)
    starts = np.flatnonzero(begins).astype(np.int32)
    targets, at, n = np.unique(to[starts], return_index=True, return_counts=True)
    rows = [(block, _OWN, ids.tobytes(), leaving.tobytes(), who.tobytes(), starts.tobytes(),
             np.stack([targets, n]).astype(np.int32).tobytes())]
    rows += [(int(t), block, dst[starts[i:i + k]].tobytes(), None, None, None, None) for t, i, k in zip(targets, at, n, strict=True)]
    return _table(rows, _OUTGOING)


def _placed(busy: dict[int, tuple[int, int]]) -> Callable:
    """Puts a block together; ``busy`` says of vertices with copies how many edges leave them and which block has the first copy."""
    def place(parts: pa.Table) -> pa.Table:
        rows, number = sorted(parts.to_pylist(), key=lambda r: r["source"]), parts["block"][0].as_py()
        own = rows.pop(0) if rows[0]["source"] == _OWN else dict.fromkeys(("ids", "leaving", "who", "starts", "targets"), b"")
        sent, had = _numbers(b"".join(r["ids"] for r in rows), np.int64), _numbers(own["ids"], np.int64)
        ids = np.unique(np.concatenate([sent, had]))
        at = np.searchsorted(ids, had).astype(np.int32)
        leaving = np.zeros(len(ids), np.int32)
        leaving[at] = _numbers(own["leaving"])
        for vertex, (n, _) in busy.items():
            leaving[ids == vertex] = n
        away = np.flatnonzero(np.isin(ids, [vertex for vertex, (_, home) in busy.items() if home != number]))
        arrives = np.searchsorted(ids, sent)
        return _table([(number, ids.tobytes(), leaving.tobytes(), at[_numbers(own["who"])].tobytes(),
                        own["starts"], own["targets"], np.argsort(arrives, kind="stable").astype(np.int32).tobytes(),
                        np.bincount(arrives, minlength=len(ids)).astype(np.int32).tobytes(), away.astype(np.int32).tobytes())], _BLOCK)
    return place


def _values(rule: Rule, sent_by: Rule, block: dict, sent: list[dict]) -> np.ndarray:
    """The values of a block's vertices, given what all blocks sent it by the last round's rule (nothing in the first round)."""
    ids = _numbers(block["ids"], np.int64)
    if not sent:
        return rule.first(ids)
    values, counts = rule.own(ids), _numbers(block["counts"])
    packed = b"".join(r["packed"] for r in sorted(sent, key=lambda r: r["source"]) if r["source"] != _OWN)
    if packed:
        got = _unpacked(packed, sent_by).reshape(-1, *values.shape[1:])[_numbers(block["arrivals"])].astype(values.dtype)
        hit = counts > 0
        values[hit] = rule.combine(values[hit], rule.combine.reduceat(got, (np.cumsum(counts) - counts)[hit], axis=0))
    return values


def _round(rule: Rule, sent_by: Rule, keep: bool) -> Callable:
    """One round of a block; with ``keep`` it also sends its values to itself, for the next round's note."""
    def run(structure: pa.Table, received: pa.Table) -> pa.Table:
        block, sent = structure.to_pylist()[0], received.to_pylist()
        values, leaving = _values(rule, sent_by, block, sent), _numbers(block["leaving"])
        before = next((r["packed"] for r in sent if r["source"] == _OWN), None)
        before = None if before is None else _numbers(before, rule.sent_as).reshape(values.shape)
        away = _numbers(block["away"])
        note = rule.note(*[x if x is None else np.delete(x, away, axis=0) for x in (values, leaving, before)])
        rows = [(block["block"], _OWN, values.astype(rule.sent_as).tobytes() if keep else None, note.tobytes())]
        if block["starts"]:
            given = rule.passed(values, leaving)[_numbers(block["who"])]
            given = rule.combine.reduceat(given, _numbers(block["starts"]), axis=0)
            targets, n = _numbers(block["targets"]).reshape(2, -1)
            ends = np.cumsum(n)
            rows += [(int(t), block["block"], _packed(given[e - k:e], rule), None) for t, e, k in zip(targets, ends, n, strict=True)]
        return _table(rows, _SENT)
    return run


def _last(rule: Rule) -> Callable:
    def run(structure: pa.Table, received: pa.Table) -> pa.Table:
        block = structure.to_pylist()[0]
        values = _values(rule, rule, block, received.to_pylist())
        away = _numbers(block["away"])
        return pa.table({"id": np.delete(_numbers(block["ids"], np.int64), away), "value": np.delete(values.astype(np.float64), away)})
    return run


class Blocks:
    """The vertices of ``edges`` (``src`` and ``dst`` as bigint) in blocks.

    Repeated edges count once. Self-loops and edges to NULL lead nowhere, but their vertices take part.
    """

    def __init__(self, edges: DataFrame, per_block: int = EDGES_PER_BLOCK):
        self.spark = edges.sparkSession
        self.partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        edges = edges.select("src", F.coalesce("dst", "src").alias("dst"))
        self.n_blocks = max(self.partitions, -(-edges.count() // per_block))
        # At most one vertex for every ``per_block`` edges.
        busy = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > per_block).select("src")
        busy = {r.src: (r.n, r.home) for r in edges.join(F.broadcast(busy), "src").where("src <> dst").distinct().groupBy("src")
                .agg(F.count(F.lit(1)).alias("n")).withColumn("home", self._block("src", F.lit(0))).collect()}
        if busy:
            copies = self.spark.createDataFrame([(v, -(-n // per_block)) for v, (n, _) in busy.items()], "id bigint, copies int")
            edges = edges.unionByName(copies.select(F.col("id").alias("src"), F.col("id").alias("dst")))
            edges = (edges.join(F.broadcast(copies.toDF("src", "parts")), "src", "left")
                     .join(F.broadcast(copies.toDF("dst", "copies")), "dst", "left"))
            part = F.when(F.col("src") != F.col("dst"), F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1)))).otherwise(0)
            edges = edges.select("src", "dst", part.cast("int").alias("part"),
                                 F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1)).alias("copy"))
        else:
            edges = edges.select("src", "dst", F.lit(0).alias("part"), F.lit(0).alias("copy"))
        outgoing = (edges.select(self._block("src", "part").alias("block"), "src", "dst", "copy", self._block("dst", "copy").alias("to"))
                    .groupBy("block").applyInArrow(_outgoing, _OUTGOING))
        self.blocks = (outgoing.groupBy("block").applyInArrow(_placed(busy), _BLOCK)
                       .repartition(self.partitions, "block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK))

    def _block(self, vertex: str, copy):
        return F.pmod(F.xxhash64(vertex, copy), F.lit(self.n_blocks)).cast("int")

    def _with(self, sent: DataFrame, run: Callable, schema: str) -> DataFrame:
        return self.blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(run, schema)

    def rounds(self, rule: Rule, following_rule: Callable, note_type=np.float64, keep: Callable = lambda number: False) -> tuple[DataFrame, Rule]:
        """Run rounds until ``following_rule(number, notes)`` gives no rule; returns what the last one sent, and its rule.

        ``notes`` has a row for each block. ``keep(number)`` says whether the round after ``number`` compares values.
        """
        sent, number, held, sent_by = self.spark.createDataFrame([], _SENT), 0, None, rule
        while True:
            following = self._with(sent, _round(rule, sent_by, keep(number)), _SENT)
            if number % ROUNDS_PER_CHECKPOINT == ROUNDS_PER_CHECKPOINT - 1:
                path = scratch_path(self.spark, "sent")
                following.write.parquet(path)
                following = self.spark.read.schema(_SENT).parquet(path)
            else:
                following = following.persist(StorageLevel.MEMORY_AND_DISK)
            notes = [_numbers(r.note, note_type) for r in following.where(F.col("source") == _OWN).select("note").collect()]
            if held is not None:
                held.unpersist()
            sent, held, sent_by = following, following, rule
            new = following_rule(number, np.stack(notes)) if notes else None
            if new is None:
                break
            rule, number = new, number + 1
        return sent, rule

    def spread(self, *args, **kwargs) -> DataFrame:
        """Run :meth:`rounds`; returns ``id, value`` after one more round."""
        sent, rule = self.rounds(*args, **kwargs)
        path = scratch_path(self.spark, "values")
        self._with(sent, _last(rule), "id bigint, value double").write.parquet(path)
        sent.unpersist()
        return self.spark.read.schema("id bigint, value double").parquet(path)

    def release(self) -> None:
        self.blocks.unpersist()
