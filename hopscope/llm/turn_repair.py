"""Mend the order of turns in conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant in
turn, or nothing at all. Turns are kept (K), deleted (D), given the role that
fits (R) or inserted empty (I); the letters of a conversation's edits are its
audit. Blank and repeated turns must go. Of equally cheap repairs the one with the
least audit is taken.

The cost of what is left is worked out backwards, turn by turn. Only its
differences between the four states of a conversation matter, and these take few
values, so they are states of a small automaton (``_AFTER``). That leaves the
edits that lie on some cheapest repair. Their nodes are then ranked by the audits
that start there, over 1, 2, 4, ... edits, each rank being made of two of half the
length, with pointers that double along. The ranks choose between edits, and the
pointers list the chosen path.

Turns are sorted over the whole table and cut into blocks of bounded size, so a
conversation may be longer than a task can hold: each block says how it maps what
lies behind it to what lies before it, and these maps are put together, one row
for each block.

Defined cases: NULL roles and texts are one space, so such turns cannot be kept
as they are. Turns with the same number are ordered by role and text, NULL
numbers first. Of repeated rows all but the first are repeated turns. A role
counts by its first letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscope.session import scratch_path

KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
_BLOCK_BITS = 18  # turns in a block, as a power of two
_BLANKS = " \t\n\x0b\x0c\r"
_LETTERS = "DIKR"

# States of a repaired conversation: nothing yet, after system, after user, after assistant.
_SYSTEM, _USER, _ASSISTANT, _OTHER = range(4)
_NEXT_ROLE = (_USER, _USER, _ASSISTANT, _USER)
_AFTER_ROLE = {_SYSTEM: 1, _USER: 2, _ASSISTANT: 3}
_FINAL = (0, 2 * INSERT, INSERT, 0)  # cost of ending a conversation in each state
_FINE, _CUT, _BAD = range(3)


def _after(state: int, role: int) -> int | None:
    fits = role == _NEXT_ROLE[state] or (role == _SYSTEM and state == 0)
    return _AFTER_ROLE[role] if fits else None


def _edits(behind: tuple, role: int, fault: int) -> tuple[list[int], list[dict]]:
    """Costs before a turn, given those behind it, and each state's cheapest edits: letter to (turns passed, state)."""
    choices = []
    for state in range(4):
        extra, fitting = TRUNCATED * (fault == _CUT), _AFTER_ROLE[_NEXT_ROLE[state]]
        options = {"D": (DELETE + behind[state], 1, state)}
        if fault != _BAD:
            options["R"] = (RENAME + extra + behind[fitting], 1, fitting)
            if (kept := _after(state, role)) is not None:
                options["K"] = (KEEP + extra + behind[kept], 1, kept)
        choices.append(options)
    costs = [min(o[0] for o in options.values()) for options in choices]
    for _ in range(4):  # inserted turns lead to another state before the same turn
        costs = [min(c, INSERT + costs[_AFTER_ROLE[_NEXT_ROLE[s]]]) for s, c in enumerate(costs)]
    for state, options in enumerate(choices):
        fitting = _AFTER_ROLE[_NEXT_ROLE[state]]
        options["I"] = (INSERT + costs[fitting], 0, fitting)
    return costs, [{k: o[1:] for k, o in options.items() if o[0] == costs[s]} for s, options in enumerate(choices)]


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For each cost vector and kind of turn: the vector before the turn, and the cheapest edits.

    An edit is 4 for a passed turn plus the state it leads to, or -1 if it is on no cheapest repair.
    """
    known, before, arcs = {_FINAL: 0}, [], []
    for vector in (queue := [_FINAL]):
        row, edits = [], []
        for kind in range(12):
            costs, cheapest = _edits(vector, kind // 3, kind % 3)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in known:
                known[costs] = len(known)
                queue.append(costs)
            row.append(known[costs])
            edits.append([[4 * o[k][0] + o[k][1] if k in o else -1 for k in _LETTERS] for o in cheapest])
        before.append(row)
        arcs.append(edits)
    return np.array(before), np.array(arcs)


_BEFORE, _ARCS = _automaton()
_CLOSING = np.full((4, 4), -1)
_CLOSING[1, 1], _CLOSING[2, 1] = 2, 3  # inserts that end a conversation


def _states_behind() -> np.ndarray:
    """For each cost vector, kind of turn and state: the state behind the turn on the least path."""
    behind = np.zeros(_ARCS.shape[:3], np.int64)
    for at in np.ndindex(behind.shape):
        state = at[2]
        while (arc := next(a for a in _ARCS[at[0], at[1], state] if a >= 0)) < 4:
            state = arc
        behind[at] = arc - 4
    return behind


_BEHIND = _states_behind()


def _least_paths(heads: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow the least audit from each start: the path's number, node and letter of every edit.

    ``heads`` has for each node and letter the node that the edit leads to, or -1.
    """
    nodes, places = np.arange(len(heads)), np.arange(4)
    going, chosen = (heads >= 0).any(1), np.argmax(heads >= 0, axis=1)
    while True:
        jump = np.where(going, heads[nodes, chosen], nodes)
        rank, length, jumps = np.where(going, chosen + 1, 0), going.astype(np.int64), []
        while True:
            jumps.append(jump)
            further = length[jump]
            if not further.any():
                break
            rank = np.unique(rank * (len(heads) + 5) + rank[jump], return_inverse=True)[1]
            length, jump = length + further, jump[jump]
        order = np.where(heads >= 0, places * (len(heads) + 5) + rank[heads], np.iinfo(np.int64).max)
        least = np.argmin(order, axis=1)
        if (least == chosen)[going].all():
            break
        chosen = least
    edits = length[starts]
    path = np.repeat(np.arange(len(starts)), edits)
    step = np.arange(len(path)) - np.repeat(np.cumsum(edits) - edits, edits)
    node = starts[path]
    for bit, jump in enumerate(jumps):
        node = np.where(step >> bit & 1, jump[node], node)
    return path, node, chosen[node]


def _parts(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A block's turns in order, where each conversation starts, and the kinds of turns."""
    table = table.sort_by("place")
    conv = table["conv_id"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
    return table, starts, table["kind"].to_numpy()


def _block_edits(table: pa.Table) -> pa.Table:
    """The chosen edits of a block's turns."""
    table, starts, kinds = _parts(table)
    ends = np.append(starts[1:], len(kinds))
    behind, closing, entry = (table[c].to_numpy()[starts] for c in ("behind", "closing", "entry"))
    vectors, step = np.empty(len(kinds), np.int64), _BEFORE.tolist()
    listed = kinds.tolist()
    for start, end, vector in zip(starts.tolist(), ends.tolist(), behind.tolist()):
        for i in range(end - 1, start - 1, -1):
            vectors[i] = vector
            vector = step[vector][listed[i]]
    part = np.repeat(np.arange(len(starts)), ends - starts)
    gap = np.arange(len(kinds)) + part  # one gap before each turn, one behind each conversation
    arcs = np.full((len(kinds) + len(starts), 4, 4), -1)
    arcs[gap] = _ARCS[vectors, kinds]
    arcs[(ends + np.arange(len(starts)))[closing]] = _CLOSING
    heads = np.where(arcs >= 0, arcs + 4 * np.arange(len(arcs))[:, None, None], -1).reshape(-1, 4)
    path, node, letter = _least_paths(heads, 4 * (starts + np.arange(len(starts))) + entry)
    turn = np.minimum(node // 4 - path, ends[path] - 1)
    role = np.array(["user", "user", "assistant", "user"])[node % 4]
    return pa.table({"place": table["place"].take(pa.array(turn)), "step": pa.array(np.arange(len(path)), pa.int64()),
                     "edit": pa.array(np.array(list(_LETTERS))[letter], pa.string()),
                     "fitting": pa.array(role, pa.string())})


def _block_maps(table: pa.Table) -> pa.Table:
    """How each part of a conversation maps the costs behind it, and the state it is entered in."""
    table, starts, kinds = _parts(table)
    rows = []
    for part in np.split(kinds, starts[1:]):
        vectors = np.arange(len(_BEFORE))
        states = np.tile(np.arange(4), (len(vectors), 1))
        for kind in part[::-1]:
            states = np.take_along_axis(states, _BEHIND[vectors, kind], axis=1)
            vectors = _BEFORE[vectors, kind]
        rows.append((vectors.tolist(), states.ravel().tolist()))
    first = pa.array(starts)
    return pa.table({"conv_id": table["conv_id"].take(first), "block": table["block"].take(first),
                     "vectors": pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                     "states": pa.array([r[1] for r in rows], pa.list_(pa.int64()))})


def _joined_maps(table: pa.Table) -> pa.Table:
    """For each part of one conversation: the costs behind it and the state it is entered in."""
    table = table.sort_by("block")
    vectors, states = (np.array(table[c].to_pylist()) for c in ("vectors", "states"))
    n = len(vectors)
    behind, entry = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in range(n - 1, 0, -1):
        behind[i - 1] = vectors[i][behind[i]]
    for i in range(n - 1):
        entry[i + 1] = states[i][4 * behind[i] + entry[i]]
    return pa.table({"conv_id": table["conv_id"], "block": table["block"], "behind": behind, "entry": entry,
                     "closing": np.arange(n) == n - 1})


def _written(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "turns")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_turns(conversations: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Turns with a ``place`` that orders them within their conversation, a ``block`` and their ``fault``."""
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    turns = (conversations.select("conv_id", "turn", space("role"), space("text"))
             .withColumn("content", F.sha2(F.concat("role", F.lit("\n"), "text").cast("binary"), 256))
             .withColumn("copy", F.monotonically_increasing_id()))
    order = ["conv_id", "turn", "role", F.left("text", F.lit(200)), "content", "copy"]
    placed = _written(turns.repartitionByRange(*order).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
                      .drop("copy").withColumn("place", F.monotonically_increasing_id()))
    first = (placed.groupBy("conv_id", "content").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).drop("n"))
    end = F.rtrim("text", F.lit(_BLANKS))
    fault = (F.when(end == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return placed.join(first, ["conv_id", "content"], "left").select(
        "conv_id", "place", F.shiftright("place", block_bits).alias("block"), "turn", "role", "text", fault.alias("fault"))


def repair_turns(conversations: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """One row for every edit of every conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``; ``place`` and ``step``, which order a conversation's
    edits; ``edit``; ``fault`` (blank, duplicate, truncated or NULL), ``turn``
    and ``role`` of the turn as it was, NULL for inserted ones; ``new_role`` and
    ``new_text``, NULL for deleted ones.
    """
    turns = _written(number_turns(conversations, block_bits))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(_OTHER)
    fault = F.when(F.col("fault").isin("blank", "duplicate"), _BAD).when(F.col("fault").isNotNull(), _CUT).otherwise(_FINE)
    narrow = turns.select("conv_id", "block", "place", (role * 3 + fault).cast("long").alias("kind"))
    split = (narrow.groupBy("conv_id").agg(F.min("block").alias("a"), F.max("block").alias("b"))
             .where("a < b").select("conv_id"))
    ids = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, block long"
    maps = narrow.join(split, "conv_id", "left_semi").groupBy("block").applyInArrow(
        _block_maps, f"{ids}, vectors array<long>, states array<long>")
    joined = _written(maps.groupBy("conv_id").applyInArrow(_joined_maps, f"{ids}, behind long, entry long, closing boolean"))
    edits = (narrow.join(joined, ["conv_id", "block"], "left")
             .select("conv_id", "block", "place", "kind", F.coalesce("behind", F.lit(0)).alias("behind"),
                     F.coalesce("entry", F.lit(0)).alias("entry"), F.coalesce("closing", F.lit(True)).alias("closing"))
             .groupBy("block").applyInArrow(_block_edits, "place long, step long, edit string, fitting string"))
    as_was = lambda c: F.when(F.col("edit") != "I", F.col(c)).alias(c)
    kept = F.col("edit") != "D"
    return turns.join(edits, "place").select(
        "conv_id", "place", "step", "edit", as_was("fault"), as_was("turn"), as_was("role"),
        F.when(kept, F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("fitting"))).alias("new_role"),
        F.when(kept, F.when(F.col("edit") == "I", F.lit("")).otherwise(F.col("text"))).alias("new_text"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cost, audit and digest of the repaired text of each conversation.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles may not follow each other.
    """
    edits = repair_turns(conversations)
    price = (F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT).when(F.col("edit") == "R", RENAME).otherwise(KEEP)
             + F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED).otherwise(0))
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    all_edits = edits.groupBy("conv_id").agg(
        *faults, F.sum(price).alias("cost"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.array_sort(F.collect_list(F.struct("place", "step", "edit", "turn", F.left("role", F.lit(1)).alias("initial"), F.concat(
            "new_role", F.lit(":"), "new_text").alias("line")))).alias("edits"))
    field = lambda name: F.filter(F.transform("edits", lambda e: e[name]), lambda x: x.isNotNull())
    counted = all_edits.withColumn("initials", field("initial"))
    pairs = F.zip_with("initials", F.slice("initials", 2, F.size("initials")), lambda a, b: F.concat(a, b))
    wrong = F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au"))
    return counted.select(
        "conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - F.size(F.array_distinct(field("turn"))), F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", F.size(wrong).cast("long").alias("illegal"), F.col("cost").cast("long").alias("cost"),
        F.array_join(field("edit"), "").alias("audit"),
        F.sha2(F.array_join(field("line"), "\n").cast("binary"), 256).alias("repaired_sha256"))
