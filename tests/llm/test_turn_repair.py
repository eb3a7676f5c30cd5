"""Repairs equal a search over all edits, in one block and over many."""

from __future__ import annotations

import functools
import hashlib
import random

import pytest

from hopscope.llm import turn_repair

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, place int, edit string"


def slow(rows):
    """Report of one conversation's (turn, role, text), by trying every edit."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    faults, seen = [], set()
    for _, _, role, text in rows:
        end = text.rstrip(BLANKS)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @functools.cache
    def best(i, last, inserted=0):
        role = "assistant" if last == "u" else "user"
        options = [(0, "", ())] if i == len(rows) and last in "a" else []
        if inserted < 3:
            cost, audit, lines = best(i, role[0], inserted + 1)
            options.append((cost + 3, "I" + audit, (f"{role}:", *lines)))
        if i < len(rows):
            cost, audit, lines = best(i + 1, last)
            options.append((cost + 4, "D" + audit, lines))
            own, text = rows[i][2:]
            extra = 3 * (faults[i] == "truncated")
            if faults[i] in ("", "truncated"):
                cost, audit, lines = best(i + 1, role[0])
                options.append((cost + 3 + extra, "R" + audit, (f"{role}:{text}", *lines)))
                if own[:1] == role[0] or (own[:1] == "s" and last == ""):
                    cost, audit, lines = best(i + 1, own[0])
                    options.append((cost + extra, "K" + audit, (f"{own}:{text}", *lines)))
        return min(options, default=(10 ** 6, "", ()))

    cost, audit, lines = best(0, "")
    turns = [t for known, t, _, _ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, conversations, longest):
    """Damaged chat turns, made up for the test."""
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?\n ", "cut off", "", " \t", None, "Fine. ", "a", "b."]
    return [(c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
            for c in range(conversations) for _ in range(rng.randint(1, longest))]


@pytest.mark.parametrize("block_bits", [0, 2, 18])
def test_same_as_trying_everything(spark, monkeypatch, block_bits):
    rows = made_up(random.Random(block_bits), 250, 12)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(7)
    small = functools.partial(turn_repair.repair_turns, block_bits=block_bits)
    monkeypatch.setattr(turn_repair, "repair_turns", small)
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(table).collect()}
    assert found == {c: slow([r[1:] for r in rows if r[0] == c]) for c in range(250)}


def test_long_conversation_of_copies(spark):
    rows = [(1, i, "user", "Again.", 0, "") for i in range(3000)] + [(1, 5000, "assistant", "Done.", 0, "")]
    row = turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.duplicate, row.cost, row.audit) == (2999, 4 * 2999, "K" + "D" * 2999 + "K")


def test_empty_table(spark):
    assert turn_repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
