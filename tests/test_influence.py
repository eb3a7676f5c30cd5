"""Influences equal the solution of the linear equations on small graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hopscope.plans import influence

SCHEMA = "src bigint, dst bigint"


def solved(rows):
    ids = sorted({i for row in rows for i in row if i is not None})
    at, n = {v: k for k, v in enumerate(ids)}, len(ids)
    pairs = {(at[a], at[b]) for a, b in rows if b is not None and a != b}
    moves = np.zeros((n, n))
    for follower in range(n):
        accounts = [a for a, b in pairs if b == follower]
        moves[accounts or slice(None), follower] = 1 / (len(accounts) or n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("seed,users,edges", [(1, 40, 150), (2, 60, 70), (3, 3, 9)])
def test_equals_the_linear_solution(spark, seed, users, edges):
    rng = random.Random(seed)
    rows = [(rng.randrange(users), rng.choice([None, *range(users)])) for _ in range(edges)]
    rows += rows[:5] + [(900, 900), (901, None)]  # users without a follow
    found = {r.id: r.influence for r in influence.influence(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = solved(rows)
    assert found.keys() == want.keys()
    assert all(abs(found[i] / want[i] - 1) < 1e-4 for i in want)
    assert abs(sum(found.values()) - 1) < 1e-9


def test_empty_table(spark):
    assert influence.influence(spark.createDataFrame([], SCHEMA)).count() == 0
