"""Cascade trees, shortest paths and account selection against plain Python, on graphs with many ties."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from hopscope.plans import cascades


def graph(rng, users, edges):
    rows = [(rng.randrange(users), rng.choice([None, *range(users)])) for _ in range(edges)]
    return rows + rows[:5]


def distances(rows, source):
    out = defaultdict(set)
    for a, b in rows:
        if b is not None:
            out[a].add(b)
    dist, queue = ({source: 0}, deque([source])) if any(a == source for a, _ in rows) else ({}, deque())
    while queue:
        a = queue.popleft()
        for b in out[a]:
            if b not in dist:
                dist[b] = dist[a] + 1
                queue.append(b)
    return dist, out


@pytest.mark.parametrize("seed,users,edges", [(1, 40, 90), (2, 60, 75), (3, 5, 1)])
def test_cascade_tree(spark, seed, users, edges):
    rows = graph(random.Random(seed), users, edges)
    source = rows[0][0]
    dist, out = distances(rows, source)
    via = {v: min((u for u in dist if v in out[u] and dist[u] == d - 1), default=None) for v, d in dist.items()}
    downstream = dict.fromkeys(dist, 0)
    for v in dist:
        while (v := via[v]) is not None:
            downstream[v] += 1
    found = cascades.cascade_tree(spark.createDataFrame(rows, "src long, dst long"), source)
    assert sorted(tuple(r) for r in found.collect()) == sorted((v, d, via[v], downstream[v]) for v, d in dist.items())


def test_cascade_tree_of_no_user(spark):
    assert cascades.cascade_tree(spark.createDataFrame([(2, 3)], "src long, dst long"), 3).count() == 0


@pytest.mark.parametrize("seed,users,edges,at_first", [(1, 60, 150, 3), (2, 25, 300, 1), (3, 60, 150, 100), (4, 4, 3, 2)])
def test_account_selection(spark, seed, users, edges, at_first):
    rows = graph(random.Random(seed), users, edges)
    covers = defaultdict(set)
    for a, b in rows:
        if b is not None and a != b:
            covers[a].add(b)
    covered, want = set(), []
    while len(want) < 10 and covers:
        pick = min(covers, key=lambda a: (-len(covers[a] - covered), a))
        if not (new := covers.pop(pick) - covered):
            break
        covered |= new
        want.append((len(want) + 1, pick, len(new), len(covered)))
    follows = spark.createDataFrame(rows, "src long, dst long")
    assert cascades.select_accounts(follows, at_first=at_first) == want
