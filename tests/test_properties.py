"""Property checks of the search on random graphs against a plain queue search."""

from __future__ import annotations

from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_
from hopscope.operators.search import hop_distances
from hopscope.plans import hops

EDGES = st_.lists(st_.tuples(st_.integers(0, 12), st_.one_of(st_.none(), st_.integers(0, 12))),
                  min_size=0, max_size=40)


def queue_search(edges, source):
    users = {a for a, _ in edges}
    if source not in users:
        return {}
    out = {}
    for a, b in edges:
        if b is not None:
            out.setdefault(a, []).append(b)
    dist = {source: 0}
    q = deque([source])
    while q:
        v = q.popleft()
        for w in out.get(v, []):
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return dist


def follows_of(spark, edges, partitions):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    return df.repartition(partitions)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=EDGES, source=st_.integers(0, 12), partitions=st_.integers(1, 5))
def test_search_matches_queue_search(spark, edges, source, partitions):
    follows = follows_of(spark, edges, partitions)
    search = hops.search_from(follows, source)
    got = {r.id: r.dist for r in search.distances.collect()}
    want = queue_search(edges, source)
    assert got == want
    state = {r.id: (r.dist, r.color) for r in hops.hop_state(search).collect()}
    users = {a for a, _ in edges}
    assert set(state) == users | set(want)
    for v, (d, c) in state.items():
        assert d == want.get(v) and c == ("BLACK" if v in want else "WHITE")
    if want:
        assert search.rounds == max(want.values()) + 1


def test_every_hop_respects_edges(spark, small_dir):
    follows = spark.read.parquet(f"{small_dir}/follows.parquet")
    dist = hops.search_from(follows, 1).distances
    e = follows.where("dst is not null and src <> dst")
    bad = (e.join(dist.withColumnRenamed("id", "src").withColumnRenamed("dist", "du"), "src")
           .join(dist.withColumnRenamed("id", "dst").withColumnRenamed("dist", "dv"), "dst", "left")
           .where("dv is null or dv > du + 1"))
    assert bad.count() == 0


def test_long_chain_keeps_plans_small(spark):
    n = 150
    follows = spark.createDataFrame([(i, i + 1) for i in range(n)], "src bigint, dst bigint")
    search = hops.search_from(follows, 0)
    assert search.rounds == n + 1
    dist = search.distances
    assert dist.count() == n + 1 and dist.agg({"dist": "max"}).first()[0] == n
    plan = dist._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("\n") < 200


def test_plans_run_no_python(spark, small_dir):
    from hopscope.plans import edge_files, events, network, saved_searches

    for df in (hops.follower_hops_from_user(spark, small_dir),
               edge_files.bfs_from_edge_file(spark, small_dir),
               saved_searches.bfs_step(spark, small_dir),
               network.two_hop_audience(spark, small_dir),
               events.apply_follow_events(spark, small_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_multi_search_keys_are_independent(spark, small_dir):
    follows = spark.read.parquet(f"{small_dir}/follows.parquet")
    seeds = spark.createDataFrame([(1, 1, 0), (2, 2, 0), (3, 1, 0)], "k bigint, id bigint, dist bigint")
    together = hop_distances(follows, seeds, keys=["k"]).distances
    for k, source in ((1, 1), (2, 2), (3, 1)):
        alone = {r.id: r.dist for r in hops.search_from(follows, source).distances.collect()}
        assert {r.id: r.dist for r in together.where(f"k = {k}").collect()} == alone
