"""Fixed point, restart summary, validation and the round writer against brute force."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from hopscope.plans import saved_searches as ss
from hopscope.sources.state_text import parse_state_lines
from tests.oracle import assert_same_rows, duck

RANK = {"WHITE": 0, "GRAY": 1, "BLACK": 2}


def one_round(state):
    """The literal round: GRAY turn BLACK and send dist + 1; least dist, darkest colour."""
    nxt = {v: [d, "BLACK" if c == "GRAY" else c, f] for v, (d, c, f) in state.items()}
    for v, (d, c, f) in state.items():
        if c != "GRAY":
            continue
        for w in f:
            cand = None if d is None else d + 1
            cur = nxt.setdefault(w, [None, "WHITE", []])
            if cand is not None and (cur[0] is None or cand < cur[0]):
                cur[0] = cand
            if RANK["GRAY"] > RANK[cur[1]]:
                cur[1] = "GRAY"
    return {v: tuple(x) for v, x in nxt.items()}


def rounds_to_finish(state):
    n = 0
    while any(c == "GRAY" for _, c, _ in state.values()):
        state = one_round(state)
        n += 1
    return n, state


def random_state(rng, n, uniform):
    ids = [str(i) for i in range(n)]
    graph = {v: [rng.choice(ids) for _ in range(rng.randint(0, 3))] for v in ids}
    level = rng.randint(0, 3)
    state = {}
    for v in ids:
        r = rng.random()
        if r < 0.15:
            state[v] = (level if uniform else rng.randint(0, 5), "GRAY", graph[v])
        elif r < 0.35:
            state[v] = (rng.randint(0, max(level - 1, 0)), "BLACK", graph[v])
        else:
            state[v] = (None, "WHITE", graph[v])
    return state


def to_lines(spark, states, round_no=3):
    rows = []
    for sid, state in states.items():
        for i, (v, (d, c, f)) in enumerate(sorted(state.items())):
            text = {"WHITE": "BLANCO", "GRAY": "GRIS", "BLACK": "NEGRO"}[c]
            dist = 2147483647 if d is None else d
            rows.append((sid, f"/bfs/run-{sid}/output-bfs-{round_no}/part-r-00000", i + 1,
                         f"{v}\t{dist}|{text}|{','.join(f)}"))
    return spark.createDataFrame(rows, "search_id bigint, path string, line_no bigint, line string")


def states_until_equal(state, round_no):
    """The literal state after every further round, up to the first that equals the one before."""
    states = {}
    while True:
        state, before, round_no = one_round(state), state, round_no + 1
        states[round_no] = state
        if state == before:
            return states


def plain(state):
    return {v: (d, c, tuple(sorted(f))) for v, (d, c, f) in state.items()}


@pytest.mark.parametrize("uniform", [True, False])
@pytest.mark.parametrize("at_once", [2, 20])
def test_round_folders_and_restart_on_random_states(spark, scratch_dir, uniform, at_once):
    rng = random.Random(11 if uniform else 12)
    states = {sid: random_state(rng, rng.randint(1, 25), uniform) for sid in range(1, 9)}
    # Made up: saved states in which rounds do not find the shortest distances.
    states[20] = {"g": (5, "GRAY", ["x"]), "h": (0, "GRAY", ["p"]), "p": (None, "WHITE", ["x"]), "x": (None, "WHITE", ["y"])}
    states[21] = {"g": (0, "GRAY", ["b"]), "b": (5, "BLACK", ["c"]), "c": (None, "WHITE", [])}
    states[22] = {"g": (None, "GRAY", ["a"]), "a": (None, "WHITE", ["new"])}
    states[23] = {"a": (0, "BLACK", ["b"]), "b": (None, "WHITE", [])}
    saved = ss.latest_round(parse_state_lines(to_lines(spark, states)))
    ss.run_rounds(saved, scratch_dir, at_once=at_once)
    found = defaultdict(dict)
    for r in ss.written_states(spark, scratch_dir).collect():
        assert r.id not in found.setdefault((r.search_id, r.round), {})
        found[r.search_id, r.round][r.id] = (r.dist, r.color, tuple(r.followers))
    wanted = {(sid, k): plain(x) for sid, s in states.items() for k, x in states_until_equal(s, 3).items()}
    assert found == wanted
    if at_once == 2:
        return
    summary = {r.search_id: r for r in ss.restart_summary(saved).collect()}
    assert set(summary) == set(states)
    for sid, s in states.items():
        n, final = rounds_to_finish(s)
        row = summary[sid]
        zeros = [v for v, (d, _, _) in s.items() if d == 0]
        assert (row.round, row.final_round, row.source) == (3, 3 + n, zeros[0] if len(zeros) == 1 else None)
        assert row.reached == sum(d is not None for d, _, _ in final.values())
        assert row.unreached == sum(d is None for d, _, _ in final.values())


def test_large_search_is_written_in_several_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ss, "USERS_PER_FILE", 10)
    state = {str(i): (0 if i == 0 else None, "WHITE" if i else "GRAY", [str(i + 1)]) for i in range(60)}
    ss.run_rounds(ss.latest_round(parse_state_lines(to_lines(spark, {1: state}))), scratch_dir, max_rounds=2)
    assert sorted(os.listdir(f"{scratch_dir}/run-1")) == ["output-bfs-4", "output-bfs-5"]
    assert len([f for f in os.listdir(f"{scratch_dir}/run-1/output-bfs-5") if f.startswith("part-")]) > 1
    assert ss.written_states(spark, scratch_dir).where("round = 5").count() == 60


def test_folders_without_a_number_are_round_0(spark):
    # Made-up lines: one search was saved in a folder that names no round and in one that names round 0.
    lines = spark.createDataFrame([(1, "/a/part-0", 1, "a\t0|GRIS|b"), (1, "/a/input-bfs/part-0", 1, "b\t2147483647|BLANCO|c")],
                                  "search_id long, path string, line_no long, line string")
    assert {(r.id, r.round) for r in ss.latest_round(parse_state_lines(lines)).collect()} == {("a", 0), ("b", 0)}


@pytest.mark.parametrize("which", ["tiny_dir", "small_dir"])
def test_validation_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    parsed = duck(data_dir).execute(ss.PARSED_STATE_SQL).fetchall()
    bad = duck(data_dir).execute(ss.MALFORMED_STATE_LINES_SQL).fetchall()
    per = defaultdict(list)
    for search_id, path, line_no, rnd, vid, dist, color, followers in parsed:
        per[search_id].append((rnd, vid, dist, color))
    n_bad = defaultdict(int)
    for search_id, *_ in bad:
        n_bad[search_id] += 1
    got = {r.search_id: r for r in ss.checkpoint_validation(spark, data_dir).collect()}
    assert set(got) == set(per) | set(n_bad)
    for sid, rows in per.items():
        rounds = {r for r, *_ in rows}
        rnd = rounds.pop() if len(rounds) == 1 else None
        ids = [v for _, v, _, _ in rows]
        ok = (n_bad[sid] == 0 and rnd is not None and len(ids) == len(set(ids))
              and sum(d == 0 for _, _, d, _ in rows) == 1
              and all((c != "GRAY" or d == rnd) and (c != "BLACK" or (d is not None and d < rnd))
                      and (c != "WHITE" or d is None) for _, _, d, c in rows))
        assert (got[sid].round, got[sid].n_vertices, got[sid].n_gray, got[sid].n_bad_lines,
                got[sid].valid) == (rnd, len(rows), sum(c == "GRAY" for *_, c in rows), n_bad[sid], ok)


def test_round_writer_resumes_without_repeating(spark, scratch_dir):
    rng = random.Random(5)
    states = {sid: random_state(rng, 30, True) for sid in (1, 2)}
    lines = to_lines(spark, states, round_no=2)
    out = os.path.join(scratch_dir, "rounds")
    final = {(r.search_id, r.id): r.dist for r in ss.run_fixpoint_job(spark, lines, out).collect()}
    for sid, s in states.items():
        n, literal = rounds_to_finish(s)
        for v, (d, _, _) in literal.items():
            assert final[(sid, v)] == d
        folders = sorted(os.listdir(os.path.join(out, f"run-{sid}")))
        # One folder per round run, plus the round that shows nothing changed.
        assert folders == [f"output-bfs-{2 + k}" for k in range(1, n + 2)]
    before = {sid: sorted(os.listdir(os.path.join(out, f"run-{sid}"))) for sid in states}
    again = {(r.search_id, r.id): r.dist for r in ss.run_fixpoint_job(spark, lines, out).collect()}
    assert again == final
    assert {sid: sorted(os.listdir(os.path.join(out, f"run-{sid}"))) for sid in states} == before


def test_round_writer_continues_after_a_stop(spark, scratch_dir):
    rng = random.Random(9)
    states = {sid: random_state(rng, 40, True) for sid in (1, 2, 3)}
    lines = to_lines(spark, states, round_no=1)
    out = os.path.join(scratch_dir, "rounds")
    stopped = ss.resume_state(spark, lines, out)[0]
    ss.run_rounds(stopped, out, max_rounds=1)
    final = {(r.search_id, r.id): r.dist for r in ss.run_fixpoint_job(spark, lines, out).collect()}
    for sid, s in states.items():
        n, literal = rounds_to_finish(s)
        assert {v: final[(sid, v)] for v in literal} == {v: x[0] for v, x in literal.items()}
        folders = sorted(os.listdir(os.path.join(out, f"run-{sid}")), key=lambda f: int(f.rsplit("-", 1)[1]))
        assert folders == [f"output-bfs-{1 + k}" for k in range(1, n + 2)]


@pytest.mark.parametrize("which", ["tiny_dir", "small_dir"])
def test_typed_load_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(ss.load_saved_searches_typed(spark, data_dir), data_dir, ss.TYPED_SEARCHES_SQL)
