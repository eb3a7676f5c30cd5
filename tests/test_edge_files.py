"""Edge-text dialects, quarantine, typed loading and the text-keyed search."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from hopscope.plans import edge_files as ef
from hopscope.sources import edge_text as et
from tests.oracle import assert_same_rows, duck, rows_of_spark


@pytest.mark.parametrize("name,sql", [
    ("read_edges_tab", ef.TAB_EDGES_SQL),
    ("read_edges_whitespace", ef.WHITESPACE_EDGES_SQL),
    ("read_edges_four_spaces", ef.FOUR_SPACE_EDGES_SQL),
    ("malformed_edge_lines", ef.MALFORMED_EDGE_LINES_SQL),
    ("load_edge_files_typed", ef.LOAD_TYPED_SQL),
    ("edge_file_inventory", ef.EDGE_FILE_INVENTORY_SQL),
    ("prepare_seeded_state", ef.SEEDED_STATE_SQL),
    ("bfs_from_edge_file", ef.TEXT_SEARCH_SQL),
    ("bfs_from_edge_file_single_output", ef.TEXT_SEARCH_SQL),
])
def test_edge_text_matches_sql(spark, small_dir, name, sql):
    assert_same_rows(getattr(ef, name)(spark, small_dir), small_dir, sql)


def _number(text: str):
    """Brute-force reading of a text id as a numeric reader would."""
    s = text.strip()
    if not s or len(s) > 18:
        return None
    digits = []
    for ch in s:
        if unicodedata.category(ch) != "Nd":
            return None
        digits.append(str(unicodedata.decimal(ch)))
    return int("".join(digits))


@pytest.mark.parametrize("which", ["small_dir", "tiny_dir"])
def test_text_id_collisions_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = duck(data_dir).execute(ef.TAB_EDGES_SQL).fetchall()
    forms, lines = defaultdict(set), defaultdict(set)
    for path, line_no, src, dst in rows:
        for value in (src, dst):
            if value is None:
                continue
            n = _number(value)
            if n is not None:
                forms[n].add(value)
                lines[n].add((path, line_no))
    want = Counter((n, tuple(sorted(v, key=lambda s: s.encode())), len(lines[n]))
                   for n, v in forms.items() if len(v) >= 2)
    got = rows_of_spark(ef.text_id_collisions(spark, data_dir))
    assert got == want


# Lines made up for the test: every dialect's corner cases.
LINES = [
    ("f", 1, "1\t2"), ("f", 2, "1 2"), ("f", 3, "1    2"), ("f", 4, "1\t2\t3"), ("f", 5, "1\t"),
    ("f", 6, "01\t2"), ("f", 7, ""), ("f", 8, "\t5"), ("f", 9, "a        b"), ("f", 10, "x\r\ty"),
]


def test_dialects_on_corner_cases(spark):
    lines = spark.createDataFrame(LINES, "path string, line_no bigint, line string")
    tab = {r.line_no: (r.src, r.dst) for r in et.tab_edges(lines).collect()}
    assert tab == {1: ("1", "2"), 5: ("1", None), 6: ("01", "2"), 10: ("x\r", "y")}
    ws = {r.line_no: (r.src, r.dst) for r in et.whitespace_edges(lines).collect()}
    assert ws == {1: ("1", "2"), 2: ("1", "2"), 3: ("1", "2"), 4: ("1", "2"), 6: ("01", "2"),
                  9: ("a", "b"), 10: ("x", "y")}
    four = {r.line_no: (r.src, r.dst) for r in et.four_space_edges(lines).collect()}
    assert four == {3: ("1", "2")}
    bad = {r.line_no: r.n_fields for r in et.tab_malformed(lines).collect()}
    assert bad == {2: 1, 3: 1, 4: 3, 7: 1, 8: 2, 9: 1}


def test_append_edge_files_loads_each_file_once(spark, scratch_dir):
    lines = spark.createDataFrame(LINES + [("g", 1, "7\t8")], "path string, line_no bigint, line string")
    table = os.path.join(scratch_dir, "typed")
    assert et.append_edge_files(lines.where("path = 'f'"), table) == 1
    assert et.append_edge_files(lines, table) == 1
    assert et.append_edge_files(lines, table) == 0
    out = spark.read.parquet(table)
    assert out.count() == len(LINES) + 1
    loaded = sorted((r.path, r.line_no) for r in out.where("outcome = 'loaded'").collect())
    assert loaded == [("f", 1), ("f", 5), ("f", 6), ("g", 1)]


def test_text_search_job_writes_tuple_lines(spark, scratch_dir):
    # The small sample graph of five users, made up for the test.
    edges = [("1", "2"), ("1", "4"), ("2", "3"), ("2", "4"), ("3", "5"), ("4", "3"), ("4", "2"),
             ("4", "5"), ("5", "3"), ("5", "1")]
    lines = spark.createDataFrame([("p", i + 1, f"{a}\t{b}") for i, (a, b) in enumerate(edges)]
                                  + [("p", 99, "junk")], "path string, line_no bigint, line string")
    out = os.path.join(scratch_dir, "result")
    report = ef.run_text_search(lines, "1", out, quarantine_path=os.path.join(scratch_dir, "bad"),
                                single_file=True)
    assert report.rounds == 3
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    text = sorted(open(os.path.join(out, files[0])).read().splitlines())
    assert text == ["('1', '0|NEGRO|2,4')", "('2', '1|NEGRO|3,4')", "('3', '2|NEGRO|5')",
                    "('4', '1|NEGRO|2,3,5')", "('5', '2|NEGRO|1,3')"]
    with pytest.raises(Exception):
        ef.run_text_search(lines, "1", out)
    assert spark.read.parquet(os.path.join(scratch_dir, "bad")).count() == 1


def test_text_lines_are_numbered_across_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "export")
    os.makedirs(folder)
    want = {}
    for f, n in (("a.tsv", 3000), ("b.tsv", 10), ("c.tsv", 1)):
        # Made-up edge lines, long enough that each file spans several splits.
        lines = [f"{i}\t{i * 7 % 1000}" + "x" * (i % 13) for i in range(1, n + 1)]
        with open(os.path.join(folder, f), "w") as out:
            out.write("\n".join(lines) + "\n")
        for i, line in enumerate(lines, 1):
            want[(f, i)] = line
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = et.read_text_lines(spark, folder).collect()
        parts = spark.read.text(folder).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert parts > 3
    got = {(os.path.basename(r.path), r.line_no): r.line for r in rows}
    assert got == want


def test_stopped_load_is_completed_by_a_rerun(spark, scratch_dir, monkeypatch):
    lines = spark.createDataFrame(LINES, "path string, line_no bigint, line string")
    table = os.path.join(scratch_dir, "typed")
    whole = et.edge_file_outcomes

    def half(df):
        whole(df.limit(1)).write.partitionBy("outcome").parquet(f"{table}/_attempts/half")
        raise RuntimeError("stopped while writing")

    monkeypatch.setattr(et, "edge_file_outcomes", half)
    with pytest.raises(RuntimeError):
        et.append_edge_files(lines, table)
    monkeypatch.setattr(et, "edge_file_outcomes", whole)
    assert et.append_edge_files(lines, table) == lines.select("path").distinct().count()
    assert spark.read.parquet(table).count() == len(LINES)


def test_two_phases_match_sql(spark, tiny_dir):
    assert_same_rows(ef.two_phase_edge_search(spark, tiny_dir), tiny_dir, ef.TWO_PHASE_SQL)


def test_two_phases_write_every_round_in_several_files(spark, scratch_dir):
    # Made-up edge lines: a chain, a repeated edge, a self-loop and lines that the saved layout cannot hold.
    text = ["1 2", "1 2", "2 3", "3 4 extra", "5 5", "5 6", "one", "", "1 a,b", "a|b 1", "null 1", "1 null"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(text)], "path string, line_no long, line string")
    out = f"{scratch_dir}/search"
    report = ef.run_two_phases(lines, out, files=3)
    assert (report.rounds, report.source_is_user) == (5, True)
    assert {r.id: (r.dist, r.color, r.followers) for r in report.result.collect()} == {
        "1": (0, "BLACK", ["2", "2"]), "2": (1, "BLACK", ["3"]), "3": (2, "BLACK", ["4"]), "4": (3, "BLACK", []), "5": (None, "WHITE", ["5", "6"])}
    assert sorted(os.listdir(f"{out}/run-0")) == ["input-bfs", *[f"output-bfs-{k}" for k in range(1, 6)]]
    for folder in os.listdir(f"{out}/run-0"):
        files = [f for f in os.listdir(f"{out}/run-0/{folder}") if f.startswith("part-")]
        users = [line.split("\t")[0] for f in files for line in open(f"{out}/run-0/{folder}/{f}")]
        assert len(files) > 1 and len(users) == len(set(users))
    assert {r.line_no for r in spark.read.parquet(f"{out}/rejected").collect()} == set(range(6, 12))
    with pytest.raises(FileExistsError):
        ef.run_two_phases(lines, out)
    other = ef.run_two_phases(lines, f"{scratch_dir}/other", source="4")
    assert (other.rounds, other.source_is_user, other.result.where("dist is not null").count()) == (1, False, 0)


def test_search_rounds_match_sql(spark, tiny_dir):
    assert_same_rows(ef.edge_file_search_rounds(spark, tiny_dir), tiny_dir, ef.SEARCH_ROUNDS_SQL)
