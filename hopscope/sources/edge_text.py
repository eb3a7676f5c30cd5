"""Edge-list text: ``USER<TAB>FOLLOWER`` lines and their looser dialects.

All readers take a DataFrame of lines with columns ``path, line_no, line`` (see
:func:`read_text_lines` for raw files) and keep ids as exact text: ``01`` and
``1`` are different users, and a CR or space stays part of the id.

Dialects:

* ``tab`` - splitting on TAB gives exactly two fields and the first is not
  empty; an empty second field declares a user with no follower (NULL ``dst``).
* ``whitespace`` - the first two tokens, tokens being maximal runs of
  characters other than space, TAB, CR, LF and form feed; extra tokens are
  ignored, and headers or comments with two tokens read as edges.
* ``four_spaces`` - splitting on each run of four spaces, left to right
  without overlap, gives exactly two non-empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.functions.ids import ascii_decimal_id, unicode_decimal_id
from hopscope.sources.sinks import append_new_files

DIALECTS = ("tab", "whitespace", "four_spaces")

# Characters separating whitespace-dialect tokens: space, TAB, CR, LF, form feed.
TOKEN_PATTERN = r"[^ \t\r\n\f]+"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``path, line_no, line`` with exact 1-based line numbers.

    Line numbers are computed without gathering a file in one task: each
    split's rows are numbered by their position in the split, and a small
    per-split table of row counts, prefix-summed per file, gives each split its
    offset. Row positions are deterministic for a given set of files, so the
    two reads of ``raw`` agree.
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("pos"),
                   F.col("value").alias("line")))
    blocks = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"),
                                              F.min("pos").alias("first_pos"))
    from pyspark.sql.window import Window

    per_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "block", "first_pos",
                            F.coalesce(F.sum("n").over(per_file), F.lit(0)).alias("offset"))
    return (raw.join(offsets, ["path", "block"])
            .select("path",
                    (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
                    "line"))


def _tab_fields(line):
    return F.split(line, "\t", -1)


def tab_edges(lines: DataFrame) -> DataFrame:
    """Edges in the tab dialect: ``path, line_no, src, dst`` (text)."""
    fields = _tab_fields(F.col("line"))
    return (lines.select("path", "line_no", fields.alias("f"))
            .where((F.size("f") == 2) & (F.get("f", 0) != ""))
            .select("path", "line_no", F.get("f", 0).alias("src"),
                    F.nullif(F.get("f", 1), F.lit("")).alias("dst")))


def tab_malformed(lines: DataFrame) -> DataFrame:
    """Lines the tab dialect rejects, with their field count (a blank line has 1)."""
    fields = _tab_fields(F.col("line"))
    return (lines.select("path", "line_no", "line", F.size(fields).cast("int").alias("n_fields"),
                         F.get(fields, 0).alias("first"))
            .where((F.col("n_fields") != 2) | (F.col("first") == ""))
            .drop("first"))


def whitespace_tokens(line):
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def whitespace_edges(lines: DataFrame) -> DataFrame:
    """Edges in the whitespace dialect: the first two tokens of each line."""
    return (lines.select("path", "line_no", whitespace_tokens(F.col("line")).alias("t"))
            .where(F.size("t") >= 2)
            .select("path", "line_no", F.get("t", 0).alias("src"), F.get("t", 1).alias("dst")))


def whitespace_malformed(lines: DataFrame) -> DataFrame:
    """Lines with fewer than two whitespace tokens."""
    return lines.where(F.size(whitespace_tokens(F.col("line"))) < 2).select("path", "line_no", "line")


def four_space_edges(lines: DataFrame) -> DataFrame:
    """Edges in the four-space dialect."""
    fields = F.split(F.col("line"), "    ", -1)
    return (lines.select("path", "line_no", fields.alias("f"))
            .where((F.size("f") == 2) & (F.get("f", 0) != "") & (F.get("f", 1) != ""))
            .select("path", "line_no", F.get("f", 0).alias("src"), F.get("f", 1).alias("dst")))


def layout_safe_edges(lines: DataFrame) -> DataFrame:
    """Whitespace edges whose two ids the saved state layout can hold (no comma, no ``|``, not ``null``)."""
    safe = lambda c: ~F.col(c).rlike(r"[,|]") & (F.col(c) != "null")
    return whitespace_edges(lines).where(safe("src") & safe("dst"))


def read_edges(lines: DataFrame, dialect: str = "tab") -> DataFrame:
    """Edges of ``lines`` in one of the dialects."""
    if dialect == "tab":
        return tab_edges(lines)
    if dialect == "whitespace":
        return whitespace_edges(lines)
    if dialect == "four_spaces":
        return four_space_edges(lines)
    raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")


def read_edge_files(spark: SparkSession, path: str, dialect: str = "tab",
                    id_type: str = "string", on_malformed: str = "error") -> DataFrame:
    """Edges ``src, dst`` of edge-list text files.

    ``id_type="long"`` reads ids as 1 to 18 ASCII digits (other ids count as
    malformed). ``on_malformed="error"`` fails the job on the first line the
    dialect rejects, naming its file and line; ``"drop"`` leaves such lines out.
    """
    if on_malformed not in ("error", "drop"):
        raise ValueError("on_malformed must be 'error' or 'drop'")
    if id_type not in ("string", "long"):
        raise ValueError("id_type must be 'string' or 'long'")
    lines = read_text_lines(spark, path)
    edges = read_edges(lines, dialect)
    if id_type == "long":
        edges = edges.select("path", "line_no", ascii_decimal_id(F.col("src")).alias("src"),
                             F.col("dst").alias("dst_text"),
                             ascii_decimal_id(F.col("dst")).alias("dst"))
        bad_id = F.col("src").isNull() | (F.col("dst_text").isNotNull() & F.col("dst").isNull())
    else:
        edges = edges.withColumn("dst_text", F.col("dst"))
        bad_id = F.lit(False)
    if on_malformed == "drop":
        return edges.where(~bad_id).select("src", "dst")
    rejected = lines.join(edges.select("path", "line_no"), ["path", "line_no"], "left_anti")
    first_bad = rejected.select("path", "line_no").unionByName(
        edges.where(bad_id).select("path", "line_no"))
    failing = first_bad.select(F.raise_error(F.concat(
        F.lit("malformed edge line "), F.col("line_no").cast("string"), F.lit(" in "),
        F.col("path"))).alias("src"), F.lit(None).alias("dst"))
    return edges.select("src", "dst").unionByName(failing.select(
        F.col("src").cast(edges.schema["src"].dataType), F.col("dst").cast(edges.schema["dst"].dataType)))


def edge_file_outcomes(lines: DataFrame) -> DataFrame:
    """Every line with its outcome: ``loaded`` rows carry typed ids, ``rejected`` the text.

    Columns ``path, line_no, src, dst, line, outcome``; each input line appears once.
    """
    fields = _tab_fields(F.col("line"))
    f0, f1 = F.get(fields, 0), F.get(fields, 1)
    is_edge = (F.size(fields) == 2) & (f0 != "")
    src = ascii_decimal_id(f0)
    dst = ascii_decimal_id(f1)
    loaded = is_edge & src.isNotNull() & ((f1 == "") | dst.isNotNull())
    return lines.select(
        "path", "line_no",
        F.when(loaded, src).alias("src"),
        F.when(loaded, dst).alias("dst"),
        F.when(~loaded, F.col("line")).alias("line"),
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"))


def load_typed_edges(lines: DataFrame) -> DataFrame:
    """Loaded lines only: ``path, line_no, src, dst`` with BIGINT ids."""
    return (edge_file_outcomes(lines).where(F.col("outcome") == "loaded")
            .select("path", "line_no", "src", "dst"))


def append_edge_files(lines: DataFrame, table_path: str) -> int:
    """Append the files of ``lines`` not yet in the table at ``table_path``.

    Its rows are follows-shaped if ``loaded``, or ``rejected`` lines. Returns the
    number of files appended.
    """
    return append_new_files(lines, table_path, edge_file_outcomes)


def edge_file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: lines, edges, declared users, blank lines, malformed and repeated lines.

    A repeated line is one whose text equals that of an earlier line of the
    same file, so per file ``repeated = lines - distinct texts``. The distinct
    count is a two-level aggregate, so a huge file is never gathered whole.
    """
    fields = _tab_fields(F.col("line"))
    is_edge = (F.size(fields) == 2) & (F.get(fields, 0) != "")
    per_text = (lines.groupBy("path", "line")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(is_edge.cast("long")).alias("edges"),
                     F.sum((is_edge & (F.get(fields, 1) == "")).cast("long")).alias("declared")))
    return (per_text.groupBy("path")
            .agg(F.sum("n").alias("lines"),
                 F.sum("edges").alias("edges"),
                 F.sum("declared").alias("declared"),
                 F.sum(F.when(F.col("line") == "", F.col("n")).otherwise(0)).alias("blank"),
                 F.count(F.lit(1)).alias("texts"))
            .select("path", "lines", "edges", "declared", F.col("blank").cast("bigint").alias("blank"),
                    (F.col("lines") - F.col("edges")).alias("malformed"),
                    (F.col("lines") - F.col("texts")).alias("repeated")))


def text_id_collisions(lines: DataFrame) -> DataFrame:
    """Numbers that several text ids of the tab dialect would be read as.

    A numeric reader trims Unicode white space and reads any Unicode decimal
    digits; the text-keyed search keeps the forms apart. One row per number
    with two or more forms: the sorted forms and the number of edge rows that
    use any of them.
    """
    edges = tab_edges(lines)
    values = edges.select("path", "line_no", F.explode(F.array("src", "dst")).alias("value")).where(
        F.col("value").isNotNull())
    numbered = values.select("path", "line_no", "value",
                             unicode_decimal_id(F.col("value")).alias("number")).where(
        F.col("number").isNotNull())
    return (numbered.groupBy("number")
            .agg(F.sort_array(F.collect_set("value")).alias("variants"),
                 F.count_distinct("path", "line_no").alias("n_lines"))
            .where(F.size("variants") >= 2)
            .select("number", "variants", "n_lines"))
