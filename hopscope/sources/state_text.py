"""Saved search state: ``ID<TAB>DIST|COLOR|F1,F2,...`` lines.

A round-by-round search saves its whole state after a round, one line per
vertex, in a folder named for the round: ``input-bfs`` is round 0,
``output-bfs-K`` and ``state-K`` are round ``K``. Unreached distances are
written as the 32-bit or the 64-bit maximum; both read back as NULL. Colours
are written BLANCO, GRIS and NEGRO. A reached vertex without followers may
carry an empty list or the text ``null``.

Files of unfinished task attempts live under folders whose names start with
``_`` (for example ``_temporary``); such files, and any path component starting
with ``_`` or ``.``, are not part of the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscope.functions.colors import (INFINITY_32, INFINITY_64, color_from_text,
                                       color_to_text)
from hopscope.functions.ids import ascii_decimal_id
from hopscope.sources.sinks import write_lines

# A path component that starts with "_" or ".".
HIDDEN_COMPONENT = r"(^|/)[_.]"
# The folder that names the round, just above the file.
ROUND_FOLDER = r"(^|/)(input-bfs|output-bfs-([0-9]+)|state-([0-9]+))/[^/]*$"
DIST_PATTERN = r"^-?[0-9]+\z"


def visible(lines: DataFrame) -> DataFrame:
    """Lines of files that are part of a saved state (no hidden path component)."""
    return lines.where(~F.col("path").rlike(HIDDEN_COMPONENT))


def round_of_path(path):
    """Round number named by the file's folder, NULL if the folder names none."""
    folder = F.regexp_extract(path, ROUND_FOLDER, 2)
    k = F.coalesce(F.nullif(F.regexp_extract(path, ROUND_FOLDER, 3), F.lit("")),
                   F.nullif(F.regexp_extract(path, ROUND_FOLDER, 4), F.lit("")))
    return (F.when(folder == "input-bfs", F.lit(0))
            .otherwise(k.try_cast("int")))


def _decoded(lines: DataFrame, drop_null: bool = True) -> DataFrame:
    head = F.split(F.col("line"), "\t", 2)
    rest = F.split(F.get(head, 1), r"\|", -1)
    dist_text = F.get(rest, 0)
    dist = F.when(dist_text.rlike(DIST_PATTERN), dist_text.try_cast("bigint"))
    color = color_from_text(F.get(rest, 1))
    ok = ((F.size(head) == 2) & (F.get(head, 0) != "") & (F.size(rest) == 3)
          & dist.isNotNull() & color.isNotNull())
    followers = F.array_remove(F.split(F.get(rest, 2), ",", -1), "")
    if drop_null:
        followers = F.array_remove(followers, "null")
    return lines.select(
        "*", ok.alias("_ok"), F.get(head, 0).alias("_id"), dist.alias("_dist"),
        color.alias("_color"), followers.alias("_followers"))


def parse_state_lines(lines: DataFrame, drop_null_artifact: bool = True) -> DataFrame:
    """Typed state rows of the readable lines of visible files.

    Columns ``search_id, path, line_no, round, id, dist, color, followers``;
    follower order and repeats are kept as read. The text ``null`` in a follower
    list is left out unless ``drop_null_artifact`` is false.
    """
    d = _decoded(visible(lines), drop_null_artifact).where(F.col("_ok"))
    infinite = F.col("_dist").isin(INFINITY_32, INFINITY_64)
    return d.select(
        "search_id", "path", "line_no", round_of_path(F.col("path")).alias("round"),
        F.col("_id").alias("id"),
        F.when(~infinite, F.col("_dist")).alias("dist"),
        F.col("_color").alias("color"),
        F.col("_followers").alias("followers"))


def typed_state_outcomes(lines: DataFrame) -> DataFrame:
    """Every visible line as a state row with numeric ids, or as ``rejected`` text.

    Ids are 1 to 18 ASCII digits; one other entry in a follower list keeps the
    whole row out. Columns: ``search_id, path, line_no, round, id, dist, color,
    followers`` (ascending), ``line`` (rejected ones only) and ``outcome``.
    """
    d = _decoded(visible(lines))
    ident, followers = ascii_decimal_id(F.col("_id")), F.transform("_followers", ascii_decimal_id)
    loaded = F.coalesce(F.col("_ok") & ident.isNotNull() & F.forall(followers, lambda x: x.isNotNull()), F.lit(False))
    known = lambda value: F.when(loaded, value)
    return d.select(
        "search_id", "path", "line_no", round_of_path(F.col("path")).alias("round"), known(ident).alias("id"),
        known(F.when(~F.col("_dist").isin(INFINITY_32, INFINITY_64), F.col("_dist"))).alias("dist"),
        known(F.col("_color")).alias("color"), known(F.sort_array(followers)).alias("followers"),
        F.when(~loaded, F.col("line")).alias("line"), F.when(loaded, "loaded").otherwise("rejected").alias("outcome"))


def malformed_state_lines(lines: DataFrame) -> DataFrame:
    """Lines of visible files that cannot be read, copied exactly."""
    return (_decoded(visible(lines)).where(~F.col("_ok"))
            .select("search_id", "path", "line_no", "line"))


def state_line(id_col="id", dist_col="dist", color_col="color", followers_col="followers",
               infinity: int = INFINITY_32, check: bool = False):
    """Text line of a state row, with sorted followers and ``infinity`` for NULL.

    With ``check``, fails the job on an id containing TAB, comma or ``|``, which
    would corrupt the layout of a file; digests need no check.
    """
    ident = F.col(id_col).cast("string")
    bad = ident.rlike(r"[\t,|]")
    checked = ident if not check else F.when(bad, F.raise_error(F.concat(F.lit("id cannot be written as state text: "),
                                                 ident))).otherwise(ident)
    dist = F.coalesce(F.col(dist_col).cast("string"), F.lit(str(infinity)))
    followers = F.array_join(F.sort_array(F.col(followers_col).cast("array<string>")), ",")
    return F.concat(checked, F.lit("\t"), dist, F.lit("|"), color_to_text(F.col(color_col)),
                    F.lit("|"), F.coalesce(followers, F.lit("")))


def encode_state(state: DataFrame, keys: list[str] | tuple = ("search_id", "path", "line_no"),
                 infinity: int = INFINITY_32) -> DataFrame:
    """``keys + [line]`` for each state row."""
    return state.select(*keys, state_line(infinity=infinity).alias("line"))


def write_state(state: DataFrame, path: str, *, by: str | None = None,
                infinity: int = INFINITY_32, single_file: bool = True) -> None:
    """Write state text to a new folder; one file, sorted by id in byte order.

    Without ``single_file`` every task writes its own sorted file, which is the
    way to write a large state.

    With ``by`` (for example ``search_id``) each value gets its own sub-folder
    holding one file: rows are hash-partitioned by that column and sorted within
    each partition, so separate searches are written in parallel.
    """
    lines = state.select(*([by] if by else []), F.col("id").cast("string").alias("_key"),
                         state_line(infinity=infinity, check=True).alias("line"))
    if by:
        (lines.repartition(by).sortWithinPartitions(by, "_key")
         .select(by, F.col("line").alias("value"))
         .write.mode("errorifexists").partitionBy(by).text(path))
    else:
        write_lines(lines, path, single_file=single_file, sort_by=["_key"])


def read_state_files(spark, path: str, drop_null_artifact: bool = True, id_type: str = "string") -> DataFrame:
    """Typed state rows of saved-state text files under ``path``.

    ``search_id`` is taken from a ``run-<id>`` folder when the path has one.
    With ``drop_null_artifact`` the text ``null`` in a follower list (written
    for a reached vertex without followers) is left out, as the search reads
    it; otherwise it is kept as an id. ``id_type="long"`` reads ids as 1 to 18
    ASCII digits and fails the job on any other id.
    """
    if id_type not in ("string", "long"):
        raise ValueError("id_type must be 'string' or 'long'")
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    file_path = F.col("_metadata.file_path")
    lines = raw.select(
        F.regexp_extract(file_path, r"/run-([0-9]+)/", 1).try_cast("bigint").alias("search_id"),
        file_path.alias("path"), F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"))
    state = parse_state_lines(lines, drop_null_artifact)
    if id_type == "string":
        return state
    return (state.withColumn("id", _number(F.col("id")))
            .withColumn("followers", F.transform("followers", _number)))


def _number(ident):
    """A numeric id; fails the job on text that is none."""
    error = F.raise_error(F.concat(F.lit("saved state holds an id that is no number: "), ident))
    return F.coalesce(ascii_decimal_id(ident), error.cast("bigint"))
