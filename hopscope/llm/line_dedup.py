"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its runs of ``RUN_WORDS`` words, or one run of all its words
if it has fewer; two lines match at a Jaccard similarity of ``SIMILARITY`` or
more. So short lines match only exact copies. Ordered by rarity over the corpus,
two matching sets share one of their first few runs, so only lines that meet
there, at places and with sizes that still allow a match, are compared in full.
A line goes if any earlier line (by ``doc_id``, then line number) matches it.

Lines with equal sets are settled in their block of documents or where they
meet. Of the others, each is first compared with the most similar earlier line
it meets, judged by short signs, and only lines still unmatched are compared
with every other candidate. So a passage with thousands of variants costs a few
comparisons for each variant, not all pairs.

Defined cases: NULL texts have no lines; lines without words always stay;
documents whose lines all go keep an empty text.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.llm.word_table import pack, text_blocks, unpack
from hopscope.session import scratch_path
from hopscope.sources.tables import read_table

RUN_WORDS = 5
SIMILARITY = 0.8
_SHARE = SIMILARITY / (1 + SIMILARITY)  # common runs of two matching lines, as a share of the sum of their sizes
_COUNTERS = 1 << 20  # runs are counted by hash; rarity only decides an order
_BLOCK_BYTES = 8 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SIGNS = ("sign0", "sign1", "sign2", "sign3")
_LINE = "doc_id long, line int"


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges by differences of one running polynomial sum over all bytes."""
    width = 4096
    rows = len(data) // width + 1
    total = np.zeros(rows * width + 1, np.uint64)
    np.take(_BYTE_VALUES, data, out=total[1:len(data) + 1])
    grid, factor = total[1:].reshape(rows, width), int(_FACTOR)
    grid *= _powers(factor, width)
    grid *= _powers(pow(factor, width, 1 << 64), rows)[:, None]
    np.cumsum(total, out=total)
    back = pow(factor, -1, 1 << 64)
    shift = _powers(back, width)[starts % width] * _powers(pow(back, width, 1 << 64), rows)[starts // width]
    hashed = (total[ends] - total[starts]) * shift
    return (hashed ^ hashed >> np.uint64(32)) * _FACTOR


def line_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of all texts (text and number in it), and all their runs in order (line and hash)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    begins = (offsets[:-1] - offsets[0]).astype(np.int64)
    breaks = np.flatnonzero(data == 10) + 1
    # At one place, a line after a break ends its text, so it comes before the texts that begin there.
    line_at = np.concatenate([breaks, begins])
    order = np.argsort(line_at, kind="stable")
    line_at, opens = line_at[order], order >= len(breaks)
    text = np.cumsum(opens) - 1
    number = np.arange(len(text)) - np.flatnonzero(opens)[text]

    inside = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, bool)  # no word reaches over these places
    fresh[1:-1] = ~inside[:-1]
    fresh[begins] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    fresh[:-1] |= ~inside
    ends = np.flatnonzero(inside & fresh[1:]) + 1
    word = _word_hashes(data, starts, ends)
    line = np.repeat(np.arange(len(text)), np.diff(np.append(np.searchsorted(starts, line_at), len(starts))))

    n = max(0, len(word) - RUN_WORDS + 1)
    runs = np.zeros(len(word), np.uint64)
    for k in range(RUN_WORDS if n else 0):
        runs[:n] = (runs[:n] ^ runs[:n] >> np.uint64(29)) * _FACTOR + word[k:k + n]
    whole = np.zeros(len(word), bool)
    whole[:n] = line[:n] == line[len(line) - n:]

    sizes = np.bincount(line, minlength=len(text))
    short = (sizes > 0) & (sizes < RUN_WORDS)
    heads, sizes = (np.cumsum(sizes) - sizes)[short], sizes[short]
    runs[heads], whole[heads] = 0, True
    for k in range(RUN_WORDS - 1):
        at = heads[sizes > k]
        runs[at] = (runs[at] ^ runs[at] >> np.uint64(29)) * _FACTOR + word[at + k]
    return text, number, line[whole], runs[whole]


def _counter(runs: np.ndarray) -> np.ndarray:
    return (runs % np.uint64(_COUNTERS)).astype(np.int64)


def rarest_first(line: np.ndarray, runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct runs, in one order for all lines: by magnitude of their counts, then by hash."""
    magnitude = np.frexp(counts)[1].astype(np.uint64)
    order = np.argsort(magnitude[_counter(runs)] << np.uint64(58) | runs >> np.uint64(6))
    line = line.astype(np.min_scalar_type(int(line[-1]) if len(line) else 0))
    order = order[np.argsort(line[order], kind="stable")]
    line, runs = line[order].astype(np.int64), runs[order]
    first = np.ones(len(line), bool)
    first[1:] = (line[1:] != line[:-1]) | (runs[1:] != runs[:-1])
    return line[first], runs[first]


def run_counts(texts: DataFrame) -> np.ndarray:
    """How often runs occur, in a fixed number of hashed counters."""

    def count(batches):
        total = np.zeros(_COUNTERS, np.int64)
        for batch in text_blocks(batches, _BLOCK_BYTES):
            total += np.bincount(_counter(line_runs(batch["text"])[3]), minlength=_COUNTERS)
        for k in range(16):
            part = total[k::16]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([pack(pa.table({"n": part}))])], ["k", "n"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(unpack(p)["n"].to_numpy() for p in group["n"].to_pylist())
        return pa.table({"k": group["k"][:1], "n": [pack(pa.table({"n": total}))]})

    counts = np.zeros(_COUNTERS, np.int64)
    for row in texts.mapInArrow(count, "k long, n binary").groupBy("k").applyInArrow(add, "k long, n binary").collect():
        counts[row.k::16] = unpack(row.n)["n"].to_numpy()
    return counts


def _may_match(a, b, least, differing):
    """Whether two lines that meet at their first common run have room for a match.

    Works on columns and on arrays. A sign has a bit for each class of runs that
    holds an odd number of the line's, so signs (``differing`` bits) cannot
    differ in more bits than the sets do in runs.
    """
    total = a["size"] + b["size"]
    return ((least(a["size"] - a["place"], b["size"] - b["place"]) >= _SHARE * total - 1e-9)
            & (differing <= (1 - 2 * _SHARE) * total + 1e-9))


def _nearest(run: np.ndarray, rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For lines sorted by run and age: the most similar earlier one that may match (or -1), and who has a candidate."""
    nearest, distance = np.full(len(run), -1), np.full(len(run), 1 << 30)
    involved = np.zeros(len(run), bool)
    place = np.arange(len(run)) - np.searchsorted(run, run)
    later, back = np.flatnonzero(place), 1
    while len(later):
        earlier = later - back
        a, b = ({k: v[at] for k, v in rows.items()} for at in (earlier, later))
        differing = sum(np.bitwise_count(a[s] ^ b[s]).astype(np.int64) for s in _SIGNS)
        fits = _may_match(a, b, np.minimum, differing)
        involved[later[fits]] = involved[earlier[fits]] = True
        better = fits & (differing < distance[later])
        nearest[later[better]], distance[later[better]] = earlier[better], differing[better]
        back += 1
        later = later[place[later] >= back]
    return nearest, involved


def _meetings(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """Where lines meet: per rare run, its lines that may match another, with equal sets folded into the earliest.

    ``members`` are in order of document and line, ``back`` counts from a line to
    the most similar one before it (0: none may match). Rows without a run hold
    lines whose set an earlier one has.
    """
    spark = texts.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(counts)  # of fixed size

    def prefixes(batches):
        for batch in text_blocks(batches, _BLOCK_BYTES):
            text, number, line, runs = line_runs(batch["text"])
            line, runs = rarest_first(line, runs, shared.value)
            doc = batch["doc_id"].to_numpy(zero_copy_only=False)[text]
            size = np.bincount(line, minlength=len(doc))
            digest = np.zeros(len(doc), np.uint64)
            np.add.at(digest, line, (runs ^ runs >> np.uint64(31)) * _FACTOR)
            sign = np.zeros(len(doc) * len(_SIGNS), np.uint64)
            np.bitwise_xor.at(sign, line * len(_SIGNS) + (runs >> np.uint64(62)).astype(np.int64),
                              np.uint64(1) << (runs >> np.uint64(56) & np.uint64(63)))

            order = np.lexsort((number, doc, digest))
            order = order[size[order] > 0]
            copy = np.zeros(len(doc), bool)
            copy[order[1:]] = digest[order[1:]] == digest[order[:-1]]
            place = np.arange(len(line)) - np.searchsorted(line, line)
            early = ~copy[line] & (place < size[line] - np.ceil(SIMILARITY * size[line] - 1e-9) + 1)
            copies = np.flatnonzero(copy)  # settled here: they only pass through, spread by document
            runs = np.concatenate([runs[early], np.zeros(len(copies), np.uint64)])
            place = np.concatenate([place[early], np.full(len(copies), -1)])
            line = np.concatenate([line[early], copies])
            bucket = np.where(place < 0, doc[line].astype(np.uint64), runs >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            parts = []
            for b in range(buckets):
                at = order[ends[b]:ends[b + 1]]
                if len(at):
                    # What describes a line is packed once, however many of its runs fall into the bucket.
                    own, which = np.unique(line[at], return_inverse=True)
                    parts.append((b, pack(pa.table({"run": runs[at], "place": place[at], "own": which})), pack(pa.table({
                        "doc_id": doc[own], "line": number[own], "size": size[own], "digest": digest[own],
                        **{s: sign[own * len(_SIGNS) + k] for k, s in enumerate(_SIGNS)}}))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*parts) if parts else ((), (), ()), (pa.int32(), pa.binary(), pa.binary()))],
                ["bucket", "runs", "lines"])

    member = pa.struct([("doc_id", pa.int64()), ("line", pa.int32()), ("size", pa.int32()), ("place", pa.int32()),
                        ("back", pa.int32()), *((s, pa.int64()) for s in _SIGNS)])

    def meet(group: pa.Table) -> pa.Table:
        tables = []
        for runs, lines in zip(group["runs"].to_pylist(), group["lines"].to_pylist()):
            runs = unpack(runs)
            tables.append(pa.table({"run": runs["run"], "place": runs["place"],
                                    **dict(zip((lines := unpack(lines)).column_names, lines.take(runs["own"]).columns))}))
        rows = {name: values.to_numpy() for name, values in zip(tables[0].column_names, pa.concat_tables(tables).columns)}
        settled = rows["place"] < 0
        order = np.lexsort((rows["line"], rows["doc_id"], rows["digest"], rows["run"]))
        order = order[~settled[order]]
        same = np.zeros(len(order), bool)
        same[1:] = ((rows["run"][order][1:] == rows["run"][order][:-1])
                    & (rows["digest"][order][1:] == rows["digest"][order][:-1]))
        copies = np.concatenate([np.flatnonzero(settled), order[same & (rows["place"][order] == 0)]])

        kept = order[~same]
        kept = kept[np.lexsort((rows["line"][kept], rows["doc_id"][kept], rows["run"][kept]))]
        rows["back"] = np.zeros(len(settled), np.int64)
        nearest, involved = _nearest(rows["run"][kept], {k: rows[k][kept] for k in ("size", "place", *_SIGNS)})
        position = np.cumsum(involved)
        rows["back"][kept] = np.where(nearest < 0, 0, position - position[nearest])
        kept = kept[involved]
        starts = np.flatnonzero(np.diff(rows["run"][kept], prepend=~rows["run"][kept][:1]))
        parts = np.arange(0, len(copies), 1000)
        chosen = np.concatenate([kept, copies])
        values = pa.StructArray.from_arrays(
            [pa.array(rows[f.name][chosen].astype(np.int64, copy=False).view(np.int64), pa.int64()).cast(f.type) for f in member],
            fields=list(member))
        ends = np.concatenate([starts, len(kept) + parts, [len(chosen)]])
        return pa.table({"run": pa.concat_arrays([pa.array(rows["run"][kept][starts].view(np.int64)), pa.nulls(len(parts), pa.int64())]),
                         "members": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)})

    path = scratch_path(spark, "meetings")
    kind = ", ".join(f"{s}: long" for s in _SIGNS)
    (texts.mapInArrow(prefixes, "bucket int, runs binary, lines binary").groupBy("bucket").applyInArrow(
        meet, f"run long, members array<struct<doc_id: long, line: int, size: int, place: int, back: int, {kind}>>")
     .write.parquet(path))
    return spark.read.parquet(path)


def _sets(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """The runs of the given lines: ``doc_id``, ``line``, ``runs``."""
    wanted = lines.groupBy("doc_id").agg(F.collect_set("line").alias("wanted"))

    def read(batches):
        for batch in text_blocks(batches, _BLOCK_BYTES):
            text, number, line, runs = line_runs(batch["text"])
            line, runs = rarest_first(line, runs, np.zeros(_COUNTERS, np.int8))
            first = np.searchsorted(text, np.arange(batch.num_rows))
            chosen = np.concatenate([np.sort(np.asarray(w)) + s for w, s in zip(batch["wanted"].to_pylist(), first)])
            taken = np.zeros(len(text), bool)
            taken[chosen] = True
            ends = np.concatenate([[0], np.cumsum(np.bincount(line, minlength=len(text))[chosen])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text[chosen])), pa.array(number[chosen], pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(runs[taken[line]].view(np.int64)))],
                ["doc_id", "line", "runs"])

    path = scratch_path(texts.sparkSession, "lines")
    texts.join(wanted, "doc_id").mapInArrow(read, f"{_LINE}, runs array<long>").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _matched(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Later lines of the pairs (structs ``a``, earlier, and ``b``) that match in full."""
    ends = pairs.select("a.doc_id", "a.line", F.col("b.doc_id").alias("doc_b"),
                        F.col("b.line").alias("line_b")).distinct()
    other = sets.select(F.col("doc_id").alias("doc_b"), F.col("line").alias("line_b"), F.col("runs").alias("runs_b"))
    both = F.size(F.array_intersect("runs", "runs_b"))
    path = scratch_path(sets.sparkSession, "matched")
    (ends.join(sets, ["doc_id", "line"]).join(other, ["doc_b", "line_b"])
     .where(both >= _SHARE * (F.size("runs") + F.size("runs_b")) - 1e-9)
     .select(F.col("doc_b").alias("doc_id"), F.col("line_b").alias("line")).distinct().write.parquet(path))
    return sets.sparkSession.read.schema(_LINE).parquet(path)


def _candidates(members: Column, at: Column) -> Column:
    """Pairs of the line at a place with all earlier ones that may match it."""
    b = F.get(members, at)

    def fits(a: Column) -> Column:
        bits = (F.bit_count(a[s].bitwiseXOR(b[s])) for s in _SIGNS)
        return _may_match(a, b, F.least, reduce(Column.__add__, bits))

    return F.transform(F.filter(F.slice(members, F.lit(1), at), fits), lambda a: F.struct(
        *(F.struct(x["doc_id"], x["line"]).alias(n) for x, n in ((a, "a"), (b, "b")))))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines (``doc_id``, ``line`` from 0) that match an earlier line of any document."""
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    met = _meetings(texts, run_counts(texts))
    copies = met.where("run IS NULL").select(F.explode("members").alias("m")).select("m.doc_id", "m.line")
    groups = met.where("run IS NOT NULL")
    sets = _sets(texts, groups.select(F.explode("members").alias("m")).select("m.doc_id", "m.line"))
    first = _matched(groups.select(F.explode(F.filter(F.transform("members", lambda b, at: F.struct(
        F.get("members", at - b["back"]).alias("a"), b.alias("b"))), lambda p: p["b"]["back"] > 0)).alias("p")).select("p.*"), sets)
    unmatched = (groups.select("run", F.posexplode("members").alias("at", "b")).where("b.back > 0")
                 .select("run", "at", "b.doc_id", "b.line").join(first, ["doc_id", "line"], "left_anti")
                 .groupBy("run").agg(F.collect_list("at").alias("unmatched")))
    rest = _matched(groups.join(unmatched, "run").select(F.explode(F.flatten(F.transform(
        "unmatched", lambda at: _candidates(F.col("members"), at)))).alias("p")).select("p.*"), sets)
    return copies.unionByName(first).unionByName(rest).distinct()


def removed_lines(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_removed`` and ``removed``, the numbers of its repeated lines."""
    found = repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list("line")).alias("removed"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repeated lines of all documents."""
    return removed_lines(read_table(spark, data_dir, "documents"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without their repeated lines; all columns stay, and other texts are unchanged."""
    found = repeated_lines(docs).groupBy("doc_id").agg(F.collect_list("line").alias("_gone_lines"))
    left = F.expr("array_join(filter(split(text, '\\n'), (x, i) -> NOT array_contains(_gone_lines, i)), '\\n')")
    return docs.join(found, "doc_id", "left").withColumn(
        "text", F.when(F.col("_gone_lines").isNull(), F.col("text")).otherwise(left)).select(docs.columns)
