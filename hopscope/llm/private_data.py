"""Find personal data in texts, and the words that give it away.

Addresses and numbers are found by patterns. Words are judged by what the whole
corpus says about them: if a word stands near one address far more often than
chance allows, reading the word reveals the address. With ``p`` as shares of
documents, a word discloses ``log(p(word, entity) / (p(word) p(entity)))`` of the
``-log p(entity)`` that there is to know. Words that disclose nearly all of it are
removed, words that disclose much are replaced by what kind of word they are.

Everything is built-in column functions, so no text leaves the JVM. Positions
come from the lengths of a text's pieces between matches.

Defined cases: NULL texts are empty. Ids are taken to be unique; a document that
is repeated under another id counts again, but a word needs ``LEAST_EVIDENCE``
different pairs of neighbours near an entity, and more than one for every two
documents, so exact and altered copies of one passage prove nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopscope.session import scratch_path
from hopscope.sources.tables import read_table

# A start inside a run of the same characters would only repeat the run's own attempt, so none is
# tried there: long runs then take one pass. A match may also start where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
_WORD = r"[\p{L}\p{M}]++"

NEAR_CHARS = 100  # on either side of an entity
LEAST_EVIDENCE = 5
GENERALISED = 0.8  # share of an entity's information that a word may not reach
REMOVED = 0.95

_SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits' weighted sum ends in 0."""
    weighted = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                           .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighted, F.lit(0), lambda a, x: a + x) % 10 == 0


# What a pattern's match must also meet.
VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda value: F.when(F.length(_digits(value)).between(13, 19), _luhn(_digits(value))).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _located(text: Column, pattern: Column, values: Column, valid) -> Column:
    """Places (code points, from 0) and surroundings of a pattern's ``values`` in a text."""
    gaps = F.split(text, pattern, -1)
    pieces = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    following = F.zip_with(pieces, F.slice(gaps, 2, F.size(gaps)), lambda p, after: F.struct(
        F.length(p["gap"]).alias("skip"), p["value"].alias("value"),
        F.right(p["gap"], F.lit(NEAR_CHARS)).alias("before"), F.left(after, F.lit(NEAR_CHARS)).alias("after")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(done: Column, p: Column) -> Column:
        begin = done["at"] + p["skip"]
        end = begin + F.coalesce(F.length(p["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), p["value"].alias("value"), p["before"].alias("before"),
                        p["after"].alias("after")).cast(_SPAN)
        keep = p["value"].isNotNull() & valid(p["value"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(F.exists(values, valid), F.aggregate(following, start, add, lambda done: done["spans"])).otherwise(none)


def find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one array of spans for each kind of address or number."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    values = texts.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"_{kind}")
                                 for kind, p in PATTERNS.items()])
    return values.select("doc_id", *[
        _located(F.col("text"), F.lit(p), F.col(f"_{kind}"), VALID[kind]).alias(kind)
        for kind, p in PATTERNS.items()])


def _written(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "private")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))


def _surroundings(text: Column) -> Column:
    """Words of a passage, each with a hash of its neighbours; cut words, numbers and addresses are no words."""
    words = F.regexp_extract_all(F.regexp_replace(text, r"\S*[@0-9]\S*", " "), F.lit(_WORD), F.lit(0))
    return F.transform(words, lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get(words, i - 1), F.get(words, i + 1)).alias("place")))


def revealing_words(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """``word`` and ``disclosed``, the greatest share of an entity's information that it gives away.

    Only entities and words that meet in ``LEAST_EVIDENCE`` documents can be judged.
    """
    def mentioned(kind: str) -> Column:
        name = _digits if kind in ("card", "phone") else F.lower
        return F.transform(kind, lambda s: F.struct(
            F.concat(F.lit(f"{kind}:"), name(s["value"])).alias("entity"),
            F.regexp_replace(s["before"], r"^\S+", "").alias("before"), F.regexp_replace(s["after"], r"\S+$", "").alias("after")))

    mentions = (entities.select("doc_id", F.explode(F.concat(*map(mentioned, PATTERNS))).alias("m")).select("doc_id", "m.*"))
    known = (mentions.groupBy("entity").agg(F.count_distinct("doc_id").alias("with_entity"))
             .where(F.col("with_entity") >= LEAST_EVIDENCE))
    near = (mentions.join(known, "entity")
            .select("doc_id", "entity", "with_entity", F.explode(F.concat(_surroundings(F.col("before")), _surroundings(F.col("after")))).alias("w"))
            .groupBy("entity", F.col("w.word").alias("word"))
            .agg(F.first("with_entity").alias("with_entity"), F.count_distinct("doc_id").alias("with_both"),
                 F.count_distinct("w.place").alias("places"))
            .where((F.col("places") >= LEAST_EVIDENCE) & (F.col("places") * 2 > F.col("with_both"))))
    near = _written(near)
    with_word = (docs.select(F.explode(_words(F.col("text"))).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("with_word")))
    known_bits = F.log(F.lit(float(max(1, entities.count()))) / F.col("with_entity"))
    disclosed = 1 - F.log(F.col("with_word") / F.col("with_both")) / F.nullif(known_bits, F.lit(0.0))
    return (near.join(with_word, "word").groupBy("word").agg(F.max(disclosed).alias("disclosed"))
            .where(F.col("disclosed") >= GENERALISED))


def find_private(docs: DataFrame) -> DataFrame:
    """``doc_id``, one array of spans for each kind of entity, and ``word`` for revealing words.

    A word's span also has ``disclosed``. A word inside an entity's span is part of it and not listed.
    """
    entities = _written(find_entities(docs))
    revealing = _written(revealing_words(docs, entities))
    # Written, so that Spark knows its size before it decides whether texts must move to meet it.
    held = _written(docs.select("doc_id", F.explode(_words(F.col("text"))).alias("word")).join(revealing, "word")
                    .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "disclosed"))).alias("words")))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.array_join(F.map_keys("words"), "|"), F.lit(r")(?![\p{L}\p{M}])"))
    placed = (docs.select("doc_id", "text").join(held, "doc_id").withColumn("pattern", pattern)
              .withColumn("values", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
              .select("doc_id", "words", _located(F.col("text"), F.col("pattern"), F.col("values"), lambda v: F.lit(True)).alias("spans")))
    words = placed.select("doc_id", F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.element_at("words", s["value"]).alias("disclosed"))).alias("word"))
    free = F.filter("word", lambda w: ~F.exists(F.concat(*PATTERNS), lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    none = F.array().cast(words.schema["word"].dataType)
    return entities.join(words, "doc_id", "left").select("doc_id", *PATTERNS, F.coalesce(free, none).alias("word"))


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every span of ``found`` generalised to a label, or removed."""
    label = lambda s: (F.when(s["disclosed"] >= REMOVED, "").when(s["value"].rlike(r"^\p{Lu}"), "<name>").otherwise("<word>"))
    part = lambda s, text: F.struct(s["start"].alias("start"), s["end"].alias("end"), text.alias("label"))
    entity = lambda kind: F.transform(kind, lambda s: part(s, F.lit(f"<{kind}>")))
    spans = F.array_sort(F.concat(*map(entity, PATTERNS), F.transform("word", lambda s: part(s, label(s)))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.coalesce("text", F.lit(""))

    def add(done: Column, s: Column) -> Column:
        new = F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), s["label"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["parts"], new)).otherwise(done["parts"]).alias("parts"))

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return (docs.select("doc_id", "text").join(found, "doc_id").withColumn("spans", spans)
            .select("doc_id", F.aggregate("spans", start, add, rest).alias("text")))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every text of ``documents``."""
    found = find_private(read_table(spark, data_dir, "documents"))
    named = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    listed = lambda kinds: F.array_join(F.concat(*map(named, kinds)), ",")
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(listed(PATTERNS).cast("binary"), 256).alias("base_sha256"),
                        listed([*PATTERNS, "word"]).alias("spans"))
