"""Personal data and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The other words of a text
with such an entity may reveal it even where it is blanked. How much a word reveals is estimated from the
corpus: the information that the word gives about the entity, as a share of all there is to
know about it. Words above one threshold are generalised, above a higher one removed.

All work is done by column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.functions.bind import let
from horaire.llm.staging import stage
from horaire.sources.storage import read_table

#: Kinds of entities in order, a sign without which none occurs, and their patterns. Repeats
#: after which nothing else follows are possessive, so that long runs need no deep stack; an
#: address starts where its run of signs starts or the last match ended.
PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Different texts in which a word must meet an entity before it is judged.
LEAST_TEXTS = 3
#: Shares of an entity's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Kinds of revealing words.
WORD_KINDS = ("general", "removed")
SPAN = "array<struct<start:int,rank:int,kind:string,stop:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weigh(sign: Column, i: Column) -> Column:
        n = sign.cast("int")
        return F.when(i % 2 == 0, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0))

    signs = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    return F.aggregate(F.transform(signs, weigh), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: Column, rank: int, kind: str | Column) -> Column:
    """All matches as spans in code points: what lies between them gives their places."""
    name = F.lit(kind) if isinstance(kind, str) else kind

    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        start = F.aggregate(
            F.arrays_zip(found.alias("value"), gaps.alias("gap")),
            F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
            lambda state, x: let(state["at"] + x["gap"], lambda at: F.struct(
                (at + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
                F.when(x["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(F.struct(
                    at.alias("start"), F.lit(rank).alias("rank"), name.alias("kind"),
                    (at + F.length(x["value"])).alias("stop"), x["value"].alias("value"))))).alias("spans"))))
        return F.when(F.size(found) > 0, start["spans"]).otherwise(F.array().cast(SPAN))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def entities(text: Column, kind: str) -> Column:
    """Valid entities of one kind; a match that fails the kind's test is dropped."""
    sign, pattern = PATTERNS[kind]
    found = F.filter(matches(text, F.lit(pattern), list(PATTERNS).index(kind), kind), lambda s: _valid(kind, s["value"]))
    return F.when(text.contains(sign), found).otherwise(F.array().cast(SPAN)) if sign else found


def written(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def redact(text: Column, spans: Column, put: Callable[[Column], Column] = lambda kind: F.concat(F.lit("["), kind, F.lit("]"))) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans go as one, by the kind of the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, lambda state, s: F.struct(
        F.greatest(state["at"], s["stop"]).alias("at"),
        F.when(s["start"] < state["at"], state["out"]).otherwise(
            F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), put(s["kind"]))).alias("out")))
    return F.when(F.size(spans) == 0, text).otherwise(let(done, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text)))))


def revealing_words(texts: DataFrame, size: int) -> DataFrame:
    """``word, share``: words that reveal an entity, and how much of its information.

    ``texts``: ``digest, words, values``, each of ``size`` different texts once, with its different words
    outside of entities and its different entities. All counts are of such texts, so copies add nothing. The share is the pointwise
    mutual information of word and entity over the entity's own information.
    """
    named = stage(texts.select("digest", F.explode("values").alias("entity")), "named")
    # A word meets an entity in no more texts than the entity has: rare entities need no pairs.
    entity = stage(named.groupBy("entity").agg(F.count("*").alias("held")).filter(F.col("held") >= LEAST_TEXTS), "entities")
    common = stage(named.join(entity, "entity").groupBy("digest").agg(F.collect_list("entity").alias("entities")), "common")
    near = texts.filter(F.size("values") > 0).join(common, "digest").select("entities", F.explode("words").alias("word")).select("word", F.explode("entities").alias("entity"))
    met = stage(near.groupBy("entity", "word").agg(F.count("*").alias("together")).filter(F.col("together") >= LEAST_TEXTS), "met")
    # Counting comes before the join, so that only counts are shuffled.
    spread = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    known = -F.log(F.col("held") / F.lit(max(size, 2) + 1))
    given = -F.log(F.col("together") / F.col("texts"))
    judged = met.join(entity, "entity").join(spread, "word").select("word", (1 - given / known).alias("share"))
    return judged.groupBy("word").agg(F.max("share").alias("share")).filter(F.col("share") >= GENERALISE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Entities and revealing words of each row of ``docs(doc_id, text)``, and the text without them.

    Columns: ``doc_id, email, ip, card, phone, base, spans, redacted``; those between the id and the
    redacted text are lists of spans. ``base`` holds the entities, ``spans`` also the words, of kind
    ``general`` or ``removed``, that don't overlap them. Null counts as the empty text. Other columns
    are ignored.
    """
    kinds = list(PATTERNS)

    def with_entities(rows: DataFrame) -> DataFrame:
        return rows.select("*", *[entities(F.col("text"), k).alias(k) for k in kinds]).select("*", F.array_sort(F.concat(*kinds)).alias("base"))

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    own = own.withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = with_entities(own)

    # The one step that moves whole texts. Copies are left out before the shuffle already, and only words are written.
    outside = redact(F.col("text"), F.col("base"), lambda kind: F.lit(" "))
    texts = stage(with_entities(own.select("digest", "text").dropDuplicates(["digest"])).select(
        "digest", F.array_distinct(F.filter(_words(outside), lambda w: w != "")).alias("words"),
        F.array_distinct(F.transform("base", lambda s: F.lower(s["value"]))).alias("values")), "texts")

    words = stage(revealing_words(texts, texts.count()), "revealing")
    held = texts.select("digest", F.explode("words").alias("word")).join(words, "word")
    kind = F.when(F.col("share") >= REMOVE, "removed").otherwise("general")
    listed = stage(held.groupBy("digest").agg(*[
        F.array_join(F.array_sort(F.collect_set(F.when(kind == k, F.col("word")))), "|").alias(k) for k in WORD_KINDS]), "listed")

    def marked(k: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col(k), F.lit(r")(?!\p{L})"))
        return F.when(F.col(k) != "", matches(F.col("text"), pattern, len(kinds), k)).otherwise(F.array().cast(SPAN))

    free = F.filter(F.concat(*map(marked, WORD_KINDS)), lambda w: ~F.exists("base", lambda s: (s["start"] < w["stop"]) & (w["start"] < s["stop"])))
    both = let(F.array_sort(F.concat("base", free)), lambda spans: F.struct(spans.alias("spans"), redact(F.col("text"), spans).alias("redacted")))
    return rows.join(listed, "digest", "left").select("doc_id", *kinds, "base", both.alias("both")).select("doc_id", *kinds, "base", "both.*")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in every document, where it and the words that reveal it stand, and the text without them."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), "redacted")
