"""Find personal data, and terms that give it away, and take both out of texts.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorspark.session import run_folder, write_and_reload

KINDS = ("email", "ip", "card", "phone", "term")
#: Patterns find what the plain forms do; possessive loops keep them linear on very long runs.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Every IP address, card and phone number holds this, and most texts don't; one search then stands for three.
NUMBER = r"[0-9][\x20().0-9-]{5}"
WORD_BREAK = r"[^\p{L}\p{N}]+"
_SPAN = "array<struct<kind: string, start: long, end: long, value: string, byte: long>>"
#: Items that are run through one by one; Spark copies what it has so far for each, so longer lists are cut into lots.
_LOT = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _before(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of all earlier values, for each value of a list of longs; 0 for the first."""
    zero = F.lit(0).cast("long")
    lots = lambda values: F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _LOT).cast("int")), lambda i: F.slice(values, i * _LOT + 1, _LOT))
    running = lambda items, first: F.aggregate(items, F.array(first), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))
    whole = lambda lots: F.arrays_zip(
        lots.alias("lot"), running(F.transform(lots, lambda lot: F.aggregate(lot, zero, combine)), zero).alias("first"))
    each = lambda x: F.when(x["lot"].isNull(), F.array().cast("array<bigint>")).otherwise(F.slice(running(x["lot"], x["first"]), F.lit(1), F.size(x["lot"])))
    # A lambda over an array of one works its argument out once, however often it is used.
    cut = F.transform(F.array(values), lots)
    return F.flatten(F.flatten(F.transform(cut, lambda lots: F.transform(whole(lots), each))))


def _locate(text: Column, pattern: str | Column, kind: str) -> Column:
    """Matches of ``pattern`` as spans: lengths of matches and of what lies between add up, in code points and bytes."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = lambda of: F.zip_with(gaps, values, lambda gap, value: (of(gap) + F.coalesce(of(value), F.lit(0))).cast("long"))
    at, byte = (_before(sizes(of), lambda a, b: a + b) for of in (F.length, F.octet_length))

    def span(part: Column) -> Column:
        start = part["at"] + F.length(part["gap"])
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(part["value"])).alias("end"), part["value"].alias("value"),
                        (part["byte"] + F.octet_length(part["gap"])).alias("byte"))

    parts = F.arrays_zip(gaps.alias("gap"), values.alias("value"), at.alias("at"), byte.alias("byte"))
    found = F.transform(F.filter(parts, lambda part: part["value"].isNotNull()), span).cast(_SPAN)
    return F.when(F.rlike(text, pattern), found).otherwise(F.array().cast(_SPAN))


def find_identifiers(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers in ``text``, in that order and then by place."""
    small = lambda s: F.forall(F.split(s["value"], r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
        F.split(s["value"], r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    card = lambda s: F.length(_digits(s["value"])).between(13, 19) & F.call_function("luhn_check", _digits(s["value"]))
    phone = lambda s: F.length(_digits(s["value"])).between(9, 15)
    email = F.when(F.contains(text, F.lit("@")), _locate(text, EMAIL, "email")).otherwise(F.array().cast(_SPAN))
    numbers = F.concat(F.filter(_locate(text, IP, "ip"), small), F.filter(_locate(text, CARD, "card"), card), F.filter(_locate(text, PHONE, "phone"), phone))
    return F.concat(email, F.when(F.rlike(text, F.lit(NUMBER)), numbers).otherwise(F.array().cast(_SPAN)))


def revealing_terms(docs: DataFrame, share: float = 0.5, prior: float = 1.5) -> DataFrame:
    """``doc_id`` and ``terms``: words in a document that give away a protected entity.

    ``docs`` has ``doc_id``, ``text`` and ``found`` spans.  A term is a word of three letters or more outside the
    spans.  It reveals an entity if knowing it closes more than ``share`` of the gap between the entity's share of
    all documents and certainty.  How likely the entity is with the term is estimated from whole documents:
    copies of one text count once, and ``prior`` documents are added that hold the entity as often as any do, or
    always if the entity spells the term, as an address may spell a name.
    """
    root = run_folder(docs.sparkSession, "pii")
    words = lambda text: F.filter(F.array_distinct(F.split(text, WORD_BREAK)), lambda w: F.length(w) >= 3)
    rest = mask(F.col("text"), F.transform(F.col("found"), lambda s: s.withField("kind", F.lit("term"))))
    about = docs.where(F.size("found") > 0).select(
        F.xxhash64("text").alias("same"), F.array_distinct(F.transform("found", lambda s: F.lower(s["value"]))).alias("entities"), words(rest).alias("terms"))
    about = write_and_reload(about, f"{root}/about")
    every = docs.select("doc_id", F.explode(words("text")).alias("term"))
    near = about.select("same", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("near"), (F.min("same") != F.max("same")).alias("again"))
    alone = every.groupBy("term").agg(F.count("*").alias("with_term"))
    # No entity is in more of a term's documents than all entities together, so other terms can't pass below.
    able = near.join(alone, "term").where(F.col("near") / F.col("with_term") > share / (1 + prior - share * prior))
    able = write_and_reload(able.select("term", "again", "with_term"), f"{root}/able")
    spelled = F.contains(F.col("entity"), F.lit("@")) & F.contains(F.substring_index("entity", "@", 1), F.lower("term"))
    pairs = about.select("same", "entities", F.explode("terms").alias("term")).join(able, "term").select("same", "term", "again", "with_term", F.explode("entities").alias("entity"))
    pairs = pairs.where(F.col("again") | spelled).groupBy("term", "entity", "with_term", "same").agg(F.count("*").alias("n"))
    pairs = pairs.groupBy("term", "entity", "with_term").agg(F.sum("n").alias("both"), F.count("*").alias("texts"))
    shares = about.select(F.explode("entities").alias("entity")).groupBy("entity").agg((F.count("*") / docs.count()).alias("usual"))
    added = F.when(spelled, 1.0).otherwise(F.col("usual"))
    given = (F.col("texts") + prior * added) / (F.col("with_term") * F.col("texts") / F.col("both") + prior)
    told = pairs.join(shares, "entity").where(given > F.col("usual") + share * (1 - F.col("usual"))).select("term").distinct()
    told = write_and_reload(told, f"{root}/told")
    return every.join(told, "term").groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end, value, byte) of personal data in ``text``.

    Positions count code points, the end exclusive; ``byte`` is the first byte.  ``spans`` holds the identifiers by kind and place, and
    then, as kind ``term``, the words of :func:`revealing_terms`.  A null or empty text has none.  A column
    ``spans`` of ``docs`` is replaced.
    """
    found = docs.select("doc_id", "text").withColumn("found", find_identifiers(F.coalesce("text", F.lit(""))))
    terms = revealing_terms(found)
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("t.terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    more = F.when(F.col("t.terms").isNull(), F.array().cast(_SPAN)).otherwise(_locate(F.col("d.text"), pattern, "term"))
    joined = docs.drop("spans").alias("d").join(terms.alias("t"), F.col("d.doc_id") == F.col("t.doc_id"), "left")
    return joined.select("d.*", F.concat(find_identifiers(F.coalesce("d.text", F.lit(""))), more).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span generalised to its kind in square brackets, as ``[email]``; terms are removed.

    Overlapping spans count as one, of the kind that begins first.
    """
    end = lambda s: (s["byte"] + F.octet_length(s["value"])).alias("end")
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["byte"].alias("byte"), end(s), s["kind"].alias("kind"))))
    parts = F.arrays_zip(ordered.alias("span"), _before(F.transform(ordered, lambda s: s["end"]), lambda a, b: F.greatest(a, b)).alias("done"))

    def masked(data: Column) -> Column:
        """Pieces are cut by bytes, which doesn't read the text before them."""
        cut = lambda at, size: F.substring(data, (at + 1).cast("int"), size.cast("int")).cast("string")

        def piece(part: Column) -> Column:
            span, done = part["span"], part["done"]
            label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
            return F.when(span["byte"] < done, "").otherwise(F.concat(cut(done, span["byte"] - done), label))

        last = F.array_max(F.transform(spans, end))
        return F.concat(F.array_join(F.transform(parts, piece), ""), cut(last, F.octet_length(data) - last))

    return F.when(F.size(spans) > 0, F.transform(F.array(text.cast("binary")), masked)[0]).otherwise(text)
