"""Accept or reject documents by rules, the most rejecting ones for their cost first.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Up to so many different repeated windows are looked up one by one.
FEW = 40


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs without ASCII white space.  ``n_lines`` counts lines with a word, ``n_dup_lines`` those
    equal to an earlier one, and ``n_repeat_words`` the words inside three-word windows that the text holds
    at least twice.  A null text has none of anything.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.withColumns({
        "_words": F.filter(F.split(text, SPACE), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(" \t\x0b\x0c\r")) != ""),
        "n_symbols": F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).otherwise(0).cast("long"),
    })
    window = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.slice(window, 1, F.greatest(F.size("_words") - 2, F.lit(0))),
    })
    # Equal windows are neighbours once sorted.  Plain numbers sort fast and name the windows that repeat;
    # a look at each word finds the places of a few, and a sort with places those of many.
    none = lambda kind: F.array().cast(f"array<{kind}>")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(repeats, F.sort_array("_windows")).otherwise(none("bigint")))
    docs = docs.withColumn("_twice", F.array_distinct(F.filter("_sorted", lambda h, i: F.coalesce(h == F.get("_sorted", i + 1), F.lit(False)))))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(F.size("_twice") > FEW, placed).otherwise(none("struct<h: bigint, i: int>")))
    equal = lambda x, i: (x["h"] == F.get("_placed", i + 1)["h"]) | ((i > 0) & (x["h"] == F.get("_placed", F.greatest(i - 1, F.lit(0)))["h"]))
    many = F.sort_array(F.transform(F.filter("_placed", lambda x, i: F.coalesce(equal(x, i), F.lit(False))), lambda x: x["i"]))
    few = F.array_compact(F.transform("_windows", lambda h, i: F.when(F.array_contains("_twice", h), i)))
    docs = docs.withColumn("_at", F.when(F.size("_twice") == 0, none("int")).when(F.size("_twice") > FEW, many).otherwise(few))
    step = F.transform("_at", lambda x, i: F.coalesce(F.least(F.get("_at", i + 1) - x, F.lit(3)), F.lit(3)))
    docs = docs.withColumn("n_repeat_words", F.aggregate(step, F.lit(0).cast("long"), lambda n, x: n + x))
    return docs.drop("_words", "_lines", "_windows", "_sorted", "_twice", "_placed", "_at")


def base_rule() -> Column:
    """True for texts too short or too repetitive to judge otherwise."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rules() -> dict[str, tuple[Column, Column]]:
    """What a good document must not be, by name: a test that is true for one to reject, and the characters it reads.

    Tests of measures that are there already read one number or two; the others read the text.
    """
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace("text", r"\P{Lu}+", ""))
    few, text = F.lit(2), F.length("text")
    return {
        "odd word length": ((F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")), few),
        "symbols": (10 * F.col("n_symbols") > F.col("n_words"), few),
        "repeated lines": (2 * F.col("n_dup_lines") > F.col("n_lines"), few),
        "capitals": (2 * capitals > letters, 2 * text),
        "few letters": (2 * letters < F.col("word_chars"), text),
    }


def cheapest_first(docs: DataFrame, checks: dict[str, tuple[Column, Column]], rows: int = 2000) -> list[str]:
    """Names of the rules by documents rejected per character read, estimated on about ``rows`` documents.

    The sample is chosen by the hash of the text and costs are counted, not timed, so one table always gives one order.
    Rules that are worth the same keep theirs.
    """
    share = max(1, docs.count() // rows)
    sample = measure(docs.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0))
    found = sample.agg(*[x for test, cost in checks.values() for x in (F.count_if(test), F.sum(cost))]).first()
    worth = {name: found[2 * i] / max(found[2 * i + 1] or 0, 1) for i, name in enumerate(checks)}
    return sorted(checks, key=lambda name: -worth[name])


def apply_rules(docs: DataFrame) -> DataFrame:
    """The columns of :func:`measure` with ``doc_id``, ``base_failed``, ``kept`` and ``rejected_by``.

    Rules are tried one after the other until one rejects the document; ``rejected_by`` names it.  A null or
    empty text fails the base rule.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    checks = rules()
    order = cheapest_first(docs, checks)
    verdict = F.when(base_rule(), "base")
    for name in order:
        verdict = verdict.when(checks[name][0], name)
    judged = measure(docs).withColumns({"base_failed": base_rule(), "rejected_by": verdict})
    return judged.withColumn("kept", F.col("rejected_by").isNull()).drop("text")
