"""The corpus operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moorspark.llm.decontamination import find_benchmark_items
from moorspark.llm.html_text import extract_main_text
from moorspark.llm.language_id import identify_languages, learn_languages
from moorspark.llm.minhash_dedup import group_similar_texts
from moorspark.llm.packing import pack_documents
from moorspark.llm.phrases import find_phrases
from moorspark.llm.pii import find_personal_data
from moorspark.llm.quality_classifier import learn_quality, score_quality
from moorspark.llm.quality_rules import apply_rules
from moorspark.llm.search import build_index, search
from moorspark.llm.simhash_dedup import group_near_copies
from moorspark.llm.suffix_dedup import remove_earlier_strings
from moorspark.llm.window_dedup import remove_repeated_passages

#: A document is of good quality from this score on.
GOOD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _part(parts: int) -> Column:
    """Part of the corpus that a document belongs to, by its id; rows without id are in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once strings of 50 bytes that an earlier document holds are gone."""
    found = remove_earlier_strings(_table(spark, folder, "documents"), 50)
    return found.select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages of 35 words that occur more than once are gone."""
    found = remove_repeated_passages(_table(spark, folder, "documents"), 35)
    return found.select(
        "doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), digest=True)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of them; the rest is held out to measure it."""
    docs = _table(spark, folder, "documents")
    held_out = _part(5) == 0
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from the labels of three quarters of them."""
    docs, held_out = _table(spark, folder, "documents"), _part(4) == 2
    found = score_quality(docs.select("doc_id", "text", "n_chars"), learn_quality(docs, _table(spark, folder, "labels").where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    found = group_near_copies(_table(spark, folder, "documents"), 4, 4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    found = apply_rules(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data, and terms that reveal it, stand in each document."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(of("email", "ip", "card", "phone")).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, and which."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language."""
    return find_phrases(_table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have four fifths of their word pairs in common."""
    return group_similar_texts(_table(spark, folder, "documents"))
