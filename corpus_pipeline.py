"""Prepare a corpus for training in five stages: from raw documents to packed token sequences.

``run`` applies ``STAGES`` to the documents of a folder.  The result of each stage is written to the shared
folder and read again, so a lost executor costs no more than the stage that is running.  All stages but the
last return the columns of ``documents``.  Rows without ``doc_id`` can't be referred to: the stages that
drop documents by id let them pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorspark.llm.decontamination import find_benchmark_items
from moorspark.llm.jobs import GOOD
from moorspark.llm.packing import pack_documents
from moorspark.llm.pii import find_personal_data, mask
from moorspark.llm.quality_classifier import learn_quality, score_quality
from moorspark.llm.simhash_dedup import group_near_copies
from moorspark.session import run_folder, write_and_reload


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from the folder's labels, scores below the threshold."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= GOOD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    first = group_near_copies(docs, 4, 4).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and take out terms that reveal it."""
    text = mask(F.col("text"), F.col("spans"))
    return find_personal_data(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in sequences of 1024."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents in ``sf_dir``."""
    root, docs = run_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{root}/{name}")
    return docs
