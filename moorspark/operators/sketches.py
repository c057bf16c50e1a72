"""Approximate counts and quantiles, and top-k seconds, over the frame table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorspark.functions.text import second_key

# Base-2 logarithm of the values a distinct-count sketch keeps: exact up to there, under 1% off beyond.
DISTINCT_LOG_VALUES = 14
# Rank error of percentile_approx is about 1/accuracy of the count: 0.01% here.
QUANTILE_ACCURACY = 10000
# Salt buckets for the two-stage top-k of a project's seconds.
TOP_K_SALT = 64


def approx_distinct_tokens(frames: DataFrame) -> DataFrame:
    """Distinct tokens and distinct seconds per project and month.

    A theta sketch per (project, month) merges map-side in one pass.  It holds small counts exactly and
    estimates large ones from a fixed number of values.
    """
    keyed = frames.select(
        "project", F.substring(F.col("ts").cast("string"), 1, 7).alias("month"), "token",
        second_key(F.col("token")).alias("second"),
    )
    return keyed.groupBy("project", "month").agg(*[
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(column, DISTINCT_LOG_VALUES)), F.lit(0)).cast("long").alias(f"{column}s")
        for column in ("token", "second")
    ])


def frame_interval_quantiles(intervals: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of frame intervals per group, and the exact count."""
    agg = intervals.groupBy("project", "config_label").agg(
        F.count("*").alias("n_intervals"),
        F.percentile_approx("interval_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "project", "config_label", "n_intervals",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def payload_length_quantiles(frames: DataFrame) -> DataFrame:
    """Count, maximum, median and 99th percentile of payload length (characters) per project."""
    lengths = frames.select("project", F.length(F.coalesce("payload", F.lit(""))).cast("long").alias("n_chars"))
    agg = lengths.groupBy("project").agg(
        F.count("*").alias("n"),
        F.max("n_chars").alias("max_len"),
        F.percentile_approx("n_chars", [0.5, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("project", "n", "max_len", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def busiest_seconds(frames: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` seconds with most frames per project, earlier second first on ties.

    Top-k of a union is the top-k of the parts' top-k, so each project is cut to ``k`` seconds per
    salt bucket before the final ranking: no task ranks a whole project's seconds.
    """
    counts = frames.groupBy("project", second_key(F.col("token")).alias("second")).agg(F.count("*").alias("n_frames"))
    order = [F.col("n_frames").desc(), F.col("second").asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("second"), F.lit(TOP_K_SALT)))
    local = Window.partitionBy("project", "_salt").orderBy(*order)
    head = salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
    ranked = head.withColumn("rank", F.row_number().over(Window.partitionBy("project").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("project", F.col("rank").cast("int"), "second", "n_frames")
