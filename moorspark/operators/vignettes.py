"""Matching images to samples, and reports on what was and was not placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorspark.functions.text import all_stamps, second_key

MATCH_COLUMNS = ["project", "rel_path", "config_label", "sample", "target"]


def _target() -> F.Column:
    return F.concat(F.col("sample"), F.lit("/1/"), F.col("name"))


def match_vignettes_substring(index: DataFrame, sample_frames: DataFrame) -> DataFrame:
    """Images whose whole path contains any frame token of a sample.

    Every valid token starts with its stamp, so a path containing a token also contains that stamp.
    The match therefore runs as an equi-join on (project, stamp) between the stamps found in each
    path and the tokens' stamps, followed by the exact ``contains`` test: no nested-loop join.
    """
    tokens = sample_frames.select("project", "config_label", "sample", "token").distinct().withColumn(
        "_stamp", second_key(F.col("token"))
    )
    stamps = index.select(
        "project", "rel_path", "name", F.explode(F.array_distinct(all_stamps(F.col("rel_path")))).alias("_stamp")
    )
    joined = stamps.join(tokens, ["project", "_stamp"]).filter(F.instr(F.col("rel_path"), F.col("token")) > 0)
    return joined.select("project", "rel_path", "config_label", "sample", _target().alias("target")).distinct()


def match_vignettes_by_second(index: DataFrame, sample_frames: DataFrame) -> DataFrame:
    """Images whose name's second equals that of a frame of the sample; one image per target.

    Frames are reduced to distinct (sample, second) before the equi-join, and only image paths,
    names and keys take part: image bytes never enter this shuffle.
    """
    seconds = sample_frames.select(
        "project", "config_label", "sample", second_key(F.col("token")).alias("second_key")
    ).distinct()
    joined = index.select("project", "rel_path", "name", "second_key").join(seconds, ["project", "second_key"])
    placed = joined.select("project", "rel_path", "config_label", "sample", _target().alias("target"))
    kept = placed.groupBy("project", "config_label", "sample", "target").agg(F.max("rel_path").alias("rel_path"))
    return kept.select(*MATCH_COLUMNS)


def unmatched_samples(summary: DataFrame, matches: DataFrame) -> DataFrame:
    """Samples that receive no image."""
    samples = summary.select("project", "config_label", F.col("filename").alias("sample"), "n_frames")
    return samples.join(matches, ["project", "config_label", "sample"], "left_anti")


def orphan_vignettes(
    index: DataFrame, matches: DataFrame, frames: DataFrame, groups: DataFrame, steps: DataFrame
) -> DataFrame:
    """Images placed in no sample, with the reason: dropped sequence, group without step, or no frame."""
    orphans = index.select("project", "rel_path", "second_key").join(
        matches.select("project", "rel_path"), ["project", "rel_path"], "left_anti"
    )
    secs = frames.select("project", "rel_path", second_key(F.col("token")).alias("second_key")).distinct()
    secs = secs.join(groups.select("project", "rel_path", "config_label"), ["project", "rel_path"], "left").join(
        steps.select("project", "config_label", F.lit(True).alias("_has_step")), ["project", "config_label"], "left"
    )
    reasons = secs.groupBy("project", "second_key").agg(
        F.max(F.col("config_label").isNull()).alias("_dropped"),
        F.max(F.col("config_label").isNotNull() & F.col("_has_step").isNull()).alias("_no_step"),
    )
    joined = orphans.join(reasons, ["project", "second_key"], "left")
    reason = (
        F.when(F.col("_dropped"), F.lit("dropped_sequence"))
        .when(F.col("_no_step"), F.lit("no_step"))
        .otherwise(F.lit("no_frame"))
    )
    return joined.select("project", "rel_path", "second_key", reason.alias("reason"))


def images_per_sample(matches: DataFrame, index: DataFrame, summary: DataFrame) -> DataFrame:
    """Images, image bytes and seconds with an image per sample; zero when none."""
    placed = matches.join(index.select("project", "rel_path", "length", "second_key"), ["project", "rel_path"])
    per_sample = placed.groupBy("project", "config_label", "sample").agg(
        F.countDistinct("rel_path").alias("n_images"),
        F.sum("length").alias("image_bytes"),
        F.countDistinct("second_key").alias("seconds_with_image"),
    )
    samples = summary.select("project", "config_label", F.col("filename").alias("sample"), F.col("n_frames").alias("frames"))
    joined = samples.join(per_sample, ["project", "config_label", "sample"], "left")
    return joined.select(
        "project", "config_label", "sample",
        F.coalesce("n_images", F.lit(0)).cast("long").alias("n_images"),
        F.coalesce("image_bytes", F.lit(0)).cast("long").alias("image_bytes"),
        F.coalesce("seconds_with_image", F.lit(0)).cast("long").alias("seconds_with_image"),
        "frames",
    )
