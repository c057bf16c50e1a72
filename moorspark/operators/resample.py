"""Re-sampling: fixed time buckets per configuration group, and reports on frames and samples."""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorspark.functions.text import (
    add_micros,
    format_stamp,
    micros_between,
    second_key,
    seconds_between,
    stamp_to_ts,
    write_token,
)
from moorspark.operators.ordered import previous_value

MICROS_PER_HOUR = 3_600_000_000
MIN_STEP_MICROS = 1_000_000
SAMPLE_SUFFIX = "_Merged"
# Ordered work over a group's merged frame stream runs per hour of ts, stitched across hours.
FRAME_CHUNK = "hour"
DEFAULT_SWEEP_HOURS = (0.5, 1.0, 6.0, 24.0)


def step_micros(hours):
    """A step in hours as whole microseconds, truncated toward zero."""
    return (hours * F.lit(MICROS_PER_HOUR)).cast("long")


def valid_steps(step_settings: DataFrame) -> DataFrame:
    """One step per (project, config_label); steps under one second are not usable."""
    steps = step_settings.dropDuplicates(["project", "config_label"]).withColumn(
        "step_us", step_micros(F.col("step_hours"))
    )
    return steps.filter(F.col("step_us") >= MIN_STEP_MICROS)


def bucket_index(ts, start, step_us):
    """Offset from the start over the step, truncated toward zero: (-step, step) is bucket 0."""
    offset = micros_between(start, ts)
    return F.when(offset >= 0, F.floor(offset / step_us)).otherwise(-F.floor(-offset / step_us)).cast("long")


def sample_name(bucket_start):
    """Folder name of the sample that begins at ``bucket_start``."""
    return F.concat(format_stamp(bucket_start), F.lit(SAMPLE_SUFFIX))


def sequence_buckets(groups: DataFrame, deployments: DataFrame, step_settings: DataFrame) -> DataFrame:
    """Per grouped sequence: its label, the project's start and the group's valid step.

    One row per sequence, so the frame table joins against it once.
    """
    starts = deployments.select("project", "start_at")
    steps = valid_steps(step_settings).select("project", "config_label", "step_hours", "step_us")
    return groups.join(starts, "project").join(steps, ["project", "config_label"])


def resample_frames(
    frames: DataFrame, groups: DataFrame, deployments: DataFrame, step_settings: DataFrame
) -> DataFrame:
    """Assign every frame of a grouped sequence with a valid step to its time bucket.

    Keeps ``payload`` and ``seq_id`` so that merged logs can be written from the same rows.
    """
    seqs = sequence_buckets(groups, deployments, step_settings).select(
        "project", "rel_path", "config_index", "config_label", "start_at", "step_us"
    )
    placed = frames.join(seqs, ["project", "rel_path"])
    placed = placed.withColumn("bucket_index", bucket_index(F.col("ts"), F.col("start_at"), F.col("step_us")))
    placed = placed.withColumn(
        "bucket_start", add_micros(F.col("start_at"), F.col("bucket_index") * F.col("step_us"))
    ).withColumn("sample", sample_name(F.col("bucket_start")))
    return placed.select(
        "project", "config_label", "config_index", "rel_path", "seq_id", "line_no", "token", "ts", "payload",
        "bucket_index", "bucket_start", "sample",
    )


RESAMPLE_COLUMNS = [
    "project", "config_label", "rel_path", "line_no", "token", "ts", "bucket_index", "bucket_start", "sample",
]


def sample_summary(sample_frames: DataFrame) -> DataFrame:
    """Per sample: folder name, frame count, last image number and the first frame in file order.

    Frames are first counted per log and sample.  That aggregate holds only numbers, so Spark hashes the
    frames instead of sorting them; the first token is written again from its time and length.
    """
    keys = ["project", "config_label", "bucket_index", "bucket_start"]
    per_log = sample_frames.groupBy(*keys, "rel_path").agg(
        F.count("*").alias("_frames"),
        F.min_by("ts", "line_no").alias("_ts"),
        F.min_by(F.length("token"), "line_no").alias("_length"),
    )
    agg = per_log.groupBy(*keys).agg(
        F.sum("_frames").alias("n_frames"), F.min_by(F.struct("_ts", "_length"), "rel_path").alias("_first")
    )
    return agg.select(
        *keys, sample_name(F.col("bucket_start")).alias("filename"), "n_frames",
        (F.col("n_frames") - 1).alias("endimg"), write_token(F.col("_first._ts"), F.col("_first._length")).alias("first_token"),
    ).withColumn("sampledatetime", second_key(F.col("first_token")))


def bucket_counts(summary: DataFrame) -> DataFrame:
    """Non-empty buckets, frames and first and last bucket start per group, from the sample summary."""
    return summary.groupBy("project", "config_label").agg(
        F.count("*").alias("n_buckets"),
        F.sum("n_frames").alias("n_frames"),
        F.min("bucket_start").alias("first_bucket_start"),
        F.max("bucket_start").alias("last_bucket_start"),
    )


def sample_counts(summary: DataFrame) -> DataFrame:
    """Frame count per sample with its bucket start."""
    return summary.select("project", "config_label", "bucket_index", "bucket_start", "n_frames")


def step_sweep(
    frames: DataFrame, groups: DataFrame, deployments: DataFrame, hours=DEFAULT_SWEEP_HOURS
) -> DataFrame:
    """Samples and frames per sample each group would have under each candidate step.

    Frames are first counted per bucket of the greatest common divisor of the candidate steps;
    truncated division composes, so each candidate's buckets roll up from those counts and only
    the small count table is multiplied by the number of candidates.
    """
    micros = [int(h * MICROS_PER_HOUR) for h in hours]
    if not micros or min(micros) < MIN_STEP_MICROS:
        raise ValueError("every candidate step must be at least one second")
    base = reduce(gcd, micros)
    starts = deployments.select("project", "start_at")
    seqs = groups.select("project", "rel_path", "config_label").join(starts, "project")
    placed = frames.select("project", "rel_path", "ts").join(seqs, ["project", "rel_path"])
    fine = placed.groupBy(
        "project", "config_label", bucket_index(F.col("ts"), F.col("start_at"), F.lit(base)).alias("_fine")
    ).agg(F.count("*").alias("_n"))
    candidates = F.array(*[F.struct(F.lit(float(h)).alias("step_hours"), F.lit(m // base).alias("ratio"))
                           for h, m in zip(hours, micros)])
    swept = fine.select("project", "config_label", "_fine", "_n", F.explode(candidates).alias("c"))
    coarse = F.when(F.col("_fine") >= 0, F.floor(F.col("_fine") / F.col("c.ratio"))).otherwise(
        -F.floor(-F.col("_fine") / F.col("c.ratio"))
    )
    per_bucket = swept.groupBy("project", "config_label", F.col("c.step_hours").alias("step_hours"), coarse.alias("_b")).agg(
        F.sum("_n").alias("_frames")
    )
    return per_bucket.groupBy("project", "config_label", "step_hours").agg(
        F.count("*").alias("n_samples"),
        F.min("_frames").alias("min_frames"),
        F.max("_frames").alias("max_frames"),
        (F.sum("_frames") / F.count("*")).alias("mean_frames"),
    )


def frames_per_day(sample_frames: DataFrame) -> DataFrame:
    """Frames, sequences and samples per group and calendar day of the frame time."""
    return sample_frames.groupBy("project", "config_label", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_frames"),
        F.countDistinct("rel_path").alias("n_sequences"),
        F.countDistinct("bucket_index").alias("n_samples"),
    )


def sample_frame_rate(sample_frames: DataFrame, step_settings: DataFrame) -> DataFrame:
    """Frame count, time span, frames per hour of step and fill ratio per sample."""
    per_sample = sample_frames.groupBy("project", "config_label", "sample").agg(
        F.count("*").alias("n_frames"), seconds_between(F.min("ts"), F.max("ts")).alias("span_s")
    )
    steps = valid_steps(step_settings).select("project", "config_label", "step_hours")
    joined = per_sample.join(steps, ["project", "config_label"])
    return joined.select(
        "project", "config_label", "sample", "n_frames", "span_s",
        (F.col("n_frames") / F.col("step_hours")).alias("frames_per_hour"),
        (F.col("span_s") / (F.col("step_hours") * 3600.0)).alias("fill"),
    )


def recording_gaps(sample_frames: DataFrame, gap_s: float = 3600.0) -> DataFrame:
    """Consecutive frames of a group's merged stream, ordered by time, further apart than ``gap_s``."""
    order = ["ts", "rel_path", "line_no"]
    frames = sample_frames.select("project", "config_label", "rel_path", "line_no", "ts")
    with_prev = previous_value(
        frames, ["project", "config_label"], order, "ts", F.date_trunc(FRAME_CHUNK, F.col("ts")), "_prev_ts"
    )
    gaps = with_prev.withColumn("gap_s_observed", seconds_between(F.col("_prev_ts"), F.col("ts")))
    return gaps.filter(F.col("gap_s_observed") > gap_s).select(
        "project", "config_label", F.col("_prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
        "gap_s_observed", F.col("rel_path").alias("after_rel_path"),
    )


def sequence_durations(frames: DataFrame) -> DataFrame:
    """First and last frame time, frame count, duration and start lag per log."""
    agg = frames.groupBy("project", "rel_path", "seq_id").agg(
        F.count("*").alias("n_frames"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return agg.select(
        "project", "rel_path", "seq_id", "n_frames", "first_ts", "last_ts",
        seconds_between(F.col("first_ts"), F.col("last_ts")).alias("duration_s"),
        seconds_between(stamp_to_ts(F.col("seq_id")), F.col("first_ts")).alias("lag_s"),
    )


def duplicate_frame_lines(frames: DataFrame) -> DataFrame:
    """Frame lines (token and payload) that occur more than once in the same log."""
    agg = frames.groupBy("project", "rel_path", "token", "payload").agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )
    return agg.filter(F.col("n_lines") > 1)


def frame_intervals(frames: DataFrame, groups: DataFrame) -> DataFrame:
    """Seconds between consecutive frames of one log in line order, for grouped sequences.

    The window is per log, and a log holds at most a few thousand frames.
    """
    grouped = frames.select("project", "rel_path", "line_no", "ts").join(
        groups.select("project", "rel_path", "config_label"), ["project", "rel_path"]
    )
    in_log = Window.partitionBy("project", "rel_path").orderBy("line_no")
    prev = F.lag("ts").over(in_log)
    return grouped.select("project", "config_label", seconds_between(prev, F.col("ts")).alias("interval_s")).filter(
        F.col("interval_s").isNotNull()
    )
