"""Sequences and their acquisition settings: start filter, groups, drift and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorspark.functions.settings import ACQ_FIELDS, GROUP_FIELDS, comparable, group_label, settings_key
from moorspark.operators.ordered import previous_value, running_count

# Ordered work over a project's sequences runs per day of seq_start, stitched across days.
SEQUENCE_CHUNK = "day"


def time_coverage(sequences: DataFrame) -> DataFrame:
    """Earliest and latest recording start per project, before any start filter."""
    stamped = sequences.filter(F.col("seq_start").isNotNull())
    return stamped.groupBy("project").agg(
        F.substring(F.min("seq_start").cast("string"), 1, 19).alias("first_start"),
        F.substring(F.max("seq_start").cast("string"), 1, 19).alias("last_start"),
        F.count("*").alias("n_sequences"),
    )


def filter_after_start(sequences: DataFrame, deployments: DataFrame) -> DataFrame:
    """Sequences that start strictly after their project's deployment start.

    A sequence starting at or before ``start_at`` is dropped whole, whatever its frames' times.
    Projects without a deployment row keep nothing.
    """
    starts = deployments.select("project", "start_at")
    kept = sequences.filter(F.col("seq_start").isNotNull()).join(starts, "project")
    return kept.filter(F.col("seq_start") > F.col("start_at")).select("project", "rel_path", "seq_id", "seq_start")


def last_settings(acq: DataFrame) -> DataFrame:
    """Per sequence, the settings row with the greatest ``line_no``."""
    row = F.struct(*ACQ_FIELDS)
    last = acq.groupBy("project", "rel_path").agg(F.max_by(row, "line_no").alias("s"))
    return last.select("project", "rel_path", *[F.col("s." + name).alias(name) for name in ACQ_FIELDS])


def kept_settings(kept: DataFrame, acq: DataFrame) -> DataFrame:
    """Kept sequences joined with their last settings row; sequences without one are left out."""
    return kept.join(last_settings(acq), ["project", "rel_path"])


def config_groups(kept: DataFrame, acq: DataFrame) -> DataFrame:
    """Label each distinct settings tuple a, b, ... by first appearance per project.

    Sequences are reduced to distinct tuples first, so the numbering window sees one row per group;
    the labels then join back to the sequences on (project, tuple).
    """
    seqs = kept_settings(kept, acq).withColumn("_key", settings_key())
    groups = seqs.groupBy("project", "_key").agg(F.min(F.struct("seq_start", "rel_path")).alias("_first"))
    numbering = Window.partitionBy("project").orderBy("_first")
    groups = groups.select(
        "project", "_key", (F.row_number().over(numbering) - 1).cast("int").alias("config_index")
    ).withColumn("config_label", group_label(F.col("config_index")))
    return seqs.join(groups, ["project", "_key"]).select(
        "project", "rel_path", "seq_id", "seq_start", "config_index", "config_label"
    )


def config_drift(kept: DataFrame, acq: DataFrame) -> DataFrame:
    """Settings with more than one non-null value among a project's kept sequences, per sequence.

    Distinct values exceed one exactly when the least and greatest comparison keys differ, which
    aggregates map-side without collecting value sets.
    """
    seqs = kept_settings(kept, acq)
    long = seqs.select(
        "project", "rel_path", "seq_id",
        F.explode(F.array(*[F.struct(F.lit(name).alias("setting"), F.col(name).alias("value"))
                            for name in GROUP_FIELDS])).alias("kv"),
    ).select("project", "rel_path", "seq_id", "kv.setting", "kv.value").filter(F.col("value").isNotNull())
    long = long.withColumn("_key", comparable(F.col("value")))
    drifting = long.groupBy("project", "setting").agg(
        (F.min("_key") != F.max("_key")).alias("_drifts")
    ).filter("_drifts").drop("_drifts")
    return long.join(drifting, ["project", "setting"], "left_semi").select(
        "project", "setting", "rel_path", "seq_id", "value"
    )


def _with_previous_label(groups: DataFrame) -> DataFrame:
    return previous_value(
        groups, ["project"], ["seq_start", "rel_path"], "config_label",
        F.date_trunc(SEQUENCE_CHUNK, F.col("seq_start")), "prev_label",
    )


def settings_change_points(groups: DataFrame) -> DataFrame:
    """Kept sequences whose group differs from the previous sequence's; each project's first is included."""
    marked = _with_previous_label(groups)
    changed = F.col("prev_label").isNull() | (F.col("prev_label") != F.col("config_label"))
    return marked.filter(changed).select("project", "rel_path", "seq_start", "prev_label", "config_label")


def config_runs(groups: DataFrame) -> DataFrame:
    """Maximal blocks of consecutive sequences in one group, numbered from 1 per project."""
    marked = _with_previous_label(groups).withColumn(
        "_starts_run", F.col("prev_label").isNull() | (F.col("prev_label") != F.col("config_label"))
    )
    numbered = running_count(
        marked, ["project"], ["seq_start", "rel_path"], "_starts_run",
        F.date_trunc(SEQUENCE_CHUNK, F.col("seq_start")), "run_no",
    )
    return numbered.groupBy("project", "run_no").agg(
        F.first("config_label").alias("config_label"),
        F.min("seq_start").alias("first_start"),
        F.max("seq_start").alias("last_start"),
        F.count("*").alias("n_sequences"),
    ).select("project", F.col("run_no").cast("long"), "config_label", "first_start", "last_start", "n_sequences")
