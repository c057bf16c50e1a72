"""Sequence logs: catalog, winning deliveries, frame rows, settings lines and headers.

A sequence log is a delivered file whose path ends ``_data.txt`` inside a download day folder.
When a path arrives in several deliveries, the earliest by (download, day) wins everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moorspark.functions.headers import migrate_acq_line
from moorspark.functions.settings import ACQ_FIELDS
from moorspark.functions.text import (
    is_blank,
    last_stamp,
    line_at,
    split_lines,
    stamp_to_ts,
    starts_with_ci,
    token_to_ts,
)

LOG_SUFFIX = "_data.txt"


def is_sequence_log(rel_path: Column, day: Column) -> Column:
    """A log is a ``*_data.txt`` file (case matters) inside a day folder."""
    return rel_path.endswith(LOG_SUFFIX) & day.isNotNull()


def with_stamp(df: DataFrame) -> DataFrame:
    """Add ``seq_id``, the last stamp in ``rel_path``, and ``seq_start``, its time."""
    return df.withColumn("seq_id", last_stamp(F.col("rel_path"))).withColumn(
        "seq_start", stamp_to_ts(F.col("seq_id"))
    )


def scan_sequences(log_files: DataFrame) -> DataFrame:
    """One row per delivered sequence log with its first delivery and recording start.

    Reads only path columns; the aggregation combines repeats before the shuffle.
    """
    logs = log_files.select("project", "download", "day", "rel_path").filter(
        is_sequence_log(F.col("rel_path"), F.col("day"))
    )
    first = logs.groupBy("project", "rel_path").agg(F.min(F.struct("download", "day")).alias("first"))
    return with_stamp(first.select("project", "rel_path", "first.download", "first.day")).select(
        "project", "rel_path", "download", "day", "seq_id", "seq_start"
    )


def winning_logs(log_files: DataFrame) -> DataFrame:
    """Each sequence log once, with the content of its earliest delivery.

    A single shuffle on (project, rel_path) brings a path's deliveries together; a path has only a
    few deliveries, so no key is hot.
    """
    logs = log_files.filter(is_sequence_log(F.col("rel_path"), F.col("day")))
    first = Window.partitionBy("project", "rel_path").orderBy("download", "day")
    winners = logs.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1).drop("_rank")
    return with_stamp(winners)


def stamped_logs(log_files: DataFrame) -> DataFrame:
    """Winning logs whose path gives a valid recording start."""
    return winning_logs(log_files).filter(F.col("seq_start").isNotNull())


def is_2023_layout(lines: Column) -> Column:
    """The 2023 layout puts the ACQ line directly after the HW line."""
    return F.coalesce(starts_with_ci(line_at(lines, 1), "ACQ"), F.lit(False))


def log_lines(logs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The lines of each log that later steps need, exploded once with their positions.

    Keeps non-blank lines at frame positions (after lines 0-1 in the 2023 layout, else lines 0-3)
    and every line containing ``ACQ_CONF`` in any case, flagged ``is_frame`` and ``is_acq``.  Frames
    and settings both derive from this one pass over the log text.
    """
    keep = ["project", "rel_path", "seq_id", "seq_start", *(carry or [])]
    with_lines = logs.select(*keep, split_lines(F.col("content")).alias("_lines"))
    exploded = with_lines.select(
        *keep, is_2023_layout(F.col("_lines")).alias("is_2023"), F.posexplode("_lines").alias("_pos", "line")
    )
    start = F.when(F.col("is_2023"), F.lit(2)).otherwise(F.lit(4))
    flagged = exploded.select(
        *keep, "is_2023", F.col("_pos").cast("long").alias("line_no"), "line",
        ((F.col("_pos") >= start) & ~is_blank(F.col("line"))).alias("is_frame"),
        F.lower(F.col("line")).contains("acq_conf").alias("is_acq"),
    )
    return flagged.filter(F.col("is_frame") | F.col("is_acq"))


def parse_frame_lines(lines: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Frame-position lines of ``log_lines`` parsed into token, payload and time; ``ok`` marks good ones."""
    keep = ["project", "rel_path", "seq_id", *(carry or [])]
    exploded = lines.filter(F.col("is_frame")).select(*keep, "line_no", "line")
    comma = F.instr(F.col("line"), ",")
    token = F.when(comma > 0, F.substring_index(F.col("line"), ",", 1))
    payload = F.when(comma > 0, F.col("line").substr(comma + 1, F.length(F.col("line"))))
    parsed = exploded.withColumn("token", token).withColumn("payload", payload)
    parsed = parsed.withColumn("ts", token_to_ts(F.col("token")))
    return parsed.withColumn("ok", F.col("ts").isNotNull())


def frame_lines(logs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every non-blank line at a frame position of the given logs, parsed; ``ok`` marks good frames."""
    return parse_frame_lines(log_lines(logs, carry), carry)


def parse_frames(logs: DataFrame) -> DataFrame:
    """Frame rows of the given logs, keeping file order through ``line_no``."""
    return frame_lines(logs).filter(F.col("ok")).select(
        "project", "rel_path", "seq_id", "line_no", "token", "ts", "payload"
    )


def scan_frames(log_files: DataFrame) -> DataFrame:
    """Every good frame line of every stamped sequence log, from its winning delivery."""
    return parse_frames(stamped_logs(log_files))


def settings_rows(lines: DataFrame) -> DataFrame:
    """Settings lines of ``log_lines`` split into the 23 fields; 2023-layout lines rewritten first.

    Empty and missing fields are null; values stay text as written.
    """
    acq = lines.filter(F.col("is_acq"))
    line = F.when(F.col("is_2023"), migrate_acq_line(F.col("line"))).otherwise(F.col("line"))
    rows = acq.select("project", "rel_path", "seq_id", "seq_start", "line_no", F.split(line, ",").alias("_f"))
    fields = [F.nullif(F.try_element_at(F.col("_f"), F.lit(i + 1)), F.lit("")).alias(name)
              for i, name in enumerate(ACQ_FIELDS)]
    return rows.select("project", "rel_path", "seq_id", "seq_start", "line_no", *fields)


def acq_rows(logs: DataFrame) -> DataFrame:
    """One row per line containing ``ACQ_CONF`` in any case, split into the 23 setting fields."""
    return settings_rows(log_lines(logs))


def scan_acq_config(log_files: DataFrame) -> DataFrame:
    """Settings lines of every stamped sequence log as 23 named text fields."""
    return acq_rows(stamped_logs(log_files))


def _last_matching(lines: Column, predicate) -> Column:
    return F.coalesce(F.try_element_at(F.filter(lines, predicate), F.lit(-1)), F.lit(""))


def header_values(content: Column) -> dict[str, Column]:
    """HW line, ACQ line, separator line, layout and line count of a log's text, by name."""
    lines = split_lines(content)
    layout = (
        F.when(is_2023_layout(lines), F.lit("2023"))
        .when(F.coalesce(starts_with_ci(line_at(lines, 2), "ACQ"), F.lit(False)), F.lit("2021"))
        .otherwise(F.lit("other"))
    )
    return {
        "hw": _last_matching(lines, lambda x: starts_with_ci(x, "HW")),
        "acq": _last_matching(lines, lambda x: starts_with_ci(x, "ACQ")),
        "sep": _last_matching(
            lines, lambda x: ~starts_with_ci(x, "HW") & ~starts_with_ci(x, "ACQ") & x.contains(";")
        ),
        "layout": layout,
        "n_lines": F.size(lines).cast("long"),
    }


def header_columns(content: Column) -> list[Column]:
    """``header_values`` as named columns."""
    return [value.alias(name) for name, value in header_values(content).items()]


def extract_headers(log_files: DataFrame) -> DataFrame:
    """HW, ACQ and separator lines of every sequence log, stamped or not, and its layout."""
    return winning_logs(log_files).select("project", "rel_path", *header_columns(F.col("content")))
