"""Configuration files of each project's ``config/`` folder: calibration and cruise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorspark.functions.text import between_equals, decode_text, file_name, numbered, split_lines, strip, to_number

# Calibration keys as written in HW files, tried in this order, with the output column and the
# divisor that converts the value to the metadata unit.
CALIBRATION_KEYS = [
    ("Pixel_Size = ", "pixelsize", 1000.0),
    ("Exp = ", "exp", 1.0),
    ("Image_volume = ", "volimage", 1.0),
    ("Aa = ", "aa", 1_000_000.0),
]
CRUISE_KEY = "acron="
UNKNOWN_CRUISE = "UNKNOWN"


def _is_file(prefix: str) -> Column:
    name = file_name(F.col("rel_path"))
    return name.startswith(prefix) & name.endswith(".txt")


def _lines_of(selected: Column) -> Column:
    """Numbered lines of the selected files; an empty array for the others."""
    return F.when(selected, numbered(split_lines(decode_text(F.col("content"))))).otherwise(
        F.array().cast("array<struct<line_no:bigint,line:string>>")
    )


def scan_calibration(config_files: DataFrame) -> DataFrame:
    """Camera calibration per project from its ``HW*.txt`` files; the last matching line wins.

    Every project with a configuration file gets a row; a key never matched is null.  Lines of
    other files explode to nothing, so one aggregation per project covers all cases.
    """
    rows = config_files.select("project", "rel_path", F.explode_outer(_lines_of(_is_file("HW"))).alias("l"))
    line = strip(F.col("l.line"))
    key = F.lit(None).cast("string")
    for needle, name, _ in reversed(CALIBRATION_KEYS):
        key = F.when(line.contains(needle), F.lit(name)).otherwise(key)
    value = to_number(strip(between_equals(line)))
    rows = rows.select("project", "rel_path", "l.line_no", key.alias("key"), value.alias("value"))
    order = F.struct("rel_path", "line_no")
    aggs = []
    for _, name, divisor in CALIBRATION_KEYS:
        matched = F.col("key") == name
        aggs.append((F.max_by(F.when(matched, F.col("value")), F.when(matched, order)) / divisor).alias(name))
    return rows.groupBy("project").agg(*aggs).select("project", "pixelsize", "exp", "volimage", "aa")


def scan_cruise(config_files: DataFrame, deployments: DataFrame) -> DataFrame:
    """Cruise acronym per project from the last ``acron=`` line of its ``cruise*.txt`` files.

    Projects known only from deployments, or with no such line, get ``UNKNOWN``.
    """
    lines = config_files.select("project", "rel_path", F.explode(_lines_of(_is_file("cruise"))).alias("l"))
    found = lines.filter(F.col("l.line").contains(CRUISE_KEY)).select(
        "project",
        strip(between_equals(F.col("l.line"))).alias("value"),
        F.struct("rel_path", "l.line_no").alias("order"),
    )
    order_type = "struct<rel_path:string,line_no:bigint>"
    known = config_files.select("project").union(deployments.select("project")).select(
        "project", F.lit(None).cast("string").alias("value"), F.lit(None).cast(order_type).alias("order")
    )
    return found.unionByName(known).groupBy("project").agg(
        F.coalesce(F.max_by("value", "order"), F.lit(UNKNOWN_CRUISE)).alias("cruise")
    )
