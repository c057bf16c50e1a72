"""The six input tables of a set of deployments, read with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_FILES = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("download", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("download", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

DEPLOYMENTS = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("start_at", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("depth_text", T.StringType()),
    T.StructField("station_text", T.StringType()),
])

STEP_SETTINGS = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("config_label", T.StringType()),
    T.StructField("step_hours", T.DoubleType()),
])

CONFIG_FILES = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

RAW_CATALOG = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "log_files": LOG_FILES,
    "image_files": IMAGE_FILES,
    "deployments": DEPLOYMENTS,
    "step_settings": STEP_SETTINGS,
    "config_files": CONFIG_FILES,
    "raw_catalog": RAW_CATALOG,
}


@dataclass
class Tables:
    """Lazily read input tables; every operator takes what it needs from here."""

    log_files: DataFrame
    image_files: DataFrame
    deployments: DataFrame
    step_settings: DataFrame
    config_files: DataFrame
    raw_catalog: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the six input tables of ``folder``; nothing is scanned until an action runs."""
    return Tables(**{name: read_table(spark, folder, name) for name in SCHEMAS})


def tables_from(spark: SparkSession, **frames: DataFrame) -> Tables:
    """Build ``Tables`` from DataFrames, filling absent tables with empty ones."""
    filled = {}
    for name, schema in SCHEMAS.items():
        filled[name] = frames.get(name) if frames.get(name) is not None else spark.createDataFrame([], schema)
    return Tables(**filled)
