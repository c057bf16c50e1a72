"""Sample metadata: project attributes, the 27-column table and its export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorspark.functions.formatting import export_text
from moorspark.functions.text import format_stamp, strip, to_number

# Values every metadata row carries.
SHIP = "mooring"
SAMPLE_TYPE = "T"
INTEGRATION_TIME = 3600
FIRST_IMAGE = 0

# The 27 metadata columns in file order, with their types.
METADATA_COLUMNS = [
    ("cruise", "string"), ("ship", "string"), ("filename", "string"), ("profileid", "string"),
    ("bottomdepth", "double"), ("ctdrosettefilename", "string"), ("latitude", "double"),
    ("longitude", "double"), ("firstimage", "bigint"), ("volimage", "double"), ("aa", "double"),
    ("exp", "double"), ("dn", "string"), ("winddir", "double"), ("windspeed", "double"),
    ("seastate", "double"), ("nebuloussness", "double"), ("comment", "string"), ("endimg", "bigint"),
    ("yoyo", "string"), ("stationid", "string"), ("sampletype", "string"), ("integrationtime", "bigint"),
    ("argoid", "string"), ("pixelsize", "double"), ("sampledatetime", "string"), ("constantdepth", "double"),
]
# Columns the metadata format has but moorings never fill.
ALWAYS_MISSING = [
    "bottomdepth", "ctdrosettefilename", "dn", "winddir", "windspeed", "seastate", "nebuloussness",
    "comment", "yoyo", "argoid",
]
CALIBRATION_FIELDS = ["pixelsize", "exp", "volimage", "aa"]


def project_attributes(deployments: DataFrame) -> DataFrame:
    """Constant depth and station id per project; the project name wins over typed-in values."""
    name = F.col("project")
    depth_in_name = F.regexp_extract(name, r"_([0-9]+)m$", 1)
    typed_depth = to_number(strip(F.col("depth_text")))
    depth = F.when(depth_in_name != "", depth_in_name.cast("double")).otherwise(typed_depth)
    moored = name.contains("uvp6_sn") & name.endswith("m")
    station = F.when(moored, F.concat(F.lit("Mooring_"), F.substring_index(name, "_", -2))).otherwise(
        F.col("station_text")
    )
    return deployments.select("project", depth.alias("constantdepth"), station.alias("stationid"))


def sample_metadata(
    summary: DataFrame, cruises: DataFrame, deployments: DataFrame, calibration: DataFrame, attributes: DataFrame
) -> DataFrame:
    """The 27-column metadata table, one row per sample, keyed by project and group.

    The project-level tables have one row per project and join as small dimensions.
    """
    rows = (
        summary.join(deployments.select("project", "latitude", "longitude"), "project")
        .join(cruises, "project", "left")
        .join(calibration, "project", "left")
        .join(attributes, "project", "left")
    )
    values = {
        "ship": F.lit(SHIP),
        "profileid": F.concat(F.col("cruise"), F.lit("_"), F.substring(format_stamp(F.col("bucket_start")), 1, 8)),
        "firstimage": F.lit(FIRST_IMAGE).cast("bigint"),
        "sampletype": F.lit(SAMPLE_TYPE),
        "integrationtime": F.lit(INTEGRATION_TIME).cast("bigint"),
    }
    for name in ALWAYS_MISSING:
        values[name] = F.lit(None)
    out = [values.get(name, F.col(name)).cast(kind).alias(name) for name, kind in METADATA_COLUMNS]
    return rows.select("project", "config_label", *out).orderBy("project", "config_label", "sampledatetime", "filename")


def calibration_gaps(
    deployments: DataFrame, calibration: DataFrame, cruises: DataFrame, attributes: DataFrame
) -> DataFrame:
    """(project, field) pairs whose metadata value would be missing."""
    joined = (
        deployments.select("project", "latitude", "longitude")
        .join(calibration, "project", "left")
        .join(cruises, "project", "left")
        .join(attributes, "project", "left")
    )
    checks = [(name, F.col(name).isNull()) for name in CALIBRATION_FIELDS]
    checks.append(("cruise", F.coalesce(F.col("cruise"), F.lit("UNKNOWN")) == "UNKNOWN"))
    checks += [(name, F.col(name).isNull()) for name in ["latitude", "longitude", "constantdepth", "stationid"]]
    flags = F.array(*[F.when(missing, F.lit(name)) for name, missing in checks])
    return joined.select("project", F.explode(flags).alias("field")).filter(F.col("field").isNotNull())


def header_file_name(project):
    """``P_header_R.txt`` for a project named ``P_R`` (split at its first ``_``)."""
    parts = F.split(project, "_", 2)
    return F.concat(
        F.try_element_at(parts, F.lit(1)), F.lit("_header_"),
        F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit("")), F.lit(".txt"),
    )


def metadata_file_lines(metadata: DataFrame, config_label: str | None = "a") -> DataFrame:
    """Lines of each project's metadata export for one group: a header row, then one row per sample.

    Without ``config_label`` every group of a project has a file of its own.
    """
    chosen = metadata if config_label is None else metadata.filter(F.col("config_label") == config_label)
    texts = [
        export_text(F.col(name), kind, whole_without_fraction=(name == "constantdepth"))
        for name, kind in METADATA_COLUMNS
    ]
    in_file = Window.partitionBy("project", "config_label").orderBy("sampledatetime", "filename")
    body = chosen.select(
        "project", "config_label", F.row_number().over(in_file).cast("long").alias("line_no"), F.concat_ws(";", *texts).alias("line")
    )
    header = chosen.select("project", "config_label").distinct().select(
        "project", "config_label", F.lit(0).cast("long").alias("line_no"),
        F.lit(";".join(name for name, _ in METADATA_COLUMNS)).alias("line"),
    )
    lines = body.unionByName(header)
    name = header_file_name(F.col("project")).alias("file_name")
    return lines.select("project", *(["config_label"] if config_label is None else []), name, "line_no", "line")
