"""The re-sampling job: group, merge, write samples, place images and report, for all projects.

``run_resample`` plans every output file as rows (path, expected size, sample), compares the plan
with what the output folder already holds, and writes only what is missing or incomplete.  A
first run therefore writes everything, and a restarted run finishes exactly as an uninterrupted
one: a sample whose files are not all present with their planned sizes is rewritten whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorspark.functions.headers import migrate_acq_line, migrate_hw_line
from moorspark.operators import configs, ingest
from moorspark.operators.ordered import running_count
from moorspark.operators.quarantine import quarantine_rejects
from moorspark.operators.vignettes import images_per_sample, match_vignettes_substring, unmatched_samples
from moorspark.plans.views import Views
from moorspark.session import write_and_reload
from moorspark.sinks.files import list_files, write_blob_files, write_line_files
from moorspark.sources import images
from moorspark.sources.logs import header_values

SAMPLE_KEY = ["project", "config_label", "sample"]
# Folder below the output root that holds the written files; tables and reports sit beside it.
FILES = "files"
# What a run placed and copied, with its sources; a later update compares its own plan with these.
PLACEMENTS, ROUTES = "tables/placements", "tables/routes"
RESULT_COLUMNS = ["project", "config_label", "sample", "bucket_start", "n_frames", "n_sequences", "n_images"]


def header_sources(groups: DataFrame) -> DataFrame:
    """Per group, the sequence whose header the merged logs carry: the second by path, or the only one.

    Two small aggregations find the two least paths, so no window spans a whole group.
    """
    first = groups.groupBy("project", "config_label").agg(F.min("rel_path").alias("_first"))
    rest = groups.join(first, ["project", "config_label"]).filter(F.col("rel_path") > F.col("_first"))
    second = rest.groupBy("project", "config_label").agg(F.min("rel_path").alias("_second"))
    both = first.join(second, ["project", "config_label"], "left")
    return both.select("project", "config_label", F.coalesce("_second", "_first").alias("rel_path"))


def merged_headers(views: Views) -> DataFrame:
    """The three header lines of each group's merged logs, in the 2021 layout.

    The HW and ACQ lines are the source log's last lines starting with ``HW`` and ``ACQ`` in any
    case, as ``extract_headers`` finds them, migrated when the log has the 2023 layout.  The sequence
    table names the delivery of each source log, so only the text of those few logs is looked at.
    """
    delivered = views.sequences.select("project", "rel_path", "download", "day")
    sources = header_sources(views.groups).join(delivered, ["project", "rel_path"])
    keys = ["project", "download", "day", "rel_path"]
    logs = views.t.log_files.join(sources, keys).dropDuplicates([*keys, "config_label"])
    heads = header_values(F.col("content"))
    modern = heads["layout"] == "2023"
    hw = F.when(modern, migrate_hw_line(heads["hw"])).otherwise(heads["hw"])
    acq = F.when(modern, migrate_acq_line(heads["acq"])).otherwise(heads["acq"])
    return logs.select("project", "config_label", hw.alias("hw"), acq.alias("acq"))


def sample_path() -> F.Column:
    """``raw_<label>/<sample>/<sample>_data.txt`` within the project."""
    return F.concat(
        F.lit("raw_"), F.col("config_label"), F.lit("/"), F.col("sample"), F.lit("/"), F.col("sample"),
        F.lit("_data.txt"),
    )


def write_samples_lines(views: Views) -> DataFrame:
    """Lines of every merged log: header, then a blank line and the original text of each frame.

    The k-th frame of a sample in (rel_path, line_no) order is line 4 + 2k; a sample with N frames
    has 3 + 2N lines.  A sample is a time bucket and may be very large, so frames are numbered
    within each of its logs and offset by the frame counts of the sample's earlier logs.
    """
    frames = views.sample_frames.withColumn("_frame", F.lit(True))
    counted = running_count(
        frames, ["project", "config_label", "bucket_index"], ["rel_path", "line_no"], "_frame", F.col("rel_path"), "_n"
    )
    ranked = counted.select(
        *SAMPLE_KEY, (F.col("_n") - 1).cast("long").alias("_k"),
        F.concat(F.col("token"), F.lit(","), F.col("payload")).alias("_text"),
    )
    body = ranked.select(
        *SAMPLE_KEY,
        F.explode(F.array(
            F.struct((F.col("_k") * 2 + 3).alias("line_no"), F.lit("").alias("line")),
            F.struct((F.col("_k") * 2 + 4).alias("line_no"), F.col("_text").alias("line")),
        )).alias("l"),
    ).select(*SAMPLE_KEY, "l.line_no", "l.line")
    samples = frames.select(*SAMPLE_KEY).distinct()
    heads = samples.join(merged_headers(views), ["project", "config_label"]).select(
        *SAMPLE_KEY,
        F.explode(F.array(
            F.struct(F.lit(0).cast("long").alias("line_no"), F.col("hw").alias("line")),
            F.struct(F.lit(1).cast("long").alias("line_no"), F.lit("").alias("line")),
            F.struct(F.lit(2).cast("long").alias("line_no"), F.col("acq").alias("line")),
        )).alias("l"),
    ).select(*SAMPLE_KEY, "l.line_no", "l.line")
    lines = heads.unionByName(body)
    return lines.select(*SAMPLE_KEY, sample_path().alias("path"), "line_no", "line")


def sample_log_bytes(views: Views) -> DataFrame:
    """Size of each sample's merged log as ``log_bytes``.

    A merged log has three header lines, and a blank line and the original text for each frame; all end in one
    line feed.  So frame sizes add up without laying the lines out.
    """
    frame = F.octet_length("token") + F.octet_length("payload") + 3
    body = views.sample_frames.groupBy(*SAMPLE_KEY).agg(F.sum(frame).alias("_body"))
    heads = merged_headers(views).select(
        "project", "config_label", (F.octet_length("hw") + F.octet_length("acq") + 3).alias("_head")
    )
    return body.join(heads, ["project", "config_label"]).select(*SAMPLE_KEY, (F.col("_head") + F.col("_body")).cast("long").alias("log_bytes"))


def sample_image_bytes(views: Views) -> DataFrame:
    """Bytes that each sample's merged log and images will take, to size the output before a run."""
    images = images_per_sample(views.matches_by_second, views.index, views.summary)
    sized = sample_log_bytes(views).join(images, SAMPLE_KEY)
    return sized.select(*SAMPLE_KEY, "log_bytes", "image_bytes", (F.col("log_bytes") + F.col("image_bytes")).alias("total_bytes"))


def image_placements(views: Views, matches: DataFrame) -> DataFrame:
    """Each matched image's target in its sample's ``1/`` folder, with its source location."""
    where = views.index.select("project", "rel_path", "download", "day", "archive_path", "length")
    placed = matches.join(where, ["project", "rel_path"])
    return placed.select(
        *SAMPLE_KEY, "rel_path", "download", "day", "archive_path", "length",
        F.concat(F.lit("raw_"), F.col("config_label"), F.lit("/"), F.col("target")).alias("path"),
    )


def placement_bytes(views: Views, placements: DataFrame) -> DataFrame:
    """Bytes of the placed images: loose files by path, members only from the archives needed.

    Repeated rows of a delivery are dropped by the keys of the join, which needs no further shuffle.
    """
    keys = ["project", "download", "day", "rel_path"]
    loose = placements.filter(F.col("archive_path").isNull()).join(
        views.t.image_files.select("project", "download", "day", "rel_path", F.col("content").alias("data")),
        keys,
    ).dropDuplicates([*keys, "path"])
    wanted = placements.filter(F.col("archive_path").isNotNull())
    archives = views.t.image_files.join(
        wanted.select("project", "download", "day", F.col("archive_path").alias("rel_path")).distinct(),
        keys, "left_semi",
    )
    members = images.archive_members(archives, keep_bytes=True).filter(F.col("readable")).select(
        *keys, "archive_path", F.col("content").alias("data")
    )
    packed = wanted.join(members, [*keys, "archive_path"]).dropDuplicates([*keys, "archive_path", "path"])
    cols = ["project", "path", "data", *SAMPLE_KEY[1:]]
    return loose.select(*cols).unionByName(packed.select(*cols))


def sequence_copies(views: Views, routes: DataFrame) -> DataFrame:
    """Routed copies of grouped sequences' files (``target`` and source), with their bytes."""
    logs = views.t.log_files.select(
        "project", "download", "day", "rel_path", F.lit("log").alias("kind"), F.col("content").cast("binary").alias("data")
    )
    imgs = views.t.image_files.select(
        "project", "download", "day", "rel_path", F.lit("image").alias("kind"), F.col("content").alias("data")
    )
    keys = ["project", "download", "day", "rel_path", "kind"]
    with_bytes = routes.join(logs.unionByName(imgs), keys).dropDuplicates([*keys, "target"])
    return with_bytes.select("project", F.col("target").alias("path"), "data", "length")


def in_project(df: DataFrame) -> DataFrame:
    return df.withColumn("path", F.concat(F.col("project"), F.lit("/"), F.col("path")))


def sample_results(views: Views) -> DataFrame:
    """One row per sample: bucket start, frames, sequences and images placed."""
    per_sample = views.sample_frames.groupBy(*SAMPLE_KEY).agg(
        F.min("bucket_start").alias("bucket_start"),
        F.count("*").alias("n_frames"),
        F.countDistinct("rel_path").alias("n_sequences"),
    )
    placed = views.matches_by_second.groupBy(*SAMPLE_KEY).agg(F.countDistinct("rel_path").alias("n_images"))
    joined = per_sample.join(placed, SAMPLE_KEY, "left")
    return joined.select(*RESULT_COLUMNS[:-1], F.coalesce("n_images", F.lit(0)).cast("long").alias("n_images"))


def place_images(views: Views, out_root: str) -> DataFrame:
    """Copy every image into the folder of each sample whose frame tokens its path contains.

    Writes ``<project>/raw_<label>/<sample>/1/<image name>`` below ``files/`` and returns one row per file
    with the SHA-256 of its bytes.  Of several images for one path, the last by ``rel_path`` is placed.
    Archives that cannot be read are listed in ``reports/bad_archives``.
    """
    matches = match_vignettes_substring(views.index, views.sample_frames)
    last = matches.groupBy(*SAMPLE_KEY, "target").agg(F.max("rel_path").alias("rel_path"))
    placed = write_and_reload(image_placements(views, last), f"{out_root}/tables/placements")
    written = write_and_reload(
        write_blob_files(in_project(placement_bytes(views, placed)), f"{out_root}/{FILES}"), f"{out_root}/reports/written_images"
    )
    views.bad_archives.write.mode("overwrite").parquet(f"{out_root}/reports/bad_archives")
    file = F.concat(F.col("project"), F.lit("/"), placed["path"])
    return placed.join(written.select(F.col("path").alias("_file"), "bytes", "sha256"), file == F.col("_file")).select(
        "project", "path", "config_label", "sample", F.col("rel_path").alias("source_path"), "archive_path",
        F.col("bytes").alias("length"), "sha256",
    )


def run_resample(views: Views, out_root: str, resume: bool = False, persist: bool = True) -> DataFrame:
    """Run the whole re-sampling job into ``out_root``; return one row per sample.

    Writes, below ``files/``, ``<project>/raw_<label>/<seq>_UsedForMerge/...`` copies and merged
    logs and images under ``<project>/raw_<label>/<sample>/``; the reports time_coverage,
    config_drift, rejects and unmatched_samples go as Parquet under ``reports/``.  With ``resume``,
    files already present with their planned size are kept and only incomplete samples are written
    again; the set of incomplete samples is fixed once, before anything is written.
    """
    if persist:
        views = views.persisted(f"{out_root}/tables")
    lines = in_project(write_samples_lines(views))
    placements = write_and_reload(in_project(image_placements(views, views.matches_by_second)), f"{out_root}/{PLACEMENTS}")
    routes = write_and_reload(ingest.route_sequences(views.flat, views.groups), f"{out_root}/{ROUTES}")
    copies = in_project(sequence_copies(views, routes))

    files_root = f"{out_root}/{FILES}"
    if resume:
        planned_logs = in_project(sample_log_bytes(views).select(*SAMPLE_KEY, sample_path().alias("path"), F.col("log_bytes").alias("length")))
        planned = planned_logs.unionByName(placements.select(*SAMPLE_KEY, "path", "length"))
        routed = routes.select("project", F.col("target").alias("path"))
        paths = planned.select("path").unionByName(in_project(routed).select("path"))
        folders = paths.select(F.regexp_replace("path", "/[^/]*$", "").alias("folder"))
        existing = write_and_reload(
            list_files(folders, files_root).withColumnRenamed("length", "_held"), f"{out_root}/tables/existing"
        )
        status = planned.join(existing, "path", "left").withColumn(
            "_done", F.coalesce(F.col("_held") == F.col("length"), F.lit(False))
        )
        incomplete = status.groupBy(*SAMPLE_KEY).agg(F.min(F.col("_done").cast("int")).alias("_all")).filter(
            F.col("_all") == 0
        ).select(*SAMPLE_KEY)
        incomplete = write_and_reload(incomplete, f"{out_root}/tables/incomplete")
        lines = lines.join(incomplete, SAMPLE_KEY, "left_semi")
        placements = placements.join(incomplete, SAMPLE_KEY, "left_semi")
        held = existing.select("path", "_held")
        copies = copies.join(held, "path", "left").filter(
            F.col("_held").isNull() | (F.col("_held") != F.col("length"))
        ).drop("_held")

    write_blob_files(copies.select("path", "data"), files_root).write.mode("overwrite").parquet(
        f"{out_root}/reports/written_copies"
    )
    write_line_files(lines, files_root).write.mode("overwrite").parquet(f"{out_root}/reports/written_samples")
    write_blob_files(placement_bytes(views, placements), files_root).write.mode("overwrite").parquet(
        f"{out_root}/reports/written_images"
    )
    return write_reports(views, out_root)


def write_reports(views: Views, out_root: str) -> DataFrame:
    """Write the reports of a run below ``<out_root>/reports`` and return its samples."""
    reports = {
        "time_coverage": configs.time_coverage(views.sequences),
        "config_drift": configs.config_drift(views.kept, views.acq),
        "rejects": quarantine_rejects(views.winning_logs, views.bad_archives, views.lines),
        "unmatched_samples": unmatched_samples(views.summary, views.matches_by_second),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out_root}/reports/{name}")
    results = sample_results(views)
    results.write.mode("overwrite").parquet(f"{out_root}/reports/samples")
    return results.sparkSession.read.parquet(f"{out_root}/reports/samples")
