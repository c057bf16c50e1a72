"""Streaming versions of the ingest, frame, sample-count, redelivery and image-matching jobs.

Each job reads the delivered tables as streams, keeps keyed results with ``KeyedSnapshots`` and
returns the current result once everything available has arrived.  Frames, rejects and
redeliveries are kept per log and the catalog per download entry, so a micro-batch re-parses only
the logs and entries it delivers.  Sample counts and image matches depend on settings labels,
which one new sequence can change for its whole project; they keep small per-file rows (bucket
counts, frame seconds, archive members) and re-label and roll up the touched projects from those,
so no batch re-parses earlier logs or re-opens earlier archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moorspark.functions.text import add_micros, first_part, format_stamp, second_key
from moorspark.operators import configs, ingest, quarantine, resample, vignettes
from moorspark.plans.views import Views
from moorspark.session import write_and_reload
from moorspark.sinks.files import write_blob_files
from moorspark.sources import images
from moorspark.streaming.incremental import KeyedSnapshots, delivery_stream, latest_rows, read_if_written, static_tables
from moorspark.tables import Tables


def _sources(folder: str, tables) -> dict[str, str]:
    return {name: f"{folder.rstrip('/')}/{name}.parquet" for name in tables}


def _frames(t: Tables) -> DataFrame:
    return Views(t).frames


def _rejects(t: Tables) -> DataFrame:
    views = Views(t)
    return quarantine.quarantine_rejects(views.winning_logs, images.bad_archives(t.image_files)).select(
        *quarantine.REJECT_COLUMNS
    )


# Results kept per log.
PER_LOG = ("project", "rel_path")


def frame_ingest(spark: SparkSession, folder: str, out_root: str, files_per_batch: int | None = 1) -> KeyedSnapshots:
    """Parse logs into frames as they arrive; an earlier delivery arriving later replaces a log's rows."""
    job = KeyedSnapshots(out_root, static_tables(spark, folder, ()), _frames, {"rejects": _rejects}, keys=PER_LOG)
    job.run(delivery_stream(spark, _sources(folder, ["log_files"]), files_per_batch))
    return job


ADDED_KEYS = ["project", "entry", "download", "day"]
WRITTEN_SCHEMA = T.StructType([
    *[T.StructField(name, T.StringType()) for name in ("path", "download", "day")], T.StructField("run", T.IntegerType()),
])


def _added_files(t: Tables) -> DataFrame:
    """Files a skip-mode ingest adds to the raw catalog, with their download entry."""
    flat = ingest.flatten_downloads(t.log_files, t.image_files)
    copied = ingest.skip_decisions(flat, t.raw_catalog).filter(F.col("action") == "copied")
    return copied.select(
        "project", "entry", F.col("target_path").alias("rel_path"), "length",
        F.concat(F.col("download"), F.lit("/"), F.col("day")).alias("origin"),
        "download", "day", F.col("rel_path").alias("source"),
    )


def _publish_accepted(job: KeyedSnapshots, spark: SparkSession) -> None:
    """Write the files of the current catalog that are not written yet, each once.

    An earlier delivery may arrive late and take an entry over, so files are written once all that has
    arrived is decided.  A file that an earlier run wrote and that has left the catalog since is not
    removed; ``withdrawn`` lists it.
    """
    now = job.current(spark, columns=[*ADDED_KEYS, "rel_path", "source"])
    now = now.withColumn("path", F.concat(F.col("project"), F.lit("/"), F.col("rel_path")))
    before = read_if_written(spark, f"{job.out}/written", WRITTEN_SCHEMA)
    run = (before.agg(F.max("run")).first()[0] or 0) + 1
    todo = write_and_reload(
        now.join(before, ["path", "download", "day"], "left_anti"), f"{job.out}/planned/run={run}"
    )
    if not todo.isEmpty():
        data = job.stored(todo.select(*job.keys).distinct()).select(
            "project", "download", "day", F.col("rel_path").alias("source"),
            F.coalesce(F.col("text").cast("binary"), F.col("blob")).alias("data"),
        )
        keys = ["project", "download", "day", "source"]
        blobs = todo.select(*keys, "path").join(data, keys).dropDuplicates(keys)
        write_blob_files(blobs, f"{job.out}/files").write.mode("overwrite").parquet(f"{job.out}/reports/written_files")
        todo.select("path", "download", "day").write.mode("overwrite").parquet(f"{job.out}/written/run={run}")
    gone = before.select("path").distinct().join(now, "path", "left_anti")
    gone.write.mode("overwrite").parquet(f"{job.out}/reports/withdrawn")


def ingest_skip_stream(spark: SparkSession, folder: str, out_root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Keep each project's raw catalog current under skip-mode ingest as files stream in."""
    static = static_tables(spark, folder, ("raw_catalog",))
    job = KeyedSnapshots(
        out_root, static, _added_files, keys=("project", "entry"), derived={"entry": first_part(F.col("rel_path"))}
    )
    job.run(delivery_stream(spark, _sources(folder, ["log_files", "image_files"]), files_per_batch))
    _publish_accepted(job, spark)
    existing = ingest.existing_catalog(static["raw_catalog"])
    return job.current(spark, columns=ingest.CATALOG_COLUMNS, plus=existing)


def _log_kept(t: Tables) -> DataFrame:
    return Views(t).kept


def _log_settings(t: Tables) -> DataFrame:
    return Views(t).acq


def _log_buckets(t: Tables) -> DataFrame:
    """Frames of each kept log counted per bucket, for every valid step of its project.

    A project has few distinct steps, so each frame is counted a few times at most; which step
    applies is known only once the project's groups are labelled.
    """
    views = Views(t)
    starts = views.kept.select("project", "rel_path").join(t.deployments.select("project", "start_at"), "project")
    steps = resample.valid_steps(t.step_settings).select("project", "step_us").distinct()
    placed = views.frames.select("project", "rel_path", "ts").join(starts, ["project", "rel_path"]).join(steps, "project")
    index = resample.bucket_index(F.col("ts"), F.col("start_at"), F.col("step_us"))
    counted = placed.groupBy("project", "rel_path", "step_us", index.alias("bucket_index")).agg(
        F.count("*").alias("n_frames"), F.min("start_at").alias("start_at")
    )
    return counted.select(
        "project", "rel_path", "step_us", "bucket_index",
        add_micros(F.col("start_at"), F.col("bucket_index") * F.col("step_us")).alias("bucket_start"), "n_frames",
    )


COUNT_SCHEMA = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("config_label", T.StringType()),
    T.StructField("bucket_index", T.LongType()),
    T.StructField("bucket_start", T.TimestampNTZType()),
    T.StructField("n_frames", T.LongType()),
])


def _roll_up_counts(job: KeyedSnapshots):
    """Per touched project: label its groups from the stored per-log rows and sum their buckets."""

    def roll_up(fresh: DataFrame, tables: Tables, batch_id: int) -> None:
        spark = fresh.sparkSession
        projects = spark.read.parquet(f"{job.out}/touched/batch={batch_id}").select("project").distinct()
        groups = configs.config_groups(
            job.current(spark, "kept", projects=projects), job.current(spark, "settings", projects=projects)
        )
        steps = resample.valid_steps(tables.step_settings).select("project", "config_label", "step_us")
        buckets = job.current(spark, "result", projects=projects)
        counts = (
            buckets.join(groups.select("project", "rel_path", "config_label"), ["project", "rel_path"])
            .join(steps, ["project", "config_label", "step_us"])
            .groupBy("project", "config_label", "bucket_index")
            .agg(F.min("bucket_start").alias("bucket_start"), F.sum("n_frames").cast("long").alias("n_frames"))
        )
        counts.select(*COUNT_SCHEMA.names).write.mode("overwrite").parquet(f"{job.out}/counts/batch={batch_id}")
        projects.write.mode("overwrite").parquet(f"{job.out}/counted/batch={batch_id}")

    return roll_up


def sample_counts_stream(spark: SparkSession, folder: str, out_root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Running frame counts per sample as logs arrive.

    Each arriving log is parsed once into its kept row, settings rows and bucket counts; the
    touched projects are then relabelled and summed from those small per-log rows, so no batch
    re-parses the text of logs that arrived before.
    """
    static = static_tables(spark, folder, ("deployments", "step_settings"))
    job = KeyedSnapshots(
        out_root, static, _log_buckets, {"kept": _log_kept, "settings": _log_settings}, keys=PER_LOG
    )
    job.on_batch = _roll_up_counts(job)
    job.run(delivery_stream(spark, _sources(folder, ["log_files"]), files_per_batch))
    return latest_rows(spark, f"{job.out}/counts", f"{job.out}/counted", ["project"], COUNT_SCHEMA)


def _late(t: Tables) -> DataFrame:
    return ingest.late_redeliveries(t.log_files)


def late_redeliveries_stream(spark: SparkSession, folder: str, out_root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Logs that arrive again with changed content, flagged as deliveries stream in."""
    job = KeyedSnapshots(out_root, static_tables(spark, folder, ()), _late, keys=PER_LOG)
    job.run(delivery_stream(spark, _sources(folder, ["log_files"]), files_per_batch))
    return job.current(spark)


def _log_seconds(t: Tables) -> DataFrame:
    """Distinct frame seconds of each kept log per bucket, for every valid step of its project."""
    views = Views(t)
    starts = views.kept.select("project", "rel_path").join(t.deployments.select("project", "start_at"), "project")
    steps = resample.valid_steps(t.step_settings).select("project", "step_us").distinct()
    placed = views.frames.select("project", "rel_path", "ts", second_key(F.col("token")).alias("second_key"))
    placed = placed.join(starts, ["project", "rel_path"]).join(steps, "project")
    index = resample.bucket_index(F.col("ts"), F.col("start_at"), F.col("step_us"))
    bucket_start = add_micros(F.col("start_at"), index * F.col("step_us"))
    return placed.select(
        "project", "rel_path", "step_us", index.alias("bucket_index"), bucket_start.alias("bucket_start"), "second_key"
    ).distinct()


def _delivered_images(t: Tables) -> DataFrame:
    """Loose images and readable archive members of each delivered image file, under its path.

    ``rel_path`` is the delivered file and ``path`` the image; an archive is opened once, when it
    arrives.  Which copy of an image wins is decided per project in the roll-up.
    """
    loose = t.image_files.filter(~F.col("rel_path").endswith(".zip")).select(
        "project", "rel_path", "download", "day", F.col("rel_path").alias("path"), "length",
        F.lit("loose").alias("source"), F.lit(None).cast("string").alias("archive_path"),
    )
    members = images.archive_members(t.image_files).filter(F.col("readable")).select(
        "project", F.col("archive_path").alias("rel_path"), "download", "day", F.col("rel_path").alias("path"),
        "length", F.lit("archive").alias("source"), "archive_path",
    )
    return loose.unionByName(members)


MATCH_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in vignettes.MATCH_COLUMNS])


def _roll_up_matches(job: KeyedSnapshots):
    """Per touched project: label its groups, index its images and match them by second."""

    def roll_up(fresh: DataFrame, tables: Tables, batch_id: int) -> None:
        spark = fresh.sparkSession
        projects = spark.read.parquet(f"{job.out}/touched/batch={batch_id}").select("project").distinct()
        groups = configs.config_groups(
            job.current(spark, "kept", projects=projects), job.current(spark, "settings", projects=projects)
        )
        steps = resample.valid_steps(tables.step_settings).select("project", "config_label", "step_us")
        seconds = (
            job.current(spark, "result", projects=projects)
            .join(groups.select("project", "rel_path", "config_label"), ["project", "rel_path"])
            .join(steps, ["project", "config_label", "step_us"])
            .select(
                "project", "config_label",
                F.concat(format_stamp(F.col("bucket_start")), F.lit(resample.SAMPLE_SUFFIX)).alias("sample"),
                F.col("second_key").alias("token"),
            )
        )
        files = job.current(spark, "images", projects=projects).select(
            "project", "download", "day", F.col("path").alias("rel_path"), "length", "source", "archive_path",
            F.lit(None).cast("binary").alias("content"),
        )
        index = images.index_vignettes(images.prefer_members(files))
        matches = vignettes.match_vignettes_by_second(index, seconds)
        matches.select(*MATCH_SCHEMA.names).write.mode("overwrite").parquet(f"{job.out}/matches/batch={batch_id}")
        projects.write.mode("overwrite").parquet(f"{job.out}/matched/batch={batch_id}")

    return roll_up


def vignette_matching_stream(spark: SparkSession, folder: str, out_root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Images placed into samples as images and logs arrive; an early image waits for its frames.

    Each arriving log is parsed once into its kept row, settings rows and frame seconds per bucket,
    and each arriving image file is read once into its images; the touched projects are then
    re-labelled and matched from those rows.
    """
    static = static_tables(spark, folder, ("deployments", "step_settings"))
    job = KeyedSnapshots(
        out_root, static, _log_seconds,
        {"kept": _log_kept, "settings": _log_settings, "images": _delivered_images}, keys=PER_LOG,
    )
    job.on_batch = _roll_up_matches(job)
    job.run(delivery_stream(spark, _sources(folder, ["log_files", "image_files"]), files_per_batch))
    return latest_rows(spark, f"{job.out}/matches", f"{job.out}/matched", ["project"], MATCH_SCHEMA)
