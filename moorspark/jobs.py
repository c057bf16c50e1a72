"""One function per job, each taking a session and the folder that holds the input tables.

Every function reads the six tables of ``folder`` (see ``moorspark.tables``) and returns the job's
result as a DataFrame.  Jobs that write files or tables write them below the session's shared
folder (``spark.checkpoint.dir``), in a new subfolder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moorspark.operators import configs, ingest, metadata, migrate, resample, sketches, vignettes
from moorspark.operators import particles, quarantine
from moorspark.plans import batch_run, resample_job, update
from moorspark.plans.views import Views
from moorspark.session import run_folder
from moorspark.sources import images, logs
from moorspark.streaming import jobs as streaming_jobs
from moorspark.tables import load_tables


def _views(spark: SparkSession, folder: str) -> Views:
    return Views(load_tables(spark, folder))


# Sources
def scan_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered sequence log with its first delivery and recording start."""
    return _views(spark, folder).sequences


def scan_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frame rows of every stamped sequence log, in file order."""
    return _views(spark, folder).frames


def scan_acq_config(spark: SparkSession, folder: str) -> DataFrame:
    """Settings lines of every stamped sequence log as 23 text fields."""
    return _views(spark, folder).acq


def scan_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Camera calibration per project."""
    return _views(spark, folder).calibration


def scan_cruise(spark: SparkSession, folder: str) -> DataFrame:
    """Cruise acronym per project, ``UNKNOWN`` when none is given."""
    return _views(spark, folder).cruises


def expand_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Loose images and archive members as one file table."""
    return _views(spark, folder).expanded.select(
        "project", "download", "day", "rel_path", "length", "source", "archive_path"
    )


def index_vignettes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog of vignette images keyed by the second in their name."""
    return _views(spark, folder).index.select(*images.INDEX_COLUMNS)


def extract_headers(spark: SparkSession, folder: str) -> DataFrame:
    """HW, ACQ and separator lines and the layout of every sequence log."""
    return _views(spark, folder).headers


def scan_merged_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged sample logs, then read them back as one row per frame line."""
    views = _views(spark, folder)
    out = run_folder(spark, "merged_logs")
    batch_run.write_merged_logs(views, out)
    return batch_run.read_merged_frames(spark, f"{out}/files")


# Projections and migration
def flatten_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered file mapped to its target path in the raw folder."""
    return _views(spark, folder).flat


def filter_after_start(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences that start strictly after their deployment start."""
    return _views(spark, folder).kept


def project_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Constant depth and station id per project."""
    return _views(spark, folder).attributes


def migrate_hw_header(spark: SparkSession, folder: str) -> DataFrame:
    """HW header lines of 2023-layout logs, before and after migration."""
    return migrate.migrate_hw_header(_views(spark, folder).headers)


def migrate_acq_header(spark: SparkSession, folder: str) -> DataFrame:
    """ACQ header lines of 2023-layout logs, before and after migration."""
    return migrate.migrate_acq_header(_views(spark, folder).headers)


def migrate_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate every delivered 2023-layout log, writing new logs and kept originals."""
    views = _views(spark, folder)
    return batch_run.write_migrated_logs(views, run_folder(spark, "migrate_logs"))


# Joins
def route_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Planned copies of grouped sequences' files into their group folders."""
    views = _views(spark, folder)
    return ingest.route_sequences(views.flat, views.groups).select(*ingest.ROUTE_COLUMNS)


def match_vignettes_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Images matched to samples whose frame tokens their path contains."""
    views = _views(spark, folder)
    return vignettes.match_vignettes_substring(views.index, views.sample_frames)


def match_vignettes_by_second(spark: SparkSession, folder: str) -> DataFrame:
    """Images matched to samples with a frame in the same second."""
    return _views(spark, folder).matches_by_second


def changed_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Planned copies missing from the raw folder or of another size."""
    views = _views(spark, folder)
    return ingest.changed_assets(views.flat, views.t.raw_catalog)


def sample_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The 27-column calibrated metadata table, one row per sample."""
    return _views(spark, folder).metadata


# Aggregations
def time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest sequence start per project."""
    return configs.time_coverage(_views(spark, folder).sequences)


def config_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Settings with more than one value among a project's kept sequences."""
    views = _views(spark, folder)
    return configs.config_drift(views.kept, views.acq)


def bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty buckets and frames per configuration group."""
    return resample.bucket_counts(_views(spark, folder).summary)


def sample_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Folder name, last image number and first frame time per sample."""
    return _views(spark, folder).summary


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files copied and entries skipped per delivery day of a skip-mode ingest."""
    return ingest.ingest_report(_views(spark, folder).skip_decisions)


# Ranking and buckets
def config_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Kept sequences labelled by settings group."""
    return _views(spark, folder).groups


def resample_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept frame assigned to its sample."""
    return _views(spark, folder).sample_frames.select(*resample.RESAMPLE_COLUMNS)


# Set operations
def ingest_downloads_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog after a skip-mode ingest of all downloads; copied files are written."""
    views = _views(spark, folder)
    return batch_run.write_ingest(views, run_folder(spark, "ingest_skip"), "skip")


def ingest_downloads_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog after an overwrite-mode ingest; replaced and new files are written."""
    views = _views(spark, folder)
    return batch_run.write_ingest(views, run_folder(spark, "ingest_overwrite"), "overwrite")


def ingest_downloads_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog rebuilt from the downloads alone; copied files are written."""
    views = _views(spark, folder)
    return batch_run.write_ingest(views, run_folder(spark, "ingest_replace"), "replace")


def ingest_replay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog after each delivery day of a skip-mode replay."""
    views = _views(spark, folder)
    return ingest.ingest_replay_by_day(views.flat, views.t.raw_catalog)


# Sinks and whole jobs
def write_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every merged sample log, after writing the logs."""
    views = _views(spark, folder)
    return batch_run.write_merged_logs(views, run_folder(spark, "write_samples"))


def write_metadata_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each project's metadata file for group ``a``, after writing the files."""
    views = _views(spark, folder)
    return batch_run.write_metadata(views, run_folder(spark, "write_metadata"), "a")


def write_metadata_all_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the metadata files of every project and settings group, after writing the files."""
    views = _views(spark, folder)
    return batch_run.write_all_metadata(views, run_folder(spark, "write_all_metadata"))


def place_images(spark: SparkSession, folder: str) -> DataFrame:
    """Images copied into the samples whose frame tokens their path contains; one row per file."""
    return resample_job.place_images(_views(spark, folder), run_folder(spark, "place_images"))


def resample_projects(spark: SparkSession, folder: str) -> DataFrame:
    """The whole re-sampling job; one row per sample written."""
    views = _views(spark, folder)
    return resample_job.run_resample(views, run_folder(spark, "resample"))


def update_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sample all earlier downloads, then bring the output up to date with each project's newest one."""
    return update.resample_then_update(_views(spark, folder), run_folder(spark, "update_samples"))


def mooring_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, migration, re-sampling and metadata for all projects; one summary row per project."""
    views = _views(spark, folder)
    return batch_run.run_batch(views, run_folder(spark, "batch_run"))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every bad frame line, unstamped or short log and unreadable archive, written as a table."""
    views = _views(spark, folder)
    bad = views.bad_archives
    rejects = quarantine.quarantine_rejects(views.winning_logs, bad).select(*quarantine.REJECT_COLUMNS)
    path = run_folder(spark, "rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def frame_fates(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded frame lines per project by what became of them."""
    views = _views(spark, folder)
    frames = logs.parse_frame_lines(logs.log_lines(views.winning_logs), ["seq_start"])
    return quarantine.frame_fates(frames, views.kept, views.groups, views.t.deployments, views.steps)


def sample_image_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each sample folder will take, merged log and images."""
    return resample_job.sample_image_bytes(_views(spark, folder))


def particle_size_spectra(spark: SparkSession, folder: str) -> DataFrame:
    """Particle concentration by size class for each sample."""
    views = _views(spark, folder)
    return particles.size_spectra(views.sample_frames, views.calibration)


# Reports
def sequence_durations(spark: SparkSession, folder: str) -> DataFrame:
    """First and last frame time, frame count and duration per log."""
    return resample.sequence_durations(_views(spark, folder).frames)


def frames_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Frames, sequences and samples per group and day."""
    return resample.frames_per_day(_views(spark, folder).sample_frames)


def sample_frame_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Frame rate and fill per sample."""
    views = _views(spark, folder)
    return resample.sample_frame_rate(views.sample_frames, views.t.step_settings)


def recording_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps longer than an hour in each group's merged frame stream."""
    return resample.recording_gaps(_views(spark, folder).sample_frames, 3600.0)


def config_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive sequences in one settings group."""
    return configs.config_runs(_views(spark, folder).groups)


def settings_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Kept sequences where the settings group changes."""
    return configs.settings_change_points(_views(spark, folder).groups)


def images_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Images and image bytes placed per sample."""
    views = _views(spark, folder)
    return vignettes.images_per_sample(views.matches_by_second, views.index, views.summary)


def unmatched_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples that receive no image."""
    views = _views(spark, folder)
    return vignettes.unmatched_samples(views.summary, views.matches_by_second)


def orphan_vignettes(spark: SparkSession, folder: str) -> DataFrame:
    """Images placed in no sample, with the reason."""
    views = _views(spark, folder)
    return vignettes.orphan_vignettes(views.index, views.matches_by_second, views.frames, views.groups, views.steps)


def storage_by_download(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files and bytes per project, download and kind."""
    t = load_tables(spark, folder)
    return ingest.storage_by_download(t.log_files, t.image_files)


def delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay of each sequence log."""
    return ingest.delivery_lag(load_tables(spark, folder).log_files)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once and whether the copies differ."""
    t = load_tables(spark, folder)
    return ingest.duplicate_deliveries(ingest.flatten_downloads(t.log_files, t.image_files, with_digest=True))


def grown_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Logs whose latest delivery carries frames the first lacks."""
    return ingest.grown_redeliveries(load_tables(spark, folder).log_files)


def calibration_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Projects whose metadata would lack a value, per field."""
    views = _views(spark, folder)
    return metadata.calibration_gaps(views.t.deployments, views.calibration, views.cruises, views.attributes)


def duplicate_frame_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Frame lines repeated within one log."""
    return resample.duplicate_frame_lines(_views(spark, folder).frames)


def project_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One overview row per project."""
    return batch_run.project_overview(_views(spark, folder))


def step_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Samples and frames per sample under candidate steps of 0.5, 1, 6 and 24 hours."""
    views = _views(spark, folder)
    return resample.step_sweep(views.frames, views.groups, views.t.deployments)


# Sketches
def approx_distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tokens and seconds per project and month."""
    return sketches.approx_distinct_tokens(_views(spark, folder).frames)


def frame_interval_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of frame intervals per group."""
    views = _views(spark, folder)
    return sketches.frame_interval_quantiles(resample.frame_intervals(views.frames, views.groups))


def payload_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of payload lengths per project."""
    return sketches.payload_length_quantiles(_views(spark, folder).frames)


def busiest_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """The ten seconds with most frames per project."""
    return sketches.busiest_seconds(_views(spark, folder).frames, 10)


# Streams.  Each run takes all files that have arrived as one batch, which Spark deals out to all executors.
def stream_frame_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Frames parsed from logs as they stream in; bad lines are quarantined per batch."""
    job = streaming_jobs.frame_ingest(spark, folder, run_folder(spark, "stream_frames"), files_per_batch=None)
    return job.current(spark)


def stream_ingest_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog kept current as download files stream in."""
    return streaming_jobs.ingest_skip_stream(spark, folder, run_folder(spark, "stream_ingest"), files_per_batch=None)


def stream_sample_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frame counts per sample kept current as logs stream in."""
    return streaming_jobs.sample_counts_stream(spark, folder, run_folder(spark, "stream_counts"), files_per_batch=None)


def stream_late_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Logs re-delivered with changed content, flagged as they stream in."""
    return streaming_jobs.late_redeliveries_stream(spark, folder, run_folder(spark, "stream_late"), files_per_batch=None)


def stream_vignette_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Images matched to samples as images and logs stream in."""
    return streaming_jobs.vignette_matching_stream(spark, folder, run_folder(spark, "stream_images"), files_per_batch=None)
