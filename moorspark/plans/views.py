"""Derived tables of one set of inputs, built lazily and shared between the jobs.

Each property is a DataFrame plan; nothing runs until an action.  Using one ``Views`` object for
several outputs lets Spark reuse identical scans and shuffles inside one plan, and ``persisted``
writes the parsed fact tables once so that later stages restart from them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorspark.operators import configs, ingest, metadata, resample, vignettes
from moorspark.session import write_and_reload
from moorspark.sources import config, images, logs
from moorspark.tables import Tables


class Views:
    """Derived tables of ``tables``."""

    def __init__(self, tables: Tables):
        self.t = tables

    # Logs and frames
    @cached_property
    def sequences(self) -> DataFrame:
        return logs.scan_sequences(self.t.log_files)

    @cached_property
    def winning_logs(self) -> DataFrame:
        return logs.winning_logs(self.t.log_files)

    @cached_property
    def stamped_logs(self) -> DataFrame:
        return self.winning_logs.filter(F.col("seq_start").isNotNull())

    @cached_property
    def lines(self) -> DataFrame:
        return logs.log_lines(self.stamped_logs)

    @cached_property
    def frames(self) -> DataFrame:
        parsed = logs.parse_frame_lines(self.lines).filter(F.col("ok"))
        return parsed.select("project", "rel_path", "seq_id", "line_no", "token", "ts", "payload")

    @cached_property
    def acq(self) -> DataFrame:
        return logs.settings_rows(self.lines)

    @cached_property
    def headers(self) -> DataFrame:
        return self.winning_logs.select("project", "rel_path", *logs.header_columns(F.col("content")))

    # Groups and samples
    @cached_property
    def kept(self) -> DataFrame:
        return configs.filter_after_start(self.sequences, self.t.deployments)

    @cached_property
    def groups(self) -> DataFrame:
        return configs.config_groups(self.kept, self.acq)

    @cached_property
    def steps(self) -> DataFrame:
        return resample.valid_steps(self.t.step_settings)

    @cached_property
    def sample_frames(self) -> DataFrame:
        return resample.resample_frames(self.frames, self.groups, self.t.deployments, self.t.step_settings)

    @cached_property
    def summary(self) -> DataFrame:
        return resample.sample_summary(self.sample_frames)

    # Images
    @cached_property
    def members(self) -> DataFrame:
        """Archive members without their bytes, and one row per unreadable archive."""
        return images.archive_members(self.t.image_files)

    @cached_property
    def expanded(self) -> DataFrame:
        return images.expand_archives(self.t.image_files, members=self.members)

    @cached_property
    def bad_archives(self) -> DataFrame:
        return images.bad_archives(self.t.image_files, members=self.members)

    @cached_property
    def index(self) -> DataFrame:
        return images.index_vignettes(self.expanded)

    @cached_property
    def matches_by_second(self) -> DataFrame:
        return vignettes.match_vignettes_by_second(self.index, self.sample_frames)

    # Project dimensions
    @cached_property
    def calibration(self) -> DataFrame:
        return config.scan_calibration(self.t.config_files)

    @cached_property
    def cruises(self) -> DataFrame:
        return config.scan_cruise(self.t.config_files, self.t.deployments)

    @cached_property
    def attributes(self) -> DataFrame:
        return metadata.project_attributes(self.t.deployments)

    @cached_property
    def metadata(self) -> DataFrame:
        return metadata.sample_metadata(
            self.summary, self.cruises, self.t.deployments, self.calibration, self.attributes
        )

    # Ingest
    @cached_property
    def flat(self) -> DataFrame:
        return ingest.flatten_downloads(self.t.log_files, self.t.image_files)

    @cached_property
    def skip_decisions(self) -> DataFrame:
        return ingest.skip_decisions(self.flat, self.t.raw_catalog)

    def persisted(self, folder: str) -> Views:
        """A copy whose parsed fact tables are written under ``folder`` and read back.

        The log text is read and split once, into the needed lines; settings, groups and sample
        frames are then derived from the written lines, and every later stage of a job reads them
        from storage instead of re-running the parse.  Archives are opened once: their member
        list (names and sizes, no bytes), the vignette index and the image matches are stored too.
        """
        copy = Views(self.t)
        copy.__dict__["sequences"] = write_and_reload(self.sequences, f"{folder}/sequences")
        copy.__dict__["lines"] = write_and_reload(self.lines, f"{folder}/lines")
        copy.__dict__["acq"] = write_and_reload(copy.acq, f"{folder}/acq")
        copy.__dict__["groups"] = write_and_reload(copy.groups, f"{folder}/groups")
        copy.__dict__["sample_frames"] = write_and_reload(copy.sample_frames, f"{folder}/sample_frames")
        copy.__dict__["members"] = write_and_reload(self.members, f"{folder}/archive_members")
        copy.__dict__["index"] = write_and_reload(copy.index, f"{folder}/index")
        copy.__dict__["matches_by_second"] = write_and_reload(copy.matches_by_second, f"{folder}/matches")
        return copy
