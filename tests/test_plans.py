"""Physical plans: equi-joins for matching, no unpartitioned windows, pruned scans; and a brute-force match."""

from __future__ import annotations

import os

from moorspark import jobs
from moorspark.operators import resample, vignettes
from moorspark.plans.views import Views
from moorspark.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_uses_equi_joins(spark, small):
    for name in ["match_vignettes_substring", "match_vignettes_by_second"]:
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


def test_no_window_without_partition_key(spark, small):
    for name in ["config_groups", "config_runs", "settings_change_points", "recording_gaps", "busiest_seconds",
                 "sample_summary", "resample_frames"]:
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "SinglePartition" not in plan, name


def test_path_only_jobs_do_not_read_content(spark, small):
    for name in ["scan_sequences", "flatten_downloads", "time_coverage", "ingest_report"]:
        df = getattr(jobs, name)(spark, small)
        scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line and "rel_path" in line]
        if name == "flatten_downloads":
            scans = [line for line in scans if "length" in line]
        assert scans and all("content" not in line for line in scans), name


def test_log_text_is_read_once_per_query(spark, small):
    """Frames and settings both come from the parsed logs; at run time the log scan and its shuffle
    are shared between them instead of reading and splitting the text once per branch."""
    for name in ["resample_frames", "sample_summary", "sample_metadata"]:
        df = getattr(jobs, name)(spark, small)
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
        log_scans = [line for line in final.splitlines() if "FileScan parquet" in line and "log_files" in line]
        content_scans = [line for line in log_scans if "content" in line]
        assert len(content_scans) == 1, (name, len(content_scans))


def test_samples_are_counted_without_sorting_frames(spark, small, tmp_path):
    """The first aggregate above the frames hashes them; only its counts per log and sample are sorted."""
    path = str(tmp_path / "frames")
    Views(load_tables(spark, small)).sample_frames.write.parquet(path)
    upwards = reversed(_plan(resample.sample_summary(spark.read.parquet(path))).splitlines())
    first = next(line for line in upwards if "Aggregate" in line or " Sort " in line)
    assert "HashAggregate" in first


def test_substring_match_equals_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    views = Views(load_tables(spark, folder))
    got = {tuple(r) for r in vignettes.match_vignettes_substring(views.index, views.sample_frames)
           .select("project", "rel_path", "config_label", "sample").collect()}
    tokens = views.sample_frames.select("project", "config_label", "sample", "token").distinct().toPandas()
    images = views.index.select("project", "rel_path").toPandas()
    want = set()
    for project, paths in images.groupby("project")["rel_path"]:
        candidates = tokens[tokens["project"] == project]
        for path in paths:
            for row in candidates.itertuples(index=False):
                if row.token in path:
                    want.add((project, path, row.config_label, row.sample))
    assert got == want and got


def test_frame_text_is_stored_once_as_lines_and_once_in_samples(spark, data_dir, tmp_path):
    Views(load_tables(spark, f"{data_dir}/sf0.001")).persisted(str(tmp_path))
    holding = {p.name for p in tmp_path.iterdir() if {"line", "payload"} & set(spark.read.parquet(str(p)).columns)}
    assert holding == {"lines", "sample_frames"}
