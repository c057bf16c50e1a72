"""Each job against SQL that states its result, on the regular and the dirty table sets."""

from __future__ import annotations

import pytest

from moorspark import jobs
from moorspark.operators import ingest_sql, reports_sql, samples_sql
from moorspark.sources import logs_sql
from tests.compare import assert_same

CASES = {
    "scan_sequences": logs_sql.SCAN_SEQUENCES_SQL,
    "scan_frames": logs_sql.SCAN_FRAMES_SQL,
    "scan_acq_config": samples_sql.SCAN_ACQ_CONFIG_SQL,
    "filter_after_start": samples_sql.FILTER_AFTER_START_SQL,
    "config_groups": samples_sql.CONFIG_GROUPS_SQL,
    "resample_frames": samples_sql.RESAMPLE_FRAMES_SQL,
    "sample_summary": samples_sql.SAMPLE_SUMMARY_SQL,
    "bucket_counts": samples_sql.BUCKET_COUNTS_SQL,
    "scan_calibration": samples_sql.SCAN_CALIBRATION_SQL,
    "scan_cruise": samples_sql.SCAN_CRUISE_SQL,
    "project_attributes": samples_sql.PROJECT_ATTRIBUTES_SQL,
    "sample_metadata": samples_sql.SAMPLE_METADATA_SQL,
    "time_coverage": samples_sql.TIME_COVERAGE_SQL,
    "flatten_downloads": ingest_sql.FLATTEN_DOWNLOADS_SQL,
    "ingest_downloads_skip": ingest_sql.INGEST_DOWNLOADS_SKIP_SQL,
    "ingest_report": ingest_sql.INGEST_REPORT_SQL,
    "changed_assets": ingest_sql.CHANGED_ASSETS_SQL,
    "storage_by_download": ingest_sql.STORAGE_BY_DOWNLOAD_SQL,
    "delivery_lag": ingest_sql.DELIVERY_LAG_SQL,
    "sequence_durations": reports_sql.SEQUENCE_DURATIONS_SQL,
    "duplicate_frame_lines": reports_sql.DUPLICATE_FRAME_LINES_SQL,
    "busiest_seconds": reports_sql.BUSIEST_SECONDS_SQL,
    "frames_per_day": reports_sql.FRAMES_PER_DAY_SQL,
    "recording_gaps": reports_sql.RECORDING_GAPS_SQL,
    "settings_change_points": reports_sql.SETTINGS_CHANGE_POINTS_SQL,
    "config_runs": reports_sql.CONFIG_RUNS_SQL,
    "extract_headers": logs_sql.EXTRACT_HEADERS_SQL,
    "migrate_hw_header": logs_sql.MIGRATE_HW_HEADER_SQL,
    "migrate_acq_header": logs_sql.MIGRATE_ACQ_HEADER_SQL,
    "ingest_downloads_overwrite": ingest_sql.INGEST_DOWNLOADS_OVERWRITE_SQL,
    "ingest_downloads_replace": ingest_sql.INGEST_DOWNLOADS_REPLACE_SQL,
    "ingest_replay_by_day": ingest_sql.INGEST_REPLAY_BY_DAY_SQL,
    "route_sequences": ingest_sql.ROUTE_SEQUENCES_SQL,
    "duplicate_deliveries": ingest_sql.DUPLICATE_DELIVERIES_SQL,
    "grown_redeliveries": ingest_sql.GROWN_REDELIVERIES_SQL,
    "config_drift": samples_sql.CONFIG_DRIFT_SQL,
    "sample_frame_rate": samples_sql.SAMPLE_FRAME_RATE_SQL,
    "step_sweep": samples_sql.STEP_SWEEP_SQL,
    "calibration_gaps": samples_sql.CALIBRATION_GAPS_SQL,
    "migrate_logs": logs_sql.MIGRATE_LOGS_SQL,
    "write_samples": samples_sql.WRITE_SAMPLES_SQL,
    "scan_merged_frames": samples_sql.SCAN_MERGED_FRAMES_SQL,
    "stream_frame_ingest": logs_sql.SCAN_FRAMES_SQL,
    "stream_ingest_skip": ingest_sql.INGEST_DOWNLOADS_SKIP_SQL,
    "stream_sample_counts": samples_sql.SAMPLE_COUNTS_SQL,
    "stream_late_redeliveries": ingest_sql.LATE_REDELIVERIES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, folder)
    assert_same(result, folder, CASES[name])
