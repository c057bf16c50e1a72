"""Operators on small tables built by the tests, including dirty rows."""

from __future__ import annotations

import datetime as dt

from moorspark.operators import configs, ingest, metadata
from moorspark.sources import config, logs
from moorspark.tables import CONFIG_FILES, DEPLOYMENTS, LOG_FILES, RAW_CATALOG


def hw(text: str) -> bytes:
    return text.encode("latin-1")


def test_calibration_and_cruise(spark):
    rows = [
        ("p1", "config/HW_a.txt", hw("# unit \xb5m\r\nPixel_Size = 73\r\nExp=1.2\r\nExp = 1.136\r\nAa = 2000\r\nAa = 2300\r\n")),
        ("p1", "config/HW_b.txt", hw("Image_volume = 0.7\n")),
        ("p1", "config/cruise_x.txt", b"acron= FIRST\nacron= DEMO24 \n"),
        ("p2", "config/notes.txt", b"nothing"),
    ]
    files = spark.createDataFrame(rows, CONFIG_FILES)
    deployments = spark.createDataFrame([("p3", dt.datetime(2024, 1, 1), None, None, None, None)], DEPLOYMENTS)
    cal = {r.project: r for r in config.scan_calibration(files).collect()}
    assert cal["p1"].pixelsize == 0.073 and cal["p1"].exp == 1.136 and cal["p1"].volimage == 0.7
    assert abs(cal["p1"].aa - 0.0023) < 1e-12
    assert cal["p2"].pixelsize is None and cal["p2"].aa is None
    cruises = {r.project: r.cruise for r in config.scan_cruise(files, deployments).collect()}
    assert cruises == {"p1": "DEMO24", "p2": "UNKNOWN", "p3": "UNKNOWN"}


def test_project_attributes(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [
        ("uvp6_sn000001lp_2024_ST1_200m", start, 0.0, -20.5, "abc", None),
        ("deploy_bay", start, None, None, " 37.5 ", "S1"),
        ("deploy_bay2", start, None, None, "abc", None),
    ]
    got = {r.project: r for r in metadata.project_attributes(spark.createDataFrame(rows, DEPLOYMENTS)).collect()}
    assert got["uvp6_sn000001lp_2024_ST1_200m"].constantdepth == 200.0
    assert got["uvp6_sn000001lp_2024_ST1_200m"].stationid == "Mooring_ST1_200m"
    assert got["deploy_bay"].constantdepth == 37.5 and got["deploy_bay"].stationid == "S1"
    assert got["deploy_bay2"].constantdepth is None and got["deploy_bay2"].stationid is None


def _log(project, download, day, rel_path, content):
    return (project, download, day, rel_path, dt.datetime(2024, 3, 1), content)


ACQ = "ACQ_CONF,demo,3,{freq},1,1,0,0,1,0,10,2,620,1.5,50,10,0,1000,0,40,op@example.org,0,{sd}"


def test_groups_follow_first_appearance_and_number_rules(spark):
    # Invented logs for the test: settings differ only in frequency, written as 2 and 2.000.
    def content(freq, sd):
        return f"HW_CONF,demo\n\n{ACQ.format(freq=freq, sd=sd)}\n\n20240101-010000,x\n"

    rows = [
        _log("p", "2024.01", "01-01", "20240101-003000/20240101-003000_data.txt", content("2", 900)),
        _log("p", "2024.01", "01-01", "20240101-013000/20240101-013000_data.txt", content("2.000", 800)),
        _log("p", "2024.01", "01-01", "20240101-050000/20240101-050000_data.txt", content("5", 700)),
        _log("p", "2024.01", "01-01", "20240101-060000/20240101-060000_data.txt", content("", 600)),
        _log("p", "2024.01", "01-01", "20240101-000000/20240101-000000_data.txt", content("9", 1)),
    ]
    log_files = spark.createDataFrame(rows, LOG_FILES)
    deployments = spark.createDataFrame([("p", dt.datetime(2024, 1, 1), None, None, None, None)], DEPLOYMENTS)
    kept = configs.filter_after_start(logs.scan_sequences(log_files), deployments)
    acq = logs.scan_acq_config(log_files)
    groups = {r.seq_id: r.config_label for r in configs.config_groups(kept, acq).collect()}
    assert groups == {"20240101-003000": "a", "20240101-013000": "a", "20240101-050000": "b", "20240101-060000": "c"}
    drift = configs.config_drift(kept, acq).collect()
    assert {r.setting for r in drift} == {"acquisition_frequency"}
    assert sorted(r.value for r in drift) == ["2", "2.000", "5"]


def test_ingest_counts_skipped_entries_once(spark):
    # Day 1 delivers entry S (2 files); day 2 delivers S again (3 files) and T (1 file).
    rows = [
        _log("p", "2024.01", "01-01", "S/a.txt", "1"), _log("p", "2024.01", "01-01", "S/b.txt", "2"),
        _log("p", "2024.01", "01-02", "S/a.txt", "1"), _log("p", "2024.01", "01-02", "S/b.txt", "2"),
        _log("p", "2024.01", "01-02", "S/c.txt", "3"), _log("p", "2024.01", "01-02", "T/a.txt", "4"),
        _log("p", "2024.01", None, "transfer_log.txt", "root file"),
    ]
    log_files = spark.createDataFrame(rows, LOG_FILES)
    no_images = spark.createDataFrame([], "project string, download string, day string, rel_path string, length bigint, content binary")
    raw = spark.createDataFrame([], RAW_CATALOG)
    flat = ingest.flatten_downloads(log_files, no_images)
    report = {r.day: (r.copied, r.skipped) for r in ingest.ingest_report(ingest.skip_decisions(flat, raw)).collect()}
    assert report == {"01-01": (2, 0), "01-02": (1, 1)}
    catalog = {r.rel_path: r.origin for r in ingest.ingest_skip(flat, raw).collect()}
    assert catalog == {"raw/S/a.txt": "2024.01/01-01", "raw/S/b.txt": "2024.01/01-01", "raw/T/a.txt": "2024.01/01-02"}


def test_changed_assets(spark):
    rows = [
        _log("p", "2024.01", "01-01", "S/new.txt", "abc"),
        _log("p", "2024.01", "01-01", "S/resized.txt", "abcd"),
        _log("p", "2024.01", "01-01", "S/same.txt", "abc"),
    ]
    log_files = spark.createDataFrame(rows, LOG_FILES)
    no_images = spark.createDataFrame([], "project string, download string, day string, rel_path string, length bigint, content binary")
    t = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame([("p", "raw/S/resized.txt", 3, t), ("p", "raw/S/same.txt", 3, t)], RAW_CATALOG)
    kept = {r.target_path: r.existing_length for r in ingest.changed_assets(ingest.flatten_downloads(log_files, no_images), raw).collect()}
    assert kept == {"raw/S/new.txt": None, "raw/S/resized.txt": 3}
