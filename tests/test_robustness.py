"""Damaged input, failed writes, strict numbers and session time zones."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from moorspark import jobs
from moorspark.functions.text import format_stamp, seconds_between
from moorspark.operators.configs import time_coverage
from moorspark.operators.metadata import project_attributes
from moorspark.sources.config import scan_calibration
from moorspark.sources.images import archive_members


def test_unreadable_archives_are_reported(spark):
    # Archives damaged on purpose: one with corrupt compressed data, one that claims to be encrypted.
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("1/a.vig", b"image" * 500)
    good = made.getvalue()
    start = 30 + len("1/a.vig")
    corrupt = good[:start] + b"\xff" * 8 + good[start + 8:]
    central = good.index(b"PK\x01\x02")
    encrypted = bytearray(good)
    encrypted[6] |= 1
    encrypted[central + 8] |= 1
    rows = [("p", "2024.01", "03-01", f"e/{name}.zip", len(data), bytearray(data)) for name, data in
            (("good", good), ("corrupt", corrupt), ("encrypted", bytes(encrypted)))]
    files = spark.createDataFrame(rows, "project string, download string, day string, rel_path string, length long, content binary")
    got = {(r.archive_path, r.readable) for r in archive_members(files).collect()}
    assert got == {("e/good.zip", True), ("e/corrupt.zip", False), ("e/encrypted.zip", False)}


def test_only_plain_numbers_are_read(spark):
    typed = [(str(i), text, "s") for i, text in enumerate(["30f", "1.2d", "NaN", "inf", " 30 ", "3e1"])]
    got = project_attributes(spark.createDataFrame(typed, "project string, depth_text string, station_text string"))
    assert [r.constantdepth for r in got.orderBy("project").collect()] == [None, None, None, None, 30.0, 30.0]
    files = spark.createDataFrame([("p", "config/HW_1.txt", bytearray(b"Exp = 1.2f\nAa = 5\n"))], "project string, rel_path string, content binary")
    row = scan_calibration(files).first()
    assert (row.exp, row.aa) == (None, 5e-6)


def test_times_do_not_depend_on_the_session_zone(spark):
    # 02:30 does not exist on this day in Paris, where clocks go forward.
    rows = [("p", dt.datetime(2024, 3, 31), dt.datetime(2024, 3, 31, 2, 30, 0, 500000))]
    df = spark.createDataFrame(rows, "project string, a timestamp_ntz, seq_start timestamp_ntz")
    try:
        for zone in ("UTC", "Europe/Paris"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(format_stamp(F.col("seq_start")).alias("s"), seconds_between(F.col("a"), F.col("seq_start")).alias("d")).first()
            assert (got.s, got.d) == ("20240331-023000", 9000.5)
            assert time_coverage(df).first().first_start == "2024-03-31 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_batch_run_counts_each_image_once(spark, small):
    got = {r.project: (r.n_images, r.n_samples) for r in jobs.mooring_batch_run(spark, small).collect()}
    placed = {r.project: r.n for r in jobs.match_vignettes_by_second(spark, small).groupBy("project").agg(F.count_distinct("rel_path").alias("n")).collect()}
    samples = {r.project: r.n for r in jobs.sample_summary(spark, small).groupBy("project").agg(F.count("*").alias("n")).collect()}
    assert got == {p: (placed.get(p, 0), samples.get(p, 0)) for p in got}


def test_every_settings_group_has_a_metadata_file(spark, small):
    lines = jobs.write_metadata_all_groups(spark, small)
    assert lines.where("line_no > 0").count() == jobs.sample_metadata(spark, small).count()
    group_a = {(r.project, r.line_no, r.line) for r in lines.where("config_label = 'a'").collect()}
    assert group_a == {(r.project, r.line_no, r.line) for r in jobs.write_metadata_files(spark, small).collect()}
