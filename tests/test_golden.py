"""A small hand-built project whose samples, metadata and image matches were derived by hand.

All values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from moorspark.operators import metadata, vignettes
from moorspark.plans.resample_job import write_samples_lines
from moorspark.plans.views import Views
from moorspark.tables import CONFIG_FILES, DEPLOYMENTS, IMAGE_FILES, LOG_FILES, STEP_SETTINGS, tables_from

PROJECT = "uvp6_sn000001lp_2024_ST1_200m"
ACQ = "ACQ_CONF,demo,3,{freq},1,1,0,0,1,0,10,2,620,1.5,50,10,0,1000,0,40,op@example.org,0,{sd}"
SEQUENCES = [
    ("20240101-000000", 2, 999, ["20240101-000005"]),
    ("20240101-003000", 2, 900, ["20240101-003000", "20240101-005959-1", "20240101-010000-1"]),
    ("20240101-013000", 2, 800, ["20240101-013001-1", "20240101-013001-2", "20240101-040000"]),
    ("20240101-050000", 5, 700, ["20240101-050001-1"]),
    ("20240101-053000", 5, 600, ["20240101-053001-1"]),
]
VIGNETTES = [
    "20240101-000000/1/20240101-000005_1.vig",
    "20240101-003000/1/20240101-005959-1_1.vig",
    "20240101-003000/1/20240101-010000-1_1.vig",
    "20240101-013000/1/20240101-013001-3_1.vig",
    "20240101-013000/1/20240101-040000_1.vig",
]
ARCHIVED = ("20240101-050000/images.zip", "1/20240101-050001-1_1.vig")


def _log(seq, freq, sd, tokens):
    body = "".join(f"{t},payload\n" for t in tokens)
    return f"HW_CONF,demo\n\n{ACQ.format(freq=freq, sd=sd)}\n\n{body}"


@pytest.fixture(scope="module")
def views(spark):
    when = dt.datetime(2024, 1, 2)
    logs = [(PROJECT, "2024.01", "01-01", f"{s}/{s}_data.txt", when, _log(s, f, sd, t)) for s, f, sd, t in SEQUENCES]
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr(ARCHIVED[1], b"archived image")
    images = [(PROJECT, "2024.01", "01-01", path, 5, b"image") for path in VIGNETTES]
    images.append((PROJECT, "2024.01", "01-01", ARCHIVED[0], len(packed.getvalue()), packed.getvalue()))
    configs = [
        (PROJECT, "config/HW_demo.txt", b"Pixel_Size = 73\nExp = 1.136\nImage_volume = 0.7\nAa = 2300\n"),
        (PROJECT, "config/cruise_demo.txt", b"acron=DEMO24\n"),
    ]
    tables = tables_from(
        spark,
        log_files=spark.createDataFrame(logs, LOG_FILES),
        image_files=spark.createDataFrame(images, IMAGE_FILES),
        deployments=spark.createDataFrame([(PROJECT, dt.datetime(2024, 1, 1), 0.0, -20.5, None, None)], DEPLOYMENTS),
        step_settings=spark.createDataFrame([(PROJECT, "a", 1.0), (PROJECT, "b", 1.0)], STEP_SETTINGS),
        config_files=spark.createDataFrame(configs, CONFIG_FILES),
    )
    return Views(tables)


def test_groups_and_samples(views):
    groups = {r.seq_id: r.config_label for r in views.groups.collect()}
    assert groups == {"20240101-003000": "a", "20240101-013000": "a", "20240101-050000": "b", "20240101-053000": "b"}
    got = {(r.config_label, r.filename, r.endimg, r.sampledatetime) for r in views.summary.collect()}
    assert got == {
        ("a", "20240101-000000_Merged", 1, "20240101-003000"),
        ("a", "20240101-010000_Merged", 2, "20240101-010000"),
        ("a", "20240101-040000_Merged", 0, "20240101-040000"),
        ("b", "20240101-050000_Merged", 1, "20240101-050001"),
    }


def test_metadata_line(views):
    lines = metadata.metadata_file_lines(views.metadata, "a").orderBy("line_no").collect()
    assert lines[0].file_name == "uvp6_header_sn000001lp_2024_ST1_200m.txt"
    assert lines[1].line == (
        "DEMO24;mooring;20240101-000000_Merged;DEMO24_20240101;nan;nan;0.0;-20.5;0;0.7;0.0023;1.136;nan;nan;"
        "nan;nan;nan;nan;1;nan;Mooring_ST1_200m;T;3600;nan;0.073;20240101-003000;200"
    )
    assert len(lines) == 4


def test_merged_header_comes_from_second_sequence(views):
    lines = write_samples_lines(views)
    heads = {(r.config_label, r.line) for r in lines.filter("line_no = 2").collect()}
    assert heads == {("a", ACQ.format(freq=2, sd=800)), ("b", ACQ.format(freq=5, sd=600))}
    body = lines.filter("sample = '20240101-010000_Merged'").orderBy("line_no").collect()
    assert [r.line for r in body] == [
        "HW_CONF,demo", "", ACQ.format(freq=2, sd=800), "", "20240101-010000-1,payload",
        "", "20240101-013001-1,payload", "", "20240101-013001-2,payload",
    ]


def test_image_matches(views):
    by_second = {(r.rel_path, r.sample) for r in views.matches_by_second.collect()}
    assert by_second == {
        (VIGNETTES[1], "20240101-000000_Merged"),
        (VIGNETTES[2], "20240101-010000_Merged"),
        (VIGNETTES[3], "20240101-010000_Merged"),
        (VIGNETTES[4], "20240101-040000_Merged"),
        ("20240101-050000/1/20240101-050001-1_1.vig", "20240101-050000_Merged"),
    }
    substring = {(r.rel_path, r.sample) for r in vignettes.match_vignettes_substring(views.index, views.sample_frames).collect()}
    assert substring == {
        (VIGNETTES[1], "20240101-000000_Merged"),
        (VIGNETTES[2], "20240101-000000_Merged"),
        (VIGNETTES[2], "20240101-010000_Merged"),
        (VIGNETTES[4], "20240101-040000_Merged"),
        ("20240101-050000/1/20240101-050001-1_1.vig", "20240101-050000_Merged"),
    }
    orphans = {r.rel_path: r.reason for r in vignettes.orphan_vignettes(
        views.index, views.matches_by_second, views.frames, views.groups, views.steps).collect()}
    assert orphans == {VIGNETTES[0]: "dropped_sequence"}


def test_merged_header_takes_the_line_starting_with_acq(spark):
    # A made-up log whose last frame mentions ACQ_CONF in its payload, after the real settings line.
    seq = "20240101-003000"
    body = f"{seq},payload\n20240101-003001,note acq_conf changed\n"
    log = f"HW_CONF,demo\n\n{ACQ.format(freq=2, sd=1)}\n\n{body}"
    when = dt.datetime(2024, 1, 2)
    tables = tables_from(
        spark,
        log_files=spark.createDataFrame([(PROJECT, "2024.01", "01-01", f"{seq}/{seq}_data.txt", when, log)], LOG_FILES),
        deployments=spark.createDataFrame([(PROJECT, dt.datetime(2024, 1, 1), 0.0, -20.5, None, None)], DEPLOYMENTS),
        step_settings=spark.createDataFrame([(PROJECT, "a", 1.0)], STEP_SETTINGS),
    )
    lines = write_samples_lines(Views(tables)).filter("line_no = 2").collect()
    assert [r.line for r in lines] == [ACQ.format(freq=2, sd=1)]
