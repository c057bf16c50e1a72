"""Where frame lines end up, and how large the samples will be."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from moorspark import jobs
from moorspark.plans.resample_job import write_samples_lines
from moorspark.plans.views import Views
from moorspark.tables import DEPLOYMENTS, LOG_FILES, SCHEMAS, STEP_SETTINGS, load_tables

# Made up for the test: two settings groups, of which only the first has a step.
ACQ = "ACQ_CONF,demo,3,{},1,1,0,0,1,0,10,2,620,1.5,50,10,0,1000,0,40,op@example.org,0,9"


def _log(settings, *frames):
    return "\n".join(["HW_CONF,demo", "", settings, "", *frames])


def test_each_frame_line_has_one_fate(spark, tmp_path):
    one, two = ACQ.format(2), ACQ.format(5)
    logs = [
        ("p", "20240102-000000", _log(one, "20240102-000001,x", "20240102-000001,x", "broken", " ")),
        ("p", "20240103-000000", _log(two, "20240103-000001,x")),
        ("p", "20240104-000000", _log("no settings", "20240104-000001,x")),
        ("p", "20231231-000000", _log(one, "20231231-000001,x")),
        ("p", "test", _log(one, "20240102-000001,x", "broken")),
        ("q", "20240102-000000", _log(one, "20240102-000001,x", "broken")),
    ]
    when = dt.datetime(2024, 2, 1)
    tables = {
        "log_files": spark.createDataFrame([(p, "2024.01", "02-01", f"{s}/{s}_data.txt", when, text) for p, s, text in logs], LOG_FILES),
        "deployments": spark.createDataFrame([("p", dt.datetime(2024, 1, 1), 0.0, 0.0, None, None)], DEPLOYMENTS),
        "step_settings": spark.createDataFrame([("p", "a", 1.0)], STEP_SETTINGS),
    }
    for name, schema in SCHEMAS.items():
        tables.get(name, spark.createDataFrame([], schema)).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {tuple(r) for r in jobs.frame_fates(spark, str(tmp_path)).collect()} == {
        ("p", "sampled", 2, 1), ("p", "bad_frame", 1, 1), ("p", "no_step", 1, 1), ("p", "no_settings", 1, 1),
        ("p", "before_start", 1, 1), ("p", "no_stamp", 2, 1), ("q", "no_deployment", 1, 1), ("q", "bad_frame", 1, 1),
    }


def test_log_bytes_equal_the_written_lines(spark, small):
    lines = write_samples_lines(Views(load_tables(spark, small)))
    want = lines.groupBy("project", "config_label", "sample").agg(F.sum(F.octet_length("line") + 1)).collect()
    got = jobs.sample_image_bytes(spark, small).collect()
    assert {tuple(r) for r in want} == {tuple(r)[:4] for r in got} and len(got) == len(want)
    assert all(r.total_bytes == r.log_bytes + r.image_bytes for r in got) and any(r.image_bytes for r in got)


def test_sampled_lines_equal_the_samples(spark, small, odd):
    for folder in (small, odd):
        want = {r[0]: r[1] for r in jobs.sample_summary(spark, folder).groupBy("project").agg(F.sum("n_frames")).collect()}
        assert {r.project: r.n_lines for r in jobs.frame_fates(spark, folder).where("fate = 'sampled'").collect()} == want
