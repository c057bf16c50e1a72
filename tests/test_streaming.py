"""Streamed results equal the batch jobs whatever the arrival order and batching."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moorspark import jobs
from moorspark.operators import ingest
from moorspark.plans.views import Views
from moorspark.streaming import jobs as streaming
from moorspark.tables import load_tables
from tests.compare import as_rows

CHUNKS = 4


@pytest.fixture(scope="module")
def late_first(data_dir):
    """The sf0.001 tables with logs and images split into files, latest delivery first."""
    source = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="stream-input-")
    for name in ["deployments", "step_settings", "config_files", "raw_catalog"]:
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    for name in ["log_files", "image_files"]:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        order = table.to_pandas().sort_values(["download", "day", "rel_path"], ascending=False, na_position="first")
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        size = -(-len(order) // CHUNKS)
        for i in range(CHUNKS):
            rows = order.index[i * size:(i + 1) * size].to_list()
            if not rows:
                continue
            part = table.take(pa.array(rows, type=pa.int64()))
            pq.write_table(part, os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet"))
    return folder


def _same(streamed, batch):
    columns = batch.columns
    assert as_rows(streamed.select(*columns).toPandas(), columns) == as_rows(batch.toPandas(), columns)


def _out():
    return tempfile.mkdtemp(prefix="stream-out-")


def test_frames(spark, late_first):
    job = streaming.frame_ingest(spark, late_first, _out())
    _same(job.current(spark), Views(load_tables(spark, late_first)).frames)


def test_batches_recompute_only_the_logs_they_deliver(spark, late_first):
    job = streaming.frame_ingest(spark, late_first, _out())
    touched = spark.read.parquet(f"{job.out}/touched").select("batch", "project", "rel_path")
    snapshots = spark.read.parquet(f"{job.out}/result").select("batch", "project", "rel_path").distinct()
    assert touched.select("batch").distinct().count() > 1
    assert snapshots.join(touched, ["batch", "project", "rel_path"], "left_anti").count() == 0


@pytest.mark.parametrize("job", [
    jobs.stream_frame_ingest, jobs.stream_ingest_skip, jobs.stream_sample_counts, jobs.stream_late_redeliveries, jobs.stream_vignette_matching,
])
def test_a_run_takes_all_arrived_files_in_one_batch(spark, late_first, job, monkeypatch):
    out = _out()
    monkeypatch.setattr(jobs, "run_folder", lambda spark, name: out)
    job(spark, late_first)
    assert [r.batch for r in spark.read.parquet(f"{out}/touched").select("batch").distinct().collect()] == [0]


def test_sample_counts(spark, late_first):
    from moorspark.operators import resample

    batch = resample.sample_counts(Views(load_tables(spark, late_first)).summary)
    _same(streaming.sample_counts_stream(spark, late_first, _out()), batch)


def test_catalog(spark, late_first):
    t, out = load_tables(spark, late_first), _out()
    batch = ingest.ingest_skip(ingest.flatten_downloads(t.log_files, t.image_files), t.raw_catalog)
    _same(streaming.ingest_skip_stream(spark, late_first, out), batch)
    added = {(f"{r.project}/{r.rel_path}", r.length) for r in batch.filter("origin != 'existing'").collect()}
    written = {
        (os.path.relpath(os.path.join(at, name), f"{out}/files"), os.path.getsize(os.path.join(at, name)))
        for at, _, names in os.walk(f"{out}/files") for name in names
    }
    assert written == added
    streaming.ingest_skip_stream(spark, late_first, out)
    assert os.listdir(f"{out}/written") == ["run=1"]


def test_late_redeliveries(spark, late_first):
    batch = ingest.late_redeliveries(load_tables(spark, late_first).log_files)
    _same(streaming.late_redeliveries_stream(spark, late_first, _out()), batch)


def test_vignette_matching(spark, late_first):
    batch = Views(load_tables(spark, late_first)).matches_by_second
    _same(streaming.vignette_matching_stream(spark, late_first, _out()), batch)


def test_restart_adds_nothing(spark, late_first):
    out = _out()
    first = streaming.frame_ingest(spark, late_first, out).current(spark).count()
    again = streaming.frame_ingest(spark, late_first, out).current(spark).count()
    assert first == again
