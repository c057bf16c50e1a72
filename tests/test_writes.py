"""Repeated runs and written files: ingest and migration are idempotent, merged logs are exact files."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from moorspark.operators import ingest
from moorspark.operators.vignettes import match_vignettes_substring
from moorspark.plans import resample_job
from moorspark.plans.views import Views
from moorspark.tables import load_tables


@pytest.fixture(scope="module")
def views(spark, small):
    return Views(load_tables(spark, small))


def test_second_skip_ingest_adds_nothing(views):
    first = ingest.ingest_skip(views.flat, views.t.raw_catalog)
    as_raw = first.select("project", "rel_path", "length", F.lit(None).cast("timestamp_ntz").alias("modified_at"))
    again = ingest.skip_decisions(views.flat, as_raw)
    assert again.filter(F.col("action") == "copied").count() == 0
    second = ingest.catalog_after(again, as_raw)
    keys = ["project", "rel_path", "length"]
    assert sorted(second.select(*keys).collect()) == sorted(first.select(*keys).collect())


def test_placed_images_are_the_last_match_for_each_path(views, tmp_path):
    out = str(tmp_path / "images")
    rows = resample_job.place_images(views, out).collect()
    last = {}
    for m in match_vignettes_substring(views.index, views.sample_frames).collect():
        key = (m.project, f"raw_{m.config_label}/{m.target}")
        last[key] = max(last.get(key, ""), m.rel_path)
    assert rows and {(r.project, r.path): r.source_path for r in rows} == last and len(rows) == len(last)
    for r in rows:
        with open(f"{out}/files/{r.project}/{r.path}", "rb") as file:
            data = file.read()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (r.length, r.sha256)


def _read(path: str) -> bytes:
    with open(path, "rb") as handle:
        return handle.read()
