"""Merged logs read in pieces keep exact line numbers; a sequence's files are routed once."""

from __future__ import annotations

import pytest

from moorspark.operators import ingest


def test_two_logs_of_one_stamp_are_one_sequence(spark):
    stamp = "20240301-120000"
    names = [f"{stamp}/{stamp}_data.txt", f"{stamp}/copy/{stamp}_data.txt"]
    flat = spark.createDataFrame(
        [("p", "2024.01", "03-01", n, "log", stamp, f"raw/{n}", 9) for n in names],
        "project string, download string, day string, rel_path string, kind string, entry string, target_path string, length long",
    )
    groups = spark.createDataFrame([("p", n, stamp, "a") for n in names], "project string, rel_path string, seq_id string, config_label string")
    rows = ingest.route_sequences(flat, groups).select(*ingest.ROUTE_COLUMNS).collect()
    assert sorted(r.target for r in rows) == [f"raw_a/{stamp}_UsedForMerge/{x}{stamp}_UsedForMerge_data.txt" for x in ("", "copy/")]
