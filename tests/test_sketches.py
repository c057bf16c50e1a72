"""Sketches against exact counts and ranks computed with pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from moorspark import jobs
from moorspark.operators import sketches


@pytest.fixture(scope="module")
def frames(spark, small):
    return jobs.scan_frames(spark, small).toPandas()


def test_distinct_counts_exact_when_small_and_close_when_large(spark, small, frames):
    want = frames.assign(month=frames.ts.dt.strftime("%Y-%m"), second=frames.token.str[:15]).groupby(
        ["project", "month"]
    ).agg(tokens=("token", "nunique"), seconds=("second", "nunique")).reset_index()
    got = jobs.approx_distinct_tokens(spark, small).toPandas()
    merged = want.merge(got, on=["project", "month"], suffixes=("", "_got"))
    assert len(merged) == len(want) == len(got)
    for column in ("tokens", "seconds"):
        exact, estimate = merged[column], merged[f"{column}_got"]
        assert (estimate[exact < 1000] == exact[exact < 1000]).all()
        assert ((estimate - exact).abs() <= 0.05 * exact).all()


def test_large_distinct_counts_within_five_percent(spark):
    # A made-up busy month of 60,000 distinct tokens in 20,000 seconds, and a quiet one.
    start = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(60_000):
        ts = start + dt.timedelta(seconds=i // 3, microseconds=(i % 3) * 1000)
        rows.append(("busy", ts.strftime("%Y%m%d-%H%M%S") + f"-{(i % 3) + 1}", ts))
    rows += [("quiet", "20240401-000000", dt.datetime(2024, 4, 1))] * 5
    df = spark.createDataFrame(rows, "project string, token string, ts timestamp_ntz")
    got = {r.project: r for r in sketches.approx_distinct_tokens(df).collect()}
    assert abs(got["busy"].tokens - 60_000) <= 0.05 * 60_000
    assert abs(got["busy"].seconds - 20_000) <= 0.05 * 20_000
    assert (got["quiet"].tokens, got["quiet"].seconds) == (1, 1)


def _within_rank(values: np.ndarray, answer: float, q: float, tolerance: float = 0.01) -> bool:
    """``answer`` holds a rank within ``tolerance`` of the count from the exact ``q`` rank."""
    n = len(values)
    below, at_most = np.sum(values < answer), np.sum(values <= answer)
    return below <= q * n + tolerance * n and at_most >= q * n - tolerance * n


def test_interval_quantiles_within_one_percent_of_rank(spark, small, frames):
    groups = jobs.config_groups(spark, small).select("project", "rel_path", "config_label").toPandas()
    grouped = frames.merge(groups, on=["project", "rel_path"]).sort_values(["project", "rel_path", "line_no"])
    grouped["interval"] = grouped.groupby(["project", "rel_path"]).ts.diff().dt.total_seconds()
    intervals = grouped.dropna(subset=["interval"])
    got = jobs.frame_interval_quantiles(spark, small).toPandas()
    assert len(got) == intervals.groupby(["project", "config_label"]).ngroups
    for row in got.itertuples(index=False):
        values = intervals[(intervals.project == row.project) & (intervals.config_label == row.config_label)]
        values = values.interval.to_numpy()
        assert row.n_intervals == len(values)
        for q, answer in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _within_rank(values, answer, q), (row.project, row.config_label, q)


def test_payload_length_quantiles_within_one_percent_of_rank(spark, small, frames):
    lengths = frames.assign(n_chars=frames.payload.fillna("").str.len())
    got = jobs.payload_length_quantiles(spark, small).toPandas()
    assert sorted(got.project) == sorted(lengths.project.unique())
    for row in got.itertuples(index=False):
        values = lengths[lengths.project == row.project].n_chars.to_numpy()
        assert (row.n, row.max_len) == (len(values), values.max())
        assert _within_rank(values, row.p50, 0.5) and _within_rank(values, row.p99, 0.99)
