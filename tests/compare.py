"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["log_files", "image_files", "deployments", "step_settings", "config_files", "raw_catalog"]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time()).isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def as_rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec)
            for rec in frame[columns].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, folder: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert equal row multisets on ``columns`` (all Spark columns by default); return the row count."""
    columns = columns or spark_df.columns
    got = spark_df.select(*columns).toPandas()
    want = duckdb_rows(folder, sql)
    missing = [c for c in columns if c not in want.columns]
    assert not missing, f"oracle lacks columns {missing}"
    got_rows, want_rows = as_rows(got, columns), as_rows(want, columns)
    if got_rows != want_rows:
        extra = [r for r in got_rows if r not in want_rows][:5]
        lost = [r for r in want_rows if r not in got_rows][:5]
        raise AssertionError(
            f"{len(got_rows)} rows from Spark, {len(want_rows)} from SQL; only Spark: {extra}; only SQL: {lost}"
        )
    return len(got_rows)
