"""Column expressions on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from moorspark.functions.headers import migrate_acq_line, migrate_hw_line
from moorspark.functions.settings import group_label
from moorspark.functions.text import last_stamp, split_lines, token_to_ts
from moorspark.operators.resample import bucket_index


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


def fields(prefix, n):
    return ",".join(f"{prefix}{i}" for i in range(n))


def test_hw_splice(spark):
    assert one(spark, migrate_hw_line, fields("h", 12)) == fields("h", 12)
    want = "h0,h1,h2,h3,h4,h5,h6,0,h7,h8,h9,h10,h11,h12,193.49.112.100,h13,h14"
    assert one(spark, migrate_hw_line, fields("h", 15)) == want


def test_acq_splice(spark):
    assert one(spark, migrate_acq_line, fields("a", 15)) == fields("a", 15)
    a16 = "a0,a1,a2,a3,a4,1,a5,a6,a7,a8,10,a9,a10,a11,a12,a13,a14,a15,0,a14,a15"
    assert one(spark, migrate_acq_line, fields("a", 16)) == a16
    a23 = "a0,a1,a2,a3,a4,1,a5,a6,a7,a8,10,a9,a10,a11,a12,a13,a14,a15,0,a16,a17,a21,a22"
    assert one(spark, migrate_acq_line, fields("a", 23)) == a23


def test_token_fractions(spark):
    base = dt.datetime(2024, 1, 1, 12, 0, 0)
    assert one(spark, token_to_ts, "20240101-120000-2") == base + dt.timedelta(milliseconds=200)
    assert one(spark, token_to_ts, "20240101-120000-10") == base + dt.timedelta(milliseconds=100)
    assert one(spark, token_to_ts, "20240101-120000-002") == base + dt.timedelta(milliseconds=2)
    assert one(spark, token_to_ts, "20240101-120000") == base
    for bad in ["20240230-120000", "20240101-120060", "20240101-120000-1234567", "2024011-120000", "x"]:
        assert one(spark, token_to_ts, bad) is None


def test_split_lines(spark):
    assert one(spark, split_lines, "a\r\nb\n\nc\r") == ["a", "b", "", "c"]
    assert one(spark, split_lines, "a\nb") == ["a", "b"]
    assert one(spark, split_lines, "a\n\n") == ["a", ""]
    assert one(spark, split_lines, "") == []


def test_last_stamp_counts_overlaps(spark):
    assert one(spark, last_stamp, "20240101-000000/20240101-120000_data.txt") == "20240101-120000"
    assert one(spark, last_stamp, "x/12345678-1234567") == "12345678-123456"
    assert one(spark, last_stamp, "test/notes_data.txt") is None


def test_buckets_truncate_toward_zero(spark):
    start = dt.datetime(2024, 1, 1)
    hour = 3_600_000_000
    offsets = [-1800, -3600, -5400, 1080, 3599, 3600]
    rows = [(start + dt.timedelta(seconds=s),) for s in offsets]
    df = spark.createDataFrame(rows, "ts timestamp_ntz").withColumn("start", F.lit(start).cast("timestamp_ntz"))
    got = [r.b for r in df.select(bucket_index(F.col("ts"), F.col("start"), F.lit(hour)).alias("b")).collect()]
    assert got == [0, -1, -1, 0, 0, 1]
    tenth = int(0.1 * hour)
    got = df.select(bucket_index(F.col("ts"), F.col("start"), F.lit(tenth)).alias("b")).collect()[3].b
    assert got == 3


def test_labels(spark):
    def expected_label(i):
        n, s = i + 1, ""
        while n > 0:
            n -= 1
            s = chr(97 + n % 26) + s
            n //= 26
        return s

    ids = [0, 25, 26, 27, 701, 702, 18277, 18278, 475254]
    df = spark.createDataFrame([(i,) for i in ids], "i long").select("i", group_label(F.col("i")).alias("l"))
    assert {r.i: r.l for r in df.collect()} == {i: expected_label(i) for i in ids}
    assert expected_label(26) == "aa"


def test_header_lines_move_to_the_older_layout(spark):
    hw = {
        "": "",
        "0,1,2,3,4,5,6,7,8,9,10,11": "0,1,2,3,4,5,6,7,8,9,10,11",
        "a,b,c,d,e,f,g,h,i,j,k,l,m": "a,b,c,d,e,f,g,0,h,i,j,k,l,m,193.49.112.100",
        "a,,c,d,e,f,g,h,i,j,k,l,,n,": "a,,c,d,e,f,g,0,h,i,j,k,l,,193.49.112.100,n,",
    }
    acq = {
        "": "",
        "a,b,c,d,e,f,g,h,i,j,k,l,m,n,o": "a,b,c,d,e,f,g,h,i,j,k,l,m,n,o",
        "a,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p": "a,b,c,d,e,1,f,g,h,i,10,j,k,l,m,n,o,p,0,o,p",
        "a,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p,q,r,s,t,u": "a,b,c,d,e,1,f,g,h,i,10,j,k,l,m,n,o,p,0,t,u",
        "a,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p,q,r,s,t,u,v,": "a,b,c,d,e,1,f,g,h,i,10,j,k,l,m,n,o,p,0,q,r,v,",
    }
    for lines, move in ((hw, migrate_hw_line), (acq, migrate_acq_line)):
        df = spark.createDataFrame([(line,) for line in lines], "v string")
        assert {r.v: r.moved for r in df.select("v", move(F.col("v")).alias("moved")).collect()} == lines
