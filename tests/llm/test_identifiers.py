"""Personal data against the plain patterns, and its time on texts full of it. All addresses and numbers are made up."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from moorspark.llm import jobs
from moorspark.llm.pii import find_identifiers, find_personal_data, mask

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda x: re.sub("[^0-9]", "", x)
    good = {
        "email": lambda x: True, "ip": lambda x: all(int(p) <= 255 for p in x.split(".")),
        "card": lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x)), "phone": lambda x: 9 <= len(digits(x)) <= 15,
    }
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in p.finditer(text or "") if good[k](m[0])]


def test_spans_equal_the_plain_patterns(spark, tmp_path):
    rng = random.Random(1)
    parts = ["a.b@c.de", "x@y", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (017) 555-7713", "+49 30 123", " ", "é", "\U0001f600", "@", ".", "7", "-", "\n", "000001.2.3.4", "+"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(400)] + ["a@b.c, " * 300]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in jobs.personal_data(spark, str(tmp_path)).collect():
        want = plain_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in want) for kind in ("email", "ip", "card", "phone")], texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest(), texts[r.doc_id]


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "mail a@b.c", "x", "y", "z")], "doc_id long, text string, terms string, spans string, found string")
    row = find_personal_data(docs).first()
    assert (row.terms, row.found) == ("x", "z") and [s.value for s in row.spans] == ["a@b.c"]


def test_time_grows_with_the_matches(spark):
    def seconds(n):
        text = spark.createDataFrame([("é a.b@mail.example.org " * n,)], "text string").withColumn("spans", find_identifiers(F.col("text")))
        began = time.perf_counter()
        row = text.select(F.size("spans").alias("n"), F.length(mask(F.col("text"), F.col("spans"))).alias("left")).first()
        assert (row.n, row.left) == (n, 10 * n)
        return time.perf_counter() - began

    seconds(1000)
    assert seconds(80_000) < 8 * seconds(20_000) + 5
