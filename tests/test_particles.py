"""Size spectra against sums worked out in plain Python. All frames are made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from moorspark.operators.particles import size_spectra


def test_spectra_equal_plain_sums(spark):
    payloads = ["1.5,x:10,3;500,7;500,7", "a:12,5", "no list 10,3", ":", "p:0,4;x;7,;1234567890,1;8,9 ;3,4\n", "q:100:5,6;99,1", ":77,1;", ""]
    frames = [(p, "a", s, x) for p in ("one", "two", "three") for s in ("s1", "s2") for x in payloads[: 8 if s == "s1" else 3]]
    cameras = {"one": (0.002, 1.1, 0.7), "two": (0.0003, 1.3, 1.5), "three": (0.002, None, 0.7), "four": (1.0, 1.0, 1.0)}
    got = size_spectra(
        spark.createDataFrame(frames, "project string, config_label string, sample string, payload string"),
        spark.createDataFrame([(p, *v) for p, v in cameras.items()], "project string, aa double, exp double, volimage double"),
    ).collect()
    want, total = Counter(), Counter()
    for project, label, sample, payload in frames:
        total[project, label, sample] += 1
        aa, exp, _ = cameras[project]
        for piece in payload.partition(":")[2].split(";"):
            if exp and re.fullmatch("[0-9]{1,9},[0-9]{1,9}", piece) and int(piece.split(",")[0]):
                wide = 2000 * math.sqrt(aa * int(piece.split(",")[0]) ** exp / math.pi)
                want[project, label, sample, math.floor(math.log2(wide))] += 1
    assert {(r.project, r.config_label, r.sample, r.size_class): r.n_particles for r in got} == want
    for r in got:
        litres = cameras[r.project][2] * total[r.project, r.config_label, r.sample]
        assert (r.litres, r.per_litre) == (pytest.approx(litres), pytest.approx(r.n_particles / litres))
