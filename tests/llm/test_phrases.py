"""Phrases against a brute-force count. All texts are made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from moorspark.llm.phrases import _flows, find_phrases

PIECE, WORD = re.compile(r"[.,;:!?\x0A-\x0D]"), re.compile(r"[^\x20\x09]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, best):
    counts, total = {}, Counter()
    for lang, text in rows:
        f = counts.setdefault(lang or "und", Counter())
        for piece in PIECE.split((text or "").translate(SMALL)):
            words = tuple(WORD.findall(piece))
            total[lang or "und"] += len(words)
            f.update(words[i:i + n] for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        found = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    rng = random.Random(1)
    vocabulary = ["New", "york", "City", "hall", "of", "the", "é", "\xa0x", "ÄB", "a", "-", "b\x00"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice(["  ", " ", " ", " ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, "und"]), text(rng.randrange(60))) for _ in range(150)]
    rows += [("en", "kick the bucket now " * 40), ("en", None), (None, ""), (None, None), ("xx", "   "), ("de", "rare " * 3)] + [("de", "one copy of this line")] * 12
    docs = spark.createDataFrame([(lang, t, "x", 1) for lang, t in rows], "lang string, text string, word string, n long").repartition(5)
    for least, best, at_hand in ((10, 50, 1000), (3, 2000, 0)):
        assert sorted(map(tuple, find_phrases(docs, least, best, at_hand).collect())) == brute_force(rows, least, best)
    assert not find_phrases(docs.where("false")).count()


def test_open_sequences_go_on_over_batches():
    """One pair of words with more edges than a task takes at once."""
    rng = np.random.default_rng(2)
    edges = np.stack([np.full(900_000, 5), rng.integers(6, 8, 900_000), rng.integers(0, 40, 900_000), np.zeros(900_000, int), np.ones(900_000, int)]).astype(np.int64)
    edges[3] = np.where(edges[2] > 0, rng.integers(0, 500, 900_000), 0)
    edges = edges[:, np.lexsort(edges[3::-1])]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in edges[:, a:a + 10_000]], ["w1", "w2", "w3", "w4", "n"]) for a in range(0, 900_000, 10_000)]
    got = [(tuple(r["words"]), r["n"]) for b in _flows(45)(iter(batches)) for r in b.to_pylist()]
    want = Counter()
    for size in (2, 3, 4):
        some = edges[:size, edges[size - 1] != 0]
        keys, n = np.unique(some, axis=1, return_counts=True)
        want.update({tuple(k): int(c) for k, c in zip(keys.T.tolist(), n, strict=True) if c >= 45})
    assert len(got) == len(want) and dict(got) == dict(want)
