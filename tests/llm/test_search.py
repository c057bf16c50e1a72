"""Ranked search against scores of all documents. All texts are made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from moorspark.llm import search as module
from moorspark.llm.search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(texts, items, best):
    docs = {i: Counter(TERM.findall((t or "").translate(SMALL))) for i, t in texts}
    total, many = sum(1 for d in docs.values() if d), sum(sum(d.values()) for d in docs.values())
    df = Counter(t for d in docs.values() for t in d)
    out = []
    for item, text in items:
        scores = []
        for i, d in docs.items():
            norm = 100 - 50 + 50 * sum(d.values()) * total // max(many, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1000000000 * d[t] // (1000 * d[t] + 20 * norm)) for t in set(TERM.findall((text or "").translate(SMALL))) if d[t])
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def test_ranks_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["River", "é1", "stone", "x_y", "É1", "blue", "Ångström"] + [f"w{i}" for i in range(60)]
    draw = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.12)), 66)] for _ in range(n))
    texts = [(i, draw(rng.choice([3, 20, 20, 200]))) for i in range(2500)] + [(3000 + i, "same text twice w40") for i in range(9)]
    texts += [(4000, None), (4001, ""), (4002, "?! --"), (4003, "w5 " * 70_000), (4004, "w" * 100_000)]
    items = [(i, draw(rng.choice([2, 6, 30]))) for i in range(25)] + [(30, "same"), (31, None), (32, ""), (33, "unseen"), (34, "W5 w5")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, term string, df int").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(texts, items, 10)
    for block in (8 << 20, 200):
        assert sorted(map(tuple, search(build_index(docs), queries, 10, block).collect())) == want
    assert not search(build_index(docs.where("false")), queries).count() and not search(build_index(docs), queries.where("false")).count()


def test_small_shards_leave_blocks_compressed(monkeypatch):
    """Several shards in one task: the bar of the first ones rules out blocks of the later ones."""
    rng = random.Random(4)
    monkeypatch.setattr(module, "SHARD", 40_000)
    texts = [" ".join(["common"] + [f"w{min(int(rng.expovariate(0.05)), 300)}" for _ in range(30)]) for _ in range(12000)]
    batches = [pa.RecordBatch.from_arrays([pa.array(range(a, a + 1000)), pa.array(texts[a:a + 1000])], ["doc_id", "text"]) for a in range(0, 12000, 1000)]
    rows = [r for b in module._shards(iter(batches)) for r in b.to_pylist()]
    assert len(rows) > 5
    df = Counter(t for x in texts for t in set(x.split()))
    names = {w: int(module._terms(pa.array([w]))[0][0]) for w in df}
    weights = {names[w]: math.floor(1000 * math.log((2 * 12000 + 2) / (2 * n + 1))) for w, n in df.items()}
    found, whole, least = [], [], 1
    for r in rows:
        own = {k: np.array(v, np.int64) for k, v in r.items() if isinstance(v, list)}
        shard = module.Shard(own, r["postings"], 12000, 12000 * 31, weights)
        docs, scores = shard.best([names[w] for w in ("common", "w200", "w3")], least)
        found = sorted([*found, *zip((-scores).tolist(), docs.tolist(), strict=True)])[:10]
        least = -found[-1][0]
        whole.append(len(shard.blocks) == sum(len(bounds) for _, bounds in filter(None, shard.lists.values())))
    assert whole[0] and not any(whole[2:])
    assert [(i, r[2], r[3]) for i, r in enumerate(brute_force(list(enumerate(texts)), [(0, "common w200 w3")], 10))] == [(i, d, -s) for i, (s, d) in enumerate(found)]
