"""Groups of similar texts against a comparison of all pairs. All texts are made up for these tests."""

import random
import re
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Event, Thread

import numpy as np
import pytest
from pyspark.sql import functions as F

from moorspark.llm import minhash_dedup as module
from moorspark.llm.minhash_dedup import group_similar_texts, links_in_group

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(SMALL))
    return {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())


def brute_force(texts):
    sets, out = {i: shingles(t) for i, t in texts}, {}
    for i in sorted(sets):
        if i not in out:
            out[i], todo = i, [i]
            while todo:
                now = todo.pop()
                for j in sets:
                    both = len(sets[now] & sets[j])
                    if j not in out and both and 100 * both >= 80 * (len(sets[now]) + len(sets[j]) - both):
                        out[j] = i
                        todo.append(j)
    return {i: (len(sets[i]), c, c == i) for i, c in out.items()}


def made_up(rng):
    fresh = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [None, "", " \n", "one", "One", "two words", "Two  words", "two words two words", "é"]
    for _ in range(25):
        base = fresh(rng.choice([12, 60, 300]))
        for _ in range(rng.choice([2, 8])):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 12)):
                words[rng.randrange(len(words))] = rng.choice(["Changed", "new"])
            texts.append(" ".join(words))
            base = words if rng.random() < 0.4 else base  # some are chains of small changes
    texts += [" ".join(fresh(40)) for _ in range(100)] + [texts[20]] * 5 + [" ".join(fresh(60_000))]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("tile", [2048, 4])
def test_groups_equal_brute_force(spark, monkeypatch, tile):
    """With tiles of four, most groups are dealt out in pairs of tiles."""
    monkeypatch.setattr(module, "TILE", tile)
    monkeypatch.setattr(module, "SHINGLES", tile * 500)
    texts = made_up(random.Random(tile))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, set string, key string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_similar_texts(docs).collect()}
    assert got == brute_force(texts)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "d e"), (None, "d e"), (None, None)], "doc_id long, text string")
    rows = [tuple(r) for r in group_similar_texts(docs).collect()]
    assert sorted(rows, key=str) == sorted([(None, 2, None, True)] * 2 + [(3, 1, 3, True), (None, 1, 3, False), (None, 0, None, True)], key=str)
    assert not group_similar_texts(docs.where("false")).count()


@contextmanager
def stored_by_spark(spark):
    """Sizes of the shuffle files that Spark writes meanwhile, also of those it removes again."""
    folders = [Path(str(f)) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    sizes, done = {}, Event()

    def look():
        for file in (f for folder in folders for f in folder.rglob("shuffle_*.data")):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size

    def watch():
        while not done.wait(0.02):
            look()

    look()
    before, watcher = set(sizes), Thread(target=watch)
    watcher.start()
    try:
        yield lambda: sum(n for f, n in list(sizes.items()) if f not in before)
    finally:
        done.set()
        watcher.join()


def test_unlike_texts_take_little_disk(spark):
    """Spark stores less between stages than the size of the texts, as those unlike any other aren't moved."""
    rng = random.Random(3)
    texts = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(150)) for _ in range(4000)]
    texts += [t + " end" for t in texts[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).localCheckpoint()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send to all tasks
    try:
        with stored_by_spark(spark) as stored:
            assert group_similar_texts(docs).where("NOT kept").count() == 40
            assert 0 < stored() < sum(map(len, texts))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_few_rows_pass_besides_the_wanted_ones(spark):
    rows = spark.range(100_000).select("id", (F.col("id") * 3).alias("same"))
    found = {r.id for r in module._likely(rows, rows.where("id % 20 = 0"), ["id", "same"]).collect()}
    assert found >= set(range(0, 100_000, 20)) and len(found) < 5000 + 3000


def test_limit_is_exact():
    whole = np.arange(100, dtype=np.uint64)
    linked = lambda a, b: bool(list(links_in_group([a, b], 80)))
    assert linked(whole, whole[:80]) and not linked(whole, whole[:79]) and linked(whole[:80], whole[:79])
