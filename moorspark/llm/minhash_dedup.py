"""Group documents that share most of their words, found by MinHash keys and confirmed on whole sets.

Two small collections of keys are made from few minhashes.  Sets meet over each key of the second collection.  Only where
such a key is very frequent, they meet over its pairs with the keys of the first, which tell unlike sets apart.  So m keys
of one collection and n of the other serve m * n tables, and most sets are sent n times only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorspark.llm.arrays import U64, flat_text, mix, slices, word_bounds, word_hashes
from moorspark.llm.components import components, join_sets
from moorspark.session import run_folder, write_and_reload

#: Keys of each collection and minhashes in a key.  Of two sets with similarity 0.8, at most one pair in 3,500 shares no table.
KEYS, ROWS = (9, 12), (2, 3)
_HASHES = sum(k * r for k, r in zip(KEYS, ROWS, strict=True))
_SEEDS = np.random.default_rng(20240613).integers(1, 2**63, (_HASHES, 2), dtype=U64) * U64(2) + U64(1)
#: Two bits of each minhash make up a sketch.  Sets with similarity 0.8 differ in 8 of 54 places on average, and in more
#: than 21 once in a million times; unrelated ones in 40.
APART = 21
_PAIRS = U64(0x5555555555555555)
#: Sets with one key that are compared in one go, and shingles of one group that a task compares; larger groups are dealt
#: out in pairs of tiles.
TILE, SHINGLES = 2048, 2_000_000
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct two-word shingles of each text, and their text row; a lone word counts as one."""
    data, starts = flat_text(column)
    data = _PLAIN[data]
    first, end, row = word_bounds(data, starts)
    words = word_hashes(data, first, end) * U64(0x9E3779B97F4A7C15)
    last = np.append(row[1:] != row[:-1], True)[: len(row)]
    alone = last & np.insert(last[:-1], 0, True)[: len(row)]
    hashes = mix(np.where(last, words, words + mix(np.append(words[1:], U64(0))[: len(row)])))
    use = ~last | alone
    hashes, row = hashes[use], row[use]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], row[new]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and hash of each text's set, the keys of both collections, and the sketch."""
    for batch in slices(batches):
        hashes, row = _shingles(batch.column("text"))
        size = np.bincount(row, minlength=batch.num_rows)
        some = np.flatnonzero(size)
        begins = np.searchsorted(row, some)
        least = np.array([np.minimum.reduceat((hashes ^ a) * b, begins) if len(some) else np.zeros(0, U64) for a, b in _SEEDS])
        least, keys, i = mix(least), [], 0
        for many, rows in zip(KEYS, ROWS, strict=True):
            for _ in range(many):
                total = np.full(len(some), i + 1, U64)
                for _ in range(rows):
                    total, i = mix(total * U64(0x9E3779B97F4A7C15) + least[i]), i + 1
                keys.append(total)
        half = -(-_HASHES // 2)
        sketch = [sum((least[i] & U64(3)) << U64(2 * (i % half)) for i in range(a, min(a + half, _HASHES))) for a in (0, half)]
        whole = np.add.reduceat(mix(hashes), begins) if len(some) else np.zeros(0, U64)
        place = np.full(batch.num_rows, -1)
        place[some] = np.arange(len(some))
        at = pa.array(place, pa.int64(), mask=place < 0)
        listed = lambda a, b: pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * (b - a)), pa.array(np.array(keys[a:b]).T.ravel().view(np.int64))).take(at)
        columns = [pa.array(x.view(np.int64)).take(at) for x in (mix(whole + size[some].astype(U64)), *sketch)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("same"), pa.array(size), *columns, listed(0, KEYS[0]), listed(KEYS[0], sum(KEYS))],
                                         ["doc_id", "same", "n_shingles", "set", "s1", "s2", "one", "two"])


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets with one key and close sketches, fewer than there are sets; rows come sorted by key."""

    def found(rows: np.ndarray) -> pa.RecordBatch:
        key, sets, s1, s2 = rows
        label, apart = np.arange(len(key)), 1
        same = np.flatnonzero(key[:-1] == key[1:])
        while len(same):
            x, y = ((s[same] ^ s[same + apart]).view(U64) for s in (s1, s2))
            differ = np.bitwise_count((x | x >> U64(1)) & _PAIRS) + np.bitwise_count((y | y >> U64(1)) & _PAIRS)
            near = same[differ <= APART]
            label = join_sets(label, near, near + apart)
            apart += 1
            same = same[same < len(key) - apart]
            same = same[key[same] == key[same + apart]]
        own = np.flatnonzero(label != np.arange(len(key)))
        return pa.RecordBatch.from_arrays([pa.array(sets[own]), pa.array(sets[label[own]])], ["a", "b"])

    held = np.zeros((4, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if held.shape[1] >= 1 << 16 and (cut := int(np.searchsorted(held[0], held[0][-1]))):
            yield found(held[:, :cut])
            held = held[:, cut:]
    if held.shape[1]:
        yield found(held)


def _dealt(rows: DataFrame, group: str, tiles: DataFrame) -> DataFrame:
    """``rows`` of the groups in ``tiles`` once for every pair of tiles they are in; the others as they are."""
    tile = F.pmod(F.xxhash64(F.lit(7), "set"), F.col("tiles"))
    pair = F.when(F.col("tiles").isNull(), F.col(group)).otherwise(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
    other = F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return rows.join(tiles, group, "left").withColumn("own", tile).withColumn("other", other).withColumn(group, pair).select(rows.columns)


def _coarse_groups(sets: DataFrame) -> DataFrame:
    """``set`` and ``root``: sets that hang together over shared keys and close sketches.

    Sets meet over one key of the second collection.  Where that is too frequent, they meet over pairs of keys, one of each.
    """
    halves = sets.select("set", "s1", "s2", "one", F.explode("two").alias("half"))
    # At most one row for every 170 sets, so it is sent to all tasks.
    often = F.broadcast(halves.groupBy("half").count().where(F.col("count") > TILE).select("half"))
    rare = halves.join(often, "half", "left_anti").select(F.col("half").alias("key"), "set", "s1", "s2")
    pairs = halves.join(often, "half").select("half", "set", "s1", "s2", F.explode("one").alias("first")).select(F.xxhash64("first", "half").alias("key"), "set", "s1", "s2")
    counts = pairs.groupBy("key").count().where(F.col("count") > TILE)
    keyed = rare.unionByName(_dealt(pairs, "key", counts.select("key", F.ceil(2 * F.col("count") / TILE).alias("tiles"))))
    return components(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_close, "a long, b long"))


def _likely(rows: DataFrame, wanted: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` whose ``names`` are in ``wanted``, and a few others, found without a shuffle of ``rows``.

    Every task gets a bitmap with 16 bits for each wanted row, two of them set, in parts of 4 KB and 16 MB at most.
    """
    parts = min(4096, 1 + wanted.count() // 2048)
    part = F.pmod(F.xxhash64(*names), F.lit(parts)).alias("part")
    bits = [F.pmod(F.xxhash64(F.lit(seed), *names), F.lit(32768)) for seed in (1, 2)]
    marks = wanted.select(part, F.explode(F.array(*bits)).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = lambda bit: F.conv(F.hex(F.substring("marks", (F.shiftright(bit, 3) + 1).cast("int"), 1)), 16, 10).cast("int")
    first, second = (F.getbit(byte(bit), (bit % 8).cast("int")) == 1 for bit in bits)
    return rows.select("*", part).join(F.broadcast(marks), "part").where(first & second).select(rows.columns)


def links_in_group(sets: list[np.ndarray], share: int) -> Iterator[tuple[int, int]]:
    """Links that hold together all sets with 100 * both >= share * either, each found on whole sets.

    A set is compared with all that are not linked yet, and nothing more is compared once all are.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    holders, many = owner[order], np.bincount(code)
    begins, at = np.cumsum(many) - many, np.cumsum(size) - size
    left = np.ones(len(sets), bool)
    for first in range(len(sets)):
        todo = [first] if left[first] else []
        left[first] = False
        while todo and left.any():
            x = todo.pop()
            own = code[at[x]:at[x] + size[x]]
            n = many[own]
            both = np.bincount(holders[np.repeat(begins[own] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
            linked = np.flatnonzero(left & (100 * both >= share * (size[x] + size - both)))
            left[linked] = False
            todo += linked.tolist()
            yield from ((x, y) for y in linked.tolist())


def _confirmed(share: int):
    """Links within each group, from the texts of its sets; rows come sorted by group."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(group: np.ndarray, names: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
            edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)).tolist()
            links = [(names[a + x], names[a + y]) for a, b in zip(edges, edges[1:]) if b > a + 1 for x, y in links_in_group(sets[a:b], share)]
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

        group, names, sets = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for batch in slices(batches):
            hashes, row = _shingles(batch.column("text"))
            sets += np.split(hashes, np.searchsorted(row, np.arange(1, batch.num_rows)))
            group, names = (np.append(x, batch.column(n).to_numpy()) for x, n in ((group, "group"), (names, "set")))
            if cut := int(np.searchsorted(group, group[-1])):
                yield found(group[:cut], names[:cut], sets[:cut])
                group, names, sets = group[cut:], names[cut:], sets[cut:]
        if len(group):
            yield found(group, names, sets)

    return work


def group_similar_texts(docs: DataFrame, share: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    A document's set holds its distinct shingles of two words (A to Z in small letters; one word alone counts as one).
    Documents are linked if their sets have ``share`` percent of all their shingles in common, and ``component_id`` is the
    smallest ``doc_id`` reachable.  Only that document is ``kept``.  Null texts and those without words have no set and stay
    alone.  A null ``doc_id`` never names a component; such rows are kept only where no other row of theirs has an id.
    The keys are made for a share of 80 or more; below that they would miss links.

    Equal sets are merged before the search.  Sets that hang together over keys and sketches are then gathered, and only
    links confirmed on whole sets count.
    """
    root = run_folder(docs.sparkSession, "minhash")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("same", F.xxhash64("text"))
    every = docs.mapInArrow(_sketches, "doc_id long, same long, n_shingles long, set long, s1 long, s2 long, one array<long>, two array<long>")
    every = write_and_reload(every, f"{root}/sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "same", "n_shingles", "s1", "s2", "one", "two"))
    sets = every.where("set IS NOT NULL").groupBy("set").agg(first.alias("x")).select("set", "x.*")
    sets = write_and_reload(sets, f"{root}/sets")

    coarse = _coarse_groups(sets)
    gathered = coarse.unionByName(coarse.select(F.col("root").alias("node"), "root").distinct()).select(F.col("node").alias("set"), F.col("root").alias("group"))
    gathered = write_and_reload(gathered.join(sets.select("set", "doc_id", "same", "n_shingles"), "set"), f"{root}/gathered")
    large = gathered.groupBy("group").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > SHINGLES).select("group", F.ceil(2 * F.col("n") / SHINGLES).alias("tiles"))
    wanted = gathered.select("set", "group", "same", F.coalesce("doc_id", F.lit(-1)).alias("id"))
    texts = _likely(docs.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), "same", "text"), wanted, ["id", "same"])
    texts = texts.join(wanted, ["id", "same"]).select("group", "set", "text")
    links = _dealt(texts, "group", F.broadcast(large)).repartition("group").sortWithinPartitions("group").mapInArrow(_confirmed(share), "a long, b long")

    named = sets.select("set", "doc_id").join(components(links).select(F.col("node").alias("set"), "root"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    named = named.join(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("set", "component_id")
    out = every.select("doc_id", "n_shingles", "set").join(named, "set", "left").withColumn("component_id", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
