"""Group near-equal documents by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorspark.llm.arrays import U64, slices
from moorspark.llm.components import components, join_sets
from moorspark.session import run_folder, write_and_reload

#: Fingerprints with one key that are compared in one go; groups above it are dealt out in pairs of tiles.
TILE = 4096
_ALL = U64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(text: bytes, shingle: int) -> list[int]:
    """XXH64 with seed 42 of every ``shingle`` words in a row; of all words if there are fewer."""
    words = text.lower().split()
    if len(words) <= shingle:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else []
    joined, size = b" ".join(words), [len(w) + 1 for w in words]
    first = [0, *accumulate(size)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b - 1], 42) for a, b in zip(first, first[shingle:])]


def _fingerprints(shingle: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            out = np.zeros(batch.num_rows, U64)
            for i, text in enumerate(batch.column("text")):
                if text.is_valid and (hashes := shingle_hashes(text.as_py().encode(), shingle)):
                    ones = np.zeros(64, np.int64)
                    every = np.array(hashes, U64)
                    for a in range(0, len(every), 1 << 16):
                        ones += np.unpackbits(every[a:a + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                    out[i] = np.packbits(2 * ones > len(every), bitorder="little").view(U64)[0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out.view(np.int64))], ["doc_id", "fp"])

    return work


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``fp`` of each text; a text without words has 0."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_fingerprints(shingle), "doc_id long, fp long")


def near(fps: np.ndarray, others: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints that differ in ``radius`` bits at most.

    ``others`` lie as 64 bit planes of 64 lanes a word.  Each plane is compared with one bit of every
    fingerprint, and bit-sliced counters add up 64 distances at once with carries.  Words whose lanes are
    all beyond the radius are left out of the planes that follow.
    """
    words = -(-len(others) // 64)
    lanes = np.zeros(words * 64, U64)
    lanes[: len(others)] = others
    planes = np.packbits(np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T.copy(), axis=1, bitorder="little").view(U64)
    q, w = (x.ravel() for x in np.indices((len(fps), words)))
    digits = [np.zeros(len(q), U64) for _ in range((radius + 1).bit_length())]
    over = np.zeros(len(q), U64)
    for p in range(64):
        carry = planes[p][w] ^ (U64(0) - (fps[q] >> U64(p) & U64(1)))
        for i, digit in enumerate(digits):
            digits[i], carry = digit ^ carry, digit & carry
        over |= carry
        if p in (15, 23, 31, 47, 63):
            above, equal = np.zeros(len(q), U64), np.full(len(q), _ALL)
            for i in reversed(range(len(digits))):
                above, equal = (above, equal & digits[i]) if radius >> i & 1 else (above | equal & digits[i], equal & ~digits[i])
            over |= above
            some = over != _ALL
            q, w, over, digits = q[some], w[some], over[some], [d[some] for d in digits]
    k, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    i, j = q[k], w[k] * 64 + lane
    return i[j < len(others)], j[j < len(others)]


def _links(radius: int):
    """Links within each group of a key, no more than it has members."""

    def found(fps: np.ndarray) -> pa.RecordBatch:
        fps = np.unique(fps.view(U64))
        label = np.arange(len(fps))
        step = max(1, (1 << 19) // (len(fps) // 64 + 1) // 8)
        for a in range(0, len(fps), step):
            i, j = near(fps[a:a + step], fps, radius)
            label = join_sets(label, i + a, j)
        own = label != np.arange(len(fps))
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (fps[own], fps[label[own]])], ["a", "b"])

    def groups(key: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
        begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(begins, len(key)))
        few = fps[np.repeat((size > 1) & (size <= 64), size)]
        for a in range(0, len(few), 192):  # small groups are compared many at a time; the overlap keeps each whole once
            yield found(few[max(0, a - 64):a + 192])
        for a, n in zip(begins[size > 64], size[size > 64], strict=True):
            yield found(fps[a:a + n])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if held.shape[1] >= 4 * TILE:
                cut = int(np.searchsorted(held[0], held[0][-1]))
                if cut:
                    yield from groups(*held[:, :cut])
                held = held[:, cut:]
        if held.shape[1]:
            yield from groups(*held)

    return work


def block_keys(fp: Column, radius: int) -> Column:
    """Keys of which fingerprints within ``radius`` share one at least.

    The bits are cut into radius + 2 blocks.  At most ``radius`` blocks differ, so two are equal; there is
    a key for each pair of blocks.
    """
    edge = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    block = [F.shiftrightunsigned(fp, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edge, edge[1:])]
    pairs = list(combinations(range(radius + 2), 2))
    return F.array(*[F.xxhash64(F.lit(n), block[i], block[j]) for n, (i, j) in enumerate(pairs)])


def near_groups(fps: DataFrame, radius: int = 4) -> DataFrame:
    """``fp`` and ``root`` for distinct fingerprints (column ``fp``) that reach others in steps of ``radius`` bits.

    Large groups of one key are split into tiles, and every pair of tiles is a group of its own.
    """
    keyed = fps.select("fp", F.explode(block_keys(F.col("fp"), radius)).alias("key"))
    keyed = write_and_reload(keyed, f"{run_folder(fps.sparkSession, 'simhash')}/keys")
    large = keyed.groupBy("key").count().where(F.col("count") > TILE).select("key", F.ceil(F.col("count") / (TILE // 2)).alias("tiles"))
    tile = F.pmod(F.xxhash64(F.lit(1), "fp"), F.col("tiles"))
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    dealt = (keyed.join(large, "key").withColumn("own", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select(pair.alias("key"), "fp"))
    rest = keyed.join(large, "key", "left_anti").select("key", "fp")
    links = rest.unionByName(dealt).repartition("key").sortWithinPartitions("key").mapInArrow(_links(radius), "a long, b long")
    return components(links).select(F.col("node").alias("fp"), "root")


def group_near_copies(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` for each document.

    Documents whose fingerprints differ in ``radius`` bits at most are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document's own included.  Documents without words share
    fingerprint 0 and are linked like others.  A null ``doc_id`` never names a component.
    """
    root = run_folder(docs.sparkSession, "fingerprints")
    fps = write_and_reload(fingerprints(docs, shingle), f"{root}/all")
    distinct = write_and_reload(fps.groupBy("fp").agg(F.min("doc_id").alias("first")), f"{root}/distinct")
    named = distinct.join(near_groups(distinct.select("fp"), radius), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return fps.join(named.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
