"""Find documents that hold benchmark items, whole or slightly changed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorspark.llm.arrays import U64, flat_text, mix, slices, word_bounds, word_hashes

#: Words differ in small letters and digits only: other ASCII signs count as white space.
_PLAIN = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
_PAIR = "doc_id long, item_id long, similarity double, first_word long, end_word long"


@dataclass
class Shingles:
    """All runs of some words in a row: hash, weight (their letters), text row and place among its words."""

    hashes: np.ndarray
    weights: np.ndarray
    row: np.ndarray
    at: np.ndarray


def shingles(column: pa.Array, size: int) -> Shingles:
    data, starts = flat_text(pc.utf8_lower(column))
    data = _PLAIN[data]
    first, end, row = word_bounds(data, starts)
    words = word_hashes(data, first, end)
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, U64)
    for i in range(size):
        total = mix(total * U64(0x9E3779B97F4A7C15) + words[i:i + n])
    length = np.concatenate([[0], np.cumsum(end - first)])
    whole = row[:n] == row[size - 1:] if n else np.zeros(0, bool)
    begin = np.searchsorted(row, row)
    return Shingles(total[whole], (length[size:] - length[:n])[whole] if n else np.zeros(0, np.int64), row[:n][whole], (np.arange(len(row)) - begin)[:n][whole])


def window_fingerprints(hashes: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every window of ``length`` shingles; all share one running sum of weighted bits."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int64)
    total = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum((2 * bits - 1) * weights[:, None], axis=0)])
    return np.packbits(total[length:] - total[:-length] > 0, axis=1, bitorder="little").view(U64)[:, 0]


def within(fps: np.ndarray, others: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``others``, its index and the places in ``fps`` that differ in ``radius`` bits at most.

    The 64 bits are cut into radius + 1 blocks.  Fingerprints within the radius agree in one block at least,
    so only those that do are compared in full, and none is missed.
    """
    edge = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
    masks = np.array([((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edge, edge[1:])], U64)
    for i, other in enumerate(others):
        apart = fps ^ other
        some = np.flatnonzero(((apart[:, None] & masks) == 0).any(1))
        yield i, some[np.bitwise_count(apart[some]) <= radius]


@dataclass
class Item:
    item_id: int | None
    size: int
    fingerprint: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    def similarity(self, hashes: np.ndarray, weights: np.ndarray) -> float:
        """Weight of what both have over the weight of what either has, with repeats."""
        keys, counts = np.unique(hashes, return_counts=True)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        same = self.keys[at] == keys
        both = (np.minimum(self.counts[at], counts) * self.weights[at])[same].sum()
        return both / ((self.counts * self.weights).sum() + weights.sum() - both)


class Items:
    """A block of benchmark items, looked up by their shingles."""

    def __init__(self, rows: list[tuple[int | None, str]], size: int):
        found, self.items = shingles(pa.array([text for _, text in rows], pa.string()), size), []
        keys, owners = [], []
        for row in np.unique(found.row):
            own = found.row == row
            hashes, weights = found.hashes[own], found.weights[own]
            unique, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            keys.append(unique)
            owners.append(np.full(len(unique), len(self.items)))
            self.items.append(Item(rows[row][0], len(hashes), window_fingerprints(hashes, weights, len(hashes)), unique, counts, weights[at]))
        keys, owners = np.concatenate([np.zeros(0, U64), *keys]), np.concatenate([np.zeros(0, np.int64), *owners])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]


def _search(shared, size: int, radius: int, least: float):
    def matches(doc: int | None, items: Items, found: Shingles, hits: np.ndarray) -> Iterator[tuple]:
        """``found`` has the shingles of one document, ``hits`` those that some item has too."""
        a, b = (np.searchsorted(items.keys, found.hashes[hits], side) for side in ("left", "right"))
        owner = np.concatenate([items.owners[i:j] for i, j in zip(a, b, strict=True)])
        place = np.repeat(hits, b - a)
        for length in {items.items[i].size for i in owner}:
            group = [i for i in np.unique(owner) if items.items[i].size == length]
            near, size_here = place[np.isin(owner, group)], min(length, len(found.hashes))
            opens = np.zeros(len(found.hashes) + 1, np.int32)
            np.add.at(opens, np.maximum(near - size_here + 1, 0), 1)
            np.add.at(opens, near + 1, -1)
            starts = np.flatnonzero(np.cumsum(opens)[: len(found.hashes) - size_here + 1] > 0)
            low, high = starts[0], starts[-1] + size_here
            fps = window_fingerprints(found.hashes[low:high], found.weights[low:high], size_here)[starts - low]
            for i, some in within(fps, np.concatenate([items.items[i].fingerprint for i in group]), radius):
                item = items.items[group[i]]
                scored = [(item.similarity(found.hashes[s:s + size_here], found.weights[s:s + size_here]), -s) for s in starts[some].tolist()]
                if scored and (best := max(scored))[0] >= least:
                    first = int(found.at[-best[1]])
                    yield doc, item.item_id, float(best[0]), first, first + size_here + size - 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(shared.value, size)
        if not len(items.keys):
            return
        quick = np.zeros(1 << 20, bool)
        quick[items.keys >> U64(44)] = True
        for batch in slices(batches):
            found = shingles(batch.column("text"), size)
            hits = np.flatnonzero(quick[found.hashes >> U64(44)])
            hits = hits[np.isin(found.hashes[hits], items.keys)]
            out = []
            for row in np.unique(found.row[hits]):
                a, b = np.searchsorted(found.row, (row, row + 1))
                own = Shingles(found.hashes[a:b], found.weights[a:b], found.row[a:b], found.at[a:b])
                out += matches(batch.column("doc_id")[int(row)].as_py(), items, own, hits[(hits >= a) & (hits < b)] - a)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()), strict=True)], ["doc_id", "item_id", "similarity", "first_word", "end_word"])

    return work


def item_blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int | None, str]]]:
    """Ids and texts of all items with a text, in lists of about ``limit`` characters."""
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        block.append(tuple(row))
        size += len(row[1])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.8, radius: int = 20, block: int = 8 << 20) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and the words (first, end) where a document holds an item.

    For every item, windows as long as the item are taken wherever a document shares a shingle of ``size``
    words with it.  Their SimHash fingerprints within ``radius`` bits of the item's are candidates, found
    through blocks of bits, and those with a weighted shingle similarity of ``least`` or more count; the best
    window is returned.  Shingles that differ in a ninth of their weight flip about ten bits, so 20 leaves
    room for chance.

    The benchmark is the query set: it goes to the tasks in blocks of ``block`` characters, so its size has
    no bound.  An item of fewer than ``size`` words is searched as one shingle of its own length, so it matches
    wherever exactly these words follow each other.  Null texts and items without words never match.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    send = docs.sparkSession.sparkContext.broadcast
    found = []
    for items in item_blocks(benchmark, block):
        words = [min(len(_words_of(text)), size) for _, text in items]
        found += [docs.mapInArrow(_search(send([x for x, own in zip(items, words, strict=True) if own == n]), n, radius, least), _PAIR) for n in sorted(set(words) - {0})]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], _PAIR)


def _words_of(text: str) -> np.ndarray:
    data, starts = flat_text(pc.utf8_lower(pa.array([text], pa.string())))
    return word_bounds(_PLAIN[data], starts)[0]
