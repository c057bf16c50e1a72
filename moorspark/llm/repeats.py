"""Find every window of n tokens that also starts in a document with a smaller id.

A window's rank is a number that stands for its tokens.  Ranks double in length: the rank of 2h
tokens is made of the ranks at i and i + h.  Ranking every position of a large corpus would shuffle
many times its size, so positions are first gathered in *runs*: consecutive windows that share the
same lowest-ranked k tokens, their anchor.  Equal windows always have equal anchors, at the same
place in the window.  Then

1. Spark sorts the runs by the rank of their anchor; anchors that occur once are unique and drop out;
2. runs with equal text are settled at once, as all their windows are equal;
3. what is left is ranked again at a growing length, about half a window to each side of the anchor,
   and runs that are now unique drop out;
4. the windows of the last few runs get a rank each, at full length, and Spark sorts those.

A passage in a third of all documents gives one row for each batch of documents, since equal runs of a
batch are settled where they are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorspark.llm.arrays import U64, flat_text, mix, slices
from moorspark.session import run_folder, write_and_reload

_LOW = U64((1 << 24) - 1)
_CHUNK = 1 << 20
#: Bits of ``pos`` below the first window: 16 to tell texts with one id apart, 8 for the windows of a run.
_DONE, _COUNT = 128, 63
#: Bits of ``pos`` from here on: how far the anchor is from the first window, until the run is judged.
_ANCHOR = 56
_PLACE = np.int64((1 << _ANCHOR) - 1)
#: ``key`` holds 32 bits of the anchor's rank and 16 of each side's.  They only gather runs to compare; whether
#: two runs are equal is told by ``text``, the full rank of all their tokens.
_RUN = "key long, text long, doc long, pos long"
_SIDES = U64(0xFFFFFFFF)
_NO_ID = np.iinfo(np.int64).max

Tokens = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _ranks(tokens: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` tokens (a power of two) from each position on."""
    rank, h, factor = tokens.astype(U64) + U64(1), 1, 0x9E3779B97F4A7C15
    while h < length:
        rank = rank[:-h] * U64(factor) + rank[h:]
        h, factor = 2 * h, factor * factor % (1 << 64)
    return mix(rank)


def _rank_of(rank: np.ndarray, k: int, start: np.ndarray, length, longest: int) -> np.ndarray:
    """Rank of ``length`` tokens from ``start`` on, made of ranks of k tokens that cover them."""
    out = np.full(len(start), 0x5851F42D4C957F2D, U64) + np.asarray(length).astype(U64)
    for j in range(-(-longest // k)):
        out = mix(out * U64(0xC2B2AE3D27D4EB4F) + rank[start + np.minimum(j * k, length - k)])
    return out


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of ``width`` values from each position on."""
    h = 1
    while 2 * h <= width:
        values, h = np.minimum(values[:-h], values[h:]), 2 * h
    rest = width - h
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _firsts(*keys: np.ndarray) -> np.ndarray:
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _chunks(tokens: np.ndarray, starts: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Stretches of tokens with, for each position, whether a window of one document starts there."""
    opens = np.zeros(len(tokens) + 1, np.int32)
    long = np.diff(starts) >= n
    np.add.at(opens, starts[:-1][long], 1)
    np.add.at(opens, starts[1:][long] - n + 1, -1)
    valid = np.cumsum(opens) > 0
    for c in range(0, len(tokens) - n + 1, _CHUNK):
        part = tokens[c:c + _CHUNK + n - 1]
        yield c, part, valid[c:c + len(part) - n + 1]


def _ids(batch: pa.RecordBatch, name: str = "doc_id") -> np.ndarray:
    return batch.column(name).fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)


def _tags(batch: pa.RecordBatch) -> np.ndarray:
    """16 bits of each text's checksum: results for one id reach only the text they are about."""
    return np.array([zlib.crc32(x.as_buffer()) & 0xFFFF if x.is_valid else 0 for x in batch.column("text").cast(pa.large_binary())], np.int64)


def _rows(*columns: np.ndarray, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == U64 else c) for c in columns], names)


def _runs(tokenize: Tokens, n: int, k: int):
    """Step 1 in a task: the runs of each batch, with those that the batch settles marked as done."""
    half = (n - k + 1) // 2

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, tags = _ids(batch), _tags(batch)
            tokens, starts = tokenize(*flat_text(batch.column("text")))
            for c, part, valid in _chunks(tokens, starts, n):
                if not valid.any():
                    continue
                rank = _ranks(part, k)
                low = _lowest((rank & ~_LOW) | np.arange(len(rank), dtype=U64), n - k + 1)
                change = low[1:] != low[:-1]
                lo = np.flatnonzero(valid & np.concatenate([[True], change | ~valid[:-1]]))
                hi = np.flatnonzero(valid & np.concatenate([change | ~valid[1:], [True]]))
                at, count = (low[lo] & _LOW).astype(np.int64), hi - lo + 1
                text = _rank_of(rank, k, lo, count + n - 1, 2 * n - k)
                side = []
                for start, some in ((at - half, lo <= at - half), (at, hi + n >= at + k + half)):
                    found = np.zeros(len(lo), U64)
                    found[some] = np.maximum(_rank_of(rank, k, start[some], k + half, k + half) >> U64(48), U64(1))
                    side.append(found)
                key = (rank[at] & ~_SIDES) | (side[0] << U64(16)) | side[1]
                row = np.searchsorted(starts, lo + c, "right") - 1
                pos = (at - lo) << _ANCHOR | (lo + c - starts[row]) << 24 | tags[row] << 8 | count
                yield from _settled(key, text, ids[row], pos)

    return work


def _settled(key: np.ndarray, text: np.ndarray, doc: np.ndarray, pos: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of one batch: equal runs become one row, and marks for those known to be repeats."""
    order = np.lexsort((doc, text, key))
    key, text, doc, pos = (x[order] for x in (key, text, doc, pos))
    new = _firsts(key, text)
    group, begins = np.cumsum(new) - 1, np.flatnonzero(new)
    done = doc > doc[begins][group]
    keep = ~done
    d, p = doc[done], pos[done] & _PLACE
    if len(d):  # neighbouring runs join to one mark
        order = np.lexsort((p, d))
        d, p = d[order], p[order]
        first, tag, count = p >> 24, p >> 8 & 0xFFFF, p & _COUNT
        joined = np.ones(len(d), bool)
        joined[1:] = (d[1:] != d[:-1]) | (tag[1:] != tag[:-1]) | (first[1:] != (first + count)[:-1])
        begins = np.flatnonzero(joined)
        d, p, count = d[begins], p[begins], np.add.reduceat(count, begins)
        yield _rows(mix(d.astype(U64) ^ mix(p.astype(U64))), count, d, (p & ~np.int64(255)) | _DONE, names=["key", "text", "doc", "pos"])
    yield _rows(key[keep], text[keep], doc[keep], pos[keep], names=["key", "text", "doc", "pos"])


def _whole_keys(batches: Iterator[pa.RecordBatch], least: int = 1 << 18) -> Iterator[list[np.ndarray]]:
    """Columns of rows sorted by ``key``, in parts that never split an anchor."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < least:
            continue
        table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        key = table.column("key").to_numpy() >> 32
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield [x.to_numpy() for x in table.slice(0, cut).columns]
        held, size = [table.slice(cut)], table.num_rows - cut
    if size:
        yield [x.to_numpy() for x in pa.Table.from_batches(held).combine_chunks().to_batches()[0].columns]


def _differ(key: np.ndarray, side: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether some run with the same anchor and side has another text."""
    out = np.zeros(len(key), bool)
    some = np.flatnonzero(side)
    if len(some):
        order = some[np.lexsort((text[some], side[some], key[some]))]
        begins = np.flatnonzero(_firsts(key[order], side[order]))
        ends = np.append(begins[1:], len(order)) - 1
        differs = text[order[begins]] != text[order[ends]]
        out[order] = np.repeat(differs, ends - begins + 1)
    return out


def _judge(n: int, k: int):
    """Steps 2 and 3 in a task that has all runs of its anchors, sorted: marks, and what needs another look.

    Where only the tokens to one side of the anchor occur again, only the windows that hold them are left.
    """
    half = (n - k + 1) // 2

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, text, doc, pos in _whole_keys(batches):
            ready = (pos & _DONE) > 0
            out = [(doc[ready], pos[ready], text[ready])]
            key, text, doc, pos = (x[~ready] for x in (key.view(U64), text.view(U64), doc, pos))
            order = np.lexsort((doc, text, key))
            key, text, doc, pos = (x[order] for x in (key, text, doc, pos))
            anchor, pos = pos >> _ANCHOR, pos & _PLACE
            new = _firsts(key, text)
            if len(new):
                group, begins = np.cumsum(new) - 1, np.flatnonzero(new)
                done = doc > doc[begins][group]
                left = ~done
                out.append((doc[done], pos[done], pos[done] & _COUNT))
                key, text, doc, pos, anchor = (x[left] for x in (key, text, doc, pos, anchor))
                near, count = key & ~_SIDES, pos & _COUNT
                left, right = _differ(near, key >> U64(16) & U64(0xFFFF), text), _differ(near, key & U64(0xFFFF), text)
                first = np.where(left, 0, np.maximum(anchor + k + half - n, 0))
                end = np.where(right, count, np.minimum(anchor - half + 1, count))
                again = (left | right) & (first < end)
                pos = (pos + (first << 24) & ~np.int64(_COUNT)) | np.maximum(end - first, 0)
                out.append((doc[again], pos[again], np.zeros(int(again.sum()), np.int64)))
            yield _rows(*(np.concatenate(x) for x in zip(*out, strict=True)), names=["doc", "pos", "count"])

    return work


def _windows(tokenize: Tokens, n: int, k: int):
    """Step 4 in a task: a rank for each window of the runs that are left."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tags = _tags(batch)
            tokens, starts = tokenize(*flat_text(batch.column("text")))
            runs = batch.column("runs")
            pos = runs.flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), runs.value_lengths().fill_null(0).to_numpy())
            own = (pos >> 8 & 0xFFFF) == tags[row]
            pos, row = pos[own], row[own]
            order = np.lexsort((pos, row))
            pos, row = pos[order], row[order]
            count = pos & _COUNT
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            first = np.repeat((pos >> 24) + starts[row], count) + nth
            ids, pos = np.repeat(_ids(batch)[row], count), np.repeat(pos, count)
            pos = ((pos >> 24) + nth) << 24 | (pos & 0xFFFF00) | 1
            for c, part, _ in _chunks(tokens, starts, n):
                a, b = np.searchsorted(first, (c, c + len(part) - n + 1))
                if a < b:
                    rank = _ranks(part, k)
                    start = first[a:b] - c
                    whole = _rank_of(rank, k, start, np.int64(n), n)
                    yield from _settled(whole & ~_SIDES, mix(whole ^ rank[start]), ids[a:b], pos[a:b])

    return work


def _sorted(rows: DataFrame) -> DataFrame:
    return rows.repartition(F.shiftright("key", 32)).sortWithinPartitions("key")


def find_repeats(docs: DataFrame, tokenize: Tokens, n: int, k: int) -> DataFrame:
    """``doc_id``, ``text`` and ``repeats``: the windows of ``n`` tokens that an earlier document holds.

    ``tokenize`` turns flat texts and their starts into flat tokens and their starts.  ``repeats`` is an
    array of (``pos``, ``count``), for :func:`covered`; null where a text has none.  ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored, null texts count as empty, and rows without
    ``doc_id`` count as later than all others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    root = run_folder(docs.sparkSession, "repeats")
    found = _sorted(docs.mapInArrow(_runs(tokenize, n, k), _RUN)).mapInArrow(_judge(n, k), "doc long, pos long, count long")
    found = write_and_reload(found, f"{root}/runs")
    doc = F.coalesce("doc_id", F.lit(_NO_ID))
    texts = docs.withColumn("doc", doc)
    left = found.where("count = 0").groupBy("doc").agg(F.collect_list("pos").alias("runs"))
    windows = texts.join(left, "doc").select("doc_id", "text", "runs").mapInArrow(_windows(tokenize, n, k), _RUN)
    late = _sorted(windows).mapInArrow(_judge(n, k), "doc long, pos long, count long")
    marks = found.unionByName(late).where("count > 0").groupBy("doc").agg(F.collect_list(F.struct("pos", "count")).alias("repeats"))
    return texts.join(marks, "doc", "left").select("doc_id", "text", "repeats")


def covered(batch: pa.RecordBatch, starts: np.ndarray, n: int) -> np.ndarray:
    """Which tokens of a batch of :func:`find_repeats` rows lie in a repeated window."""
    tags, repeats = _tags(batch), batch.column("repeats")
    flat = repeats.flatten()
    pos, count = (flat.field(i).to_numpy() for i in (0, 1))
    row = np.repeat(np.arange(batch.num_rows), repeats.value_lengths().fill_null(0).to_numpy())
    own = (pos >> 8 & 0xFFFF) == tags[row]
    first = (pos[own] >> 24) + starts[row[own]]
    opens = np.zeros(int(starts[-1]) + 1, np.int32)
    np.add.at(opens, first, 1)
    np.add.at(opens, first + count[own] + n - 1, -1)
    return np.cumsum(opens)[:-1] > 0
