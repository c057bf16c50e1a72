"""Remove passages that occur more than once: hash every window of words, count the hashes, merge the repeats.

A corpus has about as many windows as words, so windows don't travel as rows.  Documents are spread over
*packs*.  A pack sends each of its window hashes once, in one row for each *share* of the hash range; the
task that has all rows of a share answers with one byte a hash: whether another pack holds it too.  The pack
hashes its texts again and merges repeated windows into spans.  A passage in a third of all documents costs
one hash a pack, and copies of a document lie in different packs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorspark.llm.arrays import U64, flat_text, slices, span_hashes, word_bounds, word_hashes
from moorspark.session import run_folder

#: Bytes of text for each row that a pack sends.  With packs of sqrt(this * corpus) bytes, the number of rows
#: grows with the corpus, not with its square, and a pack of a corpus of 100 TB has about 300 MB.
_TEXT_PER_ROW = 1000


def _windows(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's words begin, the end last; first words of all windows; and their Rabin-Karp hashes."""
    data, starts = flat_text(batch.column("text"))
    first, end, row = word_bounds(data, starts)
    at = np.searchsorted(row, np.arange(len(starts)))
    opens = np.flatnonzero(row[: max(len(row) - length + 1, 0)] == row[length - 1:])
    return at, opens, span_hashes(word_hashes(data, first, end), opens, opens + length)


def _shares(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The share of the hash range that each hash lies in; it rises with the hash."""
    return ((hashes >> U64(32)) * U64(parts) >> U64(32)).astype(np.int64)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of an array, each up to one of ``ends``, as binary values."""
    offsets = (np.concatenate([[0], ends]) * (data.nbytes // max(len(data), 1))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _joined(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All binary values in one array, and where each one ends."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in column]
    return np.concatenate([np.zeros(0, dtype), *parts]), np.cumsum([len(x) for x in parts], dtype=np.int64)


def _gaps(hashes: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
    """Rising hashes as gaps, counted from zero in each row: six low bytes and two high ones, which are mostly zero.

    Shuffled data compresses only where bytes repeat, as the high ones do when they stand together.
    """
    gaps = np.diff(hashes, prepend=U64(0))
    begins = np.concatenate([[0], ends])[:-1]
    gaps[begins] = hashes[begins]
    cells = gaps.view(np.uint8).reshape(-1, 8)
    return [_binary(cells[:, :6], ends), _binary(cells[:, 6:], ends)]


def _from_gaps(low: pa.ChunkedArray, high: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all rows, and where each row ends."""
    data, ends = _joined(low, np.uint8)
    cells = np.concatenate([data.reshape(-1, 6), _joined(high, np.uint8)[0].reshape(-1, 2)], axis=1)
    total, ends = np.concatenate([np.zeros(1, U64), np.cumsum(cells.view(U64).ravel())]), ends // 6
    begins = np.concatenate([[0], ends])[:-1]
    return total[1:] - np.repeat(total[begins], ends - begins), ends


def _send(length: int, parts: int):
    """In a task with a whole pack: its distinct window hashes, a row for each share."""

    def work(key: tuple, docs: pa.Table) -> pa.Table:
        hashes = np.unique(np.concatenate([np.zeros(0, U64), *(_windows(b, length)[2] for b in slices(docs.to_batches()))]))
        share, ends = np.unique(_shares(hashes, parts), return_counts=True)
        return pa.table([share, np.full(len(share), key[0].as_py(), np.int64), *_gaps(hashes, np.cumsum(ends))], ["share", "pack", "low", "high"])

    return work


def _count(rows: pa.Table) -> pa.Table:
    """In a task with a whole share: which hashes of each pack another pack holds too."""
    hashes, ends = _from_gaps(rows["low"], rows["high"])
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(hashes), np.uint8)
    again[order[1:][equal]] = again[order[:-1][equal]] = 1
    return pa.table({"share": rows["share"], "pack": rows["pack"], "again": _binary(again, ends)})


def _spans(gone: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)


def _kept(batch: pa.RecordBatch, at: np.ndarray, gone: np.ndarray) -> Iterator[dict]:
    for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
        words, own = (text.as_py() or b"").split(), gone[at[i]:at[i + 1]]
        spans, left, last = _spans(own).tolist(), [], 0
        for start, end in spans:
            left += words[last:start]
            last = end
        yield {"doc_id": batch.column("doc_id")[i].as_py(), "n_words": len(words), "kept": b" ".join(left + words[last:]).decode(),
               "removed": [{"start": start, "end": end} for start, end in spans]}


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("kept", pa.string()),
                     ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _cut(length: int):
    """In a task with a whole pack and the answers to it: its documents without the repeated windows."""

    def work(docs: pa.Table, answers: pa.Table) -> pa.Table:
        batches = list(slices(docs.to_batches()))
        found = [_windows(b, length) for b in batches]
        _, which, times = np.unique(np.concatenate([np.zeros(0, U64), *(x[2] for x in found)]), return_inverse=True, return_counts=True)
        again, _ = _joined(answers.sort_by("share")["again"], np.uint8)
        repeated = ((again > 0) | (times > 1))[which]
        out, done = [], 0
        for batch, (at, opens, _) in zip(batches, found, strict=True):
            first = opens[repeated[done:done + len(opens)]]
            done += len(opens)
            edges = np.zeros(at[-1] + 1, np.int32)
            edges[first] += 1
            edges[first + length] -= 1
            out.append(pa.RecordBatch.from_pylist(list(_kept(batch, at, np.cumsum(edges)[:-1] > 0)), _RESULT))
        return pa.Table.from_batches(out, _RESULT)

    return work


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``kept`` text and ``removed`` word spans (start, end) for each document.

    A word goes if a window of ``length`` words that covers it occurs anywhere else, in the same document
    or another; no copy is spared.  Words are runs without ASCII white space.  Windows are judged on the
    texts as given, by 64-bit hashes.  Kept words are joined by one space.  Null, empty and short texts lose
    nothing.  Rows may share an id or have none; columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
    folder = run_folder(docs.sparkSession, "passages")
    rows.write.option("compression", "zstd").parquet(folder)  # a row keeps its number if a task runs again
    rows = docs.sparkSession.read.parquet(folder)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(math.sqrt(size / _TEXT_PER_ROW)) or 1
    packs = rows.select("doc_id", "text", F.pmod(F.xxhash64("row"), F.lit(parts)).alias("pack")).groupBy("pack")
    sent = packs.applyInArrow(_send(length, parts), "share long, pack long, low binary, high binary")
    answers = sent.groupBy("share").applyInArrow(_count, "share long, pack long, again binary")
    return packs.cogroup(answers.groupBy("pack")).applyInArrow(
        _cut(length), "doc_id long, n_words long, kept string, removed array<struct<start: long, end: long>>")
