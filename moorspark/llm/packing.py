"""Pack token sequences of documents into training sequences of one length."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorspark.session import run_folder, write_and_reload

#: The vocabulary's split pattern and its end-of-text token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space so long that the split pattern runs out of stack on it.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def token_ids(text: str, ranks: bytes) -> list[int]:
    """Ids of a whole text.

    A long run of white space is cut out and encoded as the single piece that the pattern makes of it: all of it at
    the end of a text, and all but its last sign before a word.
    """
    encode, ids, at = _encoding(ranks).encode, [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        end = run.end() - (run.end() < len(text))
        ids += encode(text[at:run.start()], allowed_special="all") + _encoding(ranks, r"[\s\S]+").encode(text[run.start():end])
        at = end
    return ids + encode(text[at:], allowed_special="all")


def _pieces(ranks, length: int, digest: bool):
    """Cut each document into full sequences and one shorter rest, numbered by length within the task."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(length + 1, np.int64), TaskContext.get().partitionId()
        rows: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            ids, start, size, tokens, nth, made = zip(*rows, strict=True)
            made = pa.array(made, pa.int64() if digest else pa.list_(pa.int32()))
            return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (ids, start, size, tokens, nth, [task] * len(ids))), made],
                                              ["doc_id", "start", "length", "doc_tokens", "nth", "task", "ids_crc32" if digest else "ids"])

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*token_ids(text.as_py() or "", ranks.value), 0], "<u4")
                for start in range(0, len(ids), length):
                    part = ids[start:start + length]
                    rows.append((doc, start, len(part), len(ids), int(seen[len(part)]), zlib.crc32(part.tobytes()) if digest else part.astype(np.int32)))
                    seen[len(part)] += 1
                if len(rows) >= 5000:
                    yield batch_of(rows)
                    rows = []
        if rows:
            yield batch_of(rows)

    return work


def shortest_pack_first(histogram: dict[int, int], length: int) -> list[tuple[list[int], int]]:
    """Patterns (lengths that share a sequence) and how often each is used.

    Works on counts by length, not on documents: lengths are placed longest first, each into the pattern
    with the most room left, and a new pattern opens when none has room.
    """
    room: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            most = max((r for r in room if room[r]), default=0)
            pattern, count = room[most].pop() if most >= size else ([], left)
            if not pattern:
                most = length
            placed = min(left, count)
            if count > placed:
                room[most].append((pattern, count - placed))
            room[most - size].append(([*pattern, size], placed))
            left -= placed
    return [x for packs in room.values() for x in packs]


def _places(patterns: list[tuple[list[int], int]], length: int):
    """Where the piece with a given length and rank goes: tables looked up in the tasks."""
    table, base, next_rank = [], 0, defaultdict(int)
    for sizes, count in patterns:
        offset = 0
        for size in sizes:
            table.append((size, next_rank[size], base, offset))
            next_rank[size] += count
            offset += size
        base += count
    size, rank, sequence, offset = np.array(sorted(table), np.int64).reshape(-1, 4).T
    key = size * (1 << 50) + rank

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, of = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(key, own * (1 << 50) + of, "right") - 1
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(sequence[at] + of - rank[at]), pa.array(offset[at])], [*kept, "sequence_id", "offset"])

    return work


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = 1024, digest: bool = False) -> DataFrame:
    """One row for each piece of a document: where it lies in the document and in which sequence it goes.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` (with ``digest`` their CRC-32 as
    ``ids_crc32`` instead), ``sequence_id`` and ``offset``.  Documents are encoded with the byte-pair ranks
    in the file ``vocabulary`` (``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR by default) and end with id 0; a
    null or empty text is that id alone.  Full sequences are cut off first; only the rests share sequences.

    The driver packs counts by length, at most ``length`` of them, whatever the size of the corpus.
    """
    spark = docs.sparkSession
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    made = "ids_crc32 long" if digest else "ids array<int>"
    pieces = docs.mapInArrow(_pieces(ranks, length, digest), f"doc_id long, start long, length long, doc_tokens long, nth long, task long, {made}")
    pieces = write_and_reload(pieces, f"{run_folder(spark, 'packing')}/pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = by_task.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n"))
    before = before.groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before"))
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # One short row for each task that made pieces, so that token ids are never shuffled.
    ranked = pieces.join(F.broadcast(before), "task").withColumn("rank", F.element_at("before", F.col("length")) + F.col("nth"))
    ranked = ranked.select("doc_id", "start", "length", "doc_tokens", made.split()[0], "rank")
    return ranked.mapInArrow(_places(shortest_pack_first(histogram, length), length),
                             f"doc_id long, start long, length long, doc_tokens long, {made}, sequence_id long, offset long")
