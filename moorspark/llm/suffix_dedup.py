"""Remove byte strings that an earlier document already holds, found as repeated runs of windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moorspark.llm.arrays import flat_text, slices
from moorspark.llm.repeats import covered, find_repeats


def _bytes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, starts


def _cut(length: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, starts = flat_text(batch.column("text"))
            gone = covered(batch, starts, length)
            kept, spans = [], []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                own = gone[a:b]
                kept.append(data[a:b][~own].tobytes())
                edge = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
                spans.append([{"start": int(s), "end": int(e)} for s, e in edge.reshape(-1, 2)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_bytes", "kept", "removed"])

    return work


def remove_earlier_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (binary) and ``removed`` spans (start, end) for each document.

    A byte goes if a string of ``length`` bytes that covers it also starts in a document with a smaller
    ``doc_id``.  Strings are judged on the texts as given and never cross documents.  Cuts may split a
    character, so ``kept`` is binary.  Null, empty and short texts come back whole; of equal texts the one
    with the smallest id stays, and rows that share an id don't affect each other.
    """
    found = find_repeats(docs, _bytes, length, 16)
    return found.mapInArrow(_cut(length), "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
