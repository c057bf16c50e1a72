"""Rank documents for queries with an inverted index whose blocks carry bounds on what they can add to a score.

The index is a table of *shards*, each with the postings of some thousand documents in compressed blocks.  A
query walks each shard by MaxScore: terms whose bounds together can't lift a document into the best ones found
so far are only looked up for documents that other terms brought up, and only in blocks whose own bound leaves
such a document a chance.  The other blocks are never decompressed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorspark.llm.arrays import U64, flat_text, slices, word_bounds, word_hashes
from moorspark.llm.decontamination import item_blocks
from moorspark.session import run_folder, write_and_reload

#: Postings in a block, and characters and documents in a shard.
BLOCK, SHARD, MOST_DOCS = 128, 8 << 20, 1 << 16
#: Terms are made of letters, digits and all signs beyond ASCII; A to Z count as small letters.
_PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
_NO_ID = np.iinfo(np.int64).max
_WIDTHS = {1: np.uint8, 2: np.uint16, 4: np.uint32}
_INDEX = ("n_docs long, n_terms long, doc array<long>, size array<long>, term array<long>, df array<int>, first array<int>, most array<int>, least array<int>, "
          "width array<int>, postings binary")


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text row of each term."""
    data, starts = flat_text(column)
    data = _PLAIN[data]
    first, end, row = word_bounds(data, starts)
    return word_hashes(data, first, end), row


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the one before."""
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])])) if len(keys[0]) else np.zeros(0, np.int64)


def _shard(ids: np.ndarray, term: np.ndarray, doc: np.ndarray, tf: np.ndarray) -> pa.RecordBatch:
    """One row of the index from the postings of documents ``ids``."""
    size = np.bincount(doc, tf, len(ids)).astype(np.int64)
    order = np.lexsort((doc, term))
    term, doc, tf = term[order], doc[order], tf[order]
    begins = _firsts(term)
    df = np.diff(np.append(begins, len(term)))
    nth = np.arange(len(term)) - np.repeat(begins, df)
    opens = np.flatnonzero(nth % BLOCK == 0)
    many = np.diff(np.append(opens, len(term)))
    block = np.repeat(np.arange(len(opens)), many)
    gap = np.diff(doc, prepend=0)
    gap[opens] = 0
    if len(opens):
        most, least = np.maximum.reduceat(tf, opens), np.minimum.reduceat(size[doc], opens)
        highest = np.maximum(most, np.maximum.reduceat(gap, opens))
    else:
        most = least = highest = np.zeros(0, np.int64)
    width = np.where(highest < 1 << 8, 1, np.where(highest < 1 << 16, 2, 4))
    at = np.cumsum(2 * many * width) - 2 * many * width
    out = np.zeros(int((2 * many * width).sum()), np.uint8)
    for w, kind in _WIDTHS.items():
        own = np.flatnonzero(width[block] == w)
        place = at[block[own]] + (own - opens[block[own]]) * w
        for values, shift in ((gap, 0), (tf, many[block[own]] * w)):
            out[(place + shift)[:, None] + np.arange(w)] = values[own].astype(kind).view(np.uint8).reshape(-1, w)
    listed = lambda x, kind: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x.astype(kind)))
    return pa.RecordBatch.from_arrays(
        [pa.array([int((size > 0).sum())]), pa.array([int(size.sum())]), listed(ids, np.int64), listed(size, np.int64), listed(term[begins].view(np.int64), np.int64),
         *(listed(x, np.int32) for x in (df, doc[opens], most, least, width)), pa.array([out.tobytes()], pa.binary())],
        [x.split()[0] for x in _INDEX.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []
    docs = chars = 0

    def shard() -> pa.RecordBatch:
        return _shard(*(np.concatenate(x) for x in zip(*held, strict=True)))

    for batch in slices(batches):
        for batch in (batch.slice(a, MOST_DOCS // 2) for a in range(0, batch.num_rows, MOST_DOCS // 2)):
            term, row = _terms(batch.column("text"))
            order = np.lexsort((row, term))
            term, row = term[order], row[order]
            begins = _firsts(term, row)
            if docs + batch.num_rows > MOST_DOCS or chars > SHARD:
                yield shard()
                held.clear()
                docs = chars = 0
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            held.append((ids, term[begins], row[begins] + docs, np.diff(np.append(begins, len(term)))))
            docs, chars = docs + batch.num_rows, chars + batch.column("text").nbytes
    if held:
        yield shard()


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all ``docs`` (``doc_id`` and ``text``), written to the shared folder.  Null texts have no terms."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return write_and_reload(docs.mapInArrow(_shards, _INDEX), f"{run_folder(docs.sparkSession, 'search')}/index")


@dataclass
class Shard:
    """One row of the index, with scores for the terms of the queries."""

    row: dict[str, np.ndarray]
    data: bytes
    n_docs: int
    n_terms: int
    weights: dict[int, int]
    lists: dict = field(default_factory=dict)
    blocks: dict = field(default_factory=dict)

    @cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First block of each term, postings of each block, and where its bytes begin."""
        df = self.row["df"].astype(np.int64)
        count = -(-df // BLOCK)
        first = np.cumsum(count) - count
        many = np.full(int(count.sum()), BLOCK)
        many[first + count - 1] = df - (count - 1) * BLOCK
        used = 2 * many * self.row["width"]
        return np.append(first, len(many)), many, np.cumsum(used) - used

    def impact(self, weight: int, tf: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What a term adds to the score of documents with ``size`` terms."""
        norm = 50 + 50 * size.astype(np.int64) * self.n_docs // self.n_terms
        return weight * (1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 20 * norm))

    def bounds(self, term: int) -> tuple[int, np.ndarray] | None:
        """First block of a term and the most that each of its blocks can add; None if no document has it."""
        if term not in self.lists:
            terms = self.row["term"].view(U64)
            at = int(np.searchsorted(terms, U64(term)))
            self.lists[term] = None
            if at < len(terms) and terms[at] == term:
                a, b = self.places[0][at:at + 2]
                self.lists[term] = int(a), self.impact(self.weights[term], self.row["most"][a:b], self.row["least"][a:b])
        return self.lists[term]

    def block(self, term: int, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block, and what the term adds to each; decompressed once."""
        if i not in self.blocks:
            n = int(self.places[1][i])
            values = np.frombuffer(self.data, _WIDTHS[int(self.row["width"][i])], 2 * n, int(self.places[2][i]))
            docs = self.row["first"][i] + np.cumsum(values[:n], dtype=np.int64)
            self.blocks[i] = docs, self.impact(self.weights[term], values[n:], self.row["size"][docs])
        return self.blocks[i]

    def best(self, terms: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may score ``least`` or more, and their scores."""
        lists = sorted(((int(x[1].max()), term, *x) for term in terms if (x := self.bounds(term))), key=lambda x: x[:2])
        before = np.cumsum([0, *(x[0] for x in lists)])
        optional = int(np.searchsorted(before[1:], least))
        score = np.zeros(len(self.row["doc"]), np.int64)
        for _, term, first, bounds in lists[optional:]:
            for i in range(first, first + len(bounds)):
                docs, more = self.block(term, i)
                score[docs] += more
        found = np.flatnonzero(score)
        for nth in reversed(range(optional)):
            _, term, first, bounds = lists[nth]
            begins = self.row["first"][first:first + len(bounds)]
            at = np.searchsorted(begins, found, "right") - 1
            able = score[found] + np.where(at < 0, 0, bounds[at]) + before[nth] >= least
            found, at = found[able], at[able]
            for i in np.unique(at[at >= 0]).tolist():
                docs, more = self.block(term, first + i)
                score[docs] += more
        found = found[score[found] >= least]
        return self.row["doc"][found], score[found]


def _search(shared, n_docs: int, n_terms: int, best: int):
    """The best documents of a task's shards for each query; what one shard yields raises the bar for the next."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        none = np.zeros(0, np.int64)
        top = [(none, none)] * len(queries)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].values.to_numpy() for n in batch.schema.names if n != "postings"}
                shard = Shard(row, batch.column("postings")[i].as_py(), n_docs, n_terms, weights)
                for q, terms in enumerate(queries):
                    docs, scores = top[q]
                    more = shard.best(terms, int(scores[-1]) if len(scores) == best else 1)
                    docs, scores = np.concatenate([docs, more[0]]), np.concatenate([scores, more[1]])
                    order = np.lexsort((docs, -scores))[:best]
                    top[q] = docs[order], scores[order]
        query = np.repeat(np.arange(len(top)), [len(d) for d, _ in top])
        if len(query):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, *(np.concatenate(x) for x in zip(*top, strict=True)))], ["query", "doc_id", "score"])

    return work


def _frequencies(shared):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term, df = (batch.column(n).flatten() for n in ("term", "df"))
            own = np.isin(term.to_numpy(), shared.value)
            yield pa.RecordBatch.from_arrays([term.filter(pa.array(own)), df.filter(pa.array(own))], ["term", "df"])

    return work


def search(index: DataFrame, queries: DataFrame, best: int = 50, block: int = 8 << 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``best`` documents for each row of ``queries`` (``item_id``, ``text``).

    A term that df of N documents hold weighs w = floor(1000 ln((2N + 2) / (2 df + 1))).  A document with n terms, of
    L in all documents, scores the sum of w * (10^9 tf div (1000 tf + 20 m)) over the query's terms, once each, with
    m = 50 + 50 n N div L.  Equal scores rank by ``doc_id``, a null one last.  Documents without a term of the query
    are not returned; queries without text or terms get none, and rows with one ``item_id`` are queries of their own.
    Terms are told apart by 64-bit hashes.  Queries go to the tasks in blocks of ``block`` characters.
    """
    spark, found = index.sparkSession, []
    send = spark.sparkContext.broadcast
    totals = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    for items in item_blocks(queries, block) if totals[1] else ():
        hashes, row = _terms(pa.array([text for _, text in items], pa.string()))
        terms = [np.unique(hashes[a:b]).tolist() for a, b in zip(*(np.searchsorted(row, np.arange(len(items)), side) for side in ("left", "right")), strict=True)]
        known = index.select("term", "df").mapInArrow(_frequencies(send(np.unique(hashes).view(np.int64))), "term long, df int").groupBy("term").agg(F.sum("df").alias("df")).collect()
        weights = {r["term"] % (1 << 64): math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * r["df"] + 1))) for r in known}
        shared = send(([[t for t in own if t in weights] for own in terms], weights))
        hits = index.drop("n_docs", "n_terms").mapInArrow(_search(shared, *totals, best), "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query long, item_id long")
        found.append(ranked.join(names, "query").select("item_id", "rank", F.when(F.col("doc_id") < _NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
