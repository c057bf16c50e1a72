"""Find phrases, words that stand together more often than apart, from a weighted graph of word sequences.

Every place in a text gives one edge: the four words from there on, or fewer where a piece of text ends.
Spark adds up equal edges.  Counts of shorter sequences are never taken from the texts again: a sequence
occurs as often as edges leave it, those that end with their piece included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moorspark.llm.arrays import U64, flat_text, mix, slices, word_bounds, word_hashes
from moorspark.session import run_folder, write_and_reload

LONGEST = 4
NO_LANGUAGE = "und"
#: Signs that end a piece, all written as a line feed; capital letters A to Z become small.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*b".,;:!?\n\x0b\x0c\r"]] = 10
_EDGE = [f"w{i + 1}" for i in range(LONGEST)]


@dataclass
class Words:
    """All words of some texts: hash (with the language), text row, bytes, and whether the next word belongs to the same piece."""

    hashes: np.ndarray
    row: np.ndarray
    data: np.ndarray
    first: np.ndarray
    end: np.ndarray
    joined: np.ndarray


def _words(batch: pa.RecordBatch) -> Words:
    data, starts = flat_text(batch.column("text"))
    data = _PLAIN[data]
    first, end, row = word_bounds(data, starts)
    langs = batch.column("lang").dictionary_encode()
    salt = np.array([xxhash.xxh64_intdigest(x) for x in langs.dictionary.to_pylist()], U64)[langs.indices.to_numpy()]
    hashes = np.maximum(mix(word_hashes(data, first, end) ^ salt[row]), U64(1))
    marks = np.cumsum(data == 10, dtype=np.int32)
    joined = np.zeros(len(first), bool)
    joined[:-1] = (row[1:] == row[:-1]) & (marks[first[1:]] == marks[end[:-1] - 1])
    return Words(hashes, row, data, first, end, joined)


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count of each distinct word of a batch."""
    for batch in slices(batches, 8 << 20):
        words = _words(batch)
        keys, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
        flat = words.data.tobytes()
        texts = pa.array([flat[a:b] for a, b in zip(words.first[at].tolist(), words.end[at].tolist(), strict=True)], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("lang").take(pa.array(words.row[at])), texts, pa.array(n)], ["word", "lang", "text", "n"])


def _edges(shared):
    """The edges of each batch with their counts; rare words end a piece, as no frequent phrase holds one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            words, often = _words(batch), shared.value
            joined = words.joined
            if often is not None:
                known = np.zeros(len(joined) + 1, bool)
                if len(often):
                    known[:-1] = often[np.minimum(np.searchsorted(often, words.hashes), len(often) - 1)] == words.hashes
                joined = joined & known[:-1] & known[1:]
            at = np.flatnonzero(joined)
            columns, on, total = [words.hashes[at]], np.ones(len(at), bool), words.hashes[at]
            for i in range(1, LONGEST):
                before = np.minimum(at + i - 1, len(joined) - 1)
                on = on & joined[before]
                columns.append(np.where(on, words.hashes[np.minimum(before + 1, len(joined) - 1)], U64(0)))
                total = mix(total * U64(0x9E3779B97F4A7C15) + columns[-1])
            _, one, n = np.unique(total, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(c[one].view(np.int64)) for c in columns), pa.array(n)], [*_EDGE, "n"])

    return work


def _flows(least: int):
    """Sequences of two to four words that occur ``least`` times or more, from edges sorted by their words.

    What is still open at the end of a batch goes on as three edges: the rest of the pair, the rest of the
    three words, and the last edge.  A task holds one batch, however many edges leave a pair.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.zeros((LONGEST + 1, 0), np.int64)

        def found(size: int, closed: bool) -> tuple[np.ndarray, np.ndarray, int]:
            """Words and counts of all sequences of ``size`` words but the last if it is open, and where that begins."""
            change = np.any(edges[:size, 1:] != edges[:size, :-1], axis=0)
            begins = np.concatenate([[0], np.flatnonzero(change) + 1])
            n, last = np.add.reduceat(edges[-1], begins), int(begins[-1])
            good = (n >= least) & (edges[size - 1, begins] != 0)
            good[-1] &= closed
            return edges[:size, begins[good]], n[good], last

        def emitted(closed: bool) -> Iterator[pa.RecordBatch]:
            nonlocal edges
            opened = []
            for size in range(2, LONGEST + 1):
                words, n, last = found(size, closed)
                opened.append(last)
                at = pa.array(np.arange(len(n) + 1, dtype=np.int32) * size)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(at, pa.array(words.T.ravel())), pa.array(n)], ["words", "n"])
            rest, key = [], edges[:-1, -1]
            for size, (a, b) in enumerate(zip(opened, [*opened[1:], edges.shape[1]], strict=True), 2):
                if a < b:
                    rest.append([*key[:size], *[0] * (LONGEST - size), edges[-1, a:b].sum()])
            edges = np.array(rest, np.int64).T

        for batch in batches:
            edges = np.concatenate([edges, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if edges.shape[1] >= 1 << 18:
                yield from emitted(False)
        if edges.shape[1]:
            yield from emitted(True)

    return work


def _parts(words: Column) -> Column:
    """All shorter sequences of two words or more inside ``words``."""
    of_size = lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda at: F.slice(words, at, n))
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), of_size))


def find_phrases(docs: DataFrame, least: int = 30, best: int = 2000, at_hand: int = 5_000_000) -> DataFrame:
    """The ``best`` phrases of each ``lang``: ``rank``, ``phrase``, counts ``a``, ``l``, ``r`` and ``n``, and ``score``.

    Texts are cut into pieces at ``.,;:!?`` and line breaks and those into words at spaces and tabs; A to Z count
    as small letters.  A phrase has two to four words and occurs ``a`` times, ``least`` at least.  Its score is
    2,000,000 * a / (l + r), rounded down, where l and r count the two parts at the cut that scores lowest (the first
    of equals), and ``n`` counts all words of the language.  A phrase of which a longer one holds four fifths or more
    lies on that one's path and is compacted into it.  Equal scores rank by ``a`` and then by the phrase.

    Null texts count as empty, a null ``lang`` as ``und``; other columns are ignored.  Words are told apart by
    64-bit hashes.  If no more than ``at_hand`` words are frequent enough to be in a phrase, tasks get their hashes and
    leave out edges with other words; results don't depend on it.
    """
    docs = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    root = run_folder(docs.sparkSession, "phrases")
    every = docs.mapInArrow(_vocabulary, "word long, lang string, text string, n long").groupBy("word", "lang", "text").agg(F.sum("n").alias("n"))
    every = write_and_reload(every, f"{root}/words")
    words = every.where(F.col("n") >= least)
    few = words.count() <= at_hand
    often = np.sort(words.select("word").toArrow().column("word").to_numpy().view(U64)) if few else None
    edges = docs.mapInArrow(_edges(docs.sparkSession.sparkContext.broadcast(often)), ", ".join(f"{x} long" for x in [*_EDGE, "n"]))
    flows = edges.repartition("w1", "w2").sortWithinPartitions(*_EDGE).mapInArrow(_flows(least), "words array<long>, n long")
    phrases = write_and_reload(flows.withColumnRenamed("n", "a"), f"{root}/phrases")

    inside = phrases.where(F.size("words") > 2).select(F.explode(_parts(F.col("words"))).alias("words"), F.col("a").alias("longer"))
    own = phrases.join(inside.groupBy("words").agg(F.max("longer").alias("longer")), "words", "left")
    own = own.where("longer IS NULL OR 5 * longer < 4 * a").select("words", "a")
    counts = phrases.unionByName(words.select(F.array("word").alias("words"), F.col("n").alias("a")))
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    cuts = cuts.join(counts.select(F.col("words").alias("left"), F.col("a").alias("l")), "left").join(counts.select(F.col("words").alias("right"), F.col("a").alias("r")), "right")
    score = F.expr("(2000000BD * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spelled = own.select("words", F.posexplode("words").alias("at", "word")).join(words.select("word", "lang", "text"), "word")
    spelled = spelled.groupBy("words").agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "text"))).alias("texts"))
    spelled = spelled.select("words", "lang", F.array_join(F.col("texts.text"), " ").alias("phrase"))
    # Parts of a language are ranked first, so that the last sort sees no more than the best of each.
    rank = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = scored.join(spelled, "words").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("words"), F.lit(64)).alias("part"))
    ranked = ranked.withColumn("rank", rank("lang", "part")).where(F.col("rank") <= best).withColumn("rank", rank("lang")).where(F.col("rank") <= best)
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
