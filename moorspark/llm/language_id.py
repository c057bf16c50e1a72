"""Tell the language of texts from words first and from shorter and shorter letter sequences after that."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorspark.llm.arrays import U64, mix, slices, span_hashes
from moorspark.session import run_folder, write_and_reload

LONGEST = 4
UNKNOWN = "und"
_LETTERS = np.zeros(0x110000, np.int8)


def _is_letter(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters; each one is looked up once in a process."""
    new = np.unique(codes)
    new = new[_LETTERS[new] == 0]
    _LETTERS[new] = [1 if chr(c).isalpha() else -1 for c in new]
    return _LETTERS[codes] > 0


@dataclass
class Words:
    """The distinct words of some texts: hash, count in each text, and their letters."""

    hashes: np.ndarray
    word: np.ndarray
    row: np.ndarray
    flat: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    end: np.ndarray


def _words(texts: list[str]) -> Words:
    lower = [t.lower() for t in texts]
    flat = np.frombuffer("\n".join(lower).encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([0, *(len(t) + 1 for t in lower)])
    inside = np.concatenate([[False], _is_letter(flat), [False]])
    first, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    codes = mix(flat.astype(U64) + U64(1))
    hashes, one, word = np.unique(span_hashes(codes, first, end), return_index=True, return_inverse=True)
    return Words(hashes, word, np.searchsorted(starts, first, "right") - 1, flat, codes, first[one], end[one])


def _grams(words: Words, of: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of ``size`` letters in the words ``of``, and the word of each."""
    many = np.maximum(words.end[of] - words.first[of] - size + 1, 0)
    word = np.repeat(of, many)
    start = words.first[word] + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    total = np.zeros(len(start), U64)
    for i in range(size):
        total = mix(total * U64(0x9E3779B97F4A7C15) + words.codes[start + i] + U64(size))
    return total, word


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (size 0) and letter sequences by language; a task adds up before it sends."""
    held: dict[tuple[str, int], list] = {}

    def summed(parts: list) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys))

    def sent() -> Iterator[pa.RecordBatch]:
        for (lang, size), parts in held.items():
            keys, n = summed(parts)
            for a in range(0, len(keys), 1 << 16):
                k = keys[a:a + (1 << 16)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(k)), pa.array(np.full(len(k), size, np.int32)), pa.array(k.view(np.int64)), pa.array(n[a:a + len(k)].astype(np.int64))], ["lang", "size", "key", "n"])
        held.clear()

    for batch in slices(batches):
        texts = np.array(batch.column("text").fill_null("").to_pylist(), object)
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            words = _words(list(texts[langs == lang]))
            n = np.bincount(words.word, minlength=len(words.hashes))
            held.setdefault((lang, 0), []).append((words.hashes, n))
            for size in range(1, LONGEST + 1):
                grams, word = _grams(words, np.arange(len(words.hashes)), size)
                keys, at = np.unique(grams, return_inverse=True)
                held.setdefault((lang, size), []).append((keys, np.bincount(at, n[word], len(keys))))
        for key, parts in held.items():
            if len(parts) > 8:
                held[key] = [summed(parts)]
        if sum(len(k) for parts in held.values() for k, _ in parts) > 3_000_000:
            yield from sent()
    yield from sent()


@dataclass
class LanguageModel:
    """Log frequencies by language of all words (size 0) and letter sequences seen in training.

    ``table`` has all of them, as ``size``, ``key`` and ``logs``.  The most frequent words are also at hand in
    ``keys``, sorted, and ``logs``, which spares looking up most words of a text in the table.
    """

    langs: list[str]
    table: DataFrame
    keys: np.ndarray
    logs: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row in ``logs`` of each word, and whether it is at hand."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes


def learn_languages(docs: DataFrame, vocabulary: int = 200_000) -> LanguageModel:
    """Learn from the texts of all rows with a ``lang``.

    The model has every word and letter sequence of these texts, in a table of the shared folder.
    ``vocabulary`` is how many words are kept at hand at most; results don't depend on it.  Rows without text
    or ``lang`` teach nothing.
    """
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    langs = sorted(r[0] for r in docs.where("lang IS NOT NULL").select(F.col("lang").cast("string")).distinct().collect())
    counts = rows.mapInArrow(_counts, "lang string, size int, key long, n long")
    by_lang = F.array(*[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).cast("double") for lang in langs]).cast("array<double>")
    counts = write_and_reload(counts.groupBy("size", "key").agg(by_lang.alias("n")), f"{run_folder(docs.sparkSession, 'languages')}/counts")
    totals = counts.groupBy("size").agg(F.count("*").alias("keys"), F.array(*[F.sum(F.col("n")[i]) for i in range(len(langs))]).cast("array<double>").alias("n")).collect()
    if not totals or not langs:
        return LanguageModel([], counts, np.zeros(0, U64), np.zeros((0, 0)))
    total = F.create_map(*[x for r in totals for x in (F.lit(r["size"]), F.array(*[F.lit(n + 0.1 * r["keys"] + 1) for n in r["n"]]))])
    logs = F.zip_with("n", total[F.col("size")], lambda n, of: F.log((n + 0.1) / of))
    table = counts.select("size", "key", logs.alias("logs"))
    # A word's level grows with the logarithm of its count.  The lowest level is chosen that keeps the words at hand few enough.
    level = F.floor(4 * F.log2(F.aggregate("n", F.lit(0.0), lambda a, b: a + b))).cast("int")
    many, least = 0, 1 << 30
    for row in sorted(counts.where("size = 0").groupBy(level.alias("level")).count().collect(), reverse=True):
        many += row["count"]
        if many > vocabulary:
            break
        least = row["level"]
    top = counts.where("size = 0").where(level >= least).select("key", logs.alias("logs")).toArrow().combine_chunks()
    key = top.column("key").to_numpy().view(U64)
    order = np.argsort(key)
    values = pa.concat_arrays([c.flatten() for c in top.column("logs").chunks]).to_numpy() if len(key) else np.zeros(0)
    return LanguageModel(langs, table, key[order], values.reshape(len(key), len(langs))[order])


def _letters(size: int):
    """All sequences of ``size`` letters in words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 18):
            words = _words(batch.column("text").to_pylist())
            grams, word = _grams(words, np.arange(len(words.hashes)), size)
            yield pa.RecordBatch.from_arrays([pa.array(words.hashes[word].view(np.int64)), pa.array(grams.view(np.int64))], ["word", "key"])

    return work


def _look_up(words: DataFrame, model: LanguageModel, root: str) -> DataFrame:
    """``key`` and ``logs`` of words (``key`` and ``text``): their own, or the mean of their longest known letter sequences.

    Shorter sequences are looked up only for words of which no longer one is known.
    """
    known = words.join(model.table.where("size = 0").select("key", "logs"), "key", "left")
    known = write_and_reload(known, f"{root}/words")
    found, left = known.where("logs IS NOT NULL").select("key", "logs"), known.where("logs IS NULL").select("key", "text")
    mean = F.array(*[F.avg(F.col("logs")[i]) for i in range(len(model.langs))])
    for size in range(LONGEST, 0, -1):
        spelled = left.select("text").mapInArrow(_letters(size), "word long, key long").join(model.table.where(F.col("size") == size).select("key", "logs"), "key")
        spelled = write_and_reload(spelled.groupBy(F.col("word").alias("key")).agg(mean.alias("logs")), f"{root}/letters{size}")
        found, left = found.unionByName(spelled), left.join(spelled.select("key"), "key", "left_anti")
    return found


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    A null text and one without letters give ``und`` and 0.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not model.langs:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    langs, find = model.langs, LanguageModel(model.langs, None, model.keys, model.logs)
    shared = docs.sparkSession.sparkContext.broadcast(find)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the words at hand, and the other words of each text.

        The letters of another word go with the first text of the first batch that holds it in this task.
        """
        sent = np.zeros(0, U64)
        for batch in slices(batches):
            words = _words(batch.column("text").fill_null("").to_pylist())
            at, known = shared.value.find(words.hashes)
            here, rows = known[words.word], batch.num_rows
            sums = np.stack([np.bincount(words.row[here], shared.value.logs[at[words.word[here]], i], rows) for i in range(len(langs))], 1)
            pairs, n = np.unique(words.row[~here] * len(words.hashes) + words.word[~here], return_counts=True)
            row, word = np.divmod(pairs, max(len(words.hashes), 1))
            other = np.unique(word)
            new = other[~np.isin(words.hashes[other], sent)]
            sent = np.append(sent, words.hashes[new])
            letters = pa.array([words.flat[words.first[w]:words.end[w]].tobytes().decode("utf-32-le") for w in new], pa.string())
            rest = pa.StructArray.from_arrays([pa.array(words.hashes[word].view(np.int64)), pa.array(n.astype(np.int32))], ["key", "n"])
            spelled = pa.StructArray.from_arrays([pa.array(words.hashes[new].view(np.int64)), letters], ["key", "text"])
            listed = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.bincount(words.row, minlength=rows) > 0), listed(np.arange(rows + 1) * len(langs), pa.array(sums.ravel().astype(float))),
                listed(np.searchsorted(row, np.arange(rows + 1)), rest), listed(np.minimum(np.arange(rows + 1), 1) * len(new), spelled)], ["doc_id", "some", "sums", "rest", "words"])

    root = run_folder(docs.sparkSession, "languages")
    texts = docs.mapInArrow(work, "doc_id long, some boolean, sums array<double>, rest array<struct<key: long, n: int>>, words array<struct<key: long, text: string>>")
    texts = write_and_reload(texts.withColumn("row", F.monotonically_increasing_id()), f"{root}/texts")
    scores = _look_up(texts.select(F.explode("words").alias("w")).select("w.*").distinct(), model, root)
    rest = texts.select("row", F.explode("rest").alias("w")).select("row", "w.*")
    more = rest.join(scores, "key").groupBy("row").agg(F.array(*[F.sum(F.col("n") * F.col("logs")[i]) for i in range(len(langs))]).alias("more"))
    total = F.when(F.col("more").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "more", lambda a, b: a + b))
    found = texts.select("row", "doc_id", "some", "sums").join(more, "row", "left").select("doc_id", "some", total.alias("total")).withColumn("best", F.array_max("total"))
    share = 1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    lang = F.array(*[F.lit(x) for x in langs])[(F.array_position("total", F.col("best")) - 1).cast("int")]
    return found.select("doc_id", F.when(F.col("some"), lang).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("some"), share).otherwise(0.0).alias("score"))
