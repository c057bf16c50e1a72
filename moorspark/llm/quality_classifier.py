"""Score text quality with a factorisation machine over words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from moorspark.llm.arrays import U64, flat_text, slices, word_bounds, word_hashes

WORDS = 1 << 15
LEVELS = 16
#: What is measured of each text, in steps that are features of their own.
STATISTICS = ("log2 characters", "log2 words", "word length", "capitals", "digits", "symbols", "end marks", "line breaks", "distinct words", "equal neighbours", "most frequent word")


def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of all features of a batch with ``text`` and ``n_chars``.

    Word counts are damped and scaled so that their squares add up to 1 in each text.
    """
    rows = batch.num_rows
    data, starts = flat_text(batch.column("text"))
    first, end, row = word_bounds(data, starts)
    hashes = word_hashes(data, first, end)
    per_row = lambda at, weights=None: np.bincount(at, weights, rows).astype(float)
    of = np.repeat(np.arange(rows), np.diff(starts))
    within = lambda low, high: per_row(of[(data >= low) & (data <= high)])
    among = lambda marks: per_row(of[np.isin(data, np.frombuffer(marks, np.uint8))])
    words, size = per_row(row), np.maximum(np.diff(starts), 1)
    order = np.lexsort((hashes, row))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    begins = np.flatnonzero(new)
    count, word_row = np.diff(np.append(begins, len(order))), row[order][begins]
    most = np.zeros(rows)
    np.maximum.at(most, word_row, count)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
    n, log = np.maximum(words, 1), np.log2
    chars = batch.column("n_chars").fill_null(0).to_numpy(zero_copy_only=False).astype(float)
    levels = [
        log(np.maximum(chars, 0) + 1), log(words + 1), 1.5 * per_row(row, end - first) / n, 20 * within(65, 90) / size, 40 * within(48, 57) / size, 40 * among(b"#*$%&|<>!@{}") / size,
        100 * among(b".?!") / size, 200 * among(b"\n") / size, 15 * per_row(word_row) / n, 15 * per_row(row[same]) / n, 15 * most / n,
    ]
    level = np.clip(np.stack(levels, 1).astype(np.int64), 0, LEVELS - 1) + np.arange(len(levels)) * LEVELS + WORDS
    damped = np.sqrt(count)
    value = damped / np.sqrt(np.maximum(per_row(word_row, damped**2), 1))[word_row]
    return (np.concatenate([word_row, np.repeat(np.arange(rows), len(levels))]), np.concatenate([(hashes[order][begins] % U64(WORDS)).astype(np.int64), level.ravel()]),
            np.concatenate([value, np.full(level.size, 0.3)]))


@dataclass
class FactorisationMachine:
    """Bias, weight of each feature, and its factors, whose products weigh pairs of features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def parts(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Score and factor sums of each row.

        All pairs at once: half the square of the sum less the sum of squares, in linear time.
        """
        linear = np.bincount(row, self.weights[feature] * value, rows)
        scaled = [self.factors[feature, f] * value for f in range(self.factors.shape[1])]
        sums = np.stack([np.bincount(row, s, rows) for s in scaled], 1)
        squares = np.bincount(row, sum(s * s for s in scaled), rows)
        return self.bias + linear + (np.square(sums).sum(1) - squares) / 2, sums


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, factors: int = 4, turns: int = 12, rate: float = 0.05) -> FactorisationMachine:
    """Minimise the log loss over (features, values) of each example with AdaGrad, both labels weighing the same."""
    rng, size = np.random.default_rng(7), WORDS + LEVELS * len(STATISTICS)
    model = FactorisationMachine(0.0, np.zeros(size), rng.normal(0, 0.05, (size, factors)))
    seen_w, seen_v, seen_b = np.full(size, 1e-4), np.full((size, factors), 1e-4), 1e-4
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(turns):
        order = rng.permutation(len(labels))
        for a in range(0, len(order), 64):
            part = order[a:a + 64]
            row = np.repeat(np.arange(len(part)), [len(examples[i][0]) for i in part])
            feature, value = (np.concatenate([examples[i][j] for i in part]) for j in (0, 1))
            score, sums = model.parts(row, feature, value, len(part))
            error = (weight[part] * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[part])) / len(part)
            keys, at = np.unique(feature, return_inverse=True)
            push = error[row] * value
            slope = np.bincount(at, push) + 1e-5 * model.weights[keys]
            seen_w[keys] += slope**2
            model.weights[keys] -= rate * slope / np.sqrt(seen_w[keys])
            for f in range(factors):
                slope = np.bincount(at, push * (sums[row, f] - model.factors[feature, f] * value)) + 1e-5 * model.factors[keys, f]
                seen_v[keys, f] += slope**2
                model.factors[keys, f] -= rate * slope / np.sqrt(seen_v[keys, f])
            seen_b += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return model


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        row, feature, value = features(batch)
        order = np.argsort(row, kind="stable")
        at = pa.array(np.searchsorted(row[order], np.arange(batch.num_rows + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(at, pa.array(x[order], kind)) for x, kind in ((feature, pa.int32()), (value, pa.float32()))]
        yield pa.RecordBatch.from_arrays([batch.column("label"), *lists], ["label", "feature", "value"])


def learn_quality(docs: DataFrame, labels: DataFrame, examples: int = 4000) -> FactorisationMachine:
    """Fit on at most ``examples`` documents with a label (``doc_id``, ``quality``), chosen by hashed id.

    The bound keeps the fit on the driver small whatever the size of the corpus.  Rows with a null or another
    label than 0 and 1 are ignored; without any, every text scores 0.5.
    """
    labels = labels.where("quality IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
    chosen = labels.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    rows = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id").select("label", "text", "n_chars").mapInArrow(_examples, "label int, feature array<int>, value array<float>").toArrow()
    if not rows.num_rows:
        return FactorisationMachine(0.0, np.zeros(WORDS + LEVELS * len(STATISTICS)), np.zeros((WORDS + LEVELS * len(STATISTICS), 1)))
    sizes = np.cumsum(rows.column("feature").combine_chunks().value_lengths().to_numpy())[:-1]
    feature, value = (np.split(rows.column(c).combine_chunks().flatten().to_numpy(), sizes) for c in ("feature", "value"))
    return fit(list(zip(feature, value, strict=True)), rows.column("label").to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that a text's quality label is 1.

    Reads ``text`` and ``n_chars``; a column ``score`` of ``docs`` is replaced.  Null and empty texts are
    scored by their structure like others.
    """
    shared, docs = docs.sparkSession.sparkContext.broadcast(model), docs.drop("score")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = shared.value.parts(*features(batch), batch.num_rows)[0]
            yield batch.append_column("score", pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30)))))

    return docs.mapInArrow(work, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
