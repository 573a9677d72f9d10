"""Quality scores from document statistics, a Gaussian kernel and calibrated ridge regression.

Each text is described by about twenty statistics of its characters, words, lines and repetition.
Random Fourier features approximate a Gaussian kernel over them.  Every partition of the training
rows adds up its part of the normal equations; the parts are summed and solved for ridge weights,
and isotonic regression turns the raw scores into probabilities.

Null and empty texts have statistics like any other and get a score.  With no labelled row every
score is 0.5; with labels of one kind only, every score is that label.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import hashed_sample
from courtside.llm.words import Hasher, chunks, shingle_hashes, utf8, word_spans

FIT_ROWS = 200_000
FEATURES = 256
RIDGE = 1e-4
SEED = 11

_groups = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"\n", b".,;:?", b"!",
           b"#$%&*@^~+=_`", b"|<>{}[]\\/", b"'\"()-", bytes(range(128, 256))]
_member = np.zeros((256, len(_groups)))
for _i, _group in enumerate(_groups):
    _member[list(_group), _i] = 1
STATISTICS = len(_groups) + 9


def statistics(column: pa.Array, hasher: Hasher) -> np.ndarray:
    """One row of statistics per text; every value is 0 for an empty text."""
    data, offsets = utf8(column)
    out = np.zeros((len(column), STATISTICS))
    for lo, hi in chunks(offsets):
        part, own = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        start, end, text = word_spans(part, own)
        count = np.bincount(text, minlength=hi - lo)
        word = hasher.words(part, start, end)
        shingle, shingle_at = shingle_hashes(word, count)
        length = end - start
        at = np.r_[0, np.cumsum(count)]
        for i in np.flatnonzero(count).tolist():
            a, b, s, t = at[i], at[i + 1], shingle_at[i], shingle_at[i + 1]
            n, size = b - a, own[i + 1] - own[i]
            shares = np.bincount(part[own[i] : own[i + 1]], minlength=256) @ _member / size
            distinct, times = np.unique(word[a:b], return_counts=True)
            out[lo + i] = [
                *np.sqrt(shares),
                np.log1p(n),
                length[a:b].mean() / 10,
                np.log1p(length[a:b].std()),
                length[a:b].max() / size,
                (word[a + 1 : b] == word[a : b - 1]).mean() if n > 1 else 0,
                np.log1p(len(distinct)) / np.log1p(n),
                times.max() / n,
                len(np.unique(shingle[s:t])) / (t - s),
                np.log1p(shares[3] * size) / np.log1p(n),
            ]
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of each row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            values = statistics(batch.column("text"), hasher).astype(np.float32)
            rows = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), STATISTICS).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, stats array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, STATISTICS)


class QualityModel:
    """Scaling, random frequencies, ridge weights and the steps of the calibration."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, features: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.frequency = rng.normal(size=(STATISTICS, features)) / np.sqrt(STATISTICS)
        self.phase = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.steps, self.values = np.array([0.0]), np.array([0.5])

    def expand(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -5, 5)
        waves = np.cos(scaled @ self.frequency + self.phase) * np.sqrt(2 / len(self.phase))
        return np.c_[waves, np.ones(len(stats))]

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.expand(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.values)


def fit_quality_model(
    labelled: DataFrame, fit_rows: int = FIT_ROWS, features: int = FEATURES, ridge: float = RIDGE, seed: int = SEED
) -> QualityModel:
    """Learn from ``doc_id``, ``stats`` and ``label`` (0 or 1) of about ``fit_rows`` rows; null labels are left out."""
    rows = hashed_sample(labelled.filter("label in (0, 1)"), F.col("doc_id"), fit_rows).select("stats", "label").repartition(8).persist()
    each = [F.col("stats")[i] for i in range(STATISTICS)]
    one = rows.agg(F.count("label").alias("n"), F.array(*map(F.avg, each)).alias("mean"), F.array(*map(F.stddev_pop, each)).alias("std")).first()
    if not one["n"]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), features, seed)
    model = QualityModel(np.array(one["mean"]), np.maximum(np.array(one["std"]), 1e-3), features, seed)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = model.expand(_matrix(batch.column("stats")))
            total += z.T @ np.c_[z, batch.column("label").to_numpy(zero_copy_only=False)]
        held = io.BytesIO()
        np.save(held, total)
        yield pa.RecordBatch.from_pydict({"part": [held.getvalue()]})

    total = sum(np.load(io.BytesIO(r["part"])) for r in rows.mapInArrow(add_up, "part binary").collect())
    penalty = ridge * one["n"] * np.eye(features + 1)
    penalty[-1, -1] = 0
    weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    model.weights = weights

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.round(model.raw(_matrix(batch.column("stats"))), 3)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("label").cast(pa.float64())], ["raw", "label"])

    # Scores to three places, so that a bounded number of steps meets the regression.
    rated = rows.mapInArrow(rate, "raw double, label double").groupBy("raw").agg(F.avg("label").alias("label"), F.count("label").cast("double").alias("n"))
    steps = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="n").fit(rated)
    model.steps, model.values = steps.boundaries.toArray(), steps.predictions.toArray()
    rows.unpersist()
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) of each row of statistics."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(_matrix(batch.column("stats")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.clip(found, 0, 1))], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(score, "doc_id long, score double")


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The given rows and columns plus ``score``."""
    clear = docs.drop("score")
    names = clear.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found = model.score(statistics(batch.column("text"), hasher).astype(np.float32).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(np.clip(found, 0, 1))], [*names, "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in clear.schema.fields)
    return clear.mapInArrow(score, f"{kinds}, score double")
