"""Toxicity scores from a support vector machine over gapped letter subsequences.

The kernel of two strings counts the four-letter subsequences they share, each step skipping at
most one character at a price, so an insult still matches with a letter put in or taken out or with
marks between its letters.  Parts of words that set toxic texts apart serve as Nystroem landmarks.  The
machine learns from labelled sentences: every sentence of a clean text, and of a toxic text the one
that the current machine finds worst, in a few rounds.  As the kernel is a sum over subsequences,
the fitted weights fold into one table of bounded size, and scoring a text is a pass over its bytes.
A text is as toxic as its worst sentence.

Null and empty texts score as harmless.  Without labels of both kinds every score is the share of
toxic labels, or 0 without any.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import hashed_sample
from courtside.llm.words import chunks, utf8

FIT_ROWS = 2_000
LANDMARKS = 400
SENTENCES = 20_000
ROUNDS = 3
SKIP_PRICE = 0.6

_LETTERS = 4
_MARK_LETTERS = (4, 5, 6)
_CODES = 1 << 5 * _LETTERS
_WORD = re.compile(r"[^\W\d_]{4,}")

_code = np.zeros(256, np.uint32)  # 0: white space and marks, never part of a subsequence
_code[97:123] = np.arange(1, 27)
_code[65:91] = np.arange(1, 27)
_code[128:] = 27 + np.arange(128) % 5
_ends = np.zeros(256, bool)
_ends[list(b".!?\n")] = True


def _steps() -> Iterator[tuple[list[int], float]]:
    """Distances of the letters from the first one, and what their gaps cost."""
    for gaps in product((0, 1), repeat=_LETTERS - 1):
        yield [0, *np.cumsum(np.add(gaps, 1)).tolist()], SKIP_PRICE ** sum(gaps)


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to skip: the subsequence that starts at each byte, as a number, and its price."""
    padded = np.r_[codes, np.zeros(2 * _LETTERS, np.uint32)]
    n = len(codes)
    for steps, price in _steps():
        number = padded[:n].copy()
        for step in steps[1:]:
            number <<= np.uint32(5)
            number |= padded[step : step + n]
        yield number, price


def _whole(number: np.ndarray) -> np.ndarray:
    """Where all letters of a subsequence are letters."""
    return np.logical_and.reduce([number >> np.uint32(5 * i) & np.uint32(31) for i in range(_LETTERS)])


class ToxicityModel:
    """A weight for each subsequence, the machine's bias, and the slope and bias of the calibration."""

    def __init__(self) -> None:
        self.table = np.zeros(_CODES, np.float32)
        self.bias, self.slope, self.shift = 0.0, 0.0, -30.0

    def worst(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The machine's value of the worst sentence of each text; of an empty text, the bias."""
        out = np.full(len(offsets) - 1, self.bias)
        for lo, hi in chunks(offsets):
            part, own = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
            if not len(part):
                continue
            value = np.zeros(len(part), np.float32)
            codes = _code[part]
            codes[_ends[part]] = 0
            for number, price in _subsequences(codes):
                value += np.float32(price) * self.table[number]
            filled = np.flatnonzero(np.diff(own))
            cuts = np.union1d(np.flatnonzero(_ends[part]), own[filled])
            sums = np.add.reduceat(value, cuts, dtype=np.float64) + self.bias
            out[lo + filled] = np.maximum.reduceat(sums, np.searchsorted(cuts, own[filled]))
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(data, offsets) + self.shift, -30, 30)))


def _landmarks(toxic: list[str], clean: list[str], most: int) -> list[str]:
    """Parts of words found in more toxic than clean texts, by how far they set the two apart."""

    def parts(text: str) -> set[str]:
        return {w[i : i + n] for w in set(_WORD.findall(text.lower())) for n in _MARK_LETTERS for i in range(len(w) - n + 1)}

    bad = Counter(part for text in toxic for part in parts(text))
    if len(bad) > most:
        bad = Counter({part: n for part, n in bad.items() if n > 1})
    good = Counter(part for text in clean for part in parts(text) & bad.keys())
    ratio = len(toxic) / len(clean)
    rank = {w: (n - ratio * good[w]) / np.sqrt(n + good[w]) for w, n in bad.items() if n > ratio * good[w]}
    return sorted(rank, key=lambda w: (-rank[w], w))[:most]


def _similarity(sentences: list[str], features: dict[int, int], weights: np.ndarray) -> np.ndarray:
    """Kernel of each sentence with each landmark; ``features`` numbers the subsequences they have."""
    at = np.full(_CODES, -1, np.int32)
    at[list(features)] = list(features.values())
    out = np.zeros((len(sentences), weights.shape[1]), np.float32)
    data, offsets = utf8(pa.array(sentences, pa.string()))
    for lo, hi in chunks(offsets, 1 << 17):
        part, own = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        codes = _code[part]
        text = np.repeat(np.arange(lo, hi), np.diff(own))
        for number, price in _subsequences(codes):
            hit = np.flatnonzero(at[number] >= 0)
            if len(hit):
                rows, first = np.unique(text[hit], return_index=True)
                out[rows] += np.float32(price) * np.add.reduceat(weights[at[number[hit]]], first, axis=0)
    return out


def _machine(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, both classes weighing the same."""
    x = np.c_[x, np.ones(len(x), np.float32)]
    share = np.where(y > 0, 1 / max(1, (y > 0).sum()), 1 / max(1, (y < 0).sum())) * len(y) / 2
    w = np.zeros(x.shape[1])
    penalty = np.eye(len(w))
    penalty[-1, -1] = 1e-6
    for _ in range(20):
        inside = y * (x @ w) < 1
        own, weight = x[inside], cost * share[inside]
        new = np.linalg.solve(penalty + (own * weight[:, None]).T @ own, own.T @ (weight * y[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _calibrate(value: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the labels, slightly drawn to small slopes."""
    x = np.c_[value, np.ones(len(value))]
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (label - p)) - 1e-2 * w
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope).clip(-2, 2)
    return float(w[0]), float(w[1])


def fit_toxicity_model(
    labelled: DataFrame, fit_rows: int = FIT_ROWS, landmarks: int = LANDMARKS, sentences: int = SENTENCES
) -> ToxicityModel:
    """Learn from the ``text`` and ``label`` (1: toxic) of about ``fit_rows`` rows of each kind."""
    kinds = [labelled.filter((F.col("label") == k) & F.col("text").isNotNull()).select("text") for k in (1, 0)]
    counts = [k.count() for k in kinds]
    toxic, clean = ([r["text"] for r in hashed_sample(k, F.col("text"), fit_rows).toLocalIterator()] for k in kinds)
    model = ToxicityModel()
    if not toxic or not clean:
        model.shift = 30.0 if toxic else -30.0
        return model
    marks = _landmarks(toxic, clean, landmarks) or ["none"]

    # Subsequences of the landmarks; each landmark has length 1 in the kernel's space.
    features: dict[int, int] = {}
    found = []
    for i, mark in enumerate(marks):
        codes = _code[np.frombuffer(mark.encode(), np.uint8)]
        for number, price in _subsequences(codes):
            found += [(features.setdefault(int(u), len(features)), i, price) for u in number[_whole(number)]]
    weights = np.zeros((max(1, len(features)), len(marks)), np.float32)
    for row, i, price in found:
        weights[row, i] += price
    weights /= np.maximum(np.linalg.norm(weights, axis=0), 1e-6)
    values, vectors = np.linalg.eigh((weights.T @ weights).astype(np.float64))
    root = (vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T).astype(np.float32)

    def split(text: str) -> list[str]:
        return [s for s in re.split(r"[.!?\n]", text) if s] or [""]

    bad = [split(t) for t in toxic]
    bounds = np.r_[0, np.cumsum([len(s) for s in bad])]
    good = [s for t in clean for s in split(t)]
    good = good[:: -(-len(good) // sentences)]
    x_bad = _similarity([s for t in bad for s in t], features, weights) @ root
    x_good = _similarity(good, features, weights) @ root
    w = np.r_[root @ np.ones(len(marks)), 0.0]
    for _ in range(ROUNDS):
        value = x_bad @ w[:-1]
        chosen = [a + int(value[a:b].argmax()) for a, b in zip(bounds[:-1], bounds[1:])]
        w = _machine(np.r_[x_bad[chosen], x_good], np.r_[np.ones(len(chosen)), -np.ones(len(good))])
    if features:
        model.table[list(features)] = weights @ (root @ w[:-1])
    model.bias = float(w[-1])
    label = np.r_[np.ones(len(toxic)), np.zeros(len(clean))]
    value = np.r_[model.worst(*utf8(pa.array(toxic, pa.string()))), model.worst(*utf8(pa.array(clean, pa.string())))]
    weight = np.where(label > 0, counts[0] / len(toxic), counts[1] / len(clean)) * len(label) / sum(counts)
    model.slope, model.shift = _calibrate(value, label, weight)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row."""
    shared = docs.sparkSession.sparkContext.broadcast((model.table, model.bias, model.slope, model.shift))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel.__new__(ToxicityModel)
        own.table, own.bias, own.slope, own.shift = shared.value
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own.score(*utf8(batch.column("text"))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
