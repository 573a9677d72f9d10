"""Language identification that looks up whole words first and falls back to parts of words.

A word seen in training adds its log frequency in each language.  An unseen word, marked at both
ends, is read as its character n-grams: five characters if the model knows any of those, else
four, and so on down to single characters.  The sum over all words picks the language.

The model is fitted on a bounded sample of labelled rows; Spark counts words and n-grams, and the
most frequent ones of each language are kept, so the broadcast model has a fixed bound.

A text that is null or has no letter gets language ``und`` and score 0.  Without any labelled row
every text does.  Ties between languages go to the first in alphabetical order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.tables import hashed_sample

UNKNOWN = "und"
LONGEST = 5
FIT_ROWS = 10_000
ENTRIES = 20_000
CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 500

_LETTERS = re.compile(r"[^\W\d_]+")


def _parts(word: str, n: int) -> list[str]:
    """The n-grams of a word between its end marks; a shorter word is one part."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i : i + n] for i in range(max(1, len(marked) - n + 1))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (size 0) and n-grams (size n) of each language in one partition."""
    words: dict[str, Counter] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            words.setdefault(lang, Counter()).update(_LETTERS.findall((text or "").lower()))
    for lang, seen in words.items():
        for size in range(LONGEST + 1):
            table = seen if size == 0 else Counter()
            if size:
                for word, n in seen.items():
                    for part in _parts(word, size):
                        table[part] += n
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(table), "size": [size] * len(table), "part": list(table), "n": list(table.values())},
                schema=pa.schema([("lang", pa.string()), ("size", pa.int32()), ("part", pa.string()), ("n", pa.int64())]),
            )


class LanguageModel:
    """Log frequencies: row 0 is all zeros, every other row one word or n-gram, each column a language."""

    def __init__(self, counts: list[tuple[str, int, str, int, int]]) -> None:
        """``counts``: (language, size, part, count, count of all parts of that language and size)."""
        self.langs = sorted({c[0] for c in counts})
        column = {lang: i for i, lang in enumerate(self.langs)}
        self.rows: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
        used = 0
        for _, size, part, _, _ in counts:
            if part not in self.rows[size]:
                used += 1
                self.rows[size][part] = used
        found = np.zeros((1 + used, len(self.langs)))
        total = np.ones_like(found)
        for size, rows in enumerate(self.rows):
            total[list(rows.values())] = 1 + 0.5 * len(rows)
        whole = {(lang, size): n for lang, size, _, _, n in counts}
        for (lang, size), n in whole.items():
            total[list(self.rows[size].values()), column[lang]] += n
        for lang, size, part, n, _ in counts:
            found[self.rows[size][part], column[lang]] = n
        self.logs = np.log((found + 0.5) / total)
        self.logs[0] = 0

    def words(self, words: list[str]) -> np.ndarray:
        """What each word adds to each language; zeros when nothing of it is known."""
        rows: list[int] = []
        starts = []
        for word in words:
            starts.append(len(rows))
            row = self.rows[0].get(word)
            if row is not None:
                rows.append(row)
                continue
            for n in range(LONGEST, 0, -1):
                find = self.rows[n]
                known = [find[part] for part in _parts(word, n) if part in find]
                if known:
                    rows += known
                    break
            else:
                rows.append(0)
        return np.add.reduceat(self.logs[rows], starts) / np.diff([*starts, len(rows)])[:, None]


def fit_language_model(docs: DataFrame, fit_rows: int = FIT_ROWS, entries: int = ENTRIES) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of about ``fit_rows`` rows; rows without a language are left out."""
    labelled = docs.filter("lang is not null and text is not null").select("text", "lang")
    sample = hashed_sample(labelled, F.col("text"), fit_rows)
    counts = sample.mapInArrow(_count, "lang string, size int, part string, n long")
    counts = counts.groupBy("lang", "size", "part").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("lang", "size")
    best = (
        counts.withColumn("whole", F.sum("n").over(own))
        .withColumn("place", F.row_number().over(own.orderBy(F.desc("n"), "part")))
        .filter((F.col("place") <= entries) & ((F.col("n") > 1) | (F.col("size") == 1)))
    )
    return LanguageModel([tuple(r) for r in best.select("lang", "size", "part", "n", "whole").toLocalIterator()])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The given rows and columns plus ``lang_pred`` and ``score``, the share of the likelihood it has."""
    shared = docs.sparkSession.sparkContext.broadcast((model.langs, model.rows, model.logs))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel.__new__(LanguageModel)
        own.langs, own.rows, own.logs = shared.value
        place: dict[str, int] = {}
        scores = np.zeros((0, len(own.langs)))
        for batch in (b[at : at + TEXTS_AT_ONCE] for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            counts = [Counter(_LETTERS.findall((t or "").lower())) for t in batch.column("text").to_pylist()]
            if len(place) > CACHED_WORDS:
                place, scores = {}, scores[:0]
            new = list(set().union(*counts) - place.keys()) if own.langs else []
            if new:
                place.update(zip(new, range(len(place), len(place) + len(new))))
                scores = np.concatenate([scores, own.words(new)])
            langs, shares = [], []
            for seen in counts:
                if not own.langs or not any(c.isalpha() for w in seen for c in w):
                    langs.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                at = np.fromiter(map(place.__getitem__, seen), np.int64, len(seen))
                total = np.fromiter(seen.values(), np.float64, len(seen)) @ scores[at]
                best = int(total.argmax())
                langs.append(own.langs[best])
                shares.append(float(1 / np.exp(total - total[best]).sum()))
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(langs, pa.string()), pa.array(shares, pa.float64())], [*names, "lang_pred", "score"])

    clear = docs.drop("lang_pred", "score")
    names = clear.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in clear.schema.fields)
    return clear.mapInArrow(predict, f"{kinds}, lang_pred string, score double")
