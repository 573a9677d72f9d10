"""Best-fit packing of token sequences of bounded length.

Texts become token ids, end with an end mark, and are cut into pieces of at most ``size`` tokens;
only the first piece of a longer text may be shorter.  Packing goes in rounds, longest pieces first:
the pieces and the gaps in open sequences are sorted by length, each piece goes to the smallest gap
that holds it, pieces that want the same gap are ranked, the gaps shrink, and the next round begins.

Pieces of one length are interchangeable, and so are gaps of one length.  So a round works on a
whole length at once, as "pieces ranked 5,000 to 9,000 of length 310 go to sequences 70 to 4,070".
Spark counts and ranks the pieces; the rounds see at most ``size`` counts however many there are.

Null texts count as empty and hold the end mark only.  An empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.tables import stored

SIZE = 1024
END_ID = 2
# How this kind of tokenizer splits text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The splitting engine keeps a step for every character of white space and ends at a million of them.
LONG_RUN = 100_000
_long_run = re.compile(rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{LONG_RUN},}}")

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, slot long"


@dataclass(frozen=True)
class ByteTokenizer:
    """One vocabulary twice: for whole texts, and for runs of white space that stay in one piece."""

    texts: tiktoken.Encoding
    spaces: tiktoken.Encoding


def load_byte_tokenizer(path: str) -> ByteTokenizer:
    """A byte-level BPE tokenizer from its JSON file, with the tokens that the file adds to the vocabulary."""
    content = json.loads(Path(path).read_text(encoding="utf-8"))
    vocabulary, added = content["model"]["vocab"], {t["content"]: t["id"] for t in content["added_tokens"]}
    # The file writes printable bytes as themselves and the others as characters from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in piece): rank for piece, rank in vocabulary.items() if piece not in added}
    texts, spaces = (tiktoken.Encoding(Path(path).stem, pat_str=p, mergeable_ranks=ranks, special_tokens=added) for p in (SPLIT, r"\s+"))
    return ByteTokenizer(texts, spaces)


def token_ids(tokenizer: ByteTokenizer, text: str) -> list[int]:
    """Ids of a text.  It splits at added tokens first, and each of those is one id."""
    ids, at = [], 0
    for run in _long_run.finditer(text) if len(text) >= LONG_RUN else ():
        end = run.end()
        # The last character of a run goes with the word that follows.
        if end < len(text) and not text.startswith(tuple(tokenizer.texts.special_tokens_set), end):
            end -= 1
        ids += tokenizer.texts.encode(text[at : run.start()], allowed_special="all")
        ids += tokenizer.spaces.encode(text[run.start() : end])
        at = end
    return ids + tokenizer.texts.encode(text[at:], allowed_special="all")


def cut_pieces(docs: DataFrame, tokenizer: ByteTokenizer, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """Pieces of every text, each with its number among those of its length in its partition."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = shared.value, TaskContext.get().partitionId()
        used: defaultdict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = token_ids(own, text or "")
                ids.append(end_id)
                raw = np.array(ids, "<u4").tobytes()
                start, stop = 0, len(ids) % size or size
                for piece in range(-(-len(ids) // size)):
                    n = stop - start
                    rows.append((doc, piece, start, n, zlib.crc32(raw[4 * start : 4 * stop]), used[n]))
                    used[n] += 1
                    start, stop = stop, stop + size
            columns = [*map(list, zip(*rows))] or [[]] * 6
            columns.insert(5, [part] * len(rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "slot"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def best_fit(counts: dict[int, int], size: int = SIZE) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Each entry (length, rank, number, sequence, offset) puts the ``number`` pieces of that length
    from ``rank`` on into as many sequences from ``sequence`` on, at ``offset``.
    """
    places: list[tuple[int, int, int, int, int]] = []
    gaps: list[int] = []  # sorted lengths that some open sequence has free
    free: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # by length: runs of sequences
    opened = 0

    def put(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if not free[gap]:
                insort(gaps, gap)
            free[gap].append((sequence, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                number = -(-left // (size // length))
                put(size, opened, number)
                opened += number
                continue
            gap = gaps[at]
            sequence, number = free[gap].pop()
            if not free[gap]:
                gaps.pop(at)
            take = min(left, number)
            put(gap, sequence + take, number - take)
            put(gap - length, sequence, take)
            places.append((length, rank, take, sequence, size - gap))
            rank, left = rank + take, left - take
    return places


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` of :func:`cut_pieces` with the sequence and the offset of each."""
    written = stored(pieces, "pieces")
    counts = written.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = np.array(sorted(best_fit(totals, size)), np.int64).reshape(-1, 5)
    # A bounded table: one entry per round, whose number depends on the lengths alone.
    shared = written.sparkSession.sparkContext.broadcast(places)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            kept = [batch.column(c) for c in names]
            sequence = table[at, 3] + rank - table[at, 1]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(table[at, 4])], [*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = written.join(counts.drop("n"), ["part", "length"]).select(*names, (F.col("before") + F.col("slot")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
