"""SentencePiece encoding and decoding as joins with the piece table.

White space becomes part of the text, and a text splits into words before each run of it; no piece
crosses such a split.  Every distinct word is encoded once: all its substrings up to the longest
piece meet the piece table in a join, and the matches of a word are the edges of its lattice.
For a unigram model a fold over the edges keeps the best path to each character (Viterbi).  For a BPE
model the best path is not what the model means: there the fold joins, step by step, the two
neighbours whose joint piece has the best score, leftmost first.  Characters without a piece become
the ids of their bytes.  Time and memory grow with the length of a word, not with its square, so
scripts without spaces and long encoded strings are words like any other.

The ids of the words return to their documents in groups of documents of about ``GROUP_CHARS``
characters, each with a dictionary of only the words it has.

Null texts count as empty; an empty text has no ids.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from courtside.llm.tables import stored

SPACE = "▁"
WORD = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
GROUP_CHARS = 8_000_000
_UNIGRAM = 1

# (start, stop) in a word: score and id of the piece there, without an id for a character that has no piece.
Edges = dict[tuple[int, int], tuple[float, int | None]]


@dataclass(frozen=True)
class PieceModel:
    """Pieces as (text, id, score), the id of byte 0, and whether scores add up along a path."""

    pieces: list[tuple[str, int, float]]
    first_byte: int
    additive: bool

    @property
    def longest(self) -> int:
        return max(len(p[0]) for p in self.pieces)


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model with byte fallback that leaves its input as it is."""
    model = SentencePieceProcessor(model_file=path)
    kind = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type
    usual = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces = [(model.id_to_piece(i), i, model.get_score(i)) for i in usual]
    return PieceModel(pieces, model.piece_to_id("<0x00>"), kind == _UNIGRAM)


def _ahead(longest: int) -> Column:
    """For each character of ``word``, the text that pieces can take from there on; the first has the word too."""

    def windows(chars: Column) -> Column:
        def window(at: Column) -> Column:
            ahead = F.array_join(F.slice(chars, at, F.lit(longest)), "")
            return F.struct(F.when(at == 1, F.col("word")).alias("word"), (at - 1).alias("start"), ahead.alias("ahead"))

        return F.transform(F.sequence(F.lit(1), F.size(chars)), window)

    # Bound to a variable, the characters are split once and not again for each of them.
    return F.element_at(F.transform(F.array(F.split("word", "")), windows), 1)


def _merged(length: int, edges: Edges) -> list[int]:
    """Cuts of a word after all merges of a BPE model: best score first, then leftmost."""
    after, before = list(range(1, length + 2)), list(range(-1, length))
    queue = [(-edges[i, i + 2][0], i, i + 2) for i in range(length - 1) if (i, i + 2) in edges]
    heapify(queue)
    while queue:
        _, start, stop = heappop(queue)
        middle = after[start]
        if not 0 < middle < stop or after[middle] != stop:  # one of the two has merged with another neighbour
            continue
        after[start], before[stop], after[middle] = stop, start, -1
        for pair in ((before[start], stop), (start, after[stop])):
            if pair in edges:
                heappush(queue, (-edges[pair][0], *pair))
    cuts = [0]
    while cuts[-1] < length:
        cuts.append(after[cuts[-1]])
    return cuts


def _best_path(length: int, edges: Edges) -> list[int]:
    """Cuts of the path through a word whose scores add up to the most."""
    best, came = [0.0] + [-math.inf] * length, [0] * (length + 1)
    for (start, stop), (score, _) in edges.items():  # by start, so the best way there is known
        if best[start] + score > best[stop]:
            best[stop], came[stop] = best[start] + score, start
    cuts = [length]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return cuts[::-1]


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """``word`` and ``ids`` of each distinct, non-empty ``word``."""
    table = F.broadcast(words.sparkSession.createDataFrame(model.pieces, "piece string, id int, score double"))
    starts = words.select(F.explode(_ahead(model.longest)).alias("at")).select("at.*")
    parts = starts.select("*", F.explode(F.sequence(F.lit(1), F.length("ahead"))).alias("size"))
    parts = parts.withColumn("piece", F.substring("ahead", F.lit(1), F.col("size")))
    found = parts.join(table, "piece", "left").filter("id is not null or size = 1")
    # The word stands on its first row only.  Its other rows follow, as nothing here moves rows.
    found = found.select(F.when(F.col("size") == 1, F.col("word")).alias("word"), "start", "size", "id", "score")
    split, first_byte = _best_path if model.additive else _merged, model.first_byte
    unknown = min(p[2] for p in model.pieces) - 10

    def ids(word: str, edges: Edges) -> list[int]:
        out: list[int] = []
        for cut in pairwise(split(len(word), edges)):
            known = edges[cut][1]
            out += [first_byte + b for b in word[slice(*cut)].encode()] if known is None else [known]
        return out

    def coded(done: list[tuple[str, list[int]]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in done], pa.string()), pa.array([i for _, i in done], pa.list_(pa.int32()))], ["word", "ids"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, edges = None, {}
        for batch in batches:
            done = []
            for own, start, size, known, score in zip(*(c.to_pylist() for c in batch.columns)):
                if own is not None:
                    if word is not None:
                        done.append((word, ids(word, edges)))
                    word, edges = own, {}
                edges[start, start + size] = (unknown if known is None else score, known)
            yield coded(done)
        if word is not None:
            yield coded([(word, ids(word, edges))])

    return found.mapInArrow(fold, "word string, ids array<int>")


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and ``ids`` of every row."""
    text = F.coalesce("text", F.lit(""))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    marked = F.when(text != "", F.concat(F.lit(SPACE), F.translate(text, " ", SPACE))).otherwise("")
    rows = docs.select(F.col("doc_id").cast("long"), marked.alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + chars // GROUP_CHARS)).alias("part"))
    held = rows.select("part", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1)))).alias("word")).distinct()
    held = stored(held, "words")
    coded = held.join(encode_words(held.select("word").distinct(), model), "word").select("part", "word", "ids")
    find = re.compile(WORD)

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        known = dict(zip(words["word"].to_pylist(), words["ids"].to_pylist()))
        ids = [[i for word in find.findall(t) for i in known[word]] for t in texts["text"].to_pylist()]
        return pa.table([texts["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return rows.groupBy("part").cogroup(coded.groupBy("part")).applyInArrow(assemble, "doc_id long, ids array<int>")


def decode(coded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and the ``text`` that the ``ids`` of each row stand for."""
    said = [(i, p.replace(SPACE, " ").encode().hex()) for p, i, _ in model.pieces]
    said += [(model.first_byte + b, f"{b:02x}") for b in range(256)]
    table = F.broadcast(coded.sparkSession.createDataFrame(said, "id int, bytes string"))
    numbered = coded.withColumn("row", F.monotonically_increasing_id())
    rows = numbered.select("row", "doc_id", F.posexplode_outer("ids").alias("at", "id"))
    joined = rows.join(table, "id", "left").groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("at", "bytes"))).alias("parts"))
    whole = F.decode(F.unhex(F.array_join(F.transform("parts", lambda p: p["bytes"]), "")), "UTF-8")
    return joined.select("doc_id", F.regexp_replace(F.coalesce(whole, F.lit("")), "^ ", "").alias("text"))
