"""Token ids of documents as wavelet matrices that are searched without unpacking them.

Documents are put in order of their ids, encoded, and cut into shards of whole documents.  A shard is
one row of a compressed Parquet file: the ids and lengths of its documents and one wavelet matrix of
all their tokens.  The matrix has one bit plane per bit of the largest token id, highest first; each
plane holds the tokens in the order that stable sorting by the planes before it gives them.  Ones
counted up to every block of 512 bits make rank and select short, so a token at a place, the number of
times a token occurs and the places where it does are all read from the planes.

Layout of a matrix, little-endian: magic ``WVM1``, number of tokens (8 bytes), number of planes (4),
zeros in each plane (8 each), then per plane its bits, first bit highest, padded to whole blocks, and
the ones before each block (4 each).

A null text counts as empty and has only the end token.  Rows with a null id come first; equal ids are
ordered by text.  Without documents there are no shards and all results are empty.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 512
SHARD_TOKENS = 1 << 20
CACHED_WORDS = 1_000_000
_MAGIC = b"WVM1"
# UTF-8 of printable ASCII and the lower-case letters up to U+00FF, and how the tokenizer splits it.
_PLAIN = re.compile(rb"(?:[!-~]|\xc3[\xa0-\xb6\xb8-\xbf])+").fullmatch
_SPLIT = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xa0-\xc3]+|[0-9]|[^a-z0-9\xa0-\xc3]+").findall
# The vocabulary writes bytes as the characters of that number, but for these two.
_SHOWN = {0xA0: 0x142, 0xAD: 0x143}


class WaveletMatrix:
    """A sequence of token ids with rank and select on every bit plane."""

    def __init__(self, size: int, zeros: list[int], planes: list[np.ndarray], before: list[np.ndarray]) -> None:
        self.size, self.zeros, self.planes, self.before = size, zeros, planes, before

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        left = np.asarray(ids, np.uint32)
        width = max(1, int(left.max(initial=0)).bit_length())
        zeros, planes, before = [], [], []
        for bit in range(width - 1, -1, -1):
            ones = (left >> np.uint32(bit)) & np.uint32(1) == 1
            packed = np.packbits(np.r_[ones, np.zeros(-len(ones) % BLOCK, bool)])
            counts = np.bitwise_count(packed).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
            planes.append(packed)
            before.append(np.r_[np.uint32(0), np.cumsum(counts, dtype=np.uint32)])
            zeros.append(len(ones) - int(before[-1][-1]))
            left = np.r_[left[~ones], left[ones]]
        return cls(len(ids), zeros, planes, before)

    def to_bytes(self) -> bytes:
        head = _MAGIC + struct.pack(f"<QI{len(self.zeros)}Q", self.size, len(self.zeros), *self.zeros)
        return head + b"".join(p.tobytes() + b.astype("<u4").tobytes() for p, b in zip(self.planes, self.before))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix")
        size, width = struct.unpack_from("<QI", data, 4)
        zeros = list(struct.unpack_from(f"<{width}Q", data, 16))
        at, blocks = 16 + 8 * width, -(-size // BLOCK)
        planes, before = [], []
        for _ in range(width):
            planes.append(np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at))
            at += blocks * BLOCK // 8
            before.append(np.frombuffer(data, "<u4", blocks + 1, at))
            at += 4 * (blocks + 1)
        return cls(size, zeros, planes, before)

    def _ones(self, plane: int, place: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place."""
        block, rest = place // BLOCK, place % BLOCK
        bits = self.planes[plane].reshape(-1, BLOCK // 8)
        inside = np.unpackbits(bits[np.minimum(block, len(bits) - 1)], axis=1)
        inside[np.arange(BLOCK) >= rest[:, None]] = 0
        return self.before[plane][block].astype(np.int64) + inside.sum(axis=1, dtype=np.int64)

    def _select(self, plane: int, one: bool, number: np.ndarray) -> np.ndarray:
        """Place of the one (or zero) with each number, counted from 0."""
        ahead = self.before[plane].astype(np.int64)
        if not one:
            ahead = np.arange(len(ahead)) * BLOCK - ahead
        block = np.searchsorted(ahead, number, "right") - 1
        bits = np.unpackbits(self.planes[plane].reshape(-1, BLOCK // 8)[block], axis=1) == one
        met = np.cumsum(bits, axis=1) > (number - ahead[block])[:, None]
        return block * BLOCK + met.argmax(axis=1)

    def access(self, places: np.ndarray) -> np.ndarray:
        """Token id at each place."""
        at, out = np.asarray(places, np.int64), np.zeros(len(places), np.uint32)
        for plane, zeros in enumerate(self.zeros if len(at) else []):
            ones = self._ones(plane, at)
            bit = self._ones(plane, at + 1) > ones
            out = (out << np.uint32(1)) | bit
            at = np.where(bit, zeros + ones, at - ones)
        return out

    def _range(self, token: int) -> tuple[int, int]:
        """Where the last order holds all occurrences of a token."""
        ends = np.array([0, self.size])
        if not self.size or token >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones(plane, ends)
            ends = zeros + ones if token >> (len(self.zeros) - 1 - plane) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int) -> int:
        """How often a token occurs."""
        lo, hi = self._range(token)
        return hi - lo

    def locate(self, token: int) -> np.ndarray:
        """Places of a token, ascending."""
        at = np.arange(*self._range(token))
        for plane in range(len(self.zeros) - 1, -1, -1) if len(at) else []:
            one = bool(token >> (len(self.zeros) - 1 - plane) & 1)
            at = self._select(plane, one, at - self.zeros[plane] if one else at)
        return np.sort(at)

    def tokens(self) -> np.ndarray:
        """The whole sequence: every plane's sorting undone, last plane first."""
        out = np.zeros(self.size, np.uint32)
        for plane in range(len(self.zeros) - 1, -1, -1):
            ones = np.unpackbits(self.planes[plane], count=self.size).view(bool)
            whole = np.empty_like(out)
            whole[~ones] = out[: self.zeros[plane]]
            whole[ones] = out[self.zeros[plane] :] | np.uint32(1 << (len(self.zeros) - 1 - plane))
            out = whole
        return out


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Texts to packed 32-bit ids with a BPE tokenizer that drops white space and never joins over it.

    Each run of other characters is encoded once and remembered.  Runs of common characters are split
    here and only their parts go through the BPE model; all others go through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(t.content.encode()) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(added) or rb"(?!)").search
        self._known: dict[bytes, bytes] = {}
        self._parts: dict[bytes, bytes] = {}

    def _part(self, part: bytes) -> bytes:
        found = self._parts.get(part)
        if found is None:
            found = self._parts[part] = _packed([t.id for t in self._tokenizer.model.tokenize(part.decode("latin-1").translate(_SHOWN))])
        return found

    def _learn(self, words: set[bytes]) -> None:
        if len(self._known) + len(self._parts) > CACHED_WORDS:
            self._known, self._parts = {}, {}
        whole = []
        for word in [w for w in words if w not in self._known]:
            if _PLAIN(word) and not self._added(word):
                self._known[word] = b"".join(map(self._part, _SPLIT(word.lower())))
            else:
                whole.append(word)
        for word, found in zip(whole, self._tokenizer.encode_batch([w.decode() for w in whole], add_special_tokens=False)):
            self._known[word] = _packed(found.ids)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text in turn."""
        for lo in range(0, len(texts), 256):
            split = [text.encode().split() for text in texts[lo : lo + 256]]
            self._learn(set().union(*split))
            for words in split:
                yield b"".join(map(self._known.__getitem__, words))


SHARD = "part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, matrix binary"


def write_shards(docs: DataFrame, tokenizer_json: str, end_id: int, path: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode ``doc_id`` and ``text``, write the shards to the new folder ``path`` and return them as read back.

    ``tokenizer_json`` is the content of a vocabulary file of the ``tokenizers`` library.  A shard ends
    with the document that brings it to ``shard_tokens``.  ``part`` numbers the written files in order of
    document ids; ``first`` counts the tokens before the shard in its part.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer_json), struct.pack("<I", end_id)
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, parts = [], []

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = [part, first, len(ids), doc_ids, [len(p) // 4 for p in parts], WaveletMatrix.build(ids).to_bytes()]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "first", "n_tokens", "doc_ids", "lengths", "matrix"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(parts[-1]) // 4
                if size >= shard_tokens:
                    yield shard()
                    first, size, doc_ids, parts = first + size, 0, [], []
        if parts:
            yield shard()

    ordered.mapInArrow(pack, SHARD).write.option("compression", "zstd").parquet(path)
    return read_shards(docs.sparkSession, path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a folder plus ``start``: the number of tokens in all shards before each."""
    shards = spark.read.schema(SHARD).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per written file
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    start = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return shards.join(F.broadcast(start), "part").withColumn("start", F.col("base") + F.col("first")).drop("base")


def document_digests(shards: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (tokens before the document), ``n_tokens`` and ``ids_crc32`` of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = WaveletMatrix.from_bytes(batch.column("matrix")[i].as_py()).tokens().astype("<u4").tobytes()
                length = np.array(batch.column("lengths")[i].as_py(), np.int64)
                at = np.r_[0, np.cumsum(length)]
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                start = at[:-1] + batch.column("start")[i].as_py()
                columns = [batch.column("doc_ids")[i].values, pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    wanted = shards.select("start", "doc_ids", "lengths", "matrix")
    return wanted.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_counts(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """``token`` and ``n``: how often each of the given ids occurs, counted by rank without decoding."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("matrix"):
                matrix = WaveletMatrix.from_bytes(data.as_py())
                yield pa.RecordBatch.from_pydict({"token": tokens, "n": [matrix.count(t) for t in tokens]})

    return shards.select("matrix").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def occurrences(shards: DataFrame, token: int) -> DataFrame:
    """``doc_id`` and ``place`` (from 0, in its document) of every occurrence of one id, found by select."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                place = WaveletMatrix.from_bytes(batch.column("matrix")[i].as_py()).locate(token)
                at = np.r_[0, np.cumsum(np.array(batch.column("lengths")[i].as_py(), np.int64))]
                own = np.searchsorted(at, place, "right") - 1
                ids = batch.column("doc_ids")[i].values.take(pa.array(own))
                yield pa.RecordBatch.from_arrays([ids, pa.array(place - at[own])], ["doc_id", "place"])

    return shards.select("doc_ids", "lengths", "matrix").mapInArrow(find, "doc_id long, place long")
