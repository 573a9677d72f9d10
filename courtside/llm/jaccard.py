"""Exact similarity join of texts on their sets of five-word shingles.

Two texts link when their sets share at least ``percent`` % of their union.  No link is lost:

1. Equal sets are one set from here on, however many texts have it.
2. Two similar sets share one of the rarest shingles of each: of n shingles, the first
   n - ceil(n * percent / 100) + 1 in an order that all texts agree on.  The order goes by how often a
   shingle's hash bucket occurs in all texts, so passages that many texts quote come last.
3. The sets that hold such a shingle form a tile, sorted by size.  Only sizes within ``percent`` % of
   each other can be similar, so a tile is a band that slides along its sizes.
4. Every set has a bitmap of its hashed shingles, two to four times as wide as the set is large.  Bits
   that one bitmap has and the other lacks stand for shingles they do not share, which bounds the
   overlap from above; most pairs end here, of long texts too.
5. What is left is decided by intersecting the sorted shingle arrays.

Small tiles give all their pairs.  In a large one, usually many near copies of one text, each set is
first compared with one leader and with its neighbour.  If that leaves the tile in several
components, each set meets its most likely partner, and at last all sets of different components are
compared, in blocks.

Texts without words, null ones too, have no shingles and link with nothing.  Rows with a null id are
kept but never name a component.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.components import components
from courtside.llm.tables import stored
from courtside.llm.words import Hasher, mix, shingle_sets
from courtside.operators.sequence import broadcast_if_small

PERCENT = 75
BUCKET_BITS = 20
LEAST_BITS = 1024
SMALL_TILE = 8
TILE_BLOCK = 1024
PAIRS_TO_BROADCAST = 1_000_000
_SLICES = 16


def _batches(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [*map(list, zip(*rows))] or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _identity(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(shingles + np.uint64(len(shingles))).sum(keepdims=True))[0].astype(np.int64))


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each shingle, at its hash modulo the width, a power of two that grows with the set."""
    width = max(LEAST_BITS, 1 << (2 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps (one a row, as 64-bit words) as they would be at a smaller width of so many words."""
    return np.bitwise_or.reduce(bits.reshape(len(bits), -1, words), axis=1)


def most_shared(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Upper bound of the overlap of sets with bitmaps ``a`` and ``b`` (as 64-bit words) and sizes ``n_a`` and ``n_b``."""
    return np.minimum(n_a - np.bitwise_count(a & ~b).sum(-1, dtype=np.int64), n_b - np.bitwise_count(b & ~a).sum(-1, dtype=np.int64))


def _similar(shared: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (n_a + n_b - shared)


def _describe(docs: DataFrame) -> DataFrame:
    """A row for each text (size, identity and bitmap of its set), and for each partition how often
    the hash buckets occur in it (``slice``, ``counts``)."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set_id", pa.int64()), ("bits", pa.binary()), ("slice", pa.int32()), ("counts", pa.binary())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = Hasher(), np.zeros(1 << BUCKET_BITS, np.int32)
        for batch in batches:
            rows = []
            for doc, s in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), hasher)):
                if len(s):
                    counts[(s >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)] += 1
                    own = _identity(s)
                    rows.append((doc, len(s), own, bitmap(s).tobytes(), None, None))
                else:
                    rows.append((doc, 0, None, None, None, None))
            yield _batches(rows, schema)
        yield _batches([(None, None, None, None, i, c.tobytes()) for i, c in enumerate(np.split(counts, _SLICES)) if c.any()], schema)

    return docs.mapInArrow(describe, "doc_id long, n long, set_id long, bits binary, slice int, counts binary")


def _rarity(described: DataFrame) -> np.ndarray:
    """For each hash bucket how common it is in all texts, as one byte that grows with the logarithm."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                own = np.frombuffer(counts.as_buffer(), np.int32)
                total[i] = total.get(i, 0) + own.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int32()), pa.array([np.minimum(255, 6 * np.log2(1 + t)).astype(np.uint8).tobytes() for t in total.values()], pa.binary())],
            ["slice", "level"],
        )

    counts = described.filter("slice is not null").select("slice", "counts").repartition(_SLICES, "slice")
    level = np.zeros((_SLICES, (1 << BUCKET_BITS) // _SLICES), np.uint8)
    for row in counts.mapInArrow(add_up, "slice int, level binary").collect():
        level[row["slice"]] = np.frombuffer(row["level"], np.uint8)
    return level.ravel()


def _postings(docs: DataFrame, rarity: np.ndarray, percent: int) -> DataFrame:
    """``key``, ``n`` and ``set_id`` for each of the rarest shingles of each set."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, level, seen = Hasher(), shared.value, set()
        for batch in batches:
            keys, sizes, owners, taken = [np.zeros(0, np.uint64)], [], [], []
            for s in shingle_sets(batch.column("text"), hasher):
                if not len(s):
                    continue
                own = _identity(s)
                if own in seen:  # a copy in this partition
                    continue
                seen.add(own)
                order = np.argsort(level[(s >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)], kind="stable")
                keys.append(s[order[: len(s) - -(-percent * len(s) // 100) + 1]])
                sizes.append(len(s))
                owners.append(own)
                taken.append(len(keys[-1]))
            flat = np.concatenate(keys).view(np.int64)
            for at in range(0, len(flat), 1 << 20):
                cut = slice(at, at + (1 << 20))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(flat[cut]), pa.array(np.repeat(np.array(sizes, np.int64), taken)[cut]), pa.array(np.repeat(np.array(owners, np.int64), taken)[cut])],
                    ["key", "n", "set_id"],
                )

    return docs.select("text").mapInArrow(post, "key long, n long, set_id long")


def _tiles(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) to compare, and the members of the large tiles (``tile``)."""

    def pairs_of(n: np.ndarray, sets: np.ndarray, first: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
        """Pairs of a sorted batch of whole tiles that begin at ``first``."""
        place = np.arange(len(n)) - np.repeat(first, size)
        own = np.repeat(size, size)
        for step in range(1, SMALL_TILE):
            at = np.flatnonzero((place >= step) & ((own <= SMALL_TILE) | (step == 1)))
            at = at[100 * n[at - step] >= percent * n[at]]
            yield np.c_[sets[at - step], sets[at]]

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        found, known = [np.zeros((0, 2), np.int64)], set()
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("tile", pa.list_(pa.int64()))])

        def cut(rows: np.ndarray) -> list[list[int]]:
            """Take the pairs of whole tiles; return the members of the large ones that are new."""
            same = np.r_[False, (rows[:, 1:] == rows[:, :-1]).all(0)]
            key, n, sets = rows[:, ~same]
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
            size = np.diff(np.r_[first, len(key)])
            found.extend(pairs_of(n, sets, first, size))
            large = []
            for a, m in zip(first[size > SMALL_TILE].tolist(), size[size > SMALL_TILE].tolist()):
                own, length = sets[a : a + m], n[a : a + m]
                # The leader of a set is the smallest one that is not too small for it.
                lead = np.searchsorted(100 * length, percent * length)
                found.append(np.c_[own[lead], own][lead != np.arange(m)])
                mark = hash(own.tobytes())
                if mark not in known:
                    known.add(mark)
                    large.append(own.tolist())
            return large

        def give(large: list[list[int]], end: bool) -> Iterator[pa.RecordBatch]:
            if large:
                yield _batches([(None, None, t) for t in large], schema)
            if end or sum(map(len, found)) > 1 << 21:
                pairs = np.concatenate(found)
                pairs.sort(axis=1)
                pairs = np.unique(pairs, axis=0)
                found[:] = [pairs[:0]]
                for at in range(0, len(pairs), 1 << 18):
                    own = pairs[at : at + (1 << 18)]
                    yield pa.RecordBatch.from_arrays([pa.array(own[:, 0]), pa.array(own[:, 1]), pa.nulls(len(own), schema[2].type)], schema=schema)

        for batch in batches:
            rows = np.c_[rest, np.stack([c.to_numpy() for c in batch.columns])] if batch.num_rows else rest
            whole = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            rest = rows[:, whole:]
            yield from give(cut(rows[:, :whole]), False)
        yield from give(cut(rest), True)

    ordered = postings.repartition("key").sortWithinPartitions("key", "n", "set_id").select("key", "n", "set_id")
    return ordered.mapInArrow(tiles, "a long, b long, tile array<long>")


def _words64(column: pa.Array) -> np.ndarray:
    """Bitmaps of one width as rows of 64-bit words."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _most_shared_of_pairs(a: pa.Array, b: pa.Array, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """:func:`most_shared` for bitmaps of any widths; of each pair the wider one is folded."""
    widths = np.c_[pc.binary_length(a).to_numpy(), pc.binary_length(b).to_numpy()]
    most = np.zeros(len(a), np.int64)
    for own in np.unique(widths, axis=0):
        at, words = np.flatnonzero((widths == own).all(1)), int(own.min()) // 8
        x, y = (folded(_words64(c.take(pa.array(at))), words) for c in (a, b))
        most[at] = most_shared(x, y, n_a[at], n_b[at])
    return most


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that the bound of their bitmaps does not rule out."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
                most = _most_shared_of_pairs(batch.column("bits_a"), batch.column("bits_b"), n_a, n_b)
                batch = batch.filter(pa.array(_similar(most, n_a, n_b, percent)))
            yield batch.select(["a", "b"])

    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("bits_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("bits_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
    return stored(both.mapInArrow(bound, "a long, b long"), "near-pairs")


def _shingles(wanted: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``set_id`` and the sorted ``shingles`` of the wanted sets, from one text of each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            # A repeated id can bring other texts along; only the set that was asked for counts.
            pairs = zip(batch.column("set_id").to_pylist(), shingle_sets(batch.column("text"), hasher))
            own = [(i, s.tobytes()) for i, s in pairs if len(s) and _identity(s) == i]
            yield _batches(own, pa.schema([("set_id", pa.int64()), ("shingles", pa.binary())]))

    ids = sets.join(wanted.distinct(), "set_id", "left_semi").select("set_id", F.col("first_id").alias("doc_id"))
    texts = docs.join(ids, "doc_id").select("set_id", "text")
    return stored(texts.mapInArrow(read, "set_id long, shingles binary"), "shingles")


def _links(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets that are similar, by their shingles."""

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                keep.append(bool(_similar((y[at] == x).sum(), len(x), len(y), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Pairs are short and arrays are long: while their counted number allows it, the pairs go to the arrays.
    near = broadcast_if_small(pairs, PAIRS_TO_BROADCAST)
    left = shingles.toDF("a", "x").join(near, "a").select("a", "b", "x")
    right = shingles.toDF("b", "y").join(near, "b").select("a", "b", "y")
    both = left.join(right, ["a", "b"]).select("a", "b", "x", "y")
    return stored(both.mapInArrow(intersect, "a long, b long"), "similar")


def _apart(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs whose ends are in different components; the others could add nothing."""
    for end in ("a", "b"):
        pairs = pairs.join(joined.toDF(end, f"of_{end}"), end, "left")
    return pairs.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _across(tiles: DataFrame, sets: DataFrame, joined: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of large tiles (``tile``, ``size``, ``set_id``) whose ends are in different components and pass
    the bound of their bitmaps; with ``nearest``, only the best partner of each set in a tile."""
    known = tiles.join(joined.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    split = known.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("tile")
    blocks = F.ceil(F.col("size") / F.lit(TILE_BLOCK)).cast("long")
    rows = known.join(split, "tile").join(sets.select("set_id", "n", "bits"), "set_id").withColumn("own", F.pmod(F.xxhash64("set_id"), blocks))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    rows = rows.select("tile", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "set_id", "component", "n", "bits")

    def compare(block: pa.Table) -> pa.Table:
        sets, part, n, own = (block[c].to_numpy() for c in ("set_id", "component", "n", "own"))
        within = block["i"][0].as_py() == block["j"][0].as_py()
        order = np.argsort(n, kind="stable")
        sets, part, n, own = sets[order], part[order], n[order], own[order]
        last = np.searchsorted(percent * n, 100 * n, "right")  # the band of sizes above each set
        bits = [np.frombuffer(b, np.uint64)[None] for b in block["bits"].take(pa.array(order)).to_pylist()]
        width = np.array([b.shape[1] for b in bits])
        # By width: the first set that has it, and the bitmaps from there to the end of its last band, folded to it.
        first = {w: int(np.searchsorted(width, w)) for w in np.unique(width).tolist()}
        views = {w: np.concatenate([folded(b, w) for b in bits[lo : last[width == w].max()]]) for w, lo in first.items()}
        found = [np.zeros((0, 2), np.int64)]
        best, partner = np.zeros(len(n)), np.full(len(n), -1)
        for k in range(len(n)):
            at = np.arange(k + 1, last[k])
            at = at[(part[at] != part[k]) & (within | (own[at] != own[k]))]
            lo, view = first[width[k]], views[width[k]]
            most = most_shared(view[k - lo], view[at - lo], n[k], n[at])
            likely = _similar(most, n[k], n[at], percent)
            at, most = at[likely], most[likely]
            if not nearest:
                found.append(np.c_[np.full(len(at), sets[k]), sets[at]])
            elif len(at):
                share = most / (n[k] + n[at] - most)
                better = at[share > best[at]]
                best[better], partner[better] = share[share > best[at]], k
                if share.max() > best[k]:
                    best[k], partner[k] = share.max(), at[share.argmax()]
        if nearest:
            found.append(np.c_[sets, sets[partner]][partner >= 0])
        pairs = np.concatenate(found)
        return pa.table([pa.array(pairs.min(1)), pa.array(pairs.max(1))], ["a", "b"])

    return stored(rows.groupBy("tile", "i", "j").applyInArrow(compare, "a long, b long").distinct(), "pairs-across")


def similar_texts(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, of each row."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = stored(_describe(docs), "shingle-sets")
    rows = described.filter("slice is null").select("doc_id", "n", "set_id", "bits")
    first = rows.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    # One row per distinct set, with its smallest id.
    held = rows.filter("set_id is not null").withColumnRenamed("doc_id", "first_id")
    sets = stored(held.join(first, ["set_id", "first_id"]).dropDuplicates(["set_id"]), "distinct-sets")

    found = stored(_tiles(_postings(docs, _rarity(described), percent), percent), "pairs")
    pairs = _possible(found.filter("a is not null").select("a", "b").distinct(), sets, percent)
    large = found.filter("tile is not null").select(F.xxhash64("tile").alias("tile"), F.size("tile").alias("size"), F.explode("tile").alias("set_id"))
    large = stored(large.distinct(), "tiles")
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).union(large.select("set_id"))
    shingles = _shingles(ends, sets, docs)

    # One pair for each set first: it joins most near copies, and pairs inside a component need no test.
    links = _links(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), shingles, percent)
    joined = stored(components(links), "components")
    rounds = [lambda: stored(_apart(pairs, joined), "apart")]
    if not large.isEmpty():
        rounds += [lambda nearest=nearest: _across(large, sets, joined, percent, nearest) for nearest in (True, False)]
    for more in rounds:
        left = more()
        if not left.isEmpty():
            links = links.union(_links(left, shingles, percent))
            joined = stored(components(links), "components")

    label = sets.join(joined.withColumnRenamed("id", "set_id"), "set_id", "left").select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    smallest = label.groupBy("component").agg(F.min("first_id").alias("component_id"))
    label = stored(label.join(smallest, "component").select("set_id", "component_id"), "components")
    return rows.join(label, "set_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
