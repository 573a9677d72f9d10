"""Exact search for the vectors with the largest inner products, by the threshold algorithm.

Each block of vectors keeps one sorted list per dimension.  A query walks down every list from the
end that raises its score; vectors met on the way are scored in full.  No vector still unseen can
score more than the sum of the values at the current depth, so a query stops once its last kept
score is above that bound.  Queries of one block walk together and share what they have seen.

Equal vectors are searched once: only the smallest ids of each can be among the best.  Vectors that
are null, or hold a null or non-finite component, take no part; vectors of different length never
meet.  Equal scores go to the smaller id.  Without vectors or queries the result is empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.tables import stored

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1_024
FIRST_DEPTH = 16


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """``id`` and ``vector``: every component x as the integer floor(scale * x)."""
    x = F.col(vector_col).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return rows.filter(F.col(id_col).isNotNull() & x.isNotNull()).filter(sound).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )


def _rows(column: pa.ChunkedArray, exact: type) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(exact).reshape(len(column), -1)


def best_in_block(vectors: np.ndarray, first_ids: np.ndarray, queries: np.ndarray, keep: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Rows and scores of the ``keep`` best vectors of each query, larger scores first."""
    n, m = len(vectors), len(queries)
    order = np.argsort(vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, axis=0)
    rising, falling = np.minimum(queries, 0), np.maximum(queries, 0)
    rows = [np.zeros(0, np.int64)] * m
    scores = [np.zeros(0, vectors.dtype)] * m
    seen = np.zeros(n, bool)
    active, depth, done = np.arange(m), FIRST_DEPTH, 0
    while len(active) and done < n:
        depth = min(depth, n)
        met = np.zeros(n, bool)
        met[order[done:depth]] = True
        met[order[n - depth : n - done]] = True
        new = np.flatnonzero(met & ~seen)
        seen[new] = True
        found = queries[active] @ vectors[new].T
        bound = rising[active] @ lists[depth - 1] + falling[active] @ lists[n - depth]
        going = []
        for i, q in enumerate(active.tolist()):
            score, row = np.r_[scores[q], found[i]], np.r_[rows[q], new]
            if len(score) > keep:
                near = np.flatnonzero(score >= np.partition(score, len(score) - keep)[len(score) - keep])
                near = near[np.lexsort((first_ids[row[near]], -score[near]))][:keep]
                score, row = score[near], row[near]
            scores[q], rows[q] = score, row
            if len(score) < keep or score.min() <= bound[i]:
                going.append(q)
        active, done, depth = np.array(going, np.int64), depth, 4 * depth
    return rows, scores


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors but itself.

    Both tables have ``id`` and an integer ``vector``.
    """
    own = Window.partitionBy("vector").orderBy("id")
    firsts = vectors.distinct().withColumn("place", F.row_number().over(own)).filter(F.col("place") <= k + 1)
    groups = stored(firsts.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    queries = stored(queries.distinct(), "queries")
    blocks = -(-groups.count() // BLOCK_VECTORS) or 1
    sets = -(-queries.count() // BLOCK_QUERIES) or 1

    def spread(rows: DataFrame, key: F.Column, own: str, parts: int, other: str, others: int) -> DataFrame:
        dealt = rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(parts))).withColumn("size", F.size("vector"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    left = spread(groups, F.col("vector"), "block", blocks, "part", sets)
    right = spread(queries, F.col("id"), "part", sets, "block", blocks)
    search, rows_of = best_in_block, _rows

    def match(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if vectors.num_rows and queries.num_rows:
            v, q = rows_of(vectors["vector"], np.int64), rows_of(queries["vector"], np.int64)
            if float(np.abs(v).max(initial=0)) * float(np.abs(q).max(initial=0)) * v.shape[1] < 2**53:
                v, q = v.astype(np.float64), q.astype(np.float64)  # still exact, and much faster
            ids = vectors["ids"].to_pylist()
            rows, scores = search(v, np.array([i[0] for i in ids]), q, k + 1)
            for query, row, score in zip(queries["id"].to_pylist(), rows, scores):
                found = [(-int(s), i) for r, s in zip(row.tolist(), score.tolist()) for i in ids[r] if i != query]
                for s, i in sorted(found)[:k]:
                    out[0].append(query)
                    out[1].append(i)
                    out[2].append(-s)
        return pa.table([pa.array(c, pa.int64()) for c in out], ["query_id", "vec_id", "score"])

    keys = ("block", "part", "size")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(match, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
