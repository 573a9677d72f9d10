"""Exact duplicates by sorting the texts themselves.

Texts are compared after every run of white space has become one space.  Spark samples split
points and range-partitions the rows by the start of the text, its digest and the id, so equal
texts lie side by side, and thousands of copies of one text spread over several partitions.
Each partition is sorted externally and every text is compared in full with its neighbour.  Only
the first and last run of a partition can go on in another one; those, two per partition, are
added up afterwards.

Null texts count as empty.  Of equal texts the smallest id stays; null ids come last, and of
rows that repeat an id one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import stored

HEAD_CHARS = 32
_RUNS = "doc_id long, text_sha256 string, keep_id long, group_size long, leads boolean, edge boolean"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one sorted partition with the first id and the length of their run of equal texts."""
    ids: list[pa.Array] = []  # of the run that is still open
    last = digest = None
    opening = True  # no run of this partition has ended yet

    def close(edge: bool) -> pa.RecordBatch:
        run = pa.concat_arrays(ids)
        n = len(run)
        return pa.RecordBatch.from_arrays(
            [run, pa.repeat(digest, n), pa.repeat(run[0], n), pa.repeat(pa.scalar(n, pa.int64()), n),
             pa.array(np.arange(n) == 0), pa.repeat(pa.scalar(edge), n)],
            ["doc_id", "text_sha256", "keep_id", "group_size", "leads", "edge"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        text, sha, doc = batch.column("text"), batch.column("text_sha256"), batch.column("doc_id")
        differs = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.r_[last is None or text[0].as_py() != last, differs])
        if not len(starts) or starts[0] > 0:
            ids.append(doc[: starts[0] if len(starts) else len(doc)])
        if len(starts):
            if ids:
                yield close(opening)
                opening = False
            # Whole runs inside this batch, at once.
            ends = np.r_[starts[1:], len(doc)]
            inner = slice(int(starts[0]), int(starts[-1]))
            if inner.stop > inner.start:
                size = (ends - starts)[:-1]
                lead = np.repeat(starts[:-1], size)
                yield pa.RecordBatch.from_arrays(
                    [doc[inner], sha[inner], doc.take(pa.array(lead)), pa.array(np.repeat(size, size)),
                     pa.array(np.arange(inner.start, inner.stop) == lead),
                     pa.array((lead == 0) & opening)],
                    ["doc_id", "text_sha256", "keep_id", "group_size", "leads", "edge"],
                )
                opening = False
            ids, digest = [doc[int(starts[-1]) :]], sha[int(starts[-1])]
        last = text[-1].as_py()
    if ids:
        yield close(True)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text)."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).withColumn(
        "text_sha256", F.sha2(F.col("text").cast("binary"), 256)
    ).withColumn("head", F.substring("text", 1, HEAD_CHARS))
    order = [F.col("head"), F.col("text_sha256"), F.col("doc_id").asc_nulls_last()]
    placed = rows.repartitionByRange(*order)
    ordered = placed.sortWithinPartitions(*order[:2], "text", order[2])
    runs = stored(ordered.select("doc_id", "text", "text_sha256").mapInArrow(_runs, _RUNS), "equal-texts")
    # At most two runs per partition, so this table has a fixed bound and can be broadcast.
    across = runs.filter("edge and leads").groupBy("text_sha256").agg(
        F.min("keep_id").alias("first_id"), F.sum("group_size").alias("all_rows"), F.count(F.lit(1)).alias("parts")
    ).filter("parts > 1").drop("parts")
    joined = runs.join(F.broadcast(across), "text_sha256", "left")
    whole = F.col("all_rows").isNull()
    keep = F.when(whole, F.col("keep_id")).otherwise(F.col("first_id"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("all_rows", "group_size").alias("group_size"),
        (F.col("leads") & F.col("keep_id").eqNullSafe(keep)).alias("kept"),
        "text_sha256",
    )
