"""Numbering and windows over ordered groups that may be very large.

A plain ``Window.partitionBy(player)`` sends every row of one player to one task.  With
one player on a tenth (or a third) of all rows that task holds a tenth of the data.  The
two helpers here keep every task bounded:

``number_rows`` gives each row its 1-based position inside its group.  It sorts globally
(a range exchange splits a hot group over many partitions), tags each row with
``monotonically_increasing_id`` (partition index in the upper bits, row index below),
writes that once to the shared checkpoint folder so the ids can never change, counts
rows per (group, partition) and turns the counts into offsets with a window over that
small table.

``over_chunks`` evaluates row-frame windows on (group, chunk) partitions of at most
``chunk_rows`` rows, where chunk = (position - 1) div chunk_rows.  The last ``halo`` rows of
each chunk are copied into the next chunk, so frames reaching back up to ``halo`` rows see
exactly the rows they would see in one unbounded partition; the copies are dropped after
the window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtside.sources.storage import materialize

CHUNK_ROWS_CONF = "courtside.window.chunkRows"
DEFAULT_CHUNK_ROWS = 1_000_000
BROADCAST_ROWS_CONF = "courtside.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def conf_int(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def broadcast_if_small(small: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``small`` only when its counted size is within ``max_rows``.

    Beyond that the join falls back to a shuffled sort-merge join, where adaptive
    execution splits skewed keys.
    """
    return F.broadcast(small) if small.count() <= max_rows else small


def number_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "seq"
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its ``by`` group under ``order``.

    Rows that tie on every key take consecutive positions in an unspecified order.  With
    an empty ``by`` the position is global.  The result is materialised in the shared
    checkpoint folder.
    """
    by = list(by)
    keys = [F.col(c).asc() for c in by] + list(order)
    ranked = materialize(
        df.orderBy(*keys)
        .withColumn("__nr_rid", F.monotonically_increasing_id())
        .withColumn("__nr_part", F.shiftright(F.col("__nr_rid"), 33))
    )
    counts = ranked.groupBy(*by, "__nr_part").agg(
        F.count(F.lit(1)).alias("__nr_n"), F.min("__nr_rid").alias("__nr_first")
    )
    w = (Window.partitionBy(*by) if by else Window).orderBy("__nr_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = counts.select(
        *[F.col(c).alias(f"__nr_k{i}") for i, c in enumerate(by)],
        F.col("__nr_part").alias("__nr_kpart"),
        "__nr_first",
        (F.sum("__nr_n").over(w) - F.col("__nr_n")).alias("__nr_before"),
    )
    offsets = materialize(offsets)
    offsets = broadcast_if_small(offsets, conf_int(df, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS))
    cond = [ranked[c].eqNullSafe(offsets[f"__nr_k{i}"]) for i, c in enumerate(by)]
    cond.append(ranked["__nr_part"] == offsets["__nr_kpart"])
    joined = ranked.join(offsets, on=cond, how="inner")
    return joined.select(
        *[ranked[c] for c in df.columns],
        (F.col("__nr_before") + (F.col("__nr_rid") - F.col("__nr_first")) + F.lit(1)).alias(name),
    )


def over_chunks(
    df: DataFrame,
    by: Sequence[str],
    position: str,
    halo: int,
    columns: Mapping[str, Callable[[WindowSpec], Column]],
    chunk_rows: int | None = None,
) -> DataFrame:
    """Evaluate window columns whose frames reach back at most ``halo`` rows.

    ``columns`` maps each new column to a function of the base window (partitioned by
    the group and its chunk, ordered by ``position``) that returns the windowed column,
    for example ``lambda w: F.avg("x").over(w.rowsBetween(-19, 0))``.
    """
    size = chunk_rows or conf_int(df, CHUNK_ROWS_CONF, DEFAULT_CHUNK_ROWS)
    if size <= halo:
        raise ValueError(f"chunk of {size} rows cannot hold a halo of {halo} rows")
    idx = F.col(position) - F.lit(1)
    chunk = F.expr(f"(`{position}` - 1) div {size}")
    own = F.struct(chunk.alias("__oc_chunk"), F.lit(False).alias("__oc_halo"))
    carried = F.struct((chunk + F.lit(1)).alias("__oc_chunk"), F.lit(True).alias("__oc_halo"))
    copies = F.when(
        F.pmod(idx, F.lit(size)) >= F.lit(size - halo), F.array(own, carried)
    ).otherwise(F.array(own))
    spread = df.select("*", F.inline(copies))
    base = Window.partitionBy(*by, "__oc_chunk").orderBy(position)
    out = spread.select(
        *df.columns, *[fn(base).alias(n) for n, fn in columns.items()], "__oc_halo"
    )
    return out.filter(~F.col("__oc_halo")).drop("__oc_halo")


def hot_groups(df: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """Groups with more than ``limit`` rows (a partial aggregation: one row per group)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("__hot_n")).filter(F.col("__hot_n") > F.lit(limit)).select(*by)


def windowed(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    position: str,
    halo: int,
    columns: Mapping[str, Callable[[WindowSpec], Column]],
    chunk_rows: int | None = None,
) -> DataFrame:
    """Number each group's rows by ``order`` into ``position`` and add window ``columns``.

    Groups of at most ``chunk_rows`` rows take the direct path: one hash exchange on the
    group and one window pass computing the position and every frame.  Larger (hot) groups
    are split: they are numbered by :func:`number_rows` and windowed by :func:`over_chunks`,
    so no task holds more than ``chunk_rows`` rows of a group.  A counting aggregation
    decides which groups are hot; when none is, the data is not split at all.  With an empty
    ``by`` the whole table is one group and is always numbered by its sorted partitions.
    """
    by = list(by)
    size = chunk_rows or conf_int(df, CHUNK_ROWS_CONF, DEFAULT_CHUNK_ROWS)
    if not by:
        numbered = number_rows(df, [], order, position)
        return over_chunks(numbered, [], position, halo, columns, size) if columns else numbered
    hot = hot_groups(df, by, size)
    n_hot = hot.count()

    def direct(part: DataFrame) -> DataFrame:
        base = Window.partitionBy(*by).orderBy(*order)
        return part.select(
            *part.columns,
            F.row_number().over(base).cast("long").alias(position),
            *[fn(base).alias(n) for n, fn in columns.items()],
        )

    if n_hot == 0:
        return direct(df)
    hot = materialize(hot)
    keys = F.broadcast(hot) if n_hot <= conf_int(df, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS) else hot
    cold = df.join(keys, by, "left_anti")
    big = df.join(keys, by, "left_semi")
    numbered = number_rows(big, by, order, position)
    split = over_chunks(numbered, by, position, halo, columns, size)
    return direct(cold).unionByName(split.select(*direct(cold).columns))
