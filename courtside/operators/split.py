"""Exact, reproducible stratified holdout split and cross-validation folds.

Rows are ranked inside each class by a seeded hash of the match id, so the split does not
depend on partitioning or on the order rows arrive in.  A class (half the table) is ranked in bands of
the hash: a row's rank is its place in its band after all rows of the lower bands, so no task holds a class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import tag_hash

SPLIT_TAG = "split6"
BAND_BITS = 12  # of the 32 bits of the hash: 4,096 bands


def in_bands(df: DataFrame, key: str = "match_id", tag: str = SPLIT_TAG) -> DataFrame:
    """Add the hash that orders the rows (``_hash``) and its band (``_band``)."""
    return df.withColumn("_hash", tag_hash(tag, F.col(key))).withColumn("_band", F.shiftright("_hash", 32 - BAND_BITS))


def band_sizes(banded: DataFrame, label: str = "target") -> DataFrame:
    """``_rows`` of every class and band."""
    return banded.groupBy(label, "_band").agg(F.count(F.lit(1)).alias("_rows"))


def class_quotas(sizes: DataFrame, label: str = "target", test_size: float = 0.1) -> DataFrame:
    """Test rows per class: ceil(test_size * n) shared in proportion, each class the floor of
    its share, leftover places to the largest fractional parts (ties to the lower label).

    ``sizes`` are those of :func:`band_sizes`.  One row per class; the windows run over that tiny table.
    """
    counts = sizes.groupBy(label).agg(F.sum("_rows").alias("class_rows"))
    everything = Window.partitionBy()
    total = F.sum("class_rows").over(everything)
    n_test = F.ceil(F.lit(float(test_size)) * total)
    share = n_test * F.col("class_rows") / total
    q = counts.select(label, "class_rows", share.alias("_share"), n_test.alias("_n_test"))
    q = q.withColumn("_floor", F.floor("_share")).withColumn("_frac", F.col("_share") - F.col("_floor"))
    left = F.col("_n_test") - F.sum("_floor").over(everything)
    order = Window.orderBy(F.col("_frac").desc(), F.col(label).asc())
    q = q.withColumn("_extra", F.when(F.row_number().over(order) <= left, 1).otherwise(0))
    return q.select(label, "class_rows", (F.col("_floor") + F.col("_extra")).cast("long").alias("test_quota"))


def rank_in_class(banded: DataFrame, sizes: DataFrame, label: str = "target", key: str = "match_id") -> DataFrame:
    """``_class_rank``: position of each row in its class, ordered by hash, then key."""
    lower = Window.partitionBy(label).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        F.col(label).alias("_label"), F.col("_band").alias("_of"), F.coalesce(F.sum("_rows").over(lower), F.lit(0)).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy(label, "_band").orderBy("_hash", key))
    ranked = banded.withColumn("_place", place)
    same = ranked[label].eqNullSafe(before["_label"]) & ranked["_band"].eqNullSafe(before["_of"])
    ranked = ranked.join(F.broadcast(before), same)  # one row per class and band
    return ranked.withColumn("_class_rank", F.col("_before") + F.col("_place")).drop("_hash", "_band", "_label", "_of", "_before", "_place")


def stratified_split(
    df: DataFrame, label: str = "target", test_size: float = 0.1, key: str = "match_id", tag: str = SPLIT_TAG
) -> DataFrame:
    """Add ``is_test`` (and ``_class_rank``, ``test_quota``, ``class_rows``)."""
    banded = in_bands(df, key, tag)
    sizes = band_sizes(banded, label)
    quotas = F.broadcast(class_quotas(sizes, label, test_size))  # one row per class label
    ranked = rank_in_class(banded, sizes, label, key)
    out = ranked.join(quotas, label, "inner")
    return out.withColumn("is_test", F.col("_class_rank") <= F.col("test_quota"))


def latest_seasons(seasons: dict[int, int], share: float = 0.1) -> int:
    """First year of the fewest latest seasons that together hold at least ``share`` of the rows."""
    held, wanted = 0, share * sum(seasons.values())
    for year in sorted(seasons, reverse=True):
        held += seasons[year]
        if held >= wanted:
            return year
    raise ValueError("no season has any match")


def folds_of_all(train: DataFrame, label: str = "target", n_folds: int = 10) -> DataFrame:
    """``fold`` for rows that are all for training, as :func:`stratified_folds` gives it."""
    banded = in_bands(train)
    sizes = band_sizes(banded, label)
    classes = sizes.groupBy(label).agg(F.sum("_rows").alias("class_rows"))  # one row per class label
    ranked = rank_in_class(banded, sizes, label).join(F.broadcast(classes), label)
    return stratified_folds(ranked.withColumns({"test_quota": F.lit(0), "is_test": F.lit(False)}), n_folds)


def stratified_folds(split: DataFrame, n_folds: int = 10) -> DataFrame:
    """Training rows of :func:`stratified_split` with ``fold`` 0..n_folds-1.

    Within each class, training rows in hash order are cut into ``n_folds`` consecutive
    groups whose sizes differ by at most one, the larger groups first.
    """
    train = split.filter(~F.col("is_test"))
    k = F.col("_class_rank") - F.col("test_quota") - F.lit(1)
    m = F.col("class_rows") - F.col("test_quota")
    q = F.floor(m / F.lit(n_folds))
    rem = m - q * F.lit(n_folds)
    big = rem * (q + F.lit(1))
    fold = F.when(k < big, F.floor(k / (q + F.lit(1)))).otherwise(rem + F.floor((k - big) / q))
    return train.withColumn("fold", fold.cast("int"))
