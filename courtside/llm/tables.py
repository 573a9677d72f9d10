"""Tables that several steps of one job read, kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.storage import new_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and return the written table.

    Later steps read the same rows even when an executor is lost, and a long plan is not
    computed again for each of them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs``, a table read from files, as the struct ``document`` with a ``row`` of its own.

    The number is the same on every read, and the struct keeps all columns whatever their names.
    """
    file = F.col("_metadata.file_path").alias("file")
    files = sorted(r[0] for r in docs.select(file).distinct().collect())
    first = docs.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], "file string, first long")
    rows = docs.select(F.struct("*").alias("document"), file, F.col("_metadata.row_index").alias("index")).join(F.broadcast(first), "file")
    return rows.select("document", (F.col("first") + F.col("index")).alias("row"))


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id written as text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def hashed_sample(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """About ``limit`` of the rows, all when there are no more: those with the smallest hash of ``key``.

    The share is set from the counted size, so the sample stays bounded however large the input
    is, and the same rows are taken on every run.
    """
    n = rows.count()
    if n <= limit:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit(17), key), F.lit(1_000_000)) < F.lit(max(1, int(1_000_000 * limit / n))))
