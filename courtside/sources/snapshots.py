"""Versioned Parquet tables: every write publishes a new, complete snapshot.

A table is a folder of snapshot folders ``v=000001``, ``v=000002``, ...  A snapshot counts
only once Spark's job commit has written its ``_SUCCESS`` marker, so readers never see a
half-written table, and a job that reads the current snapshot can write the next one
without overwriting its own input.  Earlier snapshots are left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete snapshots of the table at ``root``, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str:
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no snapshot published at {root}")
    return f"{root.rstrip('/')}/v={versions[-1]:06d}"


def publish(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot of the table at ``root`` and return its path."""
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root.rstrip('/')}/v={nxt:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The latest complete snapshot of the table at ``root``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(current_path(spark, root))
