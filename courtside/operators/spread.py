"""Dealing rows over the tasks for steps that take far longer to compute than to move their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASKS_PER_CORE = 2


def spread(rows: DataFrame) -> DataFrame:
    """Deal rows evenly over enough tasks to keep every core busy.

    Spark sizes partitions by their bytes, which would leave hours of work to the few tasks that hold a
    small table.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return rows.repartition(max(TASKS_PER_CORE * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))))
