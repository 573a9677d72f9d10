"""Where the jobs keep materialised tables: the cluster's shared checkpoint folder.

``spark.checkpoint.dir`` names a folder that every executor can read and write.  The jobs
cut long lineages with ``DataFrame.checkpoint()`` there, and write their own outputs under
``courtside.work.dir`` (by default a ``courtside`` folder beside the checkpoints).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "courtside.work.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; fails when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        sc.setCheckpointDir(configured)
    return configured or sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables and models this library writes."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/courtside"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the work folder (not created yet)."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the rows once to the shared checkpoint folder and cut the lineage.

    Used where later steps must see exactly the same rows (for instance ids that depend on
    partition order), and to survive the loss of executors without recomputing a long plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
