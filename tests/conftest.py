import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from data_folders import folder


@pytest.fixture(scope="session")
def spark():
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("courtside-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.conf.set("spark.checkpoint.dir", f"{run_dir}/checkpoints")
        session.sparkContext.setCheckpointDir(f"{run_dir}/checkpoints")
    session.conf.set("courtside.work.dir", f"{run_dir}/work")
    yield session


@pytest.fixture(scope="session")
def small():
    return folder("sf0.001")
