"""Session helpers: shared work folders and shipping the numeric kernels to Python workers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tiedmix.functions import kernels

# Kernels are pickled by value so executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(kernels)


def build_session(app_name: str = "tiedmix", master: str | None = None, partitions: int = 8) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
    local-mode session that names none gets a fresh folder of its own; on a cluster a missing
    setting is an error, since a machine-local folder is not visible to the executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="tiedmix-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job's tables."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/tiedmix-runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a named parquet table inside a folder of tables."""
    return os.path.join(root, f"{name}.parquet")
