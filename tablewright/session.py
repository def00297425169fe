"""Session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only where none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is.
    The fallback (a fresh local folder) is for tests and single-machine runs.
    """
    current = checkpoint_dir(spark)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    path = fallback or tempfile.mkdtemp(prefix="tablewright-ckpt-")
    os.makedirs(path, exist_ok=True)
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A named subfolder of the checkpoint folder for intermediate tables."""
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/" + name


def run_dir(spark: SparkSession, job: str) -> str:
    """A new subfolder of the checkpoint folder for one run of ``job``."""
    import uuid
    return work_dir(spark, f"{job}-{uuid.uuid4().hex}")
