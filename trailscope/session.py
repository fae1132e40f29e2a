"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Make day boundaries, hours and weekdays UTC, as the audit trail defines them."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key (the last value counts) where they are read as variants."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that keep state or write tables put them under this folder, so that the
    files survive the loss of any executor.  When the session names no folder
    (a local run), a fresh one is created and registered as the
    checkpoint folder.  On a cluster the folder must be set: a folder local to
    the driver's machine is not shared, so the session is refused instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="trailscope-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under :func:`shared_dir`."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/trailscope/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, table: str) -> str:
    """Path of a Parquet table named ``table`` inside ``folder``."""
    return os.path.join(folder, f"{table}.parquet")
