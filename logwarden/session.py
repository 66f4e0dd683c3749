"""Session settings and the shared folder for job outputs and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    folder is created and recorded in the setting; on a cluster the setting is
    required, since a machine-local folder would not be visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="logwarden-")
    spark.conf.set(CHECKPOINT_KEY, root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/logwarden/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Stores ``df`` as Parquet in the shared folder and returns a DataFrame reading it back.

    The rows are computed once (a checkpoint would compute them twice: once to
    count and once to save), and a lost executor later recomputes from the
    stored table, not from the raw input.
    """
    path = f"{shared_root(df.sparkSession)}/logwarden/cuts/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
