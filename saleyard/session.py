"""Spark session settings for the sales jobs, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins at
# run time (broadcasting a side only once its real size is known), coalesces
# small shuffle partitions and splits skewed join partitions.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "saleyard",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the job settings applied; ``master`` only for local runs."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
        if master.startswith("local"):
            # Listing a table of many partition folders runs as one task per
            # folder, up to 10,000; on one machine a few dozen list faster.
            b = b.config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
    for k, v in JOB_SETTINGS.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, as the session names it.

    Taken from the context, else from ``spark.checkpoint.dir``.  Only a
    local-mode session (one machine, as in tests) without either setting
    gets a fresh temporary folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="run-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df):
    """Checkpoint ``df`` to the shared folder now, so plans that read it twice compute it once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
