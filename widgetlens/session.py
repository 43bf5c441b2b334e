"""Session helpers: the settings every job in this package assumes."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall clock for timestamp_ntz maths, adaptive
# execution for skewed keys and small result stages.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("widgetlens")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A folder for job state and outputs under the cluster's shared checkpoint folder.

    The shared folder is read from ``spark.checkpoint.dir``. A cluster session
    without it is an error; a local session gets a fresh temporary folder, so that
    the same code path works in development.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="widgetlens-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    path = os.path.join(base, name)
    if source is not None:
        # State kept across runs belongs to one input: a job resumed on the same
        # folder finds its state again, a job on another folder starts afresh.
        path = os.path.join(path, "source-" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16])
    return path


def checkpointed(df):
    """Write a DataFrame to the shared checkpoint folder and continue from the written copy.

    Used where one expensive intermediate feeds several branches of a plan: it
    is computed once, its lineage is cut (a lost executor re-reads the files
    instead of recomputing everything before it), and its hash partitioning is
    kept, so joins on the same key need no further shuffle.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(os.path.dirname(work_dir(spark, "rdd")), "rdd"))
    return df.checkpoint(eager=True)
