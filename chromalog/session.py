"""Spark session settings and the shared output folder.

Jobs that persist tables (clean readings, quarantine, batch tables, model
bundles, stream checkpoints) write below one shared root.  On a cluster that
root is the folder the cluster names in ``spark.checkpoint.dir``; a job never
invents a machine-local folder.  Tests and local runs set it when it is unset.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (coalescing
# small shuffles and splitting skewed join partitions at runtime), Arrow for the
# few pandas-backed steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: Whether a query's shuffle files are removed as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app: str = "chromalog",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    # Local mode runs every task in the driver JVM; this only applies when the
    # session starts the JVM.
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, conf[key])
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random sub-folder; the root is its parent.
        return posixpath.dirname(current.rstrip("/"))
    return None


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Keep the cluster's checkpoint folder; set ``default`` only where none is set."""
    root = checkpoint_root(spark)
    if root is None:
        root = default
        if "://" not in root:
            os.makedirs(root, exist_ok=True)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path below the shared output root for a persisted table or model."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or call "
            "ensure_checkpoint_dir) before running jobs that write tables.")
    return posixpath.join(root.rstrip("/"), "chromalog", *parts)


def materialize(df):
    """Cut lineage by writing ``df`` to the shared checkpoint folder (eager).

    Used where one intermediate result feeds several branches of a plan, so the
    upstream work runs once and a lost executor recomputes from the checkpoint,
    not from the raw input.  Nothing reads the shuffle files of that work again, so
    they are removed at once instead of whenever the driver next collects garbage.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        root = checkpoint_root(spark)
        if root is None:
            raise RuntimeError("No checkpoint folder: set spark.checkpoint.dir for this job.")
        spark.sparkContext.setCheckpointDir(root)
    kept = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A plan of its own: ``df`` may run again, and would miss its shuffle files.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, kept)
