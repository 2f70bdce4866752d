"""Session helpers: building a session and locating shared output folders.

Jobs that write tables (report results, outboxes, registries, stream state)
put them below one output root.  On a cluster that root must be a shared
folder, so it is taken from the session: ``spark.retailpulse.outputDir`` if
set, else ``retailpulse/by_batch`` below ``spark.checkpoint.dir``.  Only a
local-mode session with neither setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.retailpulse.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# Tables written batch by batch; a change of their layout takes a new folder, so no
# job meets files it cannot merge with.
TABLES_FOLDER = "retailpulse/by_batch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "retailpulse") -> SparkSession:
    """Build a session with the settings the jobs are tuned for.

    Adaptive execution coalesces shuffle partitions and splits skewed join
    partitions at run time; the session time zone is UTC so that wall-clock
    timestamps keep their day when cast for watermarks.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Streams keep the ids they have seen on disk, not in memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A local session without one gets a new temporary folder (tests and
    single-machine runs); a cluster session without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    current = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context_dir
    if current:
        if not context_dir:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder before running retailpulse jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retailpulse-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark).rstrip("/")
    root = f"{base}/{TABLES_FOLDER}"
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def table_path(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), name)
