"""Session settings and the shared work folder.

Jobs that write (sinks, checkpoints of streams, versioned tables) put their
files under the folder the cluster names in ``spark.checkpoint.dir``: a shared
file system that survives the loss of any executor.  A job never picks a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every entry point applies; all are runtime SQL settings.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Additional settings for large clusters.  Shuffles start wide and adaptive
# execution merges small partitions towards the advisory size, so a stage
# over 100 TB and one over a few gigabytes both get sensible task sizes;
# streaming state lives in RocksDB (off-heap, spills to local disk, snapshots
# to the checkpoint) instead of the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "tickframe", master: str | None = None, cluster: bool = False) -> SparkSession:
    """Create or fetch a session with the settings above (for scripts).

    ``cluster=True`` adds :data:`CLUSTER_SETTINGS`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**SESSION_SETTINGS, **(CLUSTER_SETTINGS if cluster else {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Read from ``spark.checkpoint.dir`` or from the folder set on the
    SparkContext.  Raises when neither is set: writing jobs need a shared,
    durable location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickframe/{job}/{uuid.uuid4().hex}"
