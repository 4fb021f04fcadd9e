"""Spark session settings the library is tuned for, and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of this library benefits from: adaptive execution so
# that joins switch to broadcast only when their measured size allows it,
# skewed shuffle partitions are split, and small ones are coalesced; UTC as
# the session zone so wall-clock timestamps read the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    # Streaming state (deduplication keys, running aggregates) kept in
    # RocksDB: off-heap, spilling to local disk, checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "paddock", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or keep intermediate tables write below it,
    never into a machine-local temporary folder. It must be set by the
    caller (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by "
            "all executors before running this job")
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_reliable_checkpoints(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the cluster's checkpoint root.

    ``spark.checkpoint.dir`` set when the application starts already does
    this; a value set later in the session only reaches the SQL settings,
    so it is handed to the SparkContext here.
    """
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
