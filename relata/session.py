"""Spark session settings and shared storage locations.

Every job here is a lazy DataFrame plan; the session only pins the semantics
the jobs rely on (UTC clock, ANSI arithmetic, adaptive execution).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock so calendar days are stable,
# ANSI mode so overflow and bad casts fail loudly, AQE for runtime coalescing
# and skew-join splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # A JSON object with a repeated key keeps its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams keep their keyed state on disk, not in the executors' memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Python workers get long texts in small batches. Each batch is held several
    # times over, in the executor's buffers and in the worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(master: str | None = None, app_name: str = "relata",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings above applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that store results (layouts, snapshots, materialized views, new
    versions of changed tables) write below it, so every executor can read
    them back and they survive executor loss.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs")
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/relata/{label}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/relata/rdd-checkpoints")
