"""Session helpers: a tuned local/cluster session and the shared work folder.

Jobs that write intermediate tables, streaming sinks or checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
shared storage on a cluster, so checkpoints survive the loss of an executor or
of the driver host.  The library never invents a machine-local folder: when the
setting is missing it raises, and callers such as tests set it themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here benefits from.  AQE re-plans joins and partition
# counts from measured shuffle sizes (and splits skewed join partitions); the
# time zone only affects display, since every time bucket in the library is
# computed from epoch seconds.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (deduplication ids, running aggregates) lives in RocksDB
    # off the JVM heap, and each micro-batch checkpoints only its changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app: str = "strata",
                  shuffle_partitions: int | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the live setting of the session's context first (it includes a
    folder set with ``SparkContext.setCheckpointDir``), then the configuration.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call SparkContext.setCheckpointDir) before running jobs "
            "that write tables or checkpoints")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job under the shared checkpoint root.

    Tables and checkpoints of a run live together, so a table is never paired
    with a checkpoint from another run (a reset checkpoint on an old file sink
    silently skips data).
    """
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once: written as Parquet under the shared checkpoint folder
    and read back, so iterative jobs neither recompute their input each round nor
    lose it with an executor, and joins know its size."""
    path = new_run_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
