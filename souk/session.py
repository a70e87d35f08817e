"""Spark session settings and the shared work folder.

Reports need nothing special from the session. The settings below are what a
large run wants: adaptive execution (partition coalescing, skew-join
splitting), UTC session time, and no Spark UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffled ids compress to a small part of what a join needs to sort them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (de-duplication keys, running aggregates) on local disk
    # through RocksDB rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch saves its changes to the state, not all of it.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys in the state would look up every key once more as it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(master: str | None = None, app_name: str = "souk",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Other session settings for the jobs that start inside the ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def bound_task_size(spark: SparkSession) -> None:
    """Make tasks that read shuffled rows small, unless the session has a size of its own.

    Reports run after the function that describes them returns, so the setting stays.
    """
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, RECOMMENDED_CONF[key])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh folder of its own, which
    is then recorded in the session so every job of the run shares it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="souk-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared work folder and read back, cutting its lineage.

    Used for intermediate results that are read more than once, so they are
    neither recomputed nor held in executor memory, and survive the loss of
    executors.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    For intermediate rows that are read more than once: they are not computed
    again and a lost executor takes none of them with it.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
