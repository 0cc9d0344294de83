"""Spark session setup, shared scratch storage and lineage truncation that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from gapscout.folders import Folder

# These settings only affect performance, never results.
SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let later batches and restarted streams reuse generated code without recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams keep every update ID in state, since updates may arrive arbitrarily late. RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_JOBS = 16


def session_builder(app_name: str = "gapscout") -> SparkSession.Builder:
    """Return a session builder with this library's tuning. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_CONFIG)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the ``spark.checkpoint.dir`` folder, which must be accessible to every executor.

    It may be left unset only in local mode, which falls back to a temporary folder
    that is deleted when the application exits.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = (
            Folder(spark, tempfile.gettempdir())
            .temporary_child(f"gapscout-{uuid.uuid4().hex}")
            .path
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a folder on shared storage that is deleted when the application exits."""
    return get_shared_folder(spark).temporary_child(f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that repeated reads do not recompute it."""
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet in a scratch folder and read it back.

    Unlike a checkpoint, it is compressed, has a known size, and supports column pruning and predicate pushdown.
    """
    path = (create_scratch_folder(df.sparkSession, prefix) / "rows").path
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_observed_counts(observation: Observation) -> Counter[str]:
    """Return a finished job's observed counts. They default to zero, as Spark reports no metrics for an empty plan."""
    return Counter(observation.get if observation._jo.getRow().size() else {})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
