"""Shared scratch storage accessible to all executors, and utilities for multi-step jobs."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from waypulse.sources import folders

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

T = TypeVar("T")

_intermediate_dir: ContextVar[str | None] = ContextVar("intermediates", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="waypulse-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the shared directory. It is kept until the application ends."""
    return folders.create_temp_dir(spark, get_shared_dir(spark), f"waypulse-{purpose}")


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix to avoid name collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory so that downstream steps survive executor loss.

    Unlike a checkpoint, Parquet is compressed, supports column pruning, and gives Catalyst accurate size statistics.
    The result is read back using ``spark``, which defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = f"{_intermediate_dir.get() or create_scratch_dir(spark, 'step')}/{unique_name('rows')}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``.

    Use instead of :func:`materialize` when row order matters or Parquet may not support the schema.
    """
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the data that :func:`materialize` writes inside the block when the block exits.

    Long-running streaming queries need this to keep intermediate files from accumulating.
    """
    with folders.staging(spark, get_shared_dir(spark)) as staging_dir:
        token = _intermediate_dir.set(staging_dir)
        try:
            yield
        finally:
            _intermediate_dir.reset(token)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the total input size of ``df``, or ``sys.maxsize`` for a stream (unbounded)."""
    if df.isStreaming:
        return sys.maxsize
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's maximum shuffle partition count, before AQE coalesces small partitions."""
    conf = df.sparkSession.conf
    aqe_initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(conf.get("spark.sql.shuffle.partitions")), int(aqe_initial_partitions or 1)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
