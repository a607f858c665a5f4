"""Spark session setup for the CLI.

The library works in any session: no result depends on the session's time zone or ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from waypulse.sources import folders

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no usable statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default codegen cache holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed Parquet expands about 4x in a shuffle, so this yields partitions of roughly 256 MB.
_INPUT_BYTES_PER_PARTITION = 64 * 1024 * 1024
_MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName("waypulse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def compute_partition_count(input_bytes: int, cores: int) -> int:
    """Return a shuffle partition count that uses all cores and keeps each partition small enough for one task."""
    return max(cores, min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS))


def tune_shuffle_partitions(spark: SparkSession, data_dir: str | None) -> None:
    """Set the shuffle partition count from the size of ``data_dir``, unless it is already configured.

    Adaptive query execution coalesces small partitions, but does not scale up from Spark's default of 200.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        input_bytes = folders.total_bytes(spark, data_dir) if data_dir else 0
        num_partitions = compute_partition_count(
            input_bytes, spark.sparkContext.defaultParallelism
        )
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
