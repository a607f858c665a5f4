"""Log file I/O: read the scheduler's log directory tree and write application text logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.operators.skew import salted_join
from waypulse.sources import folders
from waypulse.sources.datasets import UNLIMITED_FILE_AGE_OPTIONS, empty_table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ORIGIN_COLUMNS = ["job", "component"]
_ORIGIN_NAMES_PATH = "_names/origins.parquet"
_MAX_FOLDER_NAME_LENGTH = 64


def read_log_folder(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read the files under ``root`` whose names match ``pattern`` as ``task_log_files`` rows."""
    files = spark.read.format("binaryFile").load(
        root, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return _to_log_files(files, root)


def stream_log_folder(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``.log`` files under ``root``. Each file is read once, so it must be complete when it appears."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _to_log_files(
        reader.load(root, recursiveFileLookup=True, pathGlobFilter="*.log"), root
    )


def write_text_logs(records: DataFrame, path: str) -> None:
    """Write the ``text`` of formatted records, partitioned by job and component and sorted by time within each file.

    Values that are too long or unsafe for a directory name are sanitized, truncated and suffixed with a hash. The
    ``_names`` lookup table next to the partitions holds the original values.
    """
    name_lookup = (
        records.select(*_ORIGIN_COLUMNS)
        .distinct()
        .select(
            *map(_sanitize_folder_name, _ORIGIN_COLUMNS),
            F.struct(*_ORIGIN_COLUMNS).alias("full"),
        )
    )
    # Rebalance so that a high-volume component is split across several write tasks.
    rebalanced_df = records.select(
        *map(_sanitize_folder_name, _ORIGIN_COLUMNS), "logged_at", "record_id", "text"
    ).hint("rebalance", *_ORIGIN_COLUMNS)
    sorted_df = rebalanced_df.sortWithinPartitions(
        *_ORIGIN_COLUMNS, "logged_at", "record_id"
    ).select(*_ORIGIN_COLUMNS, "text")

    def write(staging_path: str) -> None:
        sorted_df.write.partitionBy(*_ORIGIN_COLUMNS).text(staging_path)
        name_lookup.write.parquet(f"{staging_path}/{_ORIGIN_NAMES_PATH}")

    folders.publish(records.sparkSession, path, write)


def read_text_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_text_logs` output from the ``load=`` directories in ``path`` as ``(job, component, line)``."""
    origin_schema = "job string, component string"
    if not folders.children(spark, path, "load="):
        return empty_table(spark, f"{origin_schema}, line string")
    name_lookup = spark.read.schema(
        f"{origin_schema}, full struct<{origin_schema}>"
    ).parquet(f"{path}/load=*/{_ORIGIN_NAMES_PATH}")
    lines = spark.read.load(path, "text", f"value string, {origin_schema}")
    return salted_join(
        lines, name_lookup.distinct(), _ORIGIN_COLUMNS, ["value"]
    ).selectExpr("`full`.*", "value AS line")


def _sanitize_folder_name(column: str) -> Column:
    sanitized = F.left(
        F.regexp_replace(column, "[^a-z0-9_-]", "_"), F.lit(_MAX_FOLDER_NAME_LENGTH)
    )
    with_hash_suffix = F.concat(
        sanitized, F.lit("~"), F.left(F.sha2(column, 256), F.lit(32))
    )
    return (
        F.when((sanitized == F.col(column)) & (sanitized != ""), sanitized)
        .otherwise(with_hash_suffix)
        .alias(column)
    )


def _to_log_files(files: DataFrame, root: str) -> DataFrame:
    prefix = folders.qualify_path(files.sparkSession, root).rstrip("/") + "/"
    return files.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )
