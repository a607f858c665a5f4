"""Readers for input tables. A data directory holds each table as a Parquet file or directory ``<name>.parquet``.

A table may be partitioned by its own columns. Partitioning ``provider_responses`` by ``kind`` is worthwhile
because most jobs read one kind at a time.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypulse.sources import folders
from waypulse.sources.schemas import STORED_TABLES, TABLE_SCHEMAS

# By default, a file stream skips new files that are over a week older than the latest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# The store's directory for table versions rewritten by updates or deletes, and the name of each version's first load.
EDITIONS_DIR = "editions"
CARRIED_OVER = "_carried"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def current_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the table's path in the latest store version that contains it, falling back to :func:`table_path`."""
    versions = (
        folders.children(spark, f"{data_dir}/{EDITIONS_DIR}", "version=")
        if table_name in STORED_TABLES
        else []
    )
    paths = (
        table_path(f"{data_dir}/{EDITIONS_DIR}/{version}", table_name)
        for version in reversed(versions)
    )
    return next(
        (path for path in paths if folders.exists(spark, path)),
        table_path(data_dir, table_name),
    )


def literal_path(path: str) -> str:
    """Escape glob metacharacters, since Spark treats paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. Catalyst knows it is empty and optimizes away joins and unions with it."""
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS nothing) WHERE false"
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all Parquet files at or below ``path`` with a declared schema."""
    parsed_schema = StructType.fromDDL(schema)
    if _is_partitioned(spark, path, parsed_schema):
        return spark.read.schema(schema).parquet(path).select(*parsed_schema.names)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def read_files(
    spark: SparkSession, root: str, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read the given files or directories of the table at ``root``, adding each row's source path as ``file``."""
    if not paths:
        return empty_table(spark, f"{schema}, file string")
    parsed_schema = StructType.fromDDL(schema)
    options = (
        {"basePath": root}
        if _is_partitioned(spark, root, parsed_schema)
        else {"recursiveFileLookup": True}
    )
    df = (
        spark.read.schema(parsed_schema)
        .options(**options)
        .parquet(*map(literal_path, paths))
    )
    return df.select(*parsed_schema.names, F.col("_metadata.file_path").alias("file"))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_parquet(
        spark,
        current_table_path(spark, data_dir, table_name),
        TABLE_SCHEMAS[table_name],
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from one data directory, in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's files, oldest first. Each row is emitted once, as originally inserted."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    reader = spark.readStream.schema(schema).options(**UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_partitioned(spark, table_path(data_dir, table_name), schema):
        return reader.parquet(table_path(data_dir, table_name)).select(*schema.names)
    # A file stream rejects the path of a single file, but accepts a glob that matches only that file.
    later_loads_glob = f"{EDITIONS_DIR}/version=*/{table_name}.parquet/load=?????????~[!{CARRIED_OVER[0]}]*"
    return reader.parquet(
        f"{data_dir}/{{{table_name}.parquet,{later_loads_glob}}}",
        recursiveFileLookup=True,
    )


def _is_partitioned(spark: SparkSession, path: str, schema: StructType) -> bool:
    return bool(
        folders.children(spark, path, tuple(f"{column}=" for column in schema.names))
    )
