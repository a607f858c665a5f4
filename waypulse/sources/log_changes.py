"""Incremental reads of the log files under a directory from their stored cursors, for any number of files.

Executors list, fingerprint and read the files, and joins detect the changes. No file path is collected to the driver.
``root`` is a fully qualified path accessible to Arrow on all executors: a shared mount, HDFS or an object store.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waypulse.sources.growing_logs import (
    LINE_SCHEMA,
    FILE_OPEN_COST_BYTES,
    LogTree,
    FileCursor,
    FileSplit,
)
from waypulse.workspace import materialize, get_shuffle_partitions

_CURSOR_TYPE = "struct<position: bigint, fingerprint: string, inode: decimal(20, 0), modified_us: bigint>"
TRACKED_FILE_SCHEMA = f"file_path string, status string, mark {_CURSOR_TYPE}"
CHANGED_FILE_SCHEMA = f"""{TRACKED_FILE_SCHEMA}, pieces array<struct<
    file_path: string, known_as: string, is_rotated: boolean, mark: {_CURSOR_TYPE}, start: bigint, end: bigint>>"""

# After listing this many entries under one directory, a task leaves the unvisited subdirectories to other tasks.
_ENTRIES_PER_WALK = 1000
_ROWS_PER_BATCH = 5000


def list_logs(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(file_path, status)`` for each log file under ``root``."""

    def walk_directory(tree: LogTree, row: dict) -> Iterator[tuple]:
        dir_stack, entry_count = [row["file_path"]], 0
        while dir_stack and entry_count < _ENTRIES_PER_WALK:
            for path, status in tree.entries(dir_stack.pop()):
                if (
                    entry_count := entry_count + 1
                ) < _ENTRIES_PER_WALK and status is None:
                    dir_stack.append(path)
                else:
                    yield path, status
        yield from ((path, None) for path in dir_stack)

    pending_dirs = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    listings = []
    while True:
        listings.append(
            materialize(
                _map_paths(
                    pending_dirs,
                    root,
                    walk_directory,
                    "file_path string, status string",
                )
            )
        )
        if (pending_dirs := listings[-1].where(F.isnull("status"))).isEmpty():
            return reduce(DataFrame.union, listings).where(F.isnotnull("status"))
        pending_dirs = _repartition_paths(pending_dirs)


def find_changed_logs(
    tracked_files: DataFrame, root: str, trust_status: bool
) -> DataFrame:
    """Return a :data:`CHANGED_FILE_SCHEMA` row per path that differs from ``tracked_files`` (:data:`TRACKED_FILE_SCHEMA`).

    Deleted files have a null status. With ``trust_status``, files whose status is unchanged are not opened.
    """

    def refresh_cursor(tree: LogTree, row: dict) -> Iterator[tuple]:
        old_cursor = _parse_cursor(row["old"])
        new_cursor = tree.mark(row["file_path"]) if row["status"] else None
        if (row["status"], new_cursor) != (row["old_status"], old_cursor):
            yield row["file_path"], row["status"], new_cursor, old_cursor

    def plan_splits(tree: LogTree, row: dict) -> Iterator[tuple]:
        path = row["file_path"]
        new_cursor = _parse_cursor(row["mark"])
        inode_match = row["holder"]
        inode_match = inode_match and (
            inode_match["file_path"],
            _parse_cursor(inode_match["mark"]),
        )
        yield path, row["status"], new_cursor, tree.gains(
            path, _parse_cursor(row["old"]), new_cursor, inode_match
        )

    # Force a sort-merge join: paths compress so well that Spark would try to broadcast millions of them.
    previous_state = tracked_files.selectExpr(
        "file_path", "status AS old_status", "mark AS old"
    ).hint("merge")
    files = list_logs(tracked_files.sparkSession, root).join(
        previous_state, "file_path", "full"
    )
    candidates = files.where("NOT status <=> old_status") if trust_status else files
    changed_files = materialize(
        _map_paths(
            _repartition_paths(candidates),
            root,
            refresh_cursor,
            f"{TRACKED_FILE_SCHEMA}, old {_CURSOR_TYPE}",
        )
    )
    tracked_by_inode = tracked_files.groupBy(F.col("mark.inode")).agg(
        F.max(F.struct("file_path", "mark")).alias("holder")
    )
    may_have_moved = F.expr("mark.inode IS NOT NULL AND NOT mark.inode <=> old.inode")
    move_candidates = (
        changed_files.where(may_have_moved)
        .select("*", "mark.inode")
        .join(tracked_by_inode.hint("merge"), "inode", "left")
    )
    files_to_plan = move_candidates.unionByName(
        changed_files.where(~may_have_moved), allowMissingColumns=True
    )
    return _map_paths(
        _repartition_paths(files_to_plan), root, plan_splits, CHANGED_FILE_SCHEMA
    )


def read_appended_lines(
    changed_files: DataFrame, root: str, bytes_per_task: int
) -> DataFrame:
    """Read the splits returned by :func:`find_changed_logs` as :data:`LINE_SCHEMA` rows, like the streaming source."""

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return LogTree(root).read(
            FileSplit(**row | {"mark": _parse_cursor(row["mark"])})
            for row in _iter_rows(batches)
        )

    start_offsets = F.expr(
        f"explode(sequence(start, greatest(`end` - 1, start), {bytes_per_task}L))"
    )
    splits = changed_files.select(F.inline("pieces")).withColumn("start", start_offsets)
    splits = splits.withColumn("end", F.least(F.col("start") + bytes_per_task, "end"))
    num_splits, total_bytes = splits.selectExpr(
        "count(*)", "coalesce(sum(`end` - start), 0)"
    ).first()
    num_tasks = math.ceil(
        total_bytes / bytes_per_task
        + min(
            num_splits * FILE_OPEN_COST_BYTES / bytes_per_task,
            get_shuffle_partitions(splits),
        )
    )
    return splits.repartition(
        max(min(num_tasks, num_splits), 1), "file_path", "start"
    ).mapInArrow(read_splits, LINE_SCHEMA)


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Use a fixed partition count to prevent coalescing by size: path rows are tiny, but opening each path is slow."""
    return paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, F.xxhash64("file_path")
    )


def _map_paths(
    paths: DataFrame,
    root: str,
    map_row: Callable[[LogTree, dict], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = LogTree(root)
        results = chain.from_iterable(map_row(tree, row) for row in _iter_rows(batches))
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, arrow_type))

    return paths.mapInArrow(map_partition, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _parse_cursor(fields: dict | None) -> FileCursor | None:
    return FileCursor(**fields) if fields else None
