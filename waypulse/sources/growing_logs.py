"""A streaming source that tails log files across appends, rotation and truncation.

Spark's built-in file streams read each file once. Here a :class:`FileCursor` tracks each file's identity and the end
of its last complete line. Planning reads only the head and tail of changed files. Tasks seek to the appended bytes,
and large byte ranges are split across several tasks.
"""

import hashlib
import os
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from waypulse.sources import folders

LOG_SUFFIX = ".log"
BYTES_PER_TASK = 32 * 1024 * 1024

LINE_SCHEMA = """
    file_path string, known_as string, is_rotated boolean, piece_start bigint, modified_at timestamp,
    line_in_piece int, end_offset bigint, raw binary"""
_FINGERPRINT_BYTES = 1024
_READ_BYTES = 4 * 1024 * 1024
# Memory overhead per chunk of lines, excluding its text.
_BYTES_PER_CHUNK = 1024
# Opening a file costs a task about as much as reading this many bytes.
FILE_OPEN_COST_BYTES = 128 * 1024
_PLANNING_THREADS = 16
_LINE_FEED = ord("\n")


class FileCursor(NamedTuple):
    """The byte ``position`` after a file's last complete line, with a ``fingerprint`` that identifies the file.

    The fingerprint hashes the first bytes and those just before ``position``. ``inode`` is None where unsupported.
    """

    position: int
    fingerprint: str
    inode: int | None
    modified_us: int


class FileSplit(NamedTuple):
    """The lines that start in the byte range ``[start, end)`` of the file identified by the cursor ``mark``.

    ``known_as`` is the path its earlier lines were read under, or None if the file is read from the beginning. If
    ``is_rotated`` is set, the file was rotated away from ``file_path`` and the split covers its unread tail.
    """

    file_path: str
    known_as: str | None
    is_rotated: bool
    mark: FileCursor
    start: int
    end: int


def stream_growing_logs(
    spark: SparkSession, root: str, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Stream each line of the ``.log`` files under ``root`` as ``raw`` bytes once its line feed is written.

    The other columns give the line's :class:`FileSplit`, its 1-based number in that split, and its ``end_offset``.
    ``root`` must be accessible to Arrow on all executors: a shared mount, HDFS or an object store.

    Each stream offset holds the cursors of all files, so this suits up to a few thousand files. Beyond that, use
    :mod:`waypulse.sources.log_changes`, which plans on the executors and keeps the cursors in a table.
    """
    spark.dataSource.register(LogTailDataSource)
    reader = spark.readStream.format(LogTailDataSource.name())
    return reader.load(
        root=folders.qualify_path(spark, root), bytes_per_task=bytes_per_task
    )


class LogTree:
    """The log files under ``root``, addressed by relative path."""

    def __init__(self, root: str) -> None:
        scheme, _, location = root.partition(":")
        if scheme == "file":
            self.system = fs.LocalFileSystem()
            directory = "/" + location.lstrip("/")
        else:
            self.system, directory = fs.FileSystem.from_uri(
                f"{'s3' if scheme == 's3a' else scheme}:{location}"
            )
        self.prefix = directory.rstrip("/") + "/"
        self._marks_by_status = {}

    def entries(self, directory: str) -> Iterator[tuple[str, str | None]]:
        """Yield ``(path, None)`` per subdirectory and ``(path, status)`` per log file. The status changes with the file."""
        if self.system.type_name != "local":
            selector = fs.FileSelector(
                (self.prefix + directory).rstrip("/"), allow_not_found=True
            )
            for entry in self.system.get_file_info(selector):
                if not entry.is_file or entry.path.endswith(LOG_SUFFIX):
                    status = f"{entry.size} {entry.mtime_ns}" if entry.is_file else None
                    yield entry.path.removeprefix(self.prefix), status
            return
        with suppress(FileNotFoundError), os.scandir(
            self.prefix + directory
        ) as listing:
            for entry in listing:
                with suppress(FileNotFoundError):
                    if entry.is_dir():
                        yield entry.path.removeprefix(self.prefix), None
                    elif entry.name.endswith(LOG_SUFFIX) and entry.is_file():
                        stat = entry.stat()
                        yield entry.path.removeprefix(
                            self.prefix
                        ), f"{stat.st_size} {stat.st_mtime_ns} {stat.st_ino}"

    def mark(self, name: str) -> FileCursor | None:
        """Return a file's cursor, or None if the file is missing or has no complete line."""
        file_info = self.system.get_file_info(self.prefix + name)
        return self._mark(file_info) if file_info.is_file else None

    def marks(self) -> dict[str, FileCursor]:
        """Return the cursor of every file with a complete line. Files whose status is unchanged are not reopened."""
        files = [
            file
            for file in self._files("", recursive=True)
            if file.path.endswith(LOG_SUFFIX)
        ]
        statuses = [
            (file.path, file.size, file.mtime_ns, self._inode(file.path))
            for file in files
        ]
        with ThreadPoolExecutor(_PLANNING_THREADS) as pool:
            cursors = pool.map(
                lambda file, status: self._marks_by_status.get(status)
                or self._mark(file),
                files,
                statuses,
            )
            self._marks_by_status = {
                status: cursor for status, cursor in zip(statuses, cursors) if cursor
            }
        return {
            status[0].removeprefix(self.prefix): cursor
            for status, cursor in self._marks_by_status.items()
        }

    def pieces(
        self, old_cursors: dict[str, FileCursor], new_cursors: dict[str, FileCursor]
    ) -> list[FileSplit]:
        """Return the splits covering the data appended between two sets of cursors."""
        by_inode = {
            cursor.inode: (name, cursor)
            for name, cursor in old_cursors.items()
            if cursor.inode is not None
        }

        def plan_splits(name: str) -> list[FileSplit]:
            new_cursor = new_cursors.get(name)
            return self.gains(
                name,
                old_cursors.get(name),
                new_cursor,
                by_inode.get(new_cursor.inode) if new_cursor else None,
            )

        with ThreadPoolExecutor(_PLANNING_THREADS) as pool:
            return list(
                chain.from_iterable(
                    pool.map(
                        plan_splits, sorted(old_cursors.keys() | new_cursors.keys())
                    )
                )
            )

    def gains(
        self,
        name: str,
        old_cursor: FileCursor | None,
        new_cursor: FileCursor | None,
        inode_match: tuple[str, FileCursor] | None,
    ) -> list[FileSplit]:
        """Return one path's splits between two cursors. ``inode_match`` is the new inode's previous path and cursor."""
        is_same_inode = bool(
            old_cursor and new_cursor and old_cursor.inode == new_cursor.inode
        )
        if is_same_inode and old_cursor.fingerprint == new_cursor.fingerprint:
            return []
        previous_name, resume_cursor = (
            inode_match if inode_match and not is_same_inode else (name, old_cursor)
        )
        can_resume = bool(
            new_cursor
            and resume_cursor
            and self._bears(name, new_cursor, resume_cursor)
        )
        rotated_splits = (
            self._rest_of_rotated(name, old_cursor)
            if old_cursor and not (is_same_inode and can_resume)
            else []
        )
        # A new file may start with the same bytes as the file it replaces.
        if not can_resume or rotated_splits and previous_name == name:
            previous_name = None
        start = resume_cursor.position if previous_name else 0
        return rotated_splits + (
            [
                FileSplit(
                    name, previous_name, False, new_cursor, start, new_cursor.position
                )
            ]
            if new_cursor
            else []
        )

    def read(self, splits: Iterable[FileSplit]) -> Iterator[pa.RecordBatch]:
        """Read the splits as :data:`LINE_SCHEMA` batches of a few megabytes each.

        Each split starts with a sentinel line 0 with null bytes, so a renamed file is reported even without new lines.
        """
        chunks = []
        buffered_bytes = 0
        null_line = pa.nulls(1, pa.binary())
        for split in splits:
            line_count = 0
            for end_offsets, raw in chain(
                [(np.array([split.start]), null_line)], self.lines(split)
            ):
                chunks.append(
                    (
                        split,
                        np.arange(
                            line_count,
                            line_count := line_count + len(raw),
                            dtype=np.int32,
                        ),
                        end_offsets,
                        raw,
                    )
                )
                buffered_bytes += (
                    raw.get_total_buffer_size()
                    + len(raw) * 2 * len(split.file_path)
                    + _BYTES_PER_CHUNK
                )
                if buffered_bytes >= _READ_BYTES:
                    yield _to_record_batch(chunks)
                    chunks, buffered_bytes = [], 0
        if chunks:
            yield _to_record_batch(chunks)

    def lines(self, split: FileSplit) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the end offsets and bytes of a split's lines, a few megabytes at a time, if its file still exists."""
        for file in self._open_by_mark(split.file_path, split.mark):
            # Start one byte early and skip through the first line feed: that line belongs to an earlier split.
            offset = max(split.start - 1, 0)
            pending = b""
            lines_to_skip = int(split.start > 0)
            while offset < split.end:
                read_offset = offset + len(pending)
                read_size = max(min(_READ_BYTES, split.end - read_offset), len(pending))
                if not (
                    data := file.read_at(
                        min(read_size, split.mark.position - read_offset), read_offset
                    )
                ):
                    break
                pending += data
                line_ends = (
                    np.flatnonzero(np.frombuffer(pending, np.uint8) == _LINE_FEED) + 1
                )
                if len(line_ends):
                    boundaries = np.r_[
                        0,
                        line_ends[: np.searchsorted(line_ends, split.end - offset) + 1],
                    ].astype(np.int32)[lines_to_skip:]
                    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(pending)]
                    yield offset + boundaries[1:].astype(
                        np.int64
                    ), pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
                    offset = offset + int(boundaries[-1])
                    pending = pending[boundaries[-1] :]
                    lines_to_skip = 0

    def _mark(self, file_info: fs.FileInfo) -> FileCursor | None:
        with suppress(FileNotFoundError), self.system.open_input_file(
            file_info.path
        ) as file:
            end, read_size = file.size(), _FINGERPRINT_BYTES
            while end:
                start = max(end - read_size, 0)
                if (last_newline := file.read_at(end - start, start).rfind(b"\n")) >= 0:
                    position, inode = start + last_newline + 1, self._inode(
                        file_info.path
                    )
                    return FileCursor(
                        position,
                        _fingerprint(file, position),
                        inode,
                        file_info.mtime_ns // 1000,
                    )
                end, read_size = start, min(2 * read_size, _READ_BYTES)
        return None

    def _bears(self, name: str, mark: FileCursor, old_cursor: FileCursor) -> bool:
        """Return whether the file identified by ``mark`` is a continuation of the one identified by ``old_cursor``."""
        files = (
            self._open_by_mark(name, mark)
            if old_cursor.position <= mark.position
            else ()
        )
        return any(
            [
                _fingerprint(file, old_cursor.position) == old_cursor.fingerprint
                for file in files
            ]
        )

    def _rest_of_rotated(self, name: str, mark: FileCursor) -> list[FileSplit]:
        for sibling in self._rotated(name):
            with suppress(FileNotFoundError), self.system.open_input_file(
                sibling.path
            ) as file:
                if _fingerprint(file, mark.position) == mark.fingerprint and (
                    end_cursor := self._mark(sibling)
                ):
                    return [
                        FileSplit(
                            name,
                            name,
                            True,
                            end_cursor,
                            mark.position,
                            end_cursor.position,
                        )
                    ]
        return []

    def _open_by_mark(self, name: str, mark: FileCursor) -> Iterator[pa.NativeFile]:
        """Open and yield the file identified by ``mark``, if any. It may have been rotated since the cursor was taken."""

        def iter_candidate_paths() -> Iterator[str]:
            yield self.prefix + name
            yield from (sibling.path for sibling in self._rotated(name))

        for path in iter_candidate_paths():
            with suppress(FileNotFoundError), self.system.open_input_file(path) as file:
                if _fingerprint(file, mark.position) == mark.fingerprint:
                    yield file
                    return

    def _rotated(self, name: str) -> list[fs.FileInfo]:
        """List the rotated files: siblings prefixed with ``name``, such as ``task.log.1``, that are not tailed."""
        siblings = self._files(name.rpartition("/")[0], recursive=False)
        candidates = (
            sibling
            for sibling in siblings
            if sibling.path.startswith(self.prefix + name)
        )
        return [
            sibling for sibling in candidates if not sibling.path.endswith(LOG_SUFFIX)
        ]

    def _files(self, directory: str, recursive: bool) -> list[fs.FileInfo]:
        selector = fs.FileSelector(
            (self.prefix + directory).rstrip("/"),
            allow_not_found=True,
            recursive=recursive,
        )
        return sorted(
            filter(attrgetter("is_file"), self.system.get_file_info(selector)),
            key=attrgetter("path"),
        )

    def _inode(self, path: str) -> int | None:
        with suppress(FileNotFoundError):
            return os.stat(path).st_ino if self.system.type_name == "local" else None
        return None


class LogTailDataSource(DataSource):
    """The Python data source used by :func:`stream_growing_logs`."""

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return LINE_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _LogTailReader(
            LogTree(self.options["root"]), int(self.options["bytes_per_task"])
        )


class _LogTailReader(DataSourceStreamReader):
    def __init__(self, tree: LogTree, bytes_per_task: int) -> None:
        self._tree = tree
        self._bytes_per_task = bytes_per_task

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self._tree.marks()

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        old_cursors, new_cursors = (
            {name: FileCursor(*cursor) for name, cursor in offset.items()}
            for offset in (start, end)
        )
        tasks, task_bytes = [[]], 0
        for split in self._tree.pieces(old_cursors, new_cursors):
            for range_start in range(
                split.start, max(split.end, split.start + 1), self._bytes_per_task
            ):
                if task_bytes >= self._bytes_per_task:
                    tasks.append([])
                    task_bytes = 0
                tasks[-1].append(
                    split._replace(
                        start=range_start,
                        end=min(range_start + self._bytes_per_task, split.end),
                    )
                )
                task_bytes += tasks[-1][-1].end - range_start + FILE_OPEN_COST_BYTES
        return [
            InputPartition(
                [(*split[:3], tuple(split.mark), *split[4:]) for split in task]
            )
            for task in tasks
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self._tree.read(
            FileSplit(*file_fields, FileCursor(*cursor), start, end)
            for *file_fields, cursor, start, end in partition.value
        )


def _to_record_batch(
    chunks: list[tuple[FileSplit, np.ndarray, np.ndarray, pa.Array]],
) -> pa.RecordBatch:
    """Combine chunks of lines into one batch, since building a batch costs more than reading a small file."""
    splits, line_numbers, end_offsets, raw = zip(*chunks)
    file_path, known_as, is_rotated, cursors, start, _ = zip(*splits)
    split_columns = [
        pa.array(file_path, pa.string()),
        pa.array(known_as, pa.string()),
        pa.array(is_rotated, pa.bool_()),
        pa.array(start, pa.int64()),
        pa.array([cursor.modified_us for cursor in cursors], pa.timestamp("us", "UTC")),
    ]
    chunk_indices = np.repeat(np.arange(len(raw)), list(map(len, raw)))
    line_columns = [
        np.concatenate(line_numbers),
        np.concatenate(end_offsets),
        pa.concat_arrays(raw),
    ]
    column_names = [field.split()[0] for field in LINE_SCHEMA.split(",")]
    return pa.record_batch(
        [*(values.take(chunk_indices) for values in split_columns), *line_columns],
        column_names,
    )


def _fingerprint(file: pa.NativeFile, position: int) -> str | None:
    if file.size() < position:
        return None
    size = min(position, _FINGERPRINT_BYTES)
    head_and_tail = file.read_at(size, 0) + file.read_at(size, position - size)
    return hashlib.blake2b(
        head_and_tail + str(position).encode(), digest_size=12
    ).hexdigest()
