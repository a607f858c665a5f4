"""Tests for tailing log files through appends, rotation and truncation. All log lines are synthetic."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from tests.support import failing_append, collect_rows
from waypulse.sources import growing_logs
from waypulse.sources.growing_logs import LogTailDataSource
from waypulse.streaming.log_tail import catch_up, tail_log_folder, tailed_entry_table

TASK_PATH = (
    "dag_id=d/run_id=manual 12:00+05:30 100%/task_id=t/map_index=3/attempt=2.log"
)


class LogSourceDriver:
    """Test harness that calls the stream reader the way Spark does, without a Spark session."""

    def __init__(self, root: Path, bytes_per_task: int = 1000):
        self.reader = LogTailDataSource(
            {"root": f"file:{root}", "bytes_per_task": bytes_per_task}
        ).streamReader(None)
        self.offset = self.reader.initialOffset()

    def plan(self) -> list:
        start, self.offset = self.offset, self.reader.latestOffset()
        return self.reader.partitions(start, self.offset)

    def read(self, partitions: list | None = None) -> list[bytes]:
        batches = (
            batch
            for partition in partitions or self.plan()
            for batch in self.reader.read(partition)
        )
        return [
            raw for batch in batches for raw in batch["raw"].drop_null().to_pylist()
        ]


def append(path: Path, content: bytes) -> None:
    with path.open("ab") as file:
        file.write(content)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\n\r", max_size=30), max_size=5),
    st.integers(1, 12),
    st.integers(1, 12),
)
def test_lines_are_read_intact_exactly_once_for_any_chunk_size(
    tmp_path_factory, writes, bytes_per_task, bytes_per_read
):
    root = tmp_path_factory.mktemp("logs")
    driver = LogSourceDriver(root, bytes_per_task)
    actual = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(growing_logs, "_READ_BYTES", bytes_per_read)
        for text in writes:
            append(root / "a.log", text.encode())
            actual += driver.read()
    assert actual == [
        line + b"\n" for line in "".join(writes).encode().split(b"\n")[:-1]
    ]


def test_micro_batch_reads_only_new_bytes_and_skips_unchanged_files(tmp_path):
    class SpyFileSystem(fs.LocalFileSystem):
        def open_input_file(self, path):
            opened_files.append(Path(path).name)
            return super().open_input_file(path)

    def get_bytes_read():
        return int(Path("/proc/self/io").read_text().split()[1])

    for name in ("grown.log", "quiet.log"):
        append(tmp_path / name, b"an old line\n" * 500_000)
    driver = LogSourceDriver(tmp_path, 1_000_000)
    opened_files = []
    partitions = driver.plan()
    assert len(partitions) == 12 and len(driver.read(partitions)) == 1_000_000
    driver.reader._tree.system = SpyFileSystem()
    append(tmp_path / "grown.log", b"a new line\n")
    bytes_before = get_bytes_read()
    assert driver.read() == [b"a new line\n"]
    assert get_bytes_read() - bytes_before < 20_000 and set(opened_files) == {
        "grown.log"
    }


@pytest.mark.parametrize(
    "content", [b"new\n", b"new first\n", b"new first\nnew second line\n"]
)
@pytest.mark.parametrize("in_place", [False, True])
def test_replaced_file_is_read_from_start_regardless_of_size(
    tmp_path, content, in_place
):
    path = tmp_path / "a.log"
    driver = LogSourceDriver(tmp_path)
    path.write_bytes(b"old first\n")
    driver.read()
    append(path, b"just before\n")
    if in_place:
        (tmp_path / "a.log.1").write_bytes(path.read_bytes())
    else:
        path.rename(tmp_path / "a.log.1")
    path.write_bytes(content)
    # Simulate a restart: the new reader has no state other than the last offset.
    driver.reader = LogSourceDriver(tmp_path).reader
    assert driver.read() == [b"just before\n", *content.splitlines(keepends=True)]
    assert driver.read() == []


def test_file_with_same_prefix_restarts_after_rotation_but_resumes_after_sync(tmp_path):
    path = tmp_path / "a.log"
    driver = LogSourceDriver(tmp_path)
    path.write_bytes(b"banner\n")
    driver.read()
    path.rename(tmp_path / "a.log.1")
    path.write_bytes(b"banner\none\n")
    assert driver.read() == [b"banner\n", b"one\n"]
    (tmp_path / "incoming").write_bytes(b"banner\none\ntwo\n")
    (tmp_path / "incoming").replace(path)
    assert driver.read() == [b"two\n"]


def test_finds_file_rotated_between_planning_and_reading(tmp_path):
    path = tmp_path / "a.log"
    driver = LogSourceDriver(tmp_path)
    path.write_bytes(b"one\n")
    partitions = driver.plan()
    append(path, b"two\n")
    path.rename(tmp_path / "a.log.2025-04-13")
    assert driver.read(partitions) == [b"one\n"] and driver.read() == [b"two\n"]


def test_tailing_handles_partial_writes_restarts_renames_and_truncation(
    spark, tmp_path, output
):
    root = str(tmp_path / "logs")
    path = tmp_path / "logs" / TASK_PATH
    path.parent.mkdir(parents=True)
    content = (
        "[2025-04-13T12:00:00.000+0000] {t} INFO - a\r\né\n\nb\nunfinished".encode()
    )

    # The first write ends inside a CRLF and the second inside a multibyte character.
    append(path, content[:44])
    catch_up(spark, root, output)
    append(path, content[44:46])
    with failing_append("log_entries", after_writing=True):
        catch_up(spark, root, output)
    append(path, content[46:])
    catch_up(spark, root, output, bytes_per_task=2)
    path = path.rename(path.with_name("attempt=3.log"))
    catch_up(spark, root, output)
    append(path, b"\n")
    path.with_suffix(".log.1").write_bytes(path.read_bytes())
    path.write_bytes(b"anew\n")
    query = tail_log_folder(spark, root, output, "1 minute")
    while not query.lastProgress and not query.awaitTermination(0.1):
        pass
    query.stop()

    entries_df = tailed_entry_table(spark, output).read()
    assert collect_rows(
        entries_df, "attempt", "line_no", "end_offset", "log_level", "line"
    ) == [
        (2, 1, 45, "INFO", "a"),
        (2, 2, 48, None, "é"),
        (2, 3, 49, None, ""),
        (2, 4, 51, None, "b"),
        (3, 1, 5, None, "anew"),
        (3, 5, 62, None, "unfinished"),
    ]
    assert (
        collect_rows(entries_df, "header")[-1] == (content[:42].decode(),)
        and len(set(collect_rows(entries_df, "entry_id"))) == 6
    )


def test_tails_wide_directory_tree_without_storing_paths_in_checkpoint(
    spark, tmp_path, output
):
    names = [
        f"dag_id={run_id % 2}/run_id={run_id}/attempt=1.log" for run_id in range(1500)
    ]
    for name in names:
        (tmp_path / "logs" / name).parent.mkdir(parents=True)
        (tmp_path / "logs" / name).write_text(f"{name}\n")
    catch_up(spark, str(tmp_path / "logs"), output)
    assert collect_rows(
        tailed_entry_table(spark, output).read(), "file_path", "line"
    ) == sorted(zip(names, names))
    assert (
        sum(
            path.stat().st_size
            for path in Path(output, "_checkpoints").rglob("*")
            if path.is_file()
        )
        < 10_000
    )


def test_resumes_from_stored_offset_and_writes_nothing_when_idle(
    spark, tmp_path, output
):
    path = tmp_path / "logs" / "a.log"
    path.parent.mkdir()
    for content in (b"one\ntw", b"", b"o\n"):
        append(path, content)
        catch_up(spark, str(path.parent), output)
    positions_df = spark.read.parquet(f"{output}/log_positions.parquet").select(
        "file_path", "mark.position", "lines"
    )
    assert collect_rows(positions_df) == [("a.log", 4, 1), ("a.log", 8, 2)]
    assert collect_rows(
        tailed_entry_table(spark, output).read(), "line_no", "line"
    ) == [(1, "one"), (2, "two")]


def test_rejects_legacy_checkpoint_layout(spark, tmp_path, output):
    Path(output, "_checkpoints", "followed_logs").mkdir(parents=True)
    with pytest.raises(ValueError, match="earlier layout"):
        catch_up(spark, str(tmp_path / "logs"), output)
