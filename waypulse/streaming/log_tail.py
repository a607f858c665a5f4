"""Tail the scheduler's log files while they are still being written."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waypulse.operators.task_logs import (
    TASK_ENTRY_SCHEMA,
    to_log_entries,
    parse_lines,
    with_task_labels,
)
from waypulse.sources import folders
from waypulse.sources.datasets import table_path
from waypulse.sources.growing_logs import BYTES_PER_TASK
from waypulse.sources.log_changes import (
    CHANGED_FILE_SCHEMA,
    TRACKED_FILE_SCHEMA,
    find_changed_logs,
    read_appended_lines,
)
from waypulse.sources.log_store import LogTable, log_table
from waypulse.sources.tables import KeyedTable, Table
from waypulse.streaming.runner import start_stream, ticks
from waypulse.workspace import materialize

_FILE_KEY = ["file_path", "is_rotated"]
_SPLIT_KEY = [*_FILE_KEY, "piece_start"]


def tailed_entry_table(spark: SparkSession, location: str) -> LogTable:
    """Return the ``log_entries`` table of tailed lines.

    ``header`` is the prefix that preceded ``line`` in the file, and ``end_offset`` is the byte offset after its newline.
    """
    return log_table(
        spark, location, f"{TASK_ENTRY_SCHEMA}, header string, end_offset bigint"
    )


def tail_log_folder(
    spark: SparkSession,
    root: str,
    location: str,
    every: str | None = None,
    bytes_per_task: int = BYTES_PER_TASK,
) -> StreamingQuery:
    """Stream lines appended to the ``.log`` files under ``root`` into :func:`tailed_entry_table`, exactly once.

    A line is ingested only after its newline is written. A replaced or truncated file is read and numbered from the
    beginning. If it was rotated to a name such as ``task.log.1``, its remaining lines are read from the rotated file.

    Each file's offset and line count are stored in a table at ``location``. Each micro-batch persists its read plan
    before reading, so an interrupted batch reads the same data on replay.
    """
    if folders.exists(spark, f"{location}/_checkpoints/followed_logs"):
        raise ValueError(
            f"{location} keeps its positions in an earlier layout; going on would store each line again"
        )
    root, entries = (
        folders.qualify_path(spark, root),
        tailed_entry_table(spark, location).held(),
    )
    read_plans = Table(
        spark, table_path(location, "log_passes"), CHANGED_FILE_SCHEMA
    ).held()
    position_log = Table(
        spark,
        table_path(location, "log_positions"),
        f"{TRACKED_FILE_SCHEMA}, lines bigint, is_listed boolean",
    )
    positions, has_listed_files = (
        KeyedTable(position_log.held(), ["file_path"], alive="is_listed"),
        False,
    )

    def process_batch(tick: DataFrame, load_id: str) -> None:
        nonlocal has_listed_files
        if not (
            plan_loads := [
                name for name in read_plans.loads() if name.endswith(f"~{load_id}")
            ]
        ):
            plan_loads, has_listed_files = (
                read_plans.append(
                    find_changed_logs(positions.read(), root, has_listed_files), load_id
                ),
                True,
            )
        if not plan_loads:
            return
        changed_files = read_plans.read_loads(plan_loads)
        raw_lines = materialize(
            read_appended_lines(changed_files, root, bytes_per_task)
        )
        splits = materialize(_with_prior_line_counts(raw_lines, positions))
        entries.append(
            to_log_entries(_parse_tailed_lines(raw_lines, splits)),
            load_id,
            number_by=[*_FILE_KEY, "end_offset"],
        )
        total_lines = F.max(F.col("earlier") + F.col("gained")).alias("lines")
        new_counts = (
            splits.filter("NOT is_rotated").groupBy("file_path").agg(total_lines)
        )
        prior_counts = positions.read().selectExpr("file_path", "lines AS lines_before")
        files = changed_files.join(new_counts.hint("merge"), "file_path", "left").join(
            prior_counts.hint("merge"), "file_path", "left"
        )
        updated_columns = {
            "lines": F.coalesce("lines", "lines_before"),
            "is_listed": F.isnotnull("status"),
        }
        positions.upsert(files.withColumns(updated_columns), load_id)

    return start_stream(ticks(spark), process_batch, location, "log_passes", every)


def catch_up(
    spark: SparkSession, root: str, location: str, bytes_per_task: int = BYTES_PER_TASK
) -> None:
    """Run :func:`tail_log_folder` until all currently complete lines are stored."""
    has_listed_files = False
    while not has_listed_files:
        query = tail_log_folder(spark, root, location, bytes_per_task=bytes_per_task)
        query.awaitTermination()
        # After an interruption, the next run only finishes the pending batch and does not request new offsets.
        has_listed_files = (
            not query.lastProgress or "latestOffset" in query.lastProgress.durationMs
        )


def _with_prior_line_counts(raw_lines: DataFrame, positions: KeyedTable) -> DataFrame:
    """Return each split with its file's labels, its line count (``gained``) and the preceding count (``earlier``)."""
    splits = raw_lines.groupBy(*_SPLIT_KEY, "known_as").agg(
        F.max("line_in_piece").alias("gained")
    )
    prior_counts = (
        positions.read().selectExpr("file_path AS counted_as", "lines").hint("merge")
    )
    # Join new files on their own path, since a null join key would skew them all into one task.
    with_counts = splits.withColumn(
        "counted_as", F.coalesce("known_as", "file_path")
    ).join(prior_counts, "counted_as", "left")
    running_total = F.sum("gained").over(
        Window.partitionBy(*_FILE_KEY).orderBy("piece_start")
    )
    preceding_lines = (
        F.expr("if(known_as IS NULL, 0, coalesce(lines, 0))")
        + running_total
        - F.col("gained")
    )
    return with_task_labels(
        with_counts.select(*_SPLIT_KEY, "gained", preceding_lines.alias("earlier"))
    )


def _parse_tailed_lines(raw_lines: DataFrame, splits: DataFrame) -> DataFrame:
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("raw").cast("string")), r"\r?\n\z", ""
    )
    lines = (
        raw_lines.filter("line_in_piece > 0")
        .drop("known_as")
        .join(splits.hint("merge"), _SPLIT_KEY)
    )
    numbered_lines = lines.withColumns(
        {"line_no": F.expr("int(earlier + line_in_piece)"), "text": text}
    ).drop("raw")
    parsed = parse_lines(numbered_lines.withColumn("line", F.col("text")))
    return materialize(
        parsed.withColumn(
            "header", F.expr("left(text, length(text) - length(message))")
        ).drop("text")
    )
