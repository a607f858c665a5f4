"""The scheduler's log files as labelled, timed entries."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.functions.labels import ERROR_LEVELS, SCHEDULER_JOB
from waypulse.functions.text import null_if_empty, split_lines, strip
from waypulse.operators.skew import repartition_across_cores
from waypulse.sources.schemas import TABLE_SCHEMAS

# The layout of the scheduler's log folder, of the start of a log line, and of the time in it.
PATH_PATTERN = r"dag_id=([^/]+)/run_id=([^/]+)/task_id=([^/]+)/(?:map_index=-?[0-9]+/)?attempt=([0-9]+)\.log\z"
HEADER_PATTERN = r"\A\[[0-9T:+.-]+\] \{[^}]+\} [A-Z]+ - "
TIME_PATTERN = r"\A\[((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4})\]"

TASK_KEY = ["dag_id", "run_id", "task_id"]
ENTRY_COLUMNS = [
    "file_path",
    "line_no",
    *TASK_KEY,
    "attempt",
    "ts",
    "log_level",
    "message",
]
TASK_ENTRY_SCHEMA = f"""{TABLE_SCHEMAS["log_entries"]},
    file_path string, line_no int, dag_id string, run_id string, task_id string, attempt int, log_level string"""


def with_task_labels(files: DataFrame) -> DataFrame:
    """Add the workflow, run, task and attempt that a file's path names; all null for any other path."""
    *names, attempt = (
        F.regexp_extract("file_path", PATH_PATTERN, group) for group in range(1, 5)
    )
    labels = F.struct(
        *map(null_if_empty, names), null_if_empty(attempt).try_cast("int")
    )
    # As a generator, the patterns run once per file and not again for each of its lines.
    return files.select("*", F.inline(F.array(labels)).alias(*TASK_KEY, "attempt"))


def parse_task_logs(files: DataFrame) -> DataFrame:
    """One entry per line of each ``.log`` file, as :func:`parse_lines` reads it."""
    labelled = with_task_labels(
        repartition_across_cores(files.filter(F.col("file_path").endswith(".log")))
    )
    lines = labelled.select(
        "*", F.posexplode(split_lines("content")).alias("line_no", "line")
    ).drop("content")
    return parse_lines(lines.withColumn("line_no", F.col("line_no") + 1))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` by its ``ts``, ``log_level`` and ``message``.

    A line without a header, such as part of a traceback, stays whole and has no level. A line
    without a valid time takes the file's ``modified_at``.
    """
    time = null_if_empty(F.regexp_extract("header", TIME_PATTERN, 1))
    return lines.withColumn(
        "header", F.regexp_extract("line", HEADER_PATTERN, 0)
    ).select(
        *(name for name in lines.columns if name != "line"),
        F.coalesce(time.try_cast("timestamp"), "modified_at").alias("ts"),
        F.expr(
            "if(header = '', NULL, substring_index(substring_index(header, ' ', -3), ' ', 1)) AS log_level"
        ),
        F.expr("substring(line, length(header) + 1) AS message"),
    )


def to_log_entries(entries: DataFrame) -> DataFrame:
    """Add the columns of ``log_entries`` to parsed lines, so that searches and panels can read them."""
    values = {"job": F.lit(SCHEDULER_JOB), "filename": F.col("file_path")}
    values.update(
        {
            name: F.col(name).cast("string")
            for name in [*TASK_KEY, "attempt", "log_level"]
        }
    )
    labels = F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))
    return entries.withColumns(
        {
            "ts_ns": F.try_multiply(F.unix_micros("ts"), F.lit(1000)),
            "ingested_at": F.col("modified_at"),
            "labels": F.map_filter(labels, lambda _, value: value.isNotNull()),
            "line": F.col("message"),
        }
    )


def summarize_attempts(entries: DataFrame) -> DataFrame:
    """Per scheduled task: its attempts, lines, errors, time span and last error."""
    is_error = F.col("log_level").isin(ERROR_LEVELS)
    attempts = (
        entries.filter(F.isnotnull("dag_id"))
        .groupBy(*TASK_KEY, "attempt")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_error).alias("error_lines"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max(
                F.when(is_error, F.struct("attempt", "file_path", "line_no", "message"))
            ).alias("last_error"),
        )
    )
    return attempts.groupBy(*TASK_KEY).agg(
        F.count("attempt").alias("attempts"),
        F.sum("line_count").alias("line_count"),
        F.sum("error_lines").alias("error_lines"),
        F.max_by("error_lines", F.struct("attempt")).alias("last_attempt_errors"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("last_error")["message"].alias("last_error"),
    )


def search_lines(files: DataFrame, text: str, endings: Sequence[str] = ()) -> DataFrame:
    """The numbered, stripped lines that contain ``text``, in all files or those with one of the ``endings``."""
    wanted = files.filter(F.col("content").contains(text))
    if endings:
        wanted = wanted.filter(
            reduce(
                or_,
                (F.lower("file_path").endswith(ending.lower()) for ending in endings),
            )
        )
    lines = wanted.select(
        "file_path",
        F.posexplode(split_lines("content", ["\r\n", "\r"])).alias("position", "line"),
    )
    return lines.filter(F.col("line").contains(text)).select(
        "file_path",
        (F.col("position") + 1).alias("line_no"),
        strip("line").alias("line"),
    )
