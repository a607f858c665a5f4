"""Queries for shipping, ingesting and searching logs."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.functions.labels import SCHEDULER_JOB, label_columns
from waypulse.jobs.logs import file_logs, ship_logs, split_job_messages
from waypulse.operators import log_payloads, task_logs
from waypulse.operators.log_records import decode_shipped_entries
from waypulse.operators.log_search import (
    LogFilter,
    fields_table,
    find_frequent_errors,
    label_values,
    latest_per_job,
    logs_in_range,
    stream_cardinality,
    task_labels_table,
)
from waypulse.operators.views import View
from waypulse.plans.defaults import AS_OF
from waypulse.sources.datasets import read_table, stream_table
from waypulse.sources.log_files import read_text_logs
from waypulse.sources.log_store import read_logs
from waypulse.streaming.logs import (
    ingest_pushes,
    ingest_task_logs,
    read_deliveries,
    task_entry_table,
)
from waypulse.workspace import create_scratch_dir

SLOW_PROVIDER_CALLS = LogFilter(
    labels={"service_name": "worker"},
    label_patterns={"job": "(road|traffic)_ingest", "stage": "(.+_call)?"},
    contains=["provider"],
    line_patterns=["timed? out|in [0-9]{4} ms"],
)
SEARCH_START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def app_log_shipping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize application log records into push payloads and return the decoded entries."""
    return decode_shipped_entries(
        ship_logs(spark, data_dir, create_scratch_dir(spark, "shipping")).read()
    )


def app_log_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write application log records to text files per job and component, and read the lines back."""
    return read_text_logs(
        spark, file_logs(spark, data_dir, create_scratch_dir(spark, "log-files"))
    )


def log_push_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pushed entries into a log store and return the deduplicated entries with their deliveries and status."""
    location = create_scratch_dir(spark, "log-pushes")
    ingest_pushes(
        stream_table(spark, data_dir, "log_payloads"), location
    ).awaitTermination()
    return read_deliveries(spark, location)


def task_log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scheduler log files into a log store and return the entries with their labels and timestamps."""
    location = create_scratch_dir(spark, "task-logs")
    ingest_task_logs(
        stream_table(spark, data_dir, "task_log_files"), location
    ).awaitTermination()
    entries = task_entry_table(spark, location).read()
    return entries.withColumnRenamed("line", "message").select(*task_logs.ENTRY_COLUMNS)


def reject_late_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivery of an entry that arrived more than a week late, to identify lagging senders."""
    entries = log_payloads.decode_pushes(read_table(spark, data_dir, "log_payloads"))
    return log_payloads.find_late_entries(entries).select(
        "payload_id", "received_at", *log_payloads.ENTRY_IDENTITY
    )


def log_search(
    spark: SparkSession,
    data_dir: str,
    tests: LogFilter = SLOW_PROVIDER_CALLS,
    start: datetime | timedelta | None = SEARCH_START,
    end: datetime | timedelta | None = timedelta(hours=1),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Search the log store by labels, line text and time range. The default filter matches slow provider calls."""
    matches = logs_in_range(read_logs(spark, data_dir, tests), as_of, start, end)
    return matches.select("entry_id", "ts", *label_columns("job", "stage"), "line")


def latest_logs(
    spark: SparkSession, data_dir: str, n: int = 500, view: View = View()
) -> DataFrame:
    """Return the latest ``n`` log entries per job that match the view's filters."""
    return latest_per_job(view.in_period(read_logs(spark, data_dir, view.tests)), n)


def log_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the jobs, each job's components and each component's stages."""
    return label_values(read_table(spark, data_dir, "log_entries"))


def log_fields_table(
    spark: SparkSession,
    data_dir: str,
    job: str | None = None,
    component: str | None = None,
) -> DataFrame:
    """Parse the JSON lines of application logs into columns."""
    return fields_table(read_table(spark, data_dir, "log_entries"), job, component)


def task_log_labels_table(
    spark: SparkSession, data_dir: str, contains: str = ""
) -> DataFrame:
    """Return scheduler log entries with their workflow, task and level as columns."""
    return task_labels_table(
        read_logs(spark, data_dir, LogFilter({"job": SCHEDULER_JOB})), contains
    )


def log_viewer_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the log server's query responses into one row per JSON log line."""
    return log_payloads.parse_viewer_entries(
        read_table(spark, data_dir, "log_payloads")
    ).drop("document")


def log_viewer_events(
    spark: SparkSession, data_dir: str, job: str = "event_feed"
) -> DataFrame:
    """Extract the business events nested as JSON in a job's log messages."""
    responses = read_table(spark, data_dir, "log_payloads").filter(F.col("job") == job)
    return log_payloads.extract_nested_events(
        log_payloads.parse_viewer_entries(responses)
    )


def log_viewer_errors(
    spark: SparkSession, data_dir: str, job: str = "db_connect"
) -> DataFrame:
    """Parse a job's log messages into timestamp, level and error text."""
    return split_job_messages(
        spark, data_dir, create_scratch_dir(spark, "log-messages"), job
    )


def task_log_text_search(
    spark: SparkSession,
    data_dir: str,
    text: str = "Timeout",
    suffixes: Sequence[str] = (".log", ".txt"),
) -> DataFrame:
    """Search task log files for ``text`` and return the matching lines with their line numbers."""
    return task_logs.search_lines(
        read_table(spark, data_dir, "task_log_files"), text, suffixes
    )


def task_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scheduled task's attempts, duration and errors from its raw log files."""
    return task_logs.summarize_attempts(
        task_logs.parse_task_logs(read_table(spark, data_dir, "task_log_files"))
    )


def log_stream_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct label sets per job and day, to detect high-cardinality labels that bloat the log index."""
    return stream_cardinality(read_table(spark, data_dir, "log_entries"))


def frequent_errors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent error messages, with approximate counts."""
    return find_frequent_errors(read_table(spark, data_dir, "log_entries"))
