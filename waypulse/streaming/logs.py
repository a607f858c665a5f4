"""Streaming ingestion of parsed entries, pushed entries and scheduler files into the log store, plus live metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waypulse.functions.labels import ERROR_LEVELS, get_label, label_columns
from waypulse.functions.time import ceil_time, from_epoch_nanos, micros
from waypulse.operators.history import find_new_rows, get_time_spans
from waypulse.operators.log_payloads import (
    ENTRY_IDENTITY,
    ENTRY_POSITION,
    deduplicate_deliveries,
    decode_pushes,
    is_too_old,
)
from waypulse.operators.panels import STAGE_KEY, filter_with_labels
from waypulse.operators.quality import to_quarantine_records
from waypulse.operators.series import STEP, WINDOW
from waypulse.operators.task_logs import (
    TASK_ENTRY_SCHEMA,
    to_log_entries,
    parse_task_logs,
)
from waypulse.sources.datasets import table_path
from waypulse.sources.log_store import LogTable, log_table
from waypulse.sources.periods import PeriodTable
from waypulse.sources.schemas import TABLE_SCHEMAS
from waypulse.sources.store import Quarantine
from waypulse.sources.tables import Table
from waypulse.streaming.open_keys import StatefulKeyAggregator
from waypulse.streaming.runner import start_stream
from waypulse.workspace import materialize, run_concurrently

_DELIVERY_SCHEMA = """
    label_set string, ts_ns bigint, line string, deliveries bigint, received_at timestamp, status string, ts timestamp,
    labels array<struct<key: string, value: string>>"""
_METRICS_SCHEMA = "job string, component string, stage string, step_ts timestamp, entries bigint, errors bigint"
# Each stage has 1,440 counts per day regardless of log volume, so a few state rows are enough.
_METRIC_SHARDS = 4


def store_entries(
    entries: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Stream entries that already have IDs into the log store at ``location``, no matter how late they arrive."""
    return start_stream(
        entries,
        log_table(entries.sparkSession, location).held().append,
        location,
        "entries",
        every,
    )


def pushed_entry_table(spark: SparkSession, location: str) -> LogTable:
    """Return the ``log_entries`` table of accepted pushed entries."""
    return log_table(
        spark, location, f"{TABLE_SCHEMAS['log_entries']}, label_set string"
    )


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct pushed entry with its delivery count, first delivery time and acceptance status."""
    return deduplicate_deliveries(_delivery_table(spark, location).read()).drop(
        "labels"
    )


def ingest_pushes(
    payloads: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Stream pushed entries into :func:`pushed_entry_table`, deduplicating retries.

    Malformed bodies, invalid pairs and entries more than a week old on arrival are quarantined.
    A watermark cannot enforce that age limit, since it compares an entry with the timestamps of other entries.
    """
    spark = payloads.sparkSession
    entry_table = pushed_entry_table(spark, location).held()
    delivery_table = _delivery_table(spark, location).held()

    def process_batch(batch: DataFrame, load_id: str) -> None:
        decoded = materialize(decode_pushes(batch))
        valid_deliveries = decoded.filter(F.isnull("fault")).withColumn(
            "deliveries", F.lit(1)
        )
        deduplicated = deduplicate_deliveries(valid_deliveries).withColumn(
            "ts", from_epoch_nanos("ts_ns")
        )
        entries = delivery_table.read_loads(
            delivery_table.append(deduplicated, load_id)
        )
        existing_entries = entry_table.read(
            *get_time_spans(entries, "ts") if entry_table.loads() else ()
        )
        new_entries = find_new_rows(existing_entries, entries, ENTRY_IDENTITY)
        accepted = new_entries.filter(F.col("status") == "accepted").withColumns(
            {
                "ingested_at": F.col("received_at"),
                "labels": F.map_from_entries("labels"),
            }
        )
        expired = new_entries.filter(F.col("status") != "accepted")
        expired_records = to_quarantine_records(
            expired, "log_push", ["ts_ns", "label_set"], "status", "line"
        )
        malformed_records = to_quarantine_records(
            decoded.filter(F.isnotnull("fault")),
            "log_push",
            ENTRY_POSITION,
            "fault",
            "evidence",
        )
        run_concurrently(
            spark,
            lambda: entry_table.append(accepted, load_id, number_by=ENTRY_IDENTITY),
            lambda: Quarantine(spark, location).add(
                malformed_records.union(expired_records), load_id
            ),
        )

    return start_stream(
        payloads.filter(F.col("kind") == "push"),
        process_batch,
        location,
        "log_pushes",
        every,
    )


def task_entry_table(spark: SparkSession, location: str) -> LogTable:
    """Return the ``log_entries`` table of scheduler log lines, which also has the labels as columns."""
    return log_table(spark, location, TASK_ENTRY_SCHEMA)


def ingest_task_logs(
    files: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Stream lines from completed log files into :func:`task_entry_table`. The checkpoint tracks processed files."""
    entry_table = task_entry_table(files.sparkSession, location).held()

    def process_batch(batch: DataFrame, load_id: str) -> None:
        entry_table.append(
            to_log_entries(materialize(parse_task_logs(batch))),
            load_id,
            number_by=["file_path", "line_no"],
        )

    return start_stream(files, process_batch, location, "task_logs", every)


def metrics_table(spark: SparkSession, location: str) -> PeriodTable:
    """Return the table of line and error counts per stage, over five-minute windows ending at each whole minute."""
    return PeriodTable(
        spark,
        table_path(location, "log_metrics"),
        _METRICS_SCHEMA,
        [*STAGE_KEY, "step_ts"],
        "step_ts",
    )


def track_log_metrics(
    entries: DataFrame,
    location: str,
    every: str | None = None,
    shards: int = _METRIC_SHARDS,
) -> StreamingQuery:
    """Maintain :func:`metrics_table` from all entries that were at most a week old on arrival.

    The current day's counts are kept in state and closed based on arrival time, so sender clock skew has no effect.
    Counts for closed steps are added to the stored counts, so entries may arrive out of order.
    """
    metrics = metrics_table(entries.sparkSession, location)
    aggregator = StatefulKeyAggregator(
        metrics.keys,
        "step_ts",
        {"entries": "sum", "errors": "sum"},
        metrics.period,
        shards=shards,
    )

    def process_batch(changes: DataFrame, load_id: str) -> None:
        updates, late_counts = (
            changes.filter(F.col("change") == change_type).drop("change")
            for change_type in ("open", "late")
        )
        if not late_counts.isEmpty():
            updates = updates.unionByName(
                materialize(
                    aggregator.combine(
                        late_counts.unionByName(metrics.lookup(late_counts))
                    )
                )
            )
        metrics.upsert(updates, load_id)

    ts_micros = F.unix_micros("ts")
    steps = F.sequence(
        F.unix_micros(ceil_time("ts", STEP)),
        ts_micros + (micros(WINDOW) - 1),
        F.lit(micros(STEP)),
    )
    increments = entries.filter(~is_too_old(F.col("ts_ns"), "ingested_at")).select(
        *label_columns(*STAGE_KEY),
        F.explode(F.transform(steps, F.timestamp_micros)).alias("step_ts"),
        F.lit(1).cast("bigint").alias("entries"),
        get_label("level").isin(ERROR_LEVELS).cast("bigint").alias("errors"),
        "ingested_at",
    )
    changes = aggregator.track(filter_with_labels(increments, STAGE_KEY), "ingested_at")
    return start_stream(changes, process_batch, location, "log_counts", every, "update")


def _delivery_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, table_path(location, "log_deliveries"), _DELIVERY_SCHEMA)
