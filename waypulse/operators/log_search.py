"""Search, list and profile entries in the log store."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.json import json_string, with_json_variant, with_json_struct
from waypulse.functions.labels import (
    ERROR_LEVELS,
    SCHEDULER_JOB,
    get_label,
    label_columns,
    promoted_column_name,
    sorted_labels,
)
from waypulse.functions.text import is_full_match, null_if_empty
from waypulse.functions.time import timestamp_literal, resolve_time, utc_day
from waypulse.operators.keyed import top_per_key
from waypulse.operators.skew import repartition_across_cores, estimate_frequent_values

MAX_LOOKBACK = timedelta(days=30)
APPLICATION_LINE_SCHEMA = "stage string, level string, message string, timestamp string"

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
_CARDINALITY_PRECISION = 14


@dataclass(frozen=True)
class LogFilter:
    """Case-sensitive filter predicates, combined with AND. A missing label is treated as an empty string.

    A label pattern must match the whole value; a line pattern may match anywhere.
    """

    labels: Mapping[str, str] = field(default_factory=dict)
    label_patterns: Mapping[str, str] = field(default_factory=dict)
    contains: Sequence[str] = ()
    line_patterns: Sequence[str] = ()


def filter_logs(entries: DataFrame, log_filter: LogFilter) -> DataFrame:
    """Return entries matching ``log_filter``, using promoted label columns where available for predicate pushdown."""

    def resolve_label(name: str) -> Column:
        return (
            F.col(promoted_column_name(name))
            if promoted_column_name(name) in entries.columns
            else get_label(name)
        )

    conditions = [
        *(resolve_label(name) == value for name, value in log_filter.labels.items()),
        *(F.col("line").contains(text) for text in log_filter.contains),
        *(
            is_full_match(resolve_label(name), pattern)
            for name, pattern in log_filter.label_patterns.items()
        ),
        *(F.col("line").rlike(pattern) for pattern in log_filter.line_patterns),
    ]
    for condition in conditions:
        entries = entries.filter(condition)
    return entries


def logs_in_range(
    entries: DataFrame,
    as_of: datetime,
    start: datetime | timedelta | None = None,
    end: datetime | timedelta | None = None,
    max_lookback: timedelta = MAX_LOOKBACK,
) -> DataFrame:
    """Return entries from ``start`` (inclusive) to ``end`` (exclusive) that are at most ``max_lookback`` old.

    Each bound is either a timestamp or a duration before ``as_of``. The range ends at ``as_of`` by default.
    """
    earliest = timestamp_literal(as_of - max_lookback)
    start_ts = (
        earliest
        if start is None
        else F.greatest(earliest, timestamp_literal(resolve_time(start, as_of)))
    )
    end_ts = timestamp_literal(as_of if end is None else resolve_time(end, as_of))
    return entries.filter((F.col("ts") >= start_ts) & (F.col("ts") < end_ts))


def latest_per_job(entries: DataFrame, n: int = 500) -> DataFrame:
    """Return the latest ``n`` entries per job, ranked by ``recency`` (1 is the most recent)."""
    job_entries = entries.select(
        *label_columns("job"), "entry_id", "ts_ns", "line"
    ).filter(F.col("job") != "")
    latest = top_per_key(
        job_entries, ["job"], [F.desc("ts_ns"), F.desc("entry_id")], n, "recency"
    )
    return latest.select("job", "recency", "entry_id", "ts_ns", "line")


def label_values(entries: DataFrame) -> DataFrame:
    """Return the dashboard selector options: jobs, components per job, and stages per component."""
    hierarchy = (
        entries.select(*label_columns("job", "component", "stage"))
        .filter(F.col("job") != "")
        .distinct()
    )
    options = hierarchy.selectExpr("""stack(3,
            'job', '', '', job,
            'component', job, '', component,
            'stage', job, component, if(component = '', '', stage)
        ) AS (label, job, component, value)""")
    return options.filter(F.col("value") != "").distinct()


def with_line_fields(entries: DataFrame) -> DataFrame:
    """Replace ``line`` with an ``is_json`` flag and the application's string fields parsed from it."""
    parsed = with_json_struct(
        with_json_variant(entries, "fields", "line"),
        "fields",
        "fields",
        APPLICATION_LINE_SCHEMA,
    )
    flattened = parsed.select(
        *entries.columns, F.isnotnull("fields").alias("is_json"), "fields.*"
    )
    return flattened.drop("line").withColumnRenamed("timestamp", "time_text")


def fields_table(
    entries: DataFrame, job: str | None = None, component: str | None = None
) -> DataFrame:
    """Flatten application entries' JSON lines into columns, sorting newest first if filtered by job or component."""
    label_filters = {
        name: value
        for name, value in (("job", job), ("component", component))
        if value is not None
    }
    filtered = filter_logs(entries, LogFilter(label_filters)).select(
        "entry_id", "ts", *label_columns("job", "component"), "line"
    )
    table = with_line_fields(
        repartition_across_cores(filtered.filter("job != '' AND component != ''"))
    )
    return table.orderBy(F.desc("ts"), F.desc("entry_id")) if label_filters else table


def task_labels_table(entries: DataFrame, contains: str = "") -> DataFrame:
    """Return scheduler entries containing a substring, with DAG, task and log level as columns."""
    task_columns = [
        null_if_empty(get_label(name)).alias(name)
        for name in ("dag_id", "task_id", "log_level")
    ]
    matching = filter_logs(
        entries, LogFilter({"job": SCHEDULER_JOB}, contains=[contains])
    )
    return matching.select("entry_id", "ts", *task_columns, "line")


def stream_cardinality(entries: DataFrame) -> DataFrame:
    """Count entries and estimate the number of distinct label sets per UTC day and job."""
    sketch = F.hll_sketch_agg(F.xxhash64(sorted_labels()), _CARDINALITY_PRECISION)
    return entries.groupBy(utc_day("ts").alias("day"), *label_columns("job")).agg(
        F.count("*").alias("entries"), F.hll_sketch_estimate(sketch).alias("streams")
    )


def find_frequent_errors(
    entries: DataFrame, min_share: float = 0.02, tolerance: float = 0.005
) -> DataFrame:
    """Find messages that account for at least ``min_share`` of all errors, with an ``estimate`` of their count.

    The estimation error is at most ``tolerance`` times the exact ``total``, so messages up to
    ``2 * tolerance`` below ``min_share`` may also be returned.
    """
    errors = entries.filter(
        get_label("level").isin(ERROR_LEVELS)
        | get_label("log_level").isin(ERROR_LEVELS)
    )
    message = F.coalesce(json_string("document", "$.message"), "line")
    frequent = estimate_frequent_values(
        with_json_variant(errors, "document", "line"), message, tolerance
    ).toDF("message", "estimate")
    with_total = frequent.withColumn("total", errors.agg(F.count("*")).scalar())
    return with_total.filter(
        F.col("estimate") >= (min_share - tolerance) * F.col("total")
    )
