"""Metric panels for the application and scheduler dashboards.

Every panel reads the narrow fact table from :func:`extract_log_facts`. A single panel reads it directly
from the log store; a full refresh scans the store once and applies :func:`pre_aggregate_facts`.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.labels import (
    ERROR_LEVELS,
    SCHEDULER_JOB,
    label_columns,
    label_set,
)
from waypulse.functions.text import is_full_match
from waypulse.functions.time import ceil_time, timestamp_literal
from waypulse.operators.keyed import top_per_key
from waypulse.operators.series import (
    Steps,
    count_over_time,
    percent_change,
    compute_running_counts,
    series_last,
    fill_series_gaps,
    series_share,
    series_sum,
    stack_metrics,
    build_step_grid,
    threshold_band,
)

COMPONENT_KEY = ["job", "component"]
STAGE_KEY = [*COMPONENT_KEY, "stage"]
INGEST_JOB_PATTERN = ".+_ingest"
QUARTER_HOUR_STEPS = Steps(step=timedelta(minutes=15), window=timedelta(minutes=15))

# Display names of the three error-rate series.
ERROR_COUNT = "logs of critical/Error"
TOTAL_COUNT = "Total Logs"
ERROR_PERCENTAGE = "Percentage of critical/Error"

# Thresholds at which a panel changes colour.
ERROR_PERCENTAGE_BANDS = {"red": 55}
GAUGE_RED_PERCENT = 60
WORKFLOW_ERROR_BANDS = {"orange": 10, "red": 100}
WORKFLOW_VOLUME_BANDS = {"red": 1000}

_LEVEL_COUNT_COLUMNS = ["errors", "total"]


def extract_log_facts(entries: DataFrame) -> DataFrame:
    """Project each log entry to the columns the panels need, with an ``entries`` count of 1.

    Panels detect errors in three ways: by level label, by a case-insensitive match on "error" or
    "critical" anywhere in the line (``mentions_error``), and by an uppercase match (``shouts_error``).
    """
    line = F.col("line")
    return entries.select(
        "ts",
        *label_columns(*STAGE_KEY, "level", "dag_id", "task_id", "log_level"),
        F.map_entries("labels").alias("label_pairs"),
        (F.lower(line).contains("error") | F.lower(line).contains("critical")).alias(
            "mentions_error"
        ),
        (line.contains("ERROR") | line.contains("CRITICAL")).alias("shouts_error"),
        F.lit(1).alias("entries"),
    )


def pre_aggregate_facts(facts: DataFrame, steps: Steps = Steps()) -> DataFrame:
    """Sum facts per time slice and dimensions. Panels whose steps and windows are multiples of the slice are unaffected."""
    dimensions = [name for name in facts.columns if name not in ("ts", "entries")]
    slice_end = ceil_time("ts", steps.slice, steps.origin).alias("ts")
    return facts.groupBy(slice_end, *dimensions).agg(F.sum("entries").alias("entries"))


def filter_with_labels(facts: DataFrame, label_names: Sequence[str]) -> DataFrame:
    """Return the facts in which all the given labels are non-empty."""
    return facts.filter(" AND ".join(f"{name} != ''" for name in label_names))


def errors_by_stage(facts: DataFrame, steps: Steps = Steps()) -> DataFrame:
    """Count lines that mention an error, per stage and step."""
    return count_over_time(
        filter_with_labels(facts, STAGE_KEY).filter("mentions_error"), STAGE_KEY, steps
    )


def activity_by_stage(facts: DataFrame, steps: Steps = Steps()) -> DataFrame:
    """Count lines per stage and step; lines without a stage form their own series."""
    return count_over_time(filter_with_labels(facts, COMPONENT_KEY), STAGE_KEY, steps)


def stage_activity_share(facts: DataFrame, steps: Steps) -> DataFrame:
    """Return each stage's latest count and its share of the component total."""
    return series_share(
        series_last(activity_by_stage(facts, steps), STAGE_KEY), COMPONENT_KEY
    )


def count_errors_by_stream(facts: DataFrame, steps: Steps = Steps()) -> DataFrame:
    """Count lines containing ERROR or CRITICAL, per full label set and step."""
    errors = filter_with_labels(facts.filter("shouts_error"), ["component", "stage"])
    return count_over_time(
        errors.withColumn("label_set", label_set("label_pairs")), ["label_set"], steps
    )


def stream_error_gauge(facts: DataFrame, steps: Steps) -> DataFrame:
    """Return each label set's latest error count, red from ``GAUGE_RED_PERCENT`` of the overall min-max range."""
    series = count_errors_by_stream(facts, steps)
    min_count = F.min("entries")
    max_count = F.max("entries")
    # Scale by 100 so the threshold is an integer and the comparison is exact.
    red_threshold = series.agg(
        100 * min_count + GAUGE_RED_PERCENT * (max_count - min_count)
    ).scalar()
    band = threshold_band(100 * F.col("entries"), {"red": red_threshold})
    return series_last(series, ["label_set"]).withColumn("band", band)


def level_distribution(facts: DataFrame, steps: Steps) -> DataFrame:
    """Return each log level's latest count and its share of the stage total."""
    by = [*STAGE_KEY, "level"]
    return series_share(
        series_last(
            count_over_time(filter_with_labels(facts, STAGE_KEY), by, steps), by
        ),
        STAGE_KEY,
    )


def error_rate(facts: DataFrame, time_range: Steps) -> DataFrame:
    """Compute each stage's error count, count of lines with a level, and error percentage over the whole range."""
    full_window = replace(
        time_range, start=time_range.last, window=time_range.end - time_range.start
    )
    counts = compute_running_counts(
        _with_level_counts(filter_with_labels(facts, STAGE_KEY)),
        STAGE_KEY,
        full_window,
        _LEVEL_COUNT_COLUMNS,
    )
    return counts.drop("step_ts").withColumn("pct", _error_percentage())


def error_rate_series(facts: DataFrame, steps: Steps) -> DataFrame:
    """Build three gap-filled series per stage: error count, count of lines with a level, and error percentage."""
    return _compute_error_rates(
        compute_running_counts(
            _with_level_counts(filter_with_labels(facts, STAGE_KEY)),
            STAGE_KEY,
            steps,
            _LEVEL_COUNT_COLUMNS,
        )
    )


def error_rate_summary(facts: DataFrame, steps: Steps) -> DataFrame:
    """Return each error-rate series' first and last value and percent change, plus the error percentage's colour band."""
    stage_facts = filter_with_labels(facts, STAGE_KEY)
    boundary_steps = F.explode(
        F.array(timestamp_literal(steps.first), timestamp_literal(steps.last))
    )
    counts = count_over_time(
        _with_level_counts(stage_facts), STAGE_KEY, steps, _LEVEL_COUNT_COLUMNS
    )
    grid = (
        stage_facts.select(*STAGE_KEY).distinct().withColumn("step_ts", boundary_steps)
    )
    summary = (
        _compute_error_rates(
            fill_series_gaps(counts, grid, dict.fromkeys(_LEVEL_COUNT_COLUMNS, 0))
        )
        .groupBy(*STAGE_KEY, "log_type")
        .agg(
            F.min_by("value", "step_ts").alias("start_value"),
            F.max_by("value", "step_ts").alias("end_value"),
        )
    )
    band = F.when(
        F.col("log_type") == ERROR_PERCENTAGE,
        threshold_band(F.col("end_value"), ERROR_PERCENTAGE_BANDS),
    )
    return summary.withColumns(
        {
            "change_pct": percent_change(F.col("start_value"), F.col("end_value")),
            "band": band,
        }
    )


def volume_by_component(facts: DataFrame, steps: Steps = Steps()) -> DataFrame:
    """Count lines per component and step across all jobs."""
    return count_over_time(facts, ["component"], steps)


def volume_by_stage(facts: DataFrame, steps: Steps) -> DataFrame:
    """Count lines per stage and step, adding a zero baseline with an empty stage for each component."""
    grid = build_step_grid(
        filter_with_labels(facts, COMPONENT_KEY).select(*COMPONENT_KEY), steps
    )
    baseline = grid.withColumns({"stage": F.lit(""), "entries": F.lit(0)})
    return count_over_time(
        filter_with_labels(facts, STAGE_KEY), STAGE_KEY, steps
    ).unionByName(baseline)


def errors_by_dag(facts: DataFrame, steps: Steps = Steps()) -> DataFrame:
    """Count ERROR-level scheduler lines per DAG and step."""
    return count_over_time(_filter_scheduler_errors(facts), ["dag_id"], steps)


def dag_error_gauge(facts: DataFrame, steps: Steps) -> DataFrame:
    """Sum each DAG's error counts across steps and assign a colour band."""
    totals = series_sum(errors_by_dag(facts, steps), ["dag_id"])
    return totals.withColumn(
        "band", threshold_band(F.col("entries"), WORKFLOW_ERROR_BANDS)
    )


def dag_volume_by_level(
    facts: DataFrame, steps: Steps = QUARTER_HOUR_STEPS
) -> DataFrame:
    """Count scheduler lines per DAG, level and step, with each series' total and colour band."""
    by = ["dag_id", "log_level"]
    return (
        count_over_time(facts.filter(F.col("job") == SCHEDULER_JOB), by, steps)
        .withColumn("series_total", F.sum("entries").over(Window.partitionBy(*by)))
        .withColumn(
            "band", threshold_band(F.col("series_total"), WORKFLOW_VOLUME_BANDS)
        )
    )


def errors_by_task(facts: DataFrame, steps: Steps = QUARTER_HOUR_STEPS) -> DataFrame:
    """Count ERROR-level scheduler lines per DAG, task and step."""
    return count_over_time(
        _filter_scheduler_errors(facts), ["dag_id", "task_id"], steps
    )


def top_log_streams(
    facts: DataFrame,
    steps: Steps = QUARTER_HOUR_STEPS,
    n: int = 10,
    by: str = "label_set",
) -> DataFrame:
    """Return the top ``n`` label sets (or values of the label ``by``) by entry count, per job and step."""
    facts = filter_with_labels(facts, ["job"])
    if by == "label_set":
        # Formatting label sets is the expensive step, so pre-aggregate first.
        aggregated = pre_aggregate_facts(
            facts.select("ts", "job", "label_pairs", "entries"), steps
        )
        facts = aggregated.withColumn("label_set", label_set("label_pairs"))
    series = count_over_time(facts, ["job", by], steps)
    ranked = top_per_key(
        series, ["job", "step_ts"], [F.desc("entries"), by], n, "place"
    )
    return ranked.select("job", "step_ts", "place", by, "entries")


def build_dashboard_panels(
    time_range: Steps,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Map each panel name to a function that computes it from the facts, for the given dashboard time range."""
    unbounded_range = replace(time_range, start=None)
    range_duration = (
        max((time_range.end - time_range.start) // time_range.step, 1) * time_range.step
    )
    return {
        "errors_by_stage": errors_by_stage,
        "stage_activity_share": partial(stage_activity_share, steps=unbounded_range),
        "stream_error_gauge": lambda facts: stream_error_gauge(
            _filter_ingest_jobs(facts), unbounded_range
        ),
        "level_distribution": partial(level_distribution, steps=unbounded_range),
        "error_rate_series": partial(
            error_rate_series, steps=replace(time_range, window=range_duration)
        ),
        "error_rate_summary": partial(error_rate_summary, steps=time_range),
        "volume_by_component": lambda facts: volume_by_component(
            _filter_ingest_jobs(facts)
        ),
        "volume_by_stage": partial(volume_by_stage, steps=time_range),
        "dag_error_gauge": partial(dag_error_gauge, steps=time_range),
        "dag_volume_by_level": dag_volume_by_level,
        "errors_by_task": errors_by_task,
        "top_log_streams": top_log_streams,
    }


def _filter_ingest_jobs(facts: DataFrame) -> DataFrame:
    return facts.filter(is_full_match(F.col("job"), INGEST_JOB_PATTERN))


def _filter_scheduler_errors(facts: DataFrame) -> DataFrame:
    return facts.filter(
        (F.col("job") == SCHEDULER_JOB) & (F.col("log_level") == "ERROR")
    )


def _with_level_counts(facts: DataFrame) -> DataFrame:
    """Add counts of entries with an error level (``errors``) and with any level (``total``)."""
    conditions = {
        "errors": F.col("level").isin(ERROR_LEVELS),
        "total": F.col("level") != "",
    }
    return facts.withColumns(
        {
            name: F.when(condition, F.col("entries")).otherwise(0)
            for name, condition in conditions.items()
        }
    )


def _error_percentage() -> Column:
    return F.coalesce(F.try_divide(100.0 * F.col("errors"), "total"), F.lit(0.0))


def _compute_error_rates(counts: DataFrame) -> DataFrame:
    metrics = {
        ERROR_COUNT: F.col("errors"),
        TOTAL_COUNT: F.col("total"),
        ERROR_PERCENTAGE: _error_percentage(),
    }
    return stack_metrics(counts, STAGE_KEY, metrics, "log_type")
