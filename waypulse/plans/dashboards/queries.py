"""Dashboard panel queries and the jobs that refresh them."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.jobs.logs import LIVE_RANGE, refresh_dashboards
from waypulse.operators import panels
from waypulse.operators.live_view import stage_counts_per_refresh, get_visible_time_span
from waypulse.operators.series import Steps
from waypulse.operators.views import View, count_by_request
from waypulse.plans.defaults import AS_OF, DASHBOARD_RANGE
from waypulse.sources.datasets import read_table, stream_table
from waypulse.sources.log_store import log_table, read_logs
from waypulse.streaming.logs import metrics_table, store_entries, track_log_metrics
from waypulse.workspace import create_scratch_dir

# Default views for the panel queries.
ALL_TIME = View()
UNTIL_NOW = View(as_of=AS_OF)
DASHBOARD = View(as_of=AS_OF, period=DASHBOARD_RANGE)
INGEST_JOBS = View(job=panels.INGEST_JOB_PATTERN)
INGEST_JOBS_UNTIL_NOW = View(job=panels.INGEST_JOB_PATTERN, as_of=AS_OF)
QUARTER_HOURS = View(step=panels.QUARTER_HOUR_STEPS.step, window=None)

PANEL_REQUESTS = {
    "zoom": (
        View(
            "traffic_ingest",
            "consumer",
            as_of=AS_OF,
            period=timedelta(hours=1),
            step=timedelta(seconds=15),
        ),
        "stage",
    ),
    "week": (
        View(
            ".+_ingest",
            "provider_client",
            ".+_call",
            as_of=AS_OF,
            period=timedelta(7),
            step=timedelta(minutes=10),
        ),
        "level",
    ),
    "history": (
        View(
            ".+",
            as_of=AS_OF,
            period=timedelta(days=28),
            step=timedelta(hours=7),
            window=timedelta(hours=24),
        ),
        "component",
    ),
}

# The column to sum for the two panels that have no ``entries`` column.
_RATE_TOTALS = {"error_rate_series": "value", "error_rate_summary": "end_value"}


def errors_by_stage(
    spark: SparkSession, data_dir: str, view: View = ALL_TIME
) -> DataFrame:
    """Count the lines that mention an error, per stage, in sliding five-minute windows."""
    return panels.errors_by_stage(_read_log_facts(spark, data_dir, view), view.steps)


def activity_by_stage(
    spark: SparkSession, data_dir: str, view: View = ALL_TIME
) -> DataFrame:
    """Count all lines per stage in sliding five-minute windows."""
    return panels.activity_by_stage(_read_log_facts(spark, data_dir, view), view.steps)


def stage_activity_share(
    spark: SparkSession, data_dir: str, view: View = UNTIL_NOW
) -> DataFrame:
    """Return the share of recent log activity by component and stage."""
    return panels.stage_activity_share(
        _read_log_facts(spark, data_dir, view), view.steps
    )


def errors_by_stream(
    spark: SparkSession, data_dir: str, view: View = INGEST_JOBS
) -> DataFrame:
    """Count error lines per log stream (full label set) in sliding five-minute windows."""
    return panels.count_errors_by_stream(
        _read_log_facts(spark, data_dir, view), view.steps
    )


def stream_error_gauge(
    spark: SparkSession, data_dir: str, view: View = INGEST_JOBS_UNTIL_NOW
) -> DataFrame:
    """Return each log stream's latest error count, coloured by its position in the overall value range."""
    return panels.stream_error_gauge(_read_log_facts(spark, data_dir, view), view.steps)


def level_distribution(
    spark: SparkSession, data_dir: str, view: View = UNTIL_NOW
) -> DataFrame:
    """Return the log level distribution of each stage's latest lines."""
    return panels.level_distribution(_read_log_facts(spark, data_dir, view), view.steps)


def error_rate(spark: SparkSession, data_dir: str, view: View = DASHBOARD) -> DataFrame:
    """Return each stage's error count, total count and error percentage over the dashboard's time range."""
    return panels.error_rate(_read_log_facts(spark, data_dir, view), view.steps)


def error_rate_series(
    spark: SparkSession, data_dir: str, view: View = DASHBOARD
) -> DataFrame:
    """Return gap-filled error, total and error percentage series per stage, using the view's period as the window."""
    return panels.error_rate_series(
        _read_log_facts(spark, data_dir, view), replace(view, window=view.period).steps
    )


def error_rate_summary(
    spark: SparkSession, data_dir: str, view: View = DASHBOARD
) -> DataFrame:
    """Reduce each error-rate series to its last value, its change over the time range and an alert colour."""
    return panels.error_rate_summary(_read_log_facts(spark, data_dir, view), view.steps)


def volume_by_component(
    spark: SparkSession, data_dir: str, view: View = INGEST_JOBS
) -> DataFrame:
    """Count the lines per component in sliding five-minute windows, across the jobs that match a pattern."""
    return panels.volume_by_component(
        _read_log_facts(spark, data_dir, view), view.steps
    )


def volume_by_stage(
    spark: SparkSession, data_dir: str, view: View = DASHBOARD
) -> DataFrame:
    """Count the lines per stage over the dashboard's time range, with a zero baseline so that no panel is empty."""
    return panels.volume_by_stage(_read_log_facts(spark, data_dir, view), view.steps)


def errors_by_dag(
    spark: SparkSession, data_dir: str, view: View = ALL_TIME
) -> DataFrame:
    """Count error lines per DAG in sliding five-minute windows."""
    return panels.errors_by_dag(_read_log_facts(spark, data_dir, view), view.steps)


def dag_error_gauge(
    spark: SparkSession, data_dir: str, view: View = DASHBOARD
) -> DataFrame:
    """Sum each DAG's five-minute error counts over the dashboard's time range and assign a gauge colour."""
    return panels.dag_error_gauge(_read_log_facts(spark, data_dir, view), view.steps)


def dag_volume_by_level(
    spark: SparkSession, data_dir: str, view: View = QUARTER_HOURS
) -> DataFrame:
    """Count scheduler log lines per DAG, level and 15-minute window, with each series' total and colour."""
    return panels.dag_volume_by_level(
        _read_log_facts(spark, data_dir, view), view.steps
    )


def errors_by_task(
    spark: SparkSession, data_dir: str, view: View = QUARTER_HOURS
) -> DataFrame:
    """Count scheduler error lines per DAG, task and 15-minute window."""
    return panels.errors_by_task(_read_log_facts(spark, data_dir, view), view.steps)


def top_log_streams(
    spark: SparkSession, data_dir: str, n: int = 10, view: View = QUARTER_HOURS
) -> DataFrame:
    """Rank the top ``n`` log streams by volume for each job and 15-minute window."""
    return panels.top_log_streams(_read_log_facts(spark, data_dir, view), view.steps, n)


def panel_range_query(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, tuple[View, str]] = PANEL_REQUESTS,
) -> DataFrame:
    """Run panel range queries, each with its own filters, grouping label, time range, step and window."""
    return count_by_request(read_table(spark, data_dir, "log_entries"), requests)


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    period: timedelta = DASHBOARD_RANGE,
) -> DataFrame:
    """Write all panel tables in one refresh, and return the row count and total for each."""

    def summarize_panel(name: str, table: DataFrame) -> DataFrame:
        count_col = F.col("entries")
        if name in _RATE_TOTALS:
            count_col = F.when(
                F.col("log_type") == panels.TOTAL_COUNT,
                F.col(_RATE_TOTALS[name]).cast("bigint"),
            )
        total = F.coalesce(F.sum(count_col), F.lit(0))
        return table.agg(
            F.lit(name).alias("panel"),
            F.count("*").alias("row_count"),
            total.alias("total"),
        )

    panel_tables = refresh_dashboards(
        spark,
        data_dir,
        create_scratch_dir(spark, "dashboards"),
        Steps(as_of - period, as_of),
    )
    return reduce(
        DataFrame.union,
        (summarize_panel(name, table) for name, table in panel_tables.items()),
    )


def dashboard_live_refresh(
    spark: SparkSession,
    data_dir: str,
    start: datetime = AS_OF - DASHBOARD_RANGE,
    end: datetime = AS_OF,
    refresh_interval: timedelta = timedelta(seconds=5),
    period: timedelta = LIVE_RANGE,
) -> DataFrame:
    """Ingest the entries into a log store, and return the per-stage counts a live dashboard shows at each refresh."""
    location = create_scratch_dir(spark, "log-store")
    refreshes = Steps(start, end, refresh_interval, period, start)
    store_entries(
        stream_table(spark, data_dir, "log_entries"), location
    ).awaitTermination()
    return stage_counts_per_refresh(
        log_table(spark, location).read(get_visible_time_span(refreshes)), refreshes
    )


def log_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log entries into sliding-window line and error counts per stage, and return the metrics table."""
    location = create_scratch_dir(spark, "log-metrics")
    track_log_metrics(
        stream_table(spark, data_dir, "log_entries"), location
    ).awaitTermination()
    return metrics_table(spark, location).read()


def _read_log_facts(spark: SparkSession, data_dir: str, view: View) -> DataFrame:
    return panels.extract_log_facts(read_logs(spark, data_dir, view.tests))
