"""Live dashboard views: at each refresh, a sliding window over the entries ingested so far."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.functions.labels import ERROR_LEVELS, get_label, label_columns
from waypulse.functions.time import MICROSECOND, ceil_time, micros
from waypulse.operators import panels
from waypulse.operators.history import Span
from waypulse.operators.panels import COMPONENT_KEY, STAGE_KEY, filter_with_labels
from waypulse.operators.series import Steps


def get_visible_time_span(steps: Steps) -> Span:
    """Return the overall time span covered by the windows of ``steps``, which must be bounded."""
    return steps.first - steps.window + MICROSECOND, steps.last


def stage_counts_per_refresh(entries: DataFrame, refreshes: Steps) -> DataFrame:
    """Aggregate visible entries into ``entries``, ``errors`` and ``newest_entry_id`` per ``refresh_at`` and stage.

    An entry is visible from ingestion until it leaves the window, or never if it arrives too late. Entries visible at
    the same refreshes are pre-aggregated, so only their totals are exploded to one row per refresh.
    """
    step_micros = micros(refreshes.step)
    visible_from = F.unix_micros(
        ceil_time(F.greatest("ts", "ingested_at"), refreshes.step, refreshes.origin)
    )
    expiry = F.timestamp_micros(F.unix_micros("ts") + micros(refreshes.window))
    intervals = entries.select(
        *label_columns(*STAGE_KEY),
        F.greatest(visible_from, F.lit(micros(refreshes.first))).alias("first"),
        F.least(
            F.unix_micros(ceil_time(expiry, refreshes.step, refreshes.origin))
            - step_micros,
            F.lit(micros(refreshes.last)),
        ).alias("last"),
        F.lit(1).alias("entries"),
        get_label("level").isin(ERROR_LEVELS).cast("int").alias("errors"),
        F.struct("ts_ns", "entry_id").alias("newest"),
    )
    agg_exprs = [
        F.sum("entries").alias("entries"),
        F.sum("errors").alias("errors"),
        F.max("newest").alias("newest"),
    ]
    interval_counts = (
        filter_with_labels(intervals, COMPONENT_KEY)
        .filter("first <= last")
        .groupBy(*STAGE_KEY, "first", "last")
        .agg(*agg_exprs)
    )
    exploded = interval_counts.withColumn(
        "at", F.explode(F.sequence("first", "last", F.lit(step_micros)))
    )
    refresh_counts = exploded.groupBy(
        F.timestamp_micros("at").alias("refresh_at"), *STAGE_KEY
    ).agg(*agg_exprs)
    return refresh_counts.withColumn("newest_entry_id", F.col("newest.entry_id")).drop(
        "newest"
    )


def application_panels(steps: Steps) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the application dashboard's metric panels by name, as transforms of the facts limited to ``steps``."""
    range_panels = [
        panels.errors_by_stage,
        panels.stage_activity_share,
        panels.stream_error_gauge,
        panels.level_distribution,
        panels.error_rate_summary,
        panels.volume_by_component,
        panels.volume_by_stage,
    ]
    rate_panel = partial(
        panels.error_rate_series, steps=replace(steps, window=steps.end - steps.start)
    )
    return {
        **{panel.__name__: partial(panel, steps=steps) for panel in range_panels},
        "error_rate_series": rate_panel,
    }
