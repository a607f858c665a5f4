"""Time series of counts. A series consists of the ``(labels..., step_ts, value)`` rows for one label set."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.time import (
    EPOCH,
    MICROSECOND,
    ceil_time,
    timestamp_literal,
    micros,
)

STEP = timedelta(minutes=1)
WINDOW = timedelta(minutes=5)


@dataclass(frozen=True)
class Steps:
    """Timestamps at ``step`` intervals aligned to ``origin``, from ``start`` to ``end`` inclusive.

    Omitting a bound leaves that side unbounded. Step ``t`` covers the interval ``(t - window, t]``.
    """

    start: datetime | None = None
    end: datetime | None = None
    step: timedelta = STEP
    window: timedelta = WINDOW
    origin: datetime = EPOCH

    def __post_init__(self) -> None:
        if min(self.step, self.window) <= timedelta(0):
            raise ValueError("step and window must be positive")

    @property
    def first(self) -> datetime | None:
        """The timestamp of the first step."""
        return (
            self.start
            and self.start
            + (micros(self.origin) - micros(self.start))
            % micros(self.step)
            * MICROSECOND
        )

    @property
    def last(self) -> datetime | None:
        """The timestamp of the last step."""
        return (
            self.end
            and self.end
            - (micros(self.end) - micros(self.origin)) % micros(self.step) * MICROSECOND
        )

    @property
    def slice(self) -> timedelta:
        """The longest slice duration that aligns with every window boundary: the GCD of step and window."""
        return math.gcd(micros(self.step), micros(self.window)) * MICROSECOND

    def count(self) -> int:
        """Return the number of steps."""
        if not (self.start and self.end and self.first <= self.last):
            raise ValueError(
                "a gap-free series needs a start and an end with at least one step between them"
            )
        return (self.last - self.first) // self.step + 1

    def time_of(self, index: Column) -> Column:
        """Return the timestamp for a zero-based step index."""
        return F.timestamp_micros(
            index.cast("bigint") * micros(self.step) + micros(self.first)
        )

    def array(self) -> Column:
        """Return all steps as an array of timestamps."""
        return F.transform(F.expr(f"sequence(0, {self.count() - 1})"), self.time_of)


def count_over_time(
    events: DataFrame,
    by: Sequence[str],
    steps: Steps = Steps(),
    count_columns: Sequence[str] = ("entries",),
) -> DataFrame:
    """Sum ``count_columns`` per series and ``step_ts``, using ``ts`` as the event time. Empty windows are omitted.

    Events are pre-aggregated into time slices, so only partial sums are replicated across overlapping windows.
    """
    sums = [F.sum(name).alias(name) for name in count_columns]
    if steps.start:
        events = events.filter(
            F.col("ts") > timestamp_literal(steps.first - steps.window)
        )
    if steps.end:
        events = events.filter(F.col("ts") <= timestamp_literal(steps.last))
    slices = events.groupBy(
        *by, ceil_time("ts", steps.slice, steps.origin).alias("step_ts")
    ).agg(*sums)
    if steps.step == steps.window:
        return slices

    start_us = F.unix_micros(ceil_time("step_ts", steps.step, steps.origin))
    end_us = F.unix_micros("step_ts") + micros(steps.window - steps.slice)
    if steps.start:
        start_us = F.greatest(start_us, F.lit(micros(steps.first)))
    if steps.end:
        end_us = F.least(end_us, F.lit(micros(steps.last)))
    step_times = F.explode(
        F.when(
            start_us <= end_us, F.sequence(start_us, end_us, F.lit(micros(steps.step)))
        )
    )
    return (
        slices.withColumn("step", step_times)
        .groupBy(*by, F.timestamp_micros("step").alias("step_ts"))
        .agg(*sums)
    )


def compute_running_counts(
    events: DataFrame, by: Sequence[str], steps: Steps, count_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`count_over_time`, but return every step of a bounded range for every series, including idle ones.

    Each event is added at the step where it enters the window and subtracted where it leaves, so events are
    scanned once and the cost is independent of the window length.
    """
    num_steps = steps.count()
    step_us = micros(steps.step)

    def build_index_sql(offset: timedelta) -> str:
        return f"least(greatest((unix_micros(ts) - {micros(steps.first - offset) - step_us + 1}) div {step_us}, 0), {num_steps})"

    sums = [F.expr(f"sum({name}) AS {name}") for name in count_columns]
    event_spans = events.selectExpr(
        *by,
        *count_columns,
        f"{build_index_sql(timedelta(0))} AS enters",
        f"{build_index_sql(steps.window)} AS leaves",
    )
    signs_sql = "stack(3, 0L, 0, enters, 1, leaves, -1) AS (number, sign)"
    deltas = (
        event_spans.groupBy(*by, "enters", "leaves")
        .agg(*sums)
        .selectExpr(*by, *count_columns, signs_sql)
    )
    window_sql = f"OVER (PARTITION BY {', '.join(by)} ORDER BY number)"
    running_sums = (
        f"sum(sign * {name}) {window_sql} AS {name}" for name in count_columns
    )
    totals = deltas.selectExpr(
        *by,
        "number",
        f"lead(number, 1, {num_steps}) {window_sql} AS next_change",
        *running_sums,
    )
    filled_df = totals.filter("number < next_change").selectExpr(
        "*", "explode(sequence(number, next_change - 1)) AS step"
    )
    return filled_df.select(
        *by, steps.time_of(F.col("step")).alias("step_ts"), *count_columns
    )


def build_step_grid(labels: DataFrame, steps: Steps) -> DataFrame:
    """Return one row per distinct row of ``labels`` and step in a bounded range."""
    return labels.distinct().withColumn("step_ts", F.explode(steps.array()))


def fill_series_gaps(
    series: DataFrame, grid: DataFrame, defaults: Mapping[str, int]
) -> DataFrame:
    """Align the series to ``grid``, filling missing values with ``defaults``."""
    return grid.join(series, grid.columns, "left").fillna(dict(defaults))


def stack_metrics(
    series: DataFrame,
    by: Sequence[str],
    metrics: Mapping[str, Column],
    name_column: str,
) -> DataFrame:
    """Unpivot metrics to long format, with each metric's name in ``name_column`` and its value in ``value``."""
    structs = [
        F.struct(F.lit(name).alias(name_column), value.cast("double").alias("value"))
        for name, value in metrics.items()
    ]
    return series.select(*by, "step_ts", F.inline(F.array(*structs))).select(
        *by, name_column, "step_ts", "value"
    )


def series_last(
    series: DataFrame, by: Sequence[str], column: str = "entries"
) -> DataFrame:
    """Return each series' ``last_step_ts`` and the value of ``column`` at that step."""
    return series.groupBy(*by).agg(
        F.max("step_ts").alias("last_step_ts"),
        F.max_by(column, "step_ts").alias(column),
    )


def series_sum(
    series: DataFrame, by: Sequence[str], column: str = "entries"
) -> DataFrame:
    """Sum ``column`` across all steps of each series."""
    return series.groupBy(*by).agg(F.sum(column).alias(column))


def series_share(
    df: DataFrame, partition_by: Sequence[str], column: str = "entries"
) -> DataFrame:
    """Add ``pct``, each series' percentage of its ``partition_by`` group total. Expects one row per series."""
    return df.withColumn(
        "pct",
        100.0 * F.col(column) / F.sum(column).over(Window.partitionBy(*partition_by)),
    )


def percent_change(first: Column, last: Column) -> Column:
    """Return the percentage change from ``first`` to ``last``, or null if ``first`` is 0."""
    return F.try_divide(100.0 * (last - first), first)


def threshold_band(
    value: Column, thresholds: Mapping[str, Column | float], base_colour: str = "green"
) -> Column:
    """Return the colour of the highest threshold ``value`` reaches. ``thresholds`` must be in ascending order."""
    matches = [
        F.when(value >= threshold, colour)
        for colour, threshold in reversed(thresholds.items())
    ]
    return F.coalesce(*matches, F.lit(base_colour))
