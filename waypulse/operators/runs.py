"""Group consecutive events into runs (gaps and islands), for any number of events per key."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.time import floor_time, micros

Measures = Mapping[str, Callable[[str], Column]]

# Many short slices distribute more evenly across tasks than one slice per partition.
_MAX_SLICE_DURATION = timedelta(hours=1)


def collapse_runs(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    id_column: str,
    state_column: str,
    measures: Measures,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive events with the same key and non-null ``state_column``.

    Events are ordered by time, then id; a gap longer than ``max_gap`` also ends a run. Each row contains
    the keys, ``state_column``, ``first_id``, ``started_at``, ``ended_at``, ``next_at`` (the start of the
    key's next run) and the ``measures``, which map column names to associative aggregate functions.

    The ordered events are split into slices of bounded size, regardless of key skew. Runs are computed within
    each slice, and only a key's first and last runs in each slice are regrouped to merge across slice boundaries.
    """
    partial_runs = events.repartitionByRange(*keys, time_column, id_column).select(
        *keys,
        state_column,
        *measures,
        F.col(id_column).alias("first_id"),
        F.col(time_column).alias("started_at"),
        F.col(time_column).alias("ended_at"),
        F.lit(None).cast("timestamp").alias("next_at"),
        F.xxhash64(
            F.spark_partition_id(), floor_time(time_column, _MAX_SLICE_DURATION)
        ).alias("_slice"),
    )
    slice_runs = _merge_adjacent_runs(
        partial_runs, keys, state_column, measures, max_gap
    )
    is_boundary_run = F.col("_opens_slice") | F.col("next_at").isNull()
    regrouped_runs = slice_runs.withColumn(
        "_slice", F.when(~is_boundary_run, F.col("_slice"))
    )
    return _merge_adjacent_runs(
        regrouped_runs, keys, state_column, measures, max_gap
    ).drop("_slice", "_opens_slice")


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    state_column: str,
    measures: Measures,
    max_gap: timedelta | None,
) -> DataFrame:
    """Merge contiguous same-state runs within each key and slice. A run with a non-null ``next_at`` is closed."""
    window = Window.partitionBy(*keys, "_slice").orderBy("started_at", "first_id")
    previous_end = F.lag("ended_at").over(window)
    continues_run = (F.lag(state_column).over(window) == F.col(state_column)) & F.lag(
        "next_at"
    ).over(window).isNull()
    if max_gap is not None:
        continues_run &= F.unix_micros("started_at") - F.unix_micros(
            previous_end
        ) <= micros(max_gap)
    flagged_runs = partial_runs.withColumns(
        {
            "_starts": ~F.coalesce(continues_run, F.lit(False)),
            "_opens_slice": previous_end.isNull(),
            "_followed_at": F.coalesce("next_at", F.lead("started_at").over(window)),
        }
    )
    return (
        flagged_runs.withColumn(
            "_run",
            F.count_if("_starts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_slice", "_run", state_column)
        .agg(
            F.expr("max(if(_starts, first_id, NULL)) AS first_id"),
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr(
                "if(count(_followed_at) = count(*), max(_followed_at), NULL) AS next_at"
            ),
            F.expr("bool_or(_opens_slice) AS _opens_slice"),
            *(aggregate(name).alias(name) for name, aggregate in measures.items()),
        )
        .drop("_run")
    )
