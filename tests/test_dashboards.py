"""Tests for windowed counts, dashboard panels, dashboard refresh and streaming log metrics."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import log_entry
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    failing_append,
    make_df,
    split_table,
    append_parquet_file,
    collect_rows,
    collect_values,
)
from waypulse.jobs.logs import refresh_dashboards
from waypulse.operators import panels
from waypulse.operators.series import (
    Steps,
    count_over_time,
    compute_running_counts,
    threshold_band,
)
from waypulse.plans.sql import load_sql
from waypulse.sources.datasets import stream_table
from waypulse.sources.tables import Snapshots
from waypulse.streaming.logs import metrics_table, track_log_metrics


def make_log_facts(spark, entries):
    return panels.extract_log_facts(make_df(spark, "log_entries", entries))


def run_log_metrics_stream(spark, input_dir, output_dir):
    track_log_metrics(
        stream_table(spark, input_dir, "log_entries"), output_dir
    ).awaitTermination()


@pytest.mark.parametrize(
    "step_minutes, window_minutes", [(1, 5), (15, 15), (10, 4), (4, 6)]
)
def test_windows_are_start_exclusive_and_end_inclusive(
    spark, step_minutes, window_minutes
):
    rng = random.Random(4)
    event_times = [
        at(minutes=rng.randrange(-20, 80), microseconds=rng.choice([-1, 0, 1]))
        for _ in range(150)
    ]
    steps = Steps(
        at(seconds=-30),
        at(minutes=60, seconds=30),
        timedelta(minutes=step_minutes),
        timedelta(minutes=window_minutes),
    )
    step_times = [at(minutes=minute) for minute in range(0, 61, step_minutes)]
    expected = Counter(
        step
        for step in step_times
        for ts in event_times
        if step - steps.window < ts <= step
    )
    events_df = make_df(
        spark, "ts timestamp, entries int", [(ts, 1) for ts in event_times]
    )
    assert dict(collect_rows(count_over_time(events_df, [], steps))) == expected
    gap_filled_df = compute_running_counts(
        events_df.withColumn("series", F.lit("")), ["series"], steps, ["entries"]
    )
    assert collect_rows(gap_filled_df, "step_ts", "entries") == [
        (step, expected[step]) for step in step_times
    ]


def test_gap_filled_series_requires_bounded_range():
    with pytest.raises(ValueError):
        Steps(end=at()).array()


def test_threshold_band_lower_bound_is_inclusive(spark):
    values_df = make_df(spark, "value int", [(9,), (10,), (99,), (100,)])
    bands_df = values_df.withColumn(
        "band", threshold_band(F.col("value"), panels.WORKFLOW_ERROR_BANDS)
    )
    assert [band for _, band in collect_rows(bands_df)] == [
        "green",
        "orange",
        "orange",
        "red",
    ]


def test_error_panels_use_distinct_error_definitions(spark):
    entries = [log_entry(line="no error found", level="INFO")] * 4 + [
        log_entry(line="retry after ERROR")
    ] * 2
    facts_df = make_log_facts(spark, [*entries, log_entry(level="CRITICAL")])
    steps = Steps(at(), at())
    assert collect_values(panels.errors_by_stage(facts_df, steps), "entries") == [6]
    assert collect_values(
        panels.count_errors_by_stream(facts_df, steps), "entries"
    ) == [2]
    assert dict(
        collect_rows(panels.error_rate_series(facts_df, steps), "log_type", "value")
    ) == {
        panels.ERROR_COUNT: 1.0,
        panels.TOTAL_COUNT: 5.0,
        panels.ERROR_PERCENTAGE: 20.0,
    }


def test_error_rate_summary_is_red_at_exactly_55_percent_and_includes_idle_stages(
    spark,
):
    entries = [log_entry(level="ERROR")] * 11 + [log_entry(level="INFO")] * 9
    entries += [log_entry(at(hours=-1), level="INFO")] * 5
    facts_df = make_log_facts(spark, [*entries, log_entry(at(days=-9), stage="idle")])
    summary_df = panels.error_rate_summary(facts_df, Steps(at(hours=-1), at()))
    assert collect_rows(
        summary_df,
        "stage",
        "log_type",
        "start_value",
        "end_value",
        "change_pct",
        "band",
    ) == [
        ("idle", panels.ERROR_PERCENTAGE, 0.0, 0.0, None, "green"),
        ("idle", panels.TOTAL_COUNT, 0.0, 0.0, None, None),
        ("idle", panels.ERROR_COUNT, 0.0, 0.0, None, None),
        ("load", panels.ERROR_PERCENTAGE, 0.0, 55.0, None, "red"),
        ("load", panels.TOTAL_COUNT, 5.0, 20.0, 300.0, None),
        ("load", panels.ERROR_COUNT, 0.0, 11.0, None, None),
    ]


def test_gauge_range_covers_counts_from_all_steps(spark):
    counts = [("a", -1, 6), ("a", 0, 1), ("b", 0, 3), ("c", 0, 4)]
    entries = [
        log_entry(at(hours=hour), "ERROR", stage=stage)
        for stage, hour, count in counts
        for _ in range(count)
    ]
    gauge_df = panels.stream_error_gauge(
        make_log_facts(spark, entries), Steps(end=at())
    )
    assert collect_rows(gauge_df, "entries", "band") == [
        (1, "green"),
        (3, "green"),
        (4, "red"),
    ]


def test_refresh_replaces_all_panels(spark, inputs, output):
    steps = Steps(at(minutes=-2), at(seconds=30))
    append_parquet_file(inputs, "log_entries", [log_entry()])
    refresh_dashboards(spark, inputs, output, steps)
    new_entries = [
        log_entry(at(seconds=10), "ERROR"),
        log_entry(at(seconds=-70), job="airflow", log_level="ERROR"),
    ]
    append_parquet_file(inputs, "log_entries", new_entries)
    refresh_dashboards(spark, inputs, output, steps)
    snapshot_dir = Snapshots(spark, output).current()
    for name, panel in panels.build_dashboard_panels(steps).items():
        assert_same_rows(
            spark.read.parquet(f"{snapshot_dir}/{name}.parquet"),
            panel(make_log_facts(spark, [log_entry(), *new_entries])),
        )


def test_incremental_metrics_match_batch_result_after_restart(
    spark, data_dir, inputs, output
):
    first_batch, second_batch, third_batch = split_table(
        data_dir, "log_entries", "ingested_at"
    )
    append_parquet_file(inputs, "log_entries", first_batch)
    run_log_metrics_stream(spark, inputs, output)
    append_parquet_file(inputs, "log_entries", second_batch)
    with failing_append("log_metrics", after_writing=True):
        run_log_metrics_stream(spark, inputs, output)
    append_parquet_file(inputs, "log_entries", third_batch)
    run_log_metrics_stream(spark, inputs, output)
    assert_same_rows(
        metrics_table(spark, output).read(),
        run_duckdb_query(data_dir, load_sql("log_metrics_stream")),
    )


def test_metrics_are_independent_of_file_order(spark, data_dir, inputs, output):
    for chunk in split_table(data_dir, "log_entries", "hash(entry_id)", 4):
        append_parquet_file(inputs, "log_entries", chunk)
    track_log_metrics(
        stream_table(spark, inputs, "log_entries", files_per_batch=1), output
    ).awaitTermination()
    assert_same_rows(
        metrics_table(spark, output).read(),
        run_duckdb_query(data_dir, load_sql("log_metrics_stream")),
    )


def test_clock_skewed_entry_does_not_close_windows(spark, inputs, output):
    append_parquet_file(
        inputs,
        "log_entries",
        [
            log_entry(),
            log_entry(at(days=400), ingested_at=at()),
            log_entry(at(hours=168)),
        ],
    )
    run_log_metrics_stream(spark, inputs, output)
    late_entries = [
        log_entry(ingested_at=at(hours=168), level="ERROR"),
        log_entry(ingested_at=at(hours=168, microseconds=1)),
    ]
    append_parquet_file(inputs, "log_entries", late_entries)
    run_log_metrics_stream(spark, inputs, output)
    counts = collect_rows(
        metrics_table(spark, output).read(), "step_ts", "entries", "errors"
    )
    assert (
        counts[:5] == [(at(minutes=minute), 2, 1) for minute in range(5)]
        and len(counts) == 15
    )
