"""Tests for batch reports and streaming views over stored traffic readings."""

from bisect import bisect_left, bisect_right

from tests.builders import reading, road
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    failing_append,
    make_df,
    split_table,
    append_parquet_file,
    collect_rows,
)
from waypulse.operators.congestion import (
    find_closure_periods,
    find_congestion_episodes,
    hourly_congestion,
    find_speed_anomalies,
)
from waypulse.operators.health import road_freshness
from waypulse.plans.sql import load_sql
from waypulse.plans.traffic.queries import speed_percentiles_approx
from waypulse.sources.datasets import stream_table
from waypulse.streaming.road_state import (
    raise_alerts,
    read_alerts,
    spot_table,
    track_spots,
)


def test_episode_ends_on_uncongested_class_or_long_gap_and_ignores_nulls(spark):
    readings = [
        reading(1, at(), "Heavy", current_speed=None),
        reading(2, at(minutes=1), None),
        reading(3, at(minutes=20), "Severe", current_speed=4, latitude=-0.0),
        reading(4, at(minutes=40, microseconds=1), "Heavy"),
        reading(6, at(minutes=41), "Heavy"),
        reading(5, at(minutes=41), "heavy"),
    ]
    episodes_df = find_congestion_episodes(make_df(spark, "traffic_data", readings))
    assert collect_rows(
        episodes_df, "first_traffic_id", "ended_at", "readings", "severe", "min_speed"
    ) == [
        (1, at(minutes=20), 2, 1, 4),
        (4, at(minutes=40, microseconds=1), 1, 0, 30),
        (6, at(minutes=41), 1, 0, 30),
    ]


def test_closure_period_spans_gaps_and_nulls_until_reopened(spark):
    flags = [True, None, True, False, True]
    readings = [
        reading(day, at(days=day), road_closure=flag) for day, flag in enumerate(flags)
    ]
    periods_df = find_closure_periods(
        make_df(
            spark,
            "traffic_data",
            [*readings, reading(9, road_id=None, road_closure=True)],
        )
    )
    assert collect_rows(
        periods_df, "started_at", "ended_at", "readings", "reopened_at"
    ) == [
        (at(), at(days=2), 2, at(days=3)),
        (at(days=4), at(days=4), 1, None),
    ]


def test_hourly_congestion_ignores_nulls_and_avoids_integer_overflow(spark):
    extreme_times = {"current_travel_time": 2**31 - 1, "free_flow_travel_time": -1}
    readings = [
        reading(1, current_speed=None),
        reading(2, free_flow_speed=0, **extreme_times),
        reading(3, road_id=None),
    ]
    assert collect_rows(
        hourly_congestion(make_df(spark, "traffic_data", readings))
    ) == [(1, at(), 2, 0, 0, 30.0, None, 2**31)]


def test_speed_anomaly_is_strictly_below_half_the_exact_median(spark):
    speeds = [0, 24, 25, 40, 49, 51, 60, 60, 60, 999]
    readings = [
        reading(i, at(days=i), current_speed=speed) for i, speed in enumerate(speeds)
    ]
    readings += [
        reading(100 + i, at(hours=1), current_speed=speed)
        for i, speed in enumerate(speeds[:-1])
    ]
    anomalies_df = find_speed_anomalies(make_df(spark, "traffic_data", readings))
    assert collect_rows(anomalies_df, "current_speed", "usual_speed", "group_size") == [
        (0, 50.0, 10),
        (24, 50.0, 10),
    ]


def test_road_freshness_finds_longest_gap_from_subsecond_to_multiday(spark):
    offsets_by_road = {
        1: [0.1, 0.9],
        2: [0.0],
        3: [0.1, 0.9, 3.8, 4.0],
        4: [-200_000.5, -5.0, 0.0],
    }
    readings = [
        reading(0, at(seconds=offset), road_id=road_id)
        for road_id in offsets_by_road
        for offset in offsets_by_road[road_id]
    ]
    freshness_df = road_freshness(
        make_df(spark, "roads", map(road, range(1, 6))),
        make_df(spark, "traffic_data", readings),
        at(seconds=1201),
    )
    assert collect_rows(
        freshness_df, "road_id", "readings", "longest_gap_s", "is_stale"
    ) == [
        (1, 2, 0, True),
        (2, 1, None, True),
        (3, 4, 2, False),
        (4, 3, 199_995, True),
        (5, 0, None, True),
    ]


def test_approx_percentiles_are_observed_speeds_within_rank_tolerance(spark, data_dir):
    not_null_filter = "road_id IS NOT NULL AND current_speed IS NOT NULL"
    speeds_sql = f"SELECT road_id, list_sort(list(current_speed)) FROM traffic_data WHERE {not_null_filter} GROUP BY road_id"
    speeds_by_road = dict(collect_rows(run_duckdb_query(data_dir, speeds_sql)))
    for road_id, reading_count, *estimates in collect_rows(
        speed_percentiles_approx(spark, data_dir)
    ):
        speeds = speeds_by_road.pop(road_id)
        assert reading_count == len(speeds) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.15, 0.5, 0.85), estimates):
            assert estimate in speeds
            assert bisect_left(speeds, estimate) <= (quantile + 0.01) * reading_count
            assert bisect_right(speeds, estimate) >= (quantile - 0.01) * reading_count
    assert not speeds_by_road


def test_spot_state_is_unaffected_by_arrival_order_and_restarts(
    spark, data_dir, inputs, output
):
    def run_stream():
        track_spots(
            stream_table(spark, inputs, "traffic_data", files_per_batch=1),
            data_dir,
            output,
        ).awaitTermination()

    for chunk in split_table(data_dir, "traffic_data", "hash(traffic_id)"):
        append_parquet_file(inputs, "traffic_data", chunk)
    with failing_append("road_state", after_writing=True):
        run_stream()
    run_stream()
    assert_same_rows(
        spot_table(spark, output).read(),
        run_duckdb_query(data_dir, load_sql("road_state_stream")),
    )


def test_late_readings_raise_and_retract_alerts(spark, inputs, output):
    def process_readings(*readings):
        append_parquet_file(inputs, "traffic_data", readings)
        raise_alerts(
            stream_table(spark, inputs, "traffic_data"), inputs, output
        ).awaitTermination()
        return collect_rows(read_alerts(spark, output))

    append_parquet_file(inputs, "roads", [road(1)])
    orphan_readings = [reading(i, condition="Severe", road_id=9) for i in range(10, 13)]
    assert (
        process_readings(
            reading(1, at(), "Severe", road_closure=True),
            reading(2, at(days=90)),
            *orphan_readings,
        )
        == []
    )
    with failing_append("congestion_alerts"):
        process_readings(
            reading(3, at(minutes=14), None, road_closure=True),
            reading(4, at(), None, current_speed=5),
        )
    assert process_readings(reading(5, at(minutes=15))) == [
        (1, at(), "Road 1", 3, 2, 5)
    ]
    assert process_readings(reading(6, at(minutes=1))) == []
