"""Tests for the ML models: holdout performance, data leakage and reproducibility."""

from datetime import datetime, timezone

import numpy as np
import pytest

from tests.builders import reading
from tests.support import (
    at,
    run_duckdb_query,
    make_df,
    split_table,
    append_parquet_file,
    collect_rows,
    settings,
    collect_values,
)
from waypulse.jobs.learning import learn_speed
from waypulse.models import congestion_class, speed_forecast
from waypulse.models.road_profiles import cluster_profiles, build_road_profiles
from waypulse.operators.readings import CONGESTION_CLASSES
from waypulse.plans.traffic.queries import (
    congestion_class_model,
    road_profile_clusters,
    speed_forecast_model,
)

SCORE_FROM = datetime(2025, 4, 7, tzinfo=timezone.utc)
SCORING_PREDICATE = f"recorded_at >= TIMESTAMPTZ '{SCORE_FROM}'"


@pytest.fixture(scope="module")
def large_data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def reshuffled(data_dir, inputs):
    """Return an input directory with the stored readings reordered and split across several files."""
    for table, order_by in (
        ("traffic_data", "hash(traffic_id)"),
        ("weather_data", "weather_id"),
    ):
        for chunk in split_table(data_dir, table, order_by):
            append_parquet_file(inputs, table, chunk)
    return inputs


def test_classifier_beats_constant_baseline(spark, large_data_dir):
    predictions = congestion_class_model(spark, large_data_dir)
    expected_sql = f"""
        SELECT traffic_id, traffic_condition FROM traffic_data WHERE traffic_condition IS NOT NULL AND {SCORING_PREDICATE}"""
    assert collect_rows(predictions, "traffic_id", "actual") == collect_rows(
        run_duckdb_query(large_data_dir, expected_sql)
    )
    assert set(collect_values(predictions, "predicted")) == set(CONGESTION_CLASSES)
    metrics = congestion_class.evaluate(predictions).first()
    assert metrics.baseline_accuracy == 0.25 and metrics.balanced_accuracy > 0.45


def test_classifier_has_no_target_leakage(spark, data_dir, inputs):
    masking_sql = f"""
        SELECT * REPLACE (
            if({SCORING_PREDICATE} AND traffic_condition IS NOT NULL, 'Heavy', traffic_condition) AS traffic_condition,
            if({SCORING_PREDICATE}, 1, current_speed) AS current_speed,
            if({SCORING_PREDICATE}, true, road_closure) AS road_closure)
        FROM traffic_data"""
    append_parquet_file(inputs, "traffic_data", run_duckdb_query(data_dir, masking_sql))
    append_parquet_file(
        inputs, "weather_data", run_duckdb_query(data_dir, "SELECT * FROM weather_data")
    )
    original_df, masked_df = (
        congestion_class_model(spark, input_dir) for input_dir in (data_dir, inputs)
    )
    assert collect_rows(masked_df, "traffic_id", "predicted") == collect_rows(
        original_df, "traffic_id", "predicted"
    )


def test_speed_model_halves_mean_baseline_error(spark, large_data_dir, output):
    predictions = learn_speed(spark, large_data_dir, output, SCORE_FROM)
    not_null_predicate = "road_id + latitude + longitude + current_speed IS NOT NULL"
    expected = run_duckdb_query(
        large_data_dir,
        f"SELECT traffic_id, current_speed FROM traffic_data WHERE {not_null_predicate} AND {SCORING_PREDICATE}",
    )
    assert collect_rows(predictions, "traffic_id", "actual_speed") == collect_rows(
        expected
    )
    assert all(
        0 <= speed < 1000 for speed in collect_values(predictions, "predicted_speed")
    )
    metrics = speed_forecast.evaluate(predictions).first()
    assert metrics.mean_error < 0.5 * metrics.baseline_error


def test_forecast_uses_only_same_location_readings_from_30_seconds_to_1_hour_earlier(
    spark,
):
    timeline = [(-50, 10), (-20.1, 20), (15, 30), (15, 40), (3700, 50)]
    readings = [
        reading(i, at(hours=12, seconds=offset_s), current_speed=speed)
        for i, (offset_s, speed) in enumerate(timeline)
    ]
    readings.append(reading(5, at(hours=12, seconds=60), latitude=1.0))
    features = speed_forecast.forecast_inputs(
        make_df(spark, "traffic_data", readings), make_df(spark, "weather_data", [])
    )
    assert [
        share for _, share in collect_rows(features, "traffic_id", "recent_share")
    ] == [None, None, 0.4, 0.4, None, None]


@pytest.mark.parametrize("past_readings", [0, 10])
def test_models_predict_with_empty_or_constant_history(spark, inputs, past_readings):
    history = [reading(i, at(days=-20)) for i in range(past_readings)]
    append_parquet_file(
        inputs,
        "traffic_data",
        [*history, reading(98), reading(99, road_id=7, free_flow_speed=None)],
    )
    append_parquet_file(inputs, "weather_data", [])
    assert [
        speed >= 0
        for speed in collect_values(
            speed_forecast_model(spark, inputs), "predicted_speed"
        )
    ] == [True, True]
    predicted = collect_values(congestion_class_model(spark, inputs), "predicted")
    assert [label in CONGESTION_CLASSES for label in predicted] == [True, True]


def test_clusters_explain_most_of_the_variance(spark, large_data_dir):
    rows = np.array(collect_rows(road_profile_clusters(spark, large_data_dir)))
    profiles, cluster_ids = rows[:, 1:5], rows[:, 5]
    assert set(cluster_ids) == {0, 1, 2, 3}
    groups = [profiles[cluster_ids == cluster_id] for cluster_id in range(4)]
    within_cluster_sse = sum(len(group) * group.var(axis=0).sum() for group in groups)
    assert within_cluster_sse < 0.3 * len(profiles) * profiles.var(axis=0).sum()
    assert [group.mean() for group in groups] == sorted(
        group.mean() for group in groups
    )


def test_fewer_profiles_than_clusters(spark):
    readings = make_df(
        spark,
        "traffic_data",
        [reading(1), reading(2, road_id=2), reading(3, road_id=3, current_speed=999)],
    )
    assert collect_rows(
        cluster_profiles(build_road_profiles(readings)), "night", "cluster_id"
    ) == [(0.6, 0), (0.6, 0), (1.0, 1)]


@pytest.mark.parametrize(
    "query", [congestion_class_model, speed_forecast_model, road_profile_clusters]
)
def test_models_are_independent_of_input_order_and_partitioning(
    spark, data_dir, reshuffled, query
):
    expected = collect_rows(query(spark, data_dir))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert collect_rows(query(spark, reshuffled)) == expected
