"""Skew-aware operators must return the same results as their plain equivalents."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import reading, road
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_rows,
    settings,
    collect_values,
)
from waypulse.models import congestion_class, speed_forecast
from waypulse.operators.keyed import (
    assign_ids,
    assign_ids_in_place,
    first_per_key,
    last_per_key,
    top_per_key,
)
from waypulse.operators.messages import lookup_roads
from waypulse.operators.networks import connected_components
from waypulse.operators.runs import collapse_runs
from waypulse.operators.skew import repartition_across_cores, salted_join
from waypulse.workspace import materialize

MODEL_INPUTS = {
    congestion_class: congestion_class.labelled_readings,
    speed_forecast: speed_forecast.forecast_inputs,
}
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(200).selectExpr("id div 2 AS key", "id AS value")
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert_same_rows(
            salted_join(skewed, lookup_df, ["key"], ["id"], how, 100),
            skewed.join(lookup_df, "key", how),
        )


def test_salted_join_distributes_hot_and_null_keys(spark, skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    with settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = salted_join(skewed, lookup_df, ["key"], ["id"], "left", 100)
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("last")
        )
        assert max(collect_values(partition_counts_df, "rows")) < 9000 / 4


def test_low_frequency_keys_are_salted_with_many_shuffle_partitions(spark, capsys):
    df = spark.range(30_000).selectExpr("id", "id % 3000 AS key")
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "20000",
            "spark.sql.debug.maxToStringFields": "9999",
        },
    ):
        salted_join(
            df, spark.range(3000).toDF("key"), ["key"], ["id"], rows_per_salt=5
        ).explain()
    plan = capsys.readouterr().out
    assert all(
        str(key) in plan
        for key in collect_values(
            spark.range(3000).selectExpr("xxhash64(id) AS key"), "key"
        )
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition of ``df``."""
    partition_counts = Counter(
        collect_values(df.withColumn("task", F.spark_partition_id()), "task")
    )
    return max(partition_counts.values()) / partition_counts.total()


def test_road_lookup_avoids_skew_from_hot_and_null_road_ids(spark):
    polls_df = spark.range(200_000).selectExpr(
        "id AS poll_id", "now() AS sent_at", "nullif(id % 2, 0) AS road_id"
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            max_partition_fraction(
                lookup_roads(polls_df, make_df(spark, "roads", [road(1)]))
            )
            < 1 / 3
        )


def test_connected_components_avoids_skew_from_largest_component(spark):
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            max_partition_fraction(
                connected_components(
                    spark.range(200_000).selectExpr("0L AS a", "id + 1 AS b")
                )
            )
            < 1 / 3
        )


def test_scoring_avoids_skew_from_readings_with_same_hour_and_weather(spark, output):
    timestamp_expr = "timestamp_millis(id) AS recorded_at"
    traffic_df = make_df(spark, "traffic_data", [reading(0)]).drop(
        "traffic_id", "recorded_at"
    )
    traffic_df = materialize(
        spark.range(150_000)
        .selectExpr("id AS traffic_id", timestamp_expr)
        .crossJoin(traffic_df)
    )
    weather_df = make_df(spark, "weather_data", [])
    for model, prepare_inputs in MODEL_INPUTS.items():
        readings_df = materialize(prepare_inputs(traffic_df, weather_df))
        path = f"{output}/{model.__name__}"
        model.train(readings_df.filter("traffic_id < 3"), path)
        with settings(spark, FORCE_SHUFFLE_CONF):
            assert max_partition_fraction(model.score(readings_df, path)) < 1 / 3


def test_only_medium_inputs_are_repartitioned_across_cores(spark):
    small_df, medium_df, large_df = (
        spark.range(row_count, numPartitions=1) for row_count in (10, 10**6, 10**12)
    )
    assert (
        repartition_across_cores(small_df) is small_df
        and repartition_across_cores(large_df) is large_df
    )
    num_partitions = (
        repartition_across_cores(medium_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert num_partitions == min(spark.sparkContext.defaultParallelism, 61)


def test_input_with_enough_files_is_not_repartitioned(spark, output):
    spark.range(
        10**5, numPartitions=spark.sparkContext.defaultParallelism
    ).write.parquet(output)
    df = spark.read.parquet(output)
    assert repartition_across_cores(df) is df


def test_first_and_last_row_per_key(spark):
    df = make_df(
        spark,
        "key int, turn int, value string",
        [(1, 2, "b"), (1, 1, None), (None, 5, "c")],
    )
    assert collect_rows(first_per_key(df, ["key"], ["turn"])) == [
        (None, 5, "c"),
        (1, 1, None),
    ]
    assert collect_rows(last_per_key(df, ["key"], ["turn"])) == [
        (None, 5, "c"),
        (1, 2, "b"),
    ]


def test_top_rows_are_ranked_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id % 2 AS key", "id * 37 % 1000 AS value"
    )
    ranked_df = top_per_key(df, ["key"], [F.desc("value")], 2, "place")
    assert collect_rows(ranked_df, "key", "place", "value") == [
        (0, 1, 998),
        (0, 2, 996),
        (1, 1, 999),
        (1, 2, 997),
    ]


def test_ids_are_unique_compact_and_independent_of_partitioning(spark):
    numbered_df = assign_ids(spark.range(20_000), "new_id", ["id"], above=500)
    ids = collect_values(numbered_df, "new_id")
    assert len(set(ids)) == 20_000 and ids[0] > 500 and ids[-1] < 30_000
    assert_same_rows(
        assign_ids(spark.range(20_000).repartition(3), "new_id", ["id"], above=500),
        numbered_df,
    )


def test_ids_are_unique_with_higher_aqe_initial_partition_count(spark):
    aqe_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with settings(spark, aqe_conf):
        sorted_df = (
            spark.range(1000)
            .selectExpr("-id AS key")
            .repartitionByRange("key")
            .sortWithinPartitions("key")
        )
        numbered_rows = collect_rows(
            assign_ids_in_place(sorted_df, "id", 0).select("id", F.spark_partition_id())
        )
    assert [len(set(values)) for values in zip(*numbered_rows)] == [1000, 20]


def reference_runs(events, max_gap):
    runs = []
    for key, group in itertools.groupby(sorted(events), lambda event: event[0]):
        current = None
        for _, time, event_id, state in group:
            if (
                current
                and current["state"] == state
                and time - current["ended_at"] <= max_gap
            ):
                current.update(ended_at=time, events=current["events"] + 1)
                continue
            if current:
                current["next_at"] = time
            current = {
                "key": key,
                "state": state,
                "first_id": event_id,
                "started_at": time,
                "ended_at": time,
            }
            current.update(next_at=None, events=1)
            runs.append(current)
    return runs


@hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(),
    failure_rate=st.sampled_from([0.0, 0.02, 0.5]),
    gap_minutes=st.sampled_from([1, 500]),
)
def test_runs_are_merged_across_partitions(spark, seed, failure_rate, gap_minutes):
    rng = random.Random(seed)
    max_gap = timedelta(minutes=gap_minutes)
    events = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            at(minutes=rng.randrange(100)),
            i,
            rng.random() < failure_rate,
        )
        for i in range(400)
    ]
    events_df = make_df(
        spark, "key int, at timestamp, id bigint, state boolean", events
    ).withColumn("events", F.lit(1))
    expected = reference_runs(events, max_gap)
    with settings(spark, FORCE_SHUFFLE_CONF):
        runs_df = collapse_runs(
            events_df, ["key"], "at", "id", "state", {"events": F.sum}, max_gap
        )
        assert collect_rows(runs_df, *expected[0]) == sorted(
            tuple(run.values()) for run in expected
        )
