"""Tests for batch and streaming ingestion of weather and traffic data into the store."""

import uuid

import pytest

from tests.builders import flow, poll, reading, road, route, weather
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    failing_append,
    make_df,
    append_parquet_file,
    collect_rows,
    collect_values,
)
from waypulse.jobs.traffic import backfill_traffic
from waypulse.operators.congestion import with_weather
from waypulse.operators.quality import find_orphans
from waypulse.plans.sampling.queries import weather_insert_ignore
from waypulse.plans.sql import load_sql
from waypulse.sources.datasets import stream_table
from waypulse.sources.store import Store
from waypulse.streaming.ingest import ingest_traffic, create_recorded_response_source


@pytest.fixture
def contested(spark, inputs):
    """Write polls whose keys conflict with each other, with a stored reading and with stored weather."""
    append_parquet_file(inputs, "roads", [road(1), road(2), road(3)])
    append_parquet_file(
        inputs, "traffic_data", [reading(900, at(minutes=1), current_speed=7)]
    )
    append_parquet_file(
        inputs,
        "weather_data",
        [(key, 0.0, 0.0, f"Stored {key}", None, None, at(minutes=2)) for key in "ba"],
    )
    poll_keys = [(1, 0), (1, 0), (1, 1), (1, 2), (2, 0), (1, 3)]
    append_parquet_file(
        inputs,
        "topic_messages",
        [
            poll(i, road_id, at(minutes=minute))
            for i, (road_id, minute) in enumerate(poll_keys, 1)
        ],
    )
    flows = [flow(poll_id, speed=10 * poll_id) for poll_id in range(1, 7)]
    reports = [
        weather(1, "First"),
        weather(2, "Second"),
        weather(3),
        weather(4),
        weather(5, "x" * 51),
    ]
    append_parquet_file(
        inputs, "provider_responses", [route(1), route(2), *flows, *reports]
    )
    return inputs


def assert_conflicting_polls_loaded(store):
    inserted_df = with_weather(store.traffic.added(), store.weather.read())
    assert collect_rows(
        inserted_df,
        "current_speed",
        "road_id",
        "recorded_at",
        "weather_conditions",
        "has_weather",
    ) == [
        (10, 1, at(), "First", True),
        (40, 1, at(minutes=2), "Stored a", True),
        (50, 2, at(), None, False),
        (60, 1, at(minutes=3), None, True),
    ]
    traffic_ids = collect_values(store.traffic.read(), "traffic_id")
    assert len(set(traffic_ids)) == 5 and traffic_ids[0] == 900
    assert collect_values(store.weather.added(), "recorded_at") == [
        at(),
        at(minutes=1),
        at(minutes=3),
    ]
    assert collect_rows(store.quarantine.read(), "record_key", "reason") == [
        ("2/0", "duplicate_key"),
        ("3/0", "key_exists"),
        ("5/0", "weather_conditions_too_long"),
    ]


def run_traffic_stream(spark, messages_dir, store, responses_dir):
    polls_df = stream_table(spark, messages_dir, "topic_messages")
    ingest_traffic(
        polls_df, store, create_recorded_response_source(responses_dir)
    ).awaitTermination()


def test_backfill_is_idempotent(spark, contested, output):
    store = Store(spark, output, base=contested)
    unpolled_road_summary = (3, 0, 0, 0, 0, None)
    assert collect_rows(backfill_traffic(store, contested)) == [
        (1, 5, 3, 2, 4, at(minutes=3)),
        (2, 1, 1, 0, 1, at()),
        unpolled_road_summary,
    ]
    assert collect_rows(backfill_traffic(store, contested)) == [
        (1, 5, 0, 5, 4, at(minutes=3)),
        (2, 1, 0, 1, 1, at()),
        unpolled_road_summary,
    ]
    assert_conflicting_polls_loaded(store)


@pytest.mark.parametrize("stop_at", ["weather_data", "quarantine", "traffic_data"])
def test_stream_recovers_from_failure_at_any_write(spark, contested, output, stop_at):
    store = Store(spark, output, base=contested)
    with failing_append(stop_at):
        run_traffic_stream(spark, contested, store, contested)
    assert find_orphans(
        store.traffic.read(), store.roads.read(), store.weather.read()
    ).isEmpty()
    run_traffic_stream(spark, contested, store, contested)
    assert_conflicting_polls_loaded(store)


def test_detects_key_conflicts_with_long_history(
    spark, contested, output, long_history
):
    store = Store(spark, output, base=contested)
    run_traffic_stream(spark, contested, store, contested)
    assert_conflicting_polls_loaded(store)


def test_responses_arriving_during_downtime_are_linked_to_weather(
    spark, inputs, output
):
    append_parquet_file(inputs, "roads", [road(1)])
    append_parquet_file(
        inputs, "topic_messages", [poll(1, 1), poll(2, 1, at(minutes=1))]
    )
    append_parquet_file(
        inputs, "provider_responses", [route(1), flow(1), weather(1, "Before")]
    )
    store = Store(spark, output, base=inputs)
    with failing_append("traffic_data"):
        run_traffic_stream(spark, inputs, store, inputs)
    append_parquet_file(inputs, "provider_responses", [flow(2), weather(2, "During")])
    run_traffic_stream(spark, inputs, store, inputs)
    joined_df = with_weather(store.traffic.read(), store.weather.read())
    assert collect_values(joined_df, "weather_conditions") == ["Before", "During"]


def test_weather_insert_keeps_existing_rows_and_assigns_deterministic_uuids(
    spark, contested
):
    resolved_rows = collect_rows(
        weather_insert_ignore(spark, contested), "recorded_at", "is_new", "weather_id"
    )
    assert [row[:2] for row in resolved_rows] == [
        (at(minutes=minute), minute != 2) for minute in range(4)
    ]
    assert resolved_rows[2][2] == "a"
    assert (
        len(
            {uuid.UUID(weather_id) for _, is_new, weather_id in resolved_rows if is_new}
        )
        == 3
    )
    assert (
        collect_rows(
            weather_insert_ignore(spark, contested),
            "recorded_at",
            "is_new",
            "weather_id",
        )
        == resolved_rows
    )


def test_running_stream_picks_up_new_roads(spark, inputs, output):
    append_parquet_file(inputs, "provider_responses", [route(1), flow(1), flow(2)])
    append_parquet_file(inputs, "topic_messages", [poll(1, 1)])
    store = Store(spark, output)
    query = ingest_traffic(
        stream_table(spark, inputs, "topic_messages"),
        store,
        create_recorded_response_source(inputs),
        "1 second",
    )
    try:
        query.processAllAvailable()
        store.roads.append(make_df(spark, "roads", [road(1)]))
        append_parquet_file(inputs, "topic_messages", [poll(2, 1, at(minutes=1))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(store.traffic.read(), "recorded_at") == [at(minutes=1)]
    assert collect_rows(store.quarantine.read(), "record_key", "reason") == [
        ("1", "unknown_road")
    ]


def test_output_is_independent_of_batch_boundaries_and_redeliveries(
    spark, data_dir, inputs, output
):
    messages = run_duckdb_query(
        data_dir, "SELECT * FROM topic_messages ORDER BY message_id"
    )
    store = Store(spark, output, base=data_dir)
    for end in (len(messages) // 3, len(messages)):
        append_parquet_file(inputs, "topic_messages", messages.slice(0, end))
        run_traffic_stream(spark, inputs, store, data_dir)
    inserted_df = with_weather(store.traffic.added(), store.weather.read())
    assert_same_rows(
        inserted_df, run_duckdb_query(data_dir, load_sql("ingested_traffic"))
    )
    traffic_ids = collect_values(store.traffic.read(), "traffic_id")
    assert len(set(traffic_ids)) == len(traffic_ids)
