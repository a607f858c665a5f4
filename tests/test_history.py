"""Joining a small batch to a large history must match a plain join without shuffling the history."""

import re
from pathlib import Path

from tests.builders import flow, poll, response, road, route, weather
from tests.support import (
    at,
    executed_plans,
    make_df,
    append_parquet_file,
    collect_rows,
    settings,
    collect_values,
    corrupt_parquet_rows,
)
from waypulse.operators.history import (
    find_new_rows,
    prune_history,
    lookup_parents,
    get_time_spans,
)
from waypulse.sources.datasets import stream_table
from waypulse.sources.store import Store
from waypulse.streaming.api_status import status_table, track_api_status
from waypulse.streaming.ingest import ingest_traffic, create_recorded_response_source

WEATHER_LINK_SCHEMA = "weather_id string, recorded_at timestamp"


def test_large_history_is_pruned_before_shuffle(spark):
    history_df = spark.range(3_000_000)
    batch_df = spark.range(2_999_998, 3_000_001).selectExpr("int(id) AS id")
    pruned_df = prune_history(history_df, batch_df, ["id"])
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        assert collect_values(pruned_df, "id") == [2_999_998, 2_999_999]
    assert not re.search(r"\bExchange", plans[-1])
    assert collect_values(find_new_rows(history_df, batch_df, ["id"]), "id") == [
        3_000_000
    ]


def test_skips_broadcast_for_small_history_or_large_batch(spark, monkeypatch):
    small_df = spark.range(1000)
    large_df = spark.range(3_000_000)
    assert prune_history(small_df, spark.range(5), ["id"]) is small_df
    assert prune_history(large_df, spark.range(1_000_000), ["id"]) is large_df
    monkeypatch.setattr("waypulse.operators.history.MAX_BROADCAST_KEYS", 4)
    assert prune_history(large_df, spark.range(5), ["id"]) is large_df


def test_key_comparison_follows_join_semantics(spark, long_history):
    schema = "lat double, name string"
    history_df = make_df(spark, schema, [(0.0, "zero"), (None, "null"), (1.0, "Case")])
    batch_df = make_df(
        spark, schema, [(-0.0, "zero"), (None, "null"), (1.0, "case"), (1.0, "case")]
    )
    assert collect_rows(find_new_rows(history_df, batch_df, ["lat", "name"])) == [
        (None, "null"),
        (1.0, "case"),
        (1.0, "case"),
    ]


def test_parent_lookup_matches_regardless_of_time_gap(spark, long_history):
    def lookup_parent_ids(*weather_ids):
        batch_df = make_df(
            spark,
            WEATHER_LINK_SCHEMA,
            [(weather_id, at()) for weather_id in weather_ids],
        )
        return collect_values(
            lookup_parents(batch_df, weather_df, "weather_id", "recorded_at"),
            "weather_id",
        )

    weather_df = make_df(
        spark,
        WEATHER_LINK_SCHEMA,
        [("near", at()), ("unlinked", at()), ("far", at(days=-30))],
    )
    assert lookup_parent_ids("near", None) == ["near"]
    assert lookup_parent_ids("near", "far", "lost") == ["far", "near"]
    assert lookup_parent_ids() == []


def test_late_row_gets_separate_time_span(spark):
    timestamps = [at(hours=-30), at(seconds=-20), at(seconds=20), None]
    df = make_df(spark, "at timestamp", [(ts,) for ts in timestamps])
    assert get_time_spans(df, "at") == [
        (timestamps[0], timestamps[0]),
        (timestamps[1], timestamps[2]),
    ]


def test_late_poll_and_dangling_foreign_key_do_not_scan_history(
    spark, inputs, output, long_history
):
    def ingest(*minutes):
        append_parquet_file(
            inputs,
            "topic_messages",
            [poll(1000 * minute, 1, at(minutes=minute)) for minute in minutes],
        )
        append_parquet_file(inputs, "provider_responses", [route(1)])
        append_parquet_file(
            f"{inputs}/provider_responses.parquet/{minutes[0]}",
            "provider_responses",
            build_responses(minutes),
        )
        polls_df = stream_table(spark, inputs, "topic_messages")
        ingest_traffic(
            polls_df, store, create_recorded_response_source(inputs)
        ).awaitTermination()

    def build_responses(minutes):
        return [
            builder(1000 * minute) for minute in minutes for builder in (flow, weather)
        ]

    append_parquet_file(inputs, "roads", [road(1)])
    store = Store(spark, output, base=inputs)
    ingest(*range(60, 300))
    history_dirs = [
        *Path(output).glob("*_data.parquet/load=*"),
        f"{inputs}/provider_responses.parquet/60",
    ]
    ingest(300)
    for directory in history_dirs:
        corrupt_parquet_rows(directory)
    ingest(301, 1)

    latest_load_df = store.traffic.read_loads(store.traffic.loads()[-1:]).select(
        "weather_id", "recorded_at"
    )
    children_df = latest_load_df.union(
        make_df(spark, WEATHER_LINK_SCHEMA, [("80000000-dangling", at(minutes=301))])
    )
    parents_df = lookup_parents(
        children_df, store.weather.read(), "weather_id", "recorded_at"
    )
    assert collect_values(parents_df, "recorded_at") == [at(minutes=1), at(minutes=301)]


def test_api_status_does_not_reread_calls_before_last_success(spark, inputs, output):
    def track_calls(*outcomes):
        calls = [
            response("route", "{}", status, fetched_at=at(hours=hour))
            for hour, status in outcomes
        ]
        append_parquet_file(inputs, "provider_responses", calls)
        track_api_status(
            stream_table(spark, inputs, "provider_responses"), output
        ).awaitTermination()

    track_calls((0, 503), (1, 503))
    corrupt_parquet_rows(f"{output}/api_calls.parquet")
    track_calls((2, 200), (3, 503))
    assert collect_rows(status_table(spark, output).read(), "calls", "failures") == [
        (4, 1)
    ]
