"""Tests for road discovery, messaging and ingestion."""

import json

import pytest
from pyspark.sql import functions as F

from tests.builders import message, response, road, road_item, way
from tests.support import (
    at,
    failing_append,
    make_df,
    append_parquet_file,
    collect_rows,
    collect_values,
)
from waypulse.jobs.roads import (
    discover_roads,
    onboard_roads,
    publish_polls,
    validate_road_messages,
)
from waypulse.operators import discovery
from waypulse.operators.messages import (
    POLL_TOPIC,
    ROAD_TOPIC,
    decode_polls,
    decode_road_messages,
    find_road_name_conflicts,
)
from waypulse.sources.datasets import read_table, stream_table
from waypulse.sources.store import Quarantine, Store
from waypulse.sources.topics import Outbox, from_kafka_records, to_kafka_records
from waypulse.streaming.ingest import ingest_roads


def node(node_id, lat, lon=0.0):
    return {"type": "node", "id": node_id, "lat": lat, "lon": lon}


def make_named_way(name, nodes):
    return {
        "type": "way",
        "id": 1,
        "nodes": nodes,
        "tags": {"highway": "primary", "name": name},
    }


def make_map_response(run_id, *elements, **columns):
    return response("map", {"elements": elements}, run_id=run_id, **columns)


def test_classifies_coordinates_as_valid_invalid_or_missing(spark):
    cases = [
        ("90", "-180", "valid"),
        ("\t+1.5e1 ", ".5", "valid"),
        (None, "5.", "valid"),
        ("90.1", "0", "invalid"),
        ("nan", "0", "invalid"),
        ("1d", "0", "invalid"),
        ("28,6", "0", "invalid"),
        ("٣", "0", "invalid"),
        ("1e999", "0", "invalid"),
        (" ", "nan", "missing"),
    ]
    runs = make_df(
        spark,
        "discovery_runs",
        [(i, at(), lat, lon, None) for i, (lat, lon, _) in enumerate(cases)],
    )
    validated = collect_rows(
        discovery.validate_coordinates(runs),
        "run_id",
        "status",
        "lat",
        "lon",
        "radius_m",
    )
    assert [row[1] for row in validated] == [status for _, _, status in cases]
    assert [row[2:] for row in validated[1:4]] == [
        (15.0, 0.5, 500.0),
        (28.60507059568563, 5.0, 500.0),
        (None, None, 500.0),
    ]


def test_way_requires_name_and_both_endpoints(spark):
    ways = [
        way(1, [1, 99, 2], name="A", ref="9"),
        way(2, [1], name="", ref="9"),
        way(3, [1, 2], ref=""),
        way(4, [1, 99], name="no end"),
        way(5, [], name="no nodes"),
        way(6, None, name="no list"),
        (7, [1, 2], {"name": "canal"}),
        (8, [1, 2], None),
    ]
    nodes = make_df(spark, "map_nodes", [(1, 1.0, 2.0), (2, 3.0, 4.0)])
    valid_ways = discovery.with_way_endpoints(
        discovery.with_road_name(make_df(spark, "map_ways", ways)), nodes
    )
    assert collect_rows(valid_ways, "road_name", "start_lat", "end_lat") == [
        ("A", 1.0, 3.0),
        ("Highway 9", 1.0, 1.0),
    ]


def test_merged_endpoints_use_existing_nodes_and_break_ties_by_lowest_id(spark):
    schema = "start_lat int, start_lon int, start_node bigint, end_lat int, end_lon int, end_node bigint"
    ways = make_df(
        spark,
        schema,
        [
            (1, 9, 1, 3, 1, 7),
            (2, 0, 2, 2, 8, 4),
            (1, 5, 4, 3, 0, 5),
            (1, 5, 3, 3, 1, 6),
        ],
    )
    assert collect_rows(
        discovery.merge_roads(ways.withColumn("road_name", F.lit("A")), [])
    ) == [("A", 4, 1, 5, 3, 3, 1, 6)]


def test_discovery_publishes_each_run_once_and_quarantines_failed_runs(
    spark, inputs, output
):
    append_parquet_file(
        inputs,
        "discovery_runs",
        [(1, at()), (2, at(), "x"), (3, at(), ""), (4, at()), (5, at()), (6, at())],
    )
    responses = [
        make_map_response(
            1, node(1, 9.0), make_named_way("Older", [1]), fetched_at=at(minutes=-1)
        ),
        make_map_response(
            1,
            node(1, 1.0),
            make_named_way("B", [1, 2]),
            make_named_way("A", [2, 1]),
            node(2, 2.0),
            node(1, 1.5),
        ),
        response("map", "busy", status=429, run_id=1, fetched_at=at(minutes=1)),
        make_map_response(2, node(1, 1.0), make_named_way("Invalid run", [1])),
        response("map", '{"elements": [', run_id=5),
        make_map_response(
            6,
            node(1, 1.0),
            node(1, None),
            make_named_way("Moved node has no position", [1]),
        ),
    ]
    append_parquet_file(inputs, "provider_responses", responses * 2)
    for _ in range(2):
        outbox = discover_roads(spark, inputs, output)
    [(run_id, payload)] = collect_rows(
        outbox.read(ROAD_TOPIC), "message_key", "payload"
    )
    assert run_id == 1
    assert json.loads(payload) == [
        {
            "name": "A",
            "start_lat": 2.0,
            "start_lon": 0.0,
            "end_lat": 1.5,
            "end_lon": 0.0,
        },
        {
            "name": "B",
            "start_lat": 1.5,
            "start_lon": 0.0,
            "end_lat": 2.0,
            "end_lon": 0.0,
        },
    ]
    assert collect_rows(Quarantine(spark, output).read(), "record_key", "reason") == [
        ("2", "invalid_coordinates"),
        ("3", "missing_coordinates"),
        ("4", "no_answer"),
        ("5", "unreadable_answer"),
    ]


def test_invalid_item_does_not_affect_other_items_in_message(spark, inputs, output):
    items = [
        road_item("🚗" * 255),
        5,
        road_item(7),
        road_item("x" * 256),
        road_item("A", "1.0"),
        [road_item("B")],
    ]
    payloads = [items, road_item(""), [], '"text"', '[{"name": "cut', None]
    append_parquet_file(
        inputs,
        "topic_messages",
        [message(i, ROAD_TOPIC, payload) for i, payload in enumerate(payloads)] * 2,
    )
    assert collect_rows(
        validate_road_messages(spark, inputs, output),
        "message_id",
        "item_no",
        "status",
        "end_lon",
    ) == [
        (0, 1, "ok", 4.0),
        (0, 2, "no_name", None),
        (0, 3, "no_name", None),
        (0, 4, "name_too_long", None),
        (0, 5, "no_coordinates", None),
        (0, 6, "no_name", None),
        (1, 1, "ok", 4.0),
        (3, 0, "unreadable", None),
        (4, 0, "unreadable", None),
        (5, 0, "unreadable", None),
    ]
    quarantined = dict(
        collect_rows(Quarantine(spark, output).read(), "record_key", "payload")
    )
    assert (
        len(quarantined) == 8
        and quarantined["0/2"] == "5"
        and quarantined["4/0"] == '[{"name": "cut'
    )
    assert spark.read.parquet(f"{output}/valid_roads.parquet").count() == 2


def test_name_conflicts_count_occurrences_and_variants(spark):
    road_message = message(
        4,
        ROAD_TOPIC,
        [
            road_item("A"),
            road_item("A"),
            road_item("a"),
            road_item("B"),
            road_item("B", 9),
        ],
    )
    items = decode_road_messages(
        make_df(spark, "topic_messages", [road_message, road_message])
    )
    conflicts = find_road_name_conflicts(
        items, make_df(spark, "roads", [road(1, "A"), road(2, "C")])
    )
    assert collect_rows(conflicts) == [("A", 1, 2, 4, 2), ("B", None, 2, 4, 2)]


def test_road_stream_keeps_first_record_per_name_and_stable_ids_after_restart(
    spark, inputs, output
):
    append_parquet_file(inputs, "roads", [road(70, "A")])
    store = Store(spark, output, base=inputs)

    def run_stream():
        ingest_roads(
            stream_table(spark, inputs, "topic_messages"), store
        ).awaitTermination()
        return collect_rows(
            store.roads.read(), "road_name", "start_lat", "created_at", "road_id"
        )

    first_message = message(
        1,
        ROAD_TOPIC,
        [road_item("A"), road_item("B", 5), road_item("B", 6)],
        at(minutes=1),
    )
    append_parquet_file(inputs, "topic_messages", [first_message])
    before = run_stream()
    append_parquet_file(
        inputs,
        "topic_messages",
        [
            first_message,
            message(2, ROAD_TOPIC, [road_item("B", 7), road_item("C"), None], at()),
        ],
    )
    with failing_append("quarantine"):
        run_stream()
    after = run_stream()

    assert [row[:3] for row in after] == [
        ("A", 0.0, at()),
        ("B", 5.0, at(minutes=1)),
        ("C", 1.0, at()),
    ]
    assert after[:2] == before and 70 == after[0][3] < after[1][3] < after[2][3]
    assert collect_rows(store.quarantine.read(), "record_key", "reason") == [
        ("2/3", "no_name")
    ]


@pytest.mark.parametrize("stop_at", ["roads", "topic_messages"])
def test_onboarding_recovers_after_failed_write(spark, inputs, output, stop_at):
    append_parquet_file(inputs, "roads", [road(70, "Stored")])
    append_parquet_file(inputs, "discovery_runs", [(1, at(minutes=5)), (2, at())])
    ways = [make_named_way(name, [1]) for name in ("Stored", "New", "x" * 256)]
    append_parquet_file(
        inputs,
        "provider_responses",
        [
            make_map_response(1, node(1, 1.0), *ways),
            make_map_response(2, node(1, 2.0), *ways),
        ],
    )
    store = Store(spark, output, base=inputs)
    with failing_append(stop_at):
        onboard_roads(store, inputs)
    for _ in range(2):
        onboard_roads(store, inputs)
    [(name, start_lat, road_id)] = collect_rows(
        store.roads.added(), "road_name", "start_lat", "road_id"
    )
    assert (name, start_lat) == ("New", 2.0) and road_id > 70
    assert collect_values(Outbox(spark, output).read(POLL_TOPIC), "payload") == [
        f'{{"road_id": {road_id}}}'
    ]


def test_each_polling_cycle_is_published_once_and_can_be_consumed(
    spark, inputs, output
):
    append_parquet_file(inputs, "roads", [road(3), road(1, created_at=None)])
    for sent_at, limit in [(at(), None), (at(), None), (at(minutes=1), 1)]:
        publish_polls(spark, inputs, output, sent_at, limit)
    polls = decode_polls(read_table(spark, output, "topic_messages"))
    assert collect_rows(polls, "sent_at", "road_id") == [
        (at(), 1),
        (at(), 3),
        (at(minutes=1), 1),
    ]
    assert len(set(collect_values(polls, "poll_id"))) == 3


def test_kafka_records_round_trip(spark):
    schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    records = make_df(
        spark,
        schema,
        [
            ("é".encode(), "t", partition, offset, at())
            for partition in (0, 1)
            for offset in (0, 1)
        ],
    )
    messages = from_kafka_records(records)
    assert messages.dtypes == make_df(spark, "topic_messages", []).dtypes
    assert len(set(collect_values(messages, "message_id"))) == 4
    assert collect_rows(to_kafka_records(messages)) == collect_rows(
        records, "topic", "value"
    )
