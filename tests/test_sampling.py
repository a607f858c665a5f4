"""Tests for building traffic samples from polls and provider responses."""

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    flow,
    make_flow_response,
    message,
    poll,
    response,
    road,
    route,
    make_route_response,
    weather,
    make_weather_response,
)
from tests.support import at, make_df, append_parquet_file, collect_rows, collect_values
from waypulse.jobs.traffic import sample_traffic
from waypulse.operators.messages import POLL_TOPIC, decode_polls, lookup_roads
from waypulse.operators.readings import (
    first_flow_answers,
    poll_weather,
    parse_flow_responses,
)
from waypulse.operators.routes import (
    extract_routes,
    sampling_interval,
    build_sampling_points,
)
from waypulse.plans.sampling.queries import poll_outcomes
from waypulse.sources.store import Quarantine

METRES_PER_DEGREE_AT_EQUATOR = 110_574.3


def get_sampled_indexes(spark, routes):
    roads = make_df(spark, "roads", [road(i) for i in range(len(routes))])
    responses = make_df(
        spark,
        "provider_responses",
        [route(i, latitudes) for i, latitudes in enumerate(routes)],
    )
    points = collect_rows(
        build_sampling_points(roads, responses), "road_id", "sample_no", "point_idx"
    )
    return [
        [index for road_id, _, index in points if road_id == i]
        for i in range(len(routes))
    ]


def test_poll_road_id_must_be_json_integer(spark):
    payloads = [
        ' {"retry": true, "road_id":1}\n',
        {"road_id": 2},
        {"road_id": "1"},
        {"road_id": 1.0},
        {"ROAD_ID": 1},
    ]
    payloads += [{"road_id": 2**63}, [{"road_id": 1}], '{"road_id": 1} again', None]
    messages = make_df(
        spark,
        "topic_messages",
        [message(i, POLL_TOPIC, payload) for i, payload in enumerate(payloads)] * 2,
    )
    polls = lookup_roads(decode_polls(messages), make_df(spark, "roads", [road(1)]))
    assert [row[1] for row in collect_rows(polls, "poll_id", "status")] == [
        "ok",
        "unknown_road",
        *["unreadable"] * 7,
    ]


def test_sampling_interval_is_tenth_of_length_clamped_to_bounds(spark):
    lengths = make_df(
        spark,
        "length_m bigint",
        [(value,) for value in (None, 0, 2500, 2505, 20_000, 50_000)],
    )
    intervals = lengths.select(sampling_interval(F.col("length_m")).alias("interval_m"))
    assert collect_values(intervals, "interval_m") == [
        250.0,
        250.0,
        250.0,
        250.5,
        2000.0,
        2000.0,
    ]


def test_route_status_uses_latest_successful_response(spark):
    responses = [
        route(1, (0.0, 0.0), 3000),
        response("route", status=503, road_id=1, fetched_at=at(minutes=1)),
        route(2, fetched_at=at(minutes=-1)),
        response("route", {"routes": []}, road_id=2),
        response("route", {"routes": [{"legs": [{}]}]}, road_id=3),
        response("route", make_route_response([(0.0, 0.0), (1.0, "2.0")]), road_id=4),
        route(5, status=429),
    ]
    routes = extract_routes(
        make_df(spark, "roads", map(road, range(1, 6))),
        make_df(spark, "provider_responses", responses),
    )
    assert collect_rows(routes, "road_id", "status", "length_m", "interval_m") == [
        (1, "ok", 3000, 300.0),
        (2, "no_route", None, None),
        (3, "no_points", 0, 250.0),
        (4, "no_route", None, None),
        (5, "no_answer", None, None),
    ]


def test_downsampling_uses_ellipsoidal_distance_from_last_sampled_point(spark):
    straight = [i / 1000 for i in range(8)]
    back_and_forth = [0.0, 0.002, 0.0, 0.002]
    # 249.3 m on the ellipsoid, but 250.7 m on a sphere.
    below_interval = [0.0, 0.002255]
    assert get_sampled_indexes(
        spark, [straight, back_and_forth, below_interval, []]
    ) == [[0, 3, 6], [0], [0], []]


@hypothesis_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-60, 60).map(lambda n: n / 10_000), min_size=1),
        min_size=20,
        max_size=20,
    )
)
def test_downsampling_matches_sequential_scan_and_is_idempotent(spark, routes):
    downsampled = []
    for latitudes, sampled_indexes in zip(routes, get_sampled_indexes(spark, routes)):
        expected = [0]
        for index, latitude in enumerate(latitudes):
            if (
                abs(latitude - latitudes[expected[-1]]) * METRES_PER_DEGREE_AT_EQUATOR
                >= 250
            ):
                expected.append(index)
        assert sampled_indexes == expected
        downsampled.append([latitudes[index] for index in sampled_indexes])
    assert get_sampled_indexes(spark, downsampled) == [
        list(range(len(latitudes))) for latitudes in downsampled
    ]


def test_congestion_class_thresholds(spark):
    speeds = [
        (100, 100),
        (99, 100),
        (50, 100),
        (49, 100),
        (30, 100),
        (29, 100),
        (0, 0),
        (None, 50),
        ("9", 50),
        (9.0, 50),
    ]
    responses = make_df(
        spark,
        "provider_responses",
        [flow(1, i, *pair) for i, pair in enumerate(speeds)],
    )
    classes = [
        row[1]
        for row in collect_rows(
            parse_flow_responses(first_flow_answers(responses)),
            "point_idx",
            "traffic_condition",
        )
    ]
    assert classes == [
        "Free Flow",
        "Moderate",
        "Moderate",
        "Heavy",
        "Heavy",
        "Severe",
        "Free Flow",
        None,
        None,
        None,
    ]


def test_uses_earliest_flow_response_even_if_it_failed(spark):
    responses = [
        flow(1, fetched_at=at(seconds=1)),
        flow(1, status=None),
        response(
            "flow",
            make_flow_response(
                currentTravelTime="9", freeFlowTravelTime=8, roadClosure="true"
            ),
            poll_id=2,
            point_idx=0,
        ),
        response(
            "flow", make_flow_response(None, roadClosure=True), poll_id=3, point_idx=0
        ),
        flow(None),
    ]
    readings = parse_flow_responses(
        first_flow_answers(make_df(spark, "provider_responses", responses))
    )
    assert collect_rows(readings) == [
        (1, 0, "failed_call", None, None, None, None, None, None),
        (2, 0, "ok", 40, 50, None, 8, False, "Moderate"),
        (3, 0, "no_speed", None, None, None, None, None, None),
    ]


def test_weather_uses_first_valid_response_within_three_attempts(spark):
    responses = [
        weather(1, status=500),
        weather(1, "Fog", attempt=3),
        weather(1, "Mist", attempt=2),
    ]
    responses += [
        response("weather", body, poll_id=2, attempt=i)
        for i, body in enumerate(["{", "[]", None, "{}"], 1)
    ]
    responses += [
        response("weather", {}, poll_id=3),
        response("weather", make_weather_response(5, "20"), poll_id=4),
    ]
    assert collect_rows(
        poll_weather(make_df(spark, "provider_responses", responses))
    ) == [
        (1, 2, "Mist", 20.5, 40.0),
        (2, None, None, None, None),
        (3, 1, "Unknown", 0.0, 0.0),
        (4, 1, "Unknown", 0.0, 40.0),
    ]


def test_sampling_keeps_valid_points_and_quarantines_failures(spark, inputs, output):
    append_parquet_file(inputs, "roads", [road(1), road(2)])
    append_parquet_file(
        inputs,
        "topic_messages",
        [poll(1, 1), poll(2, 1), poll(3, 2), poll(4, 9), message(5, POLL_TOPIC, "ping")]
        * 2,
    )
    append_parquet_file(
        inputs,
        "provider_responses",
        [
            route(1, (-0.0000505, 0.0001, 0.01)),
            flow(1),
            flow(1, 1),
            flow(1, 2, status=429),
        ],
    )
    for _ in range(2):
        samples = sample_traffic(spark, inputs, output).read()
    assert collect_rows(
        samples, "poll_id", "latitude", "mapurl", "weather_conditions", "recorded_at"
    ) == [(1, -0.000051, "https://maps.example.com/maps?q=-0.0000505,0.0", None, at())]
    assert collect_rows(Quarantine(spark, output).read(), "record_key", "reason") == [
        ("1/2", "failed_call"),
        ("2/0", "no_answer"),
        ("2/2", "no_answer"),
        ("3", "no_route"),
        ("4", "unknown_road"),
        ("5", "unreadable"),
    ]
    assert collect_rows(poll_outcomes(spark, inputs)) == [
        (1, 1, "incomplete", 2, 1, False),
        (2, 1, "no_samples", 2, 0, False),
        (3, 2, "no_route", 0, 0, False),
        (4, 9, "unknown_road", 0, 0, False),
        (5, None, "unreadable", 0, 0, False),
    ]
