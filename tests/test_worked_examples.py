"""Tests for named queries on small synthetic inputs with hand-computed expected results."""

import json
from datetime import date, timedelta

import pytest

from tests.builders import log_entry, message, reading, response, road, route, way
from tests.support import at, append_parquet_file, collect_rows
from waypulse.functions.time import micros
from waypulse.operators.views import View
from waypulse.plans.registry import discover_queries

NOON_VIEW = View(as_of=at())
TWO_STEP_VIEW = View(as_of=at(), period=timedelta(minutes=1))
CONSUMER = "road_ingest", "consumer"


@pytest.fixture
def result(spark, inputs):
    """Return a helper that appends rows to the input tables, runs a named query and returns its sorted rows."""

    def run_query(name, parameters=None, session=spark, **tables):
        for table, rows in tables.items():
            append_parquet_file(inputs, table, rows)
        return collect_rows(
            discover_queries()[name](session, inputs, **parameters or {})
        )

    return run_query


@pytest.fixture
def application_logs(inputs):
    """Write log entries: one only in the 11:59 window, four only in the noon window, one later and two a day old."""
    entries = [
        log_entry(at(minutes=-5), level="ERROR"),
        log_entry(at(seconds=-59), level="CRITICAL"),
        log_entry(at(), level="error"),
        log_entry(at()),
        log_entry(at(), stage=""),
        log_entry(at(microseconds=1), level="ERROR"),
        log_entry(at(days=-1), job="store_admin", stage="idle"),
        log_entry(at(days=-1), job="store_admin", component="", stage="stray"),
    ]
    append_parquet_file(inputs, "log_entries", entries)


@pytest.fixture
def scheduler_logs(inputs):
    """Write scheduler errors at and around 15-minute boundaries, plus entries with another level or job."""

    def make_entry(timestamp, level, job="airflow", **labels):
        return {
            **log_entry(timestamp),
            "labels": {"job": job, "log_level": level, **labels},
        }

    entries = [make_entry(at(), "ERROR", dag_id="d", task_id="t")] * 2
    entries += [
        make_entry(at(microseconds=1), "ERROR", dag_id="d", task_id="t"),
        make_entry(at(minutes=-15), "ERROR"),
    ]
    entries += [
        make_entry(at(), "CRITICAL", dag_id="d"),
        make_entry(at(), "ERROR", job="other"),
    ]
    append_parquet_file(inputs, "log_entries", entries)


def test_activity_counts_missing_stage_as_separate_series(result, application_logs):
    assert result("activity_by_stage", {"view": TWO_STEP_VIEW}) == [
        (*CONSUMER, "", at(), 1),
        (*CONSUMER, "load", at(minutes=-1), 1),
        (*CONSUMER, "load", at(), 3),
    ]


def test_shares_use_latest_step_per_series(result, application_logs):
    assert result("stage_activity_share", {"view": NOON_VIEW}) == [
        (*CONSUMER, "", at(), 1, 25.0),
        (*CONSUMER, "load", at(), 3, 75.0),
        ("store_admin", "consumer", "idle", at(days=-1, minutes=4), 1, 100.0),
    ]
    assert result("level_distribution", {"view": NOON_VIEW}) == [
        (*CONSUMER, "load", "", at(), 1, 25.0),
        (*CONSUMER, "load", "CRITICAL", at(), 1, 25.0),
        (*CONSUMER, "load", "ERROR", at(minutes=-1), 1, 25.0),
        (*CONSUMER, "load", "error", at(), 1, 25.0),
        ("store_admin", "consumer", "idle", "", at(days=-1, minutes=4), 1, 100.0),
    ]


def test_component_volume_includes_only_ingest_jobs(result, application_logs):
    counts = zip(range(-5, 6), [1, 1, 1, 1, 1, 4, 5, 5, 5, 5, 1])
    assert result("volume_by_component") == [
        ("consumer", at(minutes=minute), count) for minute, count in counts
    ]


def test_stage_volume_includes_zero_baseline_for_idle_component(
    result, application_logs
):
    assert result("volume_by_stage", {"view": TWO_STEP_VIEW}) == [
        (*CONSUMER, "", at(minutes=-1), 0),
        (*CONSUMER, "", at(), 0),
        (*CONSUMER, "load", at(minutes=-1), 1),
        (*CONSUMER, "load", at(), 3),
        ("store_admin", "consumer", "", at(minutes=-1), 0),
        ("store_admin", "consumer", "", at(), 0),
    ]


def test_error_rates_use_full_range_as_lookback_window(result, application_logs):
    view = View(as_of=at(), period=timedelta(minutes=5), step=timedelta(minutes=5))
    assert result("error_rate", {"view": view}) == [
        (*CONSUMER, "load", 1, 2, 50.0),
        ("store_admin", "consumer", "idle", 0, 0, 0.0),
    ]
    assert [
        row[4:]
        for row in result("error_rate_series", {"view": view})
        if row[2:4] == ("load", "Total Logs")
    ] == [
        (at(minutes=-5), 1.0),
        (at(), 2.0),
    ]


def test_range_query_aligns_steps_to_request_end_time(result, application_logs):
    view = View(
        ".+",
        line="^do",
        as_of=at(minutes=1),
        period=timedelta(days=2),
        step=timedelta(hours=7),
        window=None,
    )
    assert result("panel_range_query", {"requests": {"mine": (view, "job")}}) == [
        ("mine", "road_ingest", at(minutes=1), 6),
        ("mine", "store_admin", at(hours=-21, minutes=1), 2),
    ]


def test_label_values_exclude_stages_without_component(result, application_logs):
    assert result("log_label_values") == [
        ("component", "road_ingest", "", "consumer"),
        ("component", "store_admin", "", "consumer"),
        ("job", "", "", "road_ingest"),
        ("job", "", "", "store_admin"),
        ("stage", *CONSUMER, "load"),
        ("stage", "store_admin", "consumer", "idle"),
    ]


def test_dag_error_is_counted_in_five_sliding_windows(result, scheduler_logs):
    assert result("errors_by_dag") == [
        *(("", at(minutes=minute), 1) for minute in range(-15, -10)),
        *(
            ("d", at(minutes=minute), count)
            for minute, count in enumerate([2, 3, 3, 3, 3, 1])
        ),
    ]
    view = View(as_of=at(minutes=3), period=timedelta(minutes=15))
    assert result("dag_error_gauge", {"view": view}) == [
        ("", 2, "green"),
        ("d", 11, "orange"),
    ]


def test_15_minute_windows_are_end_inclusive(result, scheduler_logs):
    assert result("errors_by_task") == [
        ("", "", at(minutes=-15), 1),
        ("d", "t", at(), 2),
        ("d", "t", at(minutes=15), 1),
    ]
    assert result("dag_volume_by_level") == [
        ("", "ERROR", at(minutes=-15), 1, 1, "green"),
        ("d", "CRITICAL", at(), 1, 1, "green"),
        ("d", "ERROR", at(), 2, 3, "green"),
        ("d", "ERROR", at(minutes=15), 1, 3, "green"),
    ]


def test_top_streams_break_ties_by_normalized_labels(result):
    label_sets = [
        {"job": "j", "z": "1"},
        {"z": "1", "empty": "", "job": "j"},
        {"job": "j", "b": "1"},
    ]
    entries = [
        {**log_entry(), "labels": labels}
        for labels in [*label_sets, {"job": "j", "a": "1"}, {"a": "no job"}]
    ]
    assert result("top_log_streams", {"n": 2}, log_entries=entries) == [
        ("j", at(), 1, "job=j,z=1", 2),
        ("j", at(), 2, "a=1,job=j", 1),
    ]


def test_latest_logs_sort_by_timestamp_then_arrival_order(result):
    lines = [
        (1, "newest", "a"),
        (0, "tied early", "a"),
        (0, "tied late", "a"),
        (0, "alone", "b"),
        (9, "no job", ""),
    ]
    entries = [
        log_entry(at(seconds=second), line, job=job) for second, line, job in lines
    ]
    latest_rows = result("latest_logs", {"n": 2}, log_entries=entries)
    assert [(*row[:2], row[4]) for row in latest_rows] == [
        ("a", 1, "newest"),
        ("a", 2, "tied late"),
        ("b", 1, "alone"),
    ]
    assert [
        row[4] for row in result("latest_logs", {"view": View("a", as_of=at())})
    ] == ["tied late", "tied early"]


def test_rejects_only_logs_strictly_older_than_one_week(result):
    cutoff_ns = micros(at(hours=-168)) * 1000
    values = [[str(cutoff_ns), "in time"], [str(cutoff_ns - 1), "late"]]
    body = json.dumps({"streams": [{"stream": {"job": "j"}, "values": values}]})
    assert result(
        "reject_late_logs",
        log_payloads=[(1, "push", None, at(), body), (2, "query", "j", at(), body)],
    ) == [(1, at(), "job=j", cutoff_ns - 1, "late")]


def test_task_summary_aggregates_attempts_in_numeric_order(result):
    def make_log_file(attempt, *lines):
        content = "\n".join(
            f"[2025-04-13T12:0{minute}:00.000+0000] {{t}} {text}"
            for minute, text in lines
        )
        return (
            f"dag_id=d/run_id=r/task_id=t/attempt={attempt}.log",
            at(minutes=9),
            content,
        )

    files = [
        make_log_file(9, (1, "ERROR - first"), (2, "ERROR - second")),
        make_log_file(10, (0, "CRITICAL - last\n  traceback")),
    ]
    assert result(
        "task_attempt_summary", task_log_files=[*files, ("other.log", at(), "x")]
    ) == [("d", "r", "t", 2, 4, 3, 1, at(), at(minutes=9), "last")]


def test_worst_roads_excludes_unknown_roads_and_breaks_ties_by_lowest_id(result):
    delays = [
        (2, 0, 20),
        (2, 0, 40),
        (1, 0, 30),
        (1, 0, None),
        (3, 0, 29),
        (9, 0, 99),
        (3, 12, -5),
    ]
    traffic = [
        reading(
            i,
            at(hours=hour),
            road_id=road_id,
            current_travel_time=delay,
            free_flow_travel_time=0,
        )
        for i, (road_id, hour, delay) in enumerate(delays)
    ]
    assert result(
        "worst_roads_daily", {"n": 2}, roads=map(road, (1, 2, 3)), traffic_data=traffic
    ) == [
        (date(2025, 4, 13), 1, 1, "Road 1", 1, 30.0),
        (date(2025, 4, 13), 2, 2, "Road 2", 2, 30.0),
        (date(2025, 4, 14), 1, 3, "Road 3", 1, -5.0),
    ]


def test_weather_conditions_are_normalized_and_unknown_when_unmatched(result):
    weather = [
        ("a", 0.0, 0.0, " FOG\t", 1.0, 80.0, at()),
        ("b", 0.0, 0.0, "fog", 1.0, 90.0, at()),
    ]
    samples = [
        ("a", "Heavy", 10),
        ("b", "Heavy", 20),
        ("b", "Heavy", None),
        ("a", "Severe", 5),
        ("a", None, 1),
    ]
    samples += [("gone", "Heavy", 7)]
    traffic = [
        reading(i, at(), condition, weather_id=weather_id, current_speed=speed)
        for i, (weather_id, condition, speed) in enumerate(samples)
    ]
    assert result(
        "congestion_by_weather", weather_data=weather, traffic_data=traffic
    ) == [
        ("fog", "Heavy", 3, 0.75, 15.0, 260 / 3),
        ("fog", "Severe", 1, 0.25, 5.0, 80.0),
        ("unknown", "Heavy", 1, 1.0, 7.0, None),
    ]


def test_preview_limits_rows_by_id_and_ranks_them_by_time(result):
    traffic = [reading(4, at(days=-1)), reading(1, at(hours=1)), reading(3), reading(2)]
    preview_rows = result("traffic_preview", {"n": 3}, traffic_data=traffic)
    assert [(row[0], row[-1]) for row in preview_rows] == [(1, 3), (2, 1), (3, 2)]


def test_partition_summary_counts_redeliveries_separately(result):
    messages = [
        *[message(4, "t", None, at(hours=1))] * 3,
        message(9, "t", "x"),
        message(5, "t", "x", partition=1),
    ]
    assert result("topic_partition_summary", topic_messages=messages) == [
        ("t", 0, 2, 2, 4, 9, at(hours=1)),
        ("t", 1, 1, 0, 5, 5, at()),
    ]


def test_requests_cover_valid_runs_all_roads_and_downsampled_points(result):
    tables = {
        "discovery_runs": [(1, at(), "1e-5", " -2 ", None), (2, at(), "91", "0", None)],
        "roads": [road(1), road(2)],
        "provider_responses": [route(1, (0.0, 0.001, 0.006))],
    }
    assert result("provider_requests", **tables) == [
        ("flow", 1, 0, "0.0,0.0"),
        ("flow", 1, 2, "0.006,0.0"),
        ("map", 1, 0, 'way(around:500.0, 0.00001, -2.0) ["highway"]'),
        ("route", 1, 0, "0.0,0.0:0.006,0.0"),
        ("route", 2, 0, "0.0,0.0:0.006,0.0"),
        ("weather", 1, 0, "0.0,0.0"),
    ]


def test_map_element_deduplication_keeps_last_occurrence(result):
    nodes = [{"type": "node", "id": 1, "lat": lat, "lon": 2} for lat in (9, 1.5)]
    other_elements = [
        {"type": "way", "id": 1, "nodes": [1, 7], "tags": {"ref": "A1"}},
        {"type": "relation", "id": 2},
    ]
    responses = [
        response(
            "map",
            {"elements": nodes + other_elements},
            status,
            call_id=status,
            run_id=3,
        )
        for status in (200, 500)
    ]
    assert result("map_elements_split", provider_responses=responses * 2) == [
        (200, "node", 1, 3, 1.5, 2.0, None, None, None, None),
        (200, "way", 1, 3, None, None, "1,7", None, None, "A1"),
    ]


def test_route_point_distances_are_ellipsoidal(result):
    # At the equator, a thousandth of a degree of latitude is 110.574 m.
    routes = [route(1, (0.0, 0.001, 0.001, -0.001)), route(2, (0.0, 1.0))]
    distance_rows = result(
        "route_point_distances", roads=[road(1)], provider_responses=routes
    )
    assert [tuple(round(value, 2) for value in row) for row in distance_rows] == [
        (1, 1, 110.57, 110.57),
        (1, 2, 0.0, 110.57),
        (1, 3, 221.15, 331.72),
    ]


def test_way_pace_averages_readings_within_100_metres(result):
    # Two ways run north, 111 m apart. A reading lies on the first, between both, on the second, or far from either.
    nodes = [(1, 0.0, 0.0), (2, 0.01, 0.0), (3, 0.0, 0.001), (4, 0.01, 0.001)]
    weather = [
        ("a", None, None, " Rain", None, None, at()),
        ("b", None, None, "RAIN", None, None, at()),
    ]
    readings = [
        reading(1, current_speed=80, weather_id="a"),
        reading(2, current_speed=25, longitude=0.0005, weather_id="b"),
        reading(
            3, current_speed=40, longitude=0.001, weather_id="a", road_closure=True
        ),
        reading(4, current_speed=0, longitude=1.0, weather_id="a"),
        reading(5, current_speed=10),
        reading(6, free_flow_speed=0, weather_id="a"),
    ]
    ways = [way(1, [1, 2]), way(2, [3, 4]), (3, [1, 2], {"waterway": "canal"})]
    pace_rows = result(
        "way_weather_pace",
        traffic_data=readings,
        weather_data=weather,
        map_ways=ways,
        map_nodes=nodes,
    )
    assert [(*row[:4], round(row[4], 9), round(row[5], 9)) for row in pace_rows] == [
        (1, "rain", 2, 0, 0.75, 0.4),
        (1, "unknown", 1, 0, 0.2, 0.2),
        (2, "rain", 2, 1, 0.275, 0.4),
    ]


def test_duplicate_json_keys_keep_last_value_with_default_session_config(spark, result):
    def run_in_default_session(name, **tables):
        session = spark.newSession()
        assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
        return result(name, session=session, **tables)

    road_template = '{"name": "x", "name": "%s", "start_lat": 1, "start_lon": 2, "end_lat": 3, "end_lon": 4}'
    messages = [message(1, "traffic-topic", '{"road_id": 1, "x": 1, "x": 2}')]
    messages += [
        message(2, "road-topic", f"[{road_template % 'a'}, {road_template % 'b'}]")
    ]
    report = response("weather", '{"current": {"temp_c": 1, "temp_c": 2}}', poll_id=1)
    assert (
        run_in_default_session(
            "poll_road_lookup", roads=[road(1)], topic_messages=messages
        )[0][2]
        == "ok"
    )
    assert [row[2:4] for row in run_in_default_session("road_message_validation")] == [
        ("ok", "a"),
        ("ok", "b"),
    ]
    assert run_in_default_session("poll_weather", provider_responses=[report]) == [
        (1, 1, "Unknown", 2.0, 0.0)
    ]
