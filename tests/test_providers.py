"""Tests for provider requests, API key redaction and health monitoring. All API keys are fake."""

import json
import time
from dataclasses import replace
from datetime import date, timedelta
from io import BytesIO
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_flow_response,
    log_entry,
    poll,
    response,
    road,
    make_route_response,
    weather,
    make_weather_response,
)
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
from waypulse.cli import main
from waypulse.jobs.fetching import Fetcher, fetch_all
from waypulse.operators.api_usage import daily_status, find_outage_periods
from waypulse.operators.redaction import redact_requests, redact_leaked_keys
from waypulse.operators.requests import build_route_requests
from waypulse.operators.screening import with_candidate_substrings
from waypulse.plans.providers.queries import flow_request_jitter, provider_fetch_live
from waypulse.plans.sql import load_sql
from waypulse.sources.datasets import stream_table
from waypulse.sources.providers import (
    Endpoint,
    HttpConnection,
    http_get,
    read_connection,
    create_replay_connection,
)
from waypulse.sources.rate_limits import RateLimit, TokenBucket
from waypulse.sources.store import Store
from waypulse.streaming.api_status import status_table, track_api_status
from waypulse.streaming.ingest import ingest_traffic, create_live_response_source
from waypulse.workspace import materialize

POLLS_SCHEMA = "poll_id bigint, road_id bigint, sent_at timestamp"


@pytest.fixture
def connection(spark, monkeypatch):
    """Return an HTTP connection stubbed inside the Spark task. Requests with a radius of 13.0 time out."""
    monkeypatch.setitem(spark.sparkContext.environment, "PROVIDER_KEY", "made-up-key")
    bodies = {
        "route": make_route_response([(0.0, 0.0), (0.001, 0.0), (0.006, 0.0)]),
        "flow": make_flow_response(),
        "weather": make_weather_response(),
    }

    def fake_get(url, timeout_s):
        if "around:13.0" in unquote(url):
            raise TimeoutError
        return 200 if url.endswith("key=made-up-key") else 403, json.dumps(
            {**bodies.get(url.split("/")[3], {}), "echo": url}
        )

    kinds = ["map", *bodies]
    endpoints = {
        kind: Endpoint(
            f"https://provider.example/{kind}/{{request}}?key={{key}}", "PROVIDER_KEY"
        )
        for kind in kinds
    }
    return HttpConnection(endpoints, calls_per_second=20, connections=2, get=fake_get)


def make_sequential_calls(*outcomes, start=at()):
    """Build call records one second apart from ``(kind, status)`` pairs."""
    return [
        response(kind, "{}", status, fetched_at=start.replace(second=i))
        for i, (kind, status) in enumerate(outcomes)
    ]


def test_jitter_is_bounded_uniform_and_deterministic(spark, data_dir):
    points = flow_request_jitter(spark, data_dir)
    expected_sql = f"""
        SELECT poll_id, point_idx, latitude, longitude
        FROM ({load_sql("poll_road_lookup")}) JOIN ({load_sql("route_thinning")}) USING (road_id)"""
    assert_same_rows(points, run_duckdb_query(data_dir, expected_sql))
    offsets = collect_rows(
        points.selectExpr(
            "query_lat - latitude AS north", "query_lon - longitude AS east"
        )
    )
    assert len({offset for pair in offsets for offset in pair}) == 2 * len(offsets)
    for axis_offsets in zip(*offsets):
        bin_ids = [int((offset + 0.0005) // 0.00025) for offset in axis_offsets]
        assert set(bin_ids) == {0, 1, 2, 3}
        assert all(
            0.2 < bin_ids.count(bin_id) / len(axis_offsets) < 0.3 for bin_id in range(4)
        )
    assert (
        collect_rows(flow_request_jitter(spark, data_dir))
        == collect_rows(points)
        != collect_rows(flow_request_jitter(spark, data_dir, 1))
    )


def test_rerun_fetches_only_pending_requests(spark, output):
    recorded_calls = [
        weather(1),
        weather(1, attempt=2),
        response("weather", "<html>", poll_id=2),
        weather(2, attempt=2),
    ]
    provider = create_replay_connection(
        make_df(
            spark,
            "provider_responses",
            [{**call, "url": "https://w.example/?key=k1"} for call in recorded_calls],
        )
    )
    requests = make_df(
        spark,
        "kind string, poll_id bigint",
        [("weather", poll_id) for poll_id in (1, 2, 3)],
    )
    limited_fetcher = Fetcher(spark, output, provider, quota=4)
    limited_fetcher.fetch(requests)
    assert limited_fetcher.responses.read().count() == 4

    Fetcher(spark, output, provider).fetch(requests)
    responses = limited_fetcher.responses.read()
    assert collect_rows(responses, "poll_id", "attempt", "status", "is_final") == [
        (1, 1, 200, True),
        (2, 1, 200, False),
        (2, 2, 200, True),
        (3, 1, None, False),
        (3, 2, None, False),
        (3, 3, None, True),
    ]
    assert set(collect_values(responses, "url")) == {"", "https://w.example/?key=****"}
    assert len(set(collect_values(responses, "call_id"))) == 6


def test_route_that_failed_during_outage_is_retried_after_delay(
    spark, output, connection, monkeypatch
):
    def fetch_route_statuses(provider):
        polls = make_df(spark, POLLS_SCHEMA, [(7, 1, at())])
        roads = make_df(spark, "roads", [road(1)])
        fetcher = Fetcher(spark, output, provider)
        fetcher.fetch_for_polls(polls, roads)
        return collect_values(
            fetcher.responses.read().filter(F.col("kind") == "route"), "status"
        )

    failing_connection = replace(connection, get=lambda url, timeout_s: (503, ""))
    assert (
        fetch_route_statuses(failing_connection)
        == fetch_route_statuses(connection)
        == [503] * 3
    )
    monkeypatch.setattr("waypulse.jobs.fetching.ROUTE_RETRY_AFTER", timedelta(0))
    assert (
        fetch_route_statuses(connection)
        == fetch_route_statuses(failing_connection)
        == [200, 503, 503, 503]
    )


def test_empty_and_stale_routes_are_refetched(spark, output, connection, monkeypatch):
    def fetch_success_flags(provider):
        fetcher = Fetcher(spark, output, provider)
        requests = build_route_requests(make_df(spark, "roads", [road(1)]))
        fetcher.fetch(requests, retry_after=timedelta(0))
        return collect_values(fetcher.responses.read(), "is_good")

    assert fetch_success_flags(
        replace(connection, get=lambda url, timeout_s: (200, '{"routes": []}'))
    ) == [False]
    assert (
        fetch_success_flags(connection)
        == fetch_success_flags(connection)
        == [False, True]
    )
    monkeypatch.setattr("waypulse.jobs.fetching.ROUTE_MAX_AGE", timedelta(0))
    assert fetch_success_flags(connection) == [False, True, True]


def test_quota_covers_whole_polls_oldest_first_and_skips_flow_without_weather(
    spark, output
):
    def fetch_with_quota(subdir, quota, num_points, recorded_poll_ids):
        replay_connection = create_replay_connection(
            make_df(spark, "provider_responses", map(weather, recorded_poll_ids))
        )
        requests = [
            ("flow", poll_id, point_idx)
            for poll_id in (9, 10, 11)
            for point_idx in range(num_points)
        ]
        requests += [("weather", poll_id, 0) for poll_id in (9, 10, 11)]
        fetcher = Fetcher(spark, f"{output}/{subdir}", replay_connection, quota)
        fetcher.fetch(
            make_df(spark, "kind string, poll_id bigint, point_idx int", requests)
        )
        return collect_rows(fetcher.responses.read().groupBy("poll_id", "kind").count())

    assert fetch_with_quota("short of flow", 5, 3, [9, 10, 11]) == [
        (9, "flow", 3),
        (9, "weather", 1),
    ]
    assert fetch_with_quota("short of weather", 2, 1, [10]) == [
        (9, "weather", 1),
        (10, "flow", 1),
        (10, "weather", 1),
    ]


def test_throttled_provider_is_paused_while_others_continue(spark, output, connection):
    throttled_connection = replace(
        connection,
        connections=1,
        get=lambda url, timeout_s: (429 if "weather" in url else 200, "{}"),
    )
    calls = [
        (kind, poll_id, 0, "0,0")
        for kind in ("flow", "weather")
        for poll_id in range(5)
    ]
    requests = make_df(
        spark, "kind string, poll_id bigint, point_idx int, request string", calls
    )
    fetcher = Fetcher(spark, output, throttled_connection)
    fetcher.fetch(requests)
    assert collect_rows(fetcher.responses.read().groupBy("kind").count()) == [
        ("flow", 5),
        ("weather", 1),
    ]
    Fetcher(spark, output, connection).fetch(requests)
    assert fetcher.responses.read().filter("is_good").count() == 10


def test_live_ingest_from_file_source_skips_polls_sent_before_first_start(
    spark, inputs, output, connection, monkeypatch
):
    monkeypatch.setattr("waypulse.commands.read_connection", lambda path: connection)
    append_parquet_file(inputs, "roads", [road(1)])
    command = f"ingest-traffic --data {inputs} --base {inputs} --store {output} --providers stand-in"
    for poll_id in (7, 8):
        append_parquet_file(
            inputs, "topic_messages", [poll(poll_id, 1, at(minutes=poll_id))]
        )
        assert main(command.split(), spark) == 0
    assert {
        timestamp.minute
        for timestamp in collect_values(
            Store(spark, output).traffic.read(), "recorded_at"
        )
    } == {8}


def test_live_fetch_handles_timeouts_and_redacts_api_keys(
    spark, inputs, output, connection
):
    append_parquet_file(
        inputs,
        "discovery_runs",
        [(1, at()), (2, at(), None, None, 13.0), (3, at(), "north")],
    )
    append_parquet_file(inputs, "roads", [road(1), road(2)])
    append_parquet_file(inputs, "topic_messages", [poll(7, 1)])
    responses = fetch_all(spark, inputs, Fetcher(spark, output, connection))
    assert collect_rows(responses.groupBy("kind", "status").count()) == [
        ("flow", 200, 2),
        ("map", None, 3),
        ("map", 200, 1),
        ("route", 200, 1),
        ("weather", 200, 1),
    ]
    assert (
        "https://provider.example/route/0.0,0.0:0.006,0.0?key=****"
        in collect_values(responses, "url")
    )
    assert "made-up-key" not in str(collect_rows(responses))


def test_dry_run_issues_exactly_the_requests_required_by_runs_and_polls(
    spark, small_data_dir, inputs
):
    # Replay returns a route's first response while the SQL uses its latest, so deduplicate to one per route.
    route_dedup_predicate = "kind <> 'route' OR row_number() OVER (PARTITION BY kind, road_id ORDER BY call_id) = 1"
    append_parquet_file(
        inputs,
        "provider_responses",
        run_duckdb_query(
            small_data_dir, f"FROM provider_responses QUALIFY {route_dedup_predicate}"
        ),
    )
    for table in ("discovery_runs", "roads", "topic_messages"):
        append_parquet_file(
            inputs, table, run_duckdb_query(small_data_dir, f"FROM {table}")
        )
    expected_sql = f"""
        WITH polls AS (SELECT * FROM ({load_sql("poll_road_lookup")}) WHERE status = 'ok'),
             points AS (SELECT * FROM polls JOIN ({load_sql("route_thinning")}) USING (road_id))
        SELECT 'map/' || run_id AS request_key FROM ({load_sql("coordinate_validation")}) WHERE status = 'valid'
        UNION SELECT 'route/' || road_id FROM polls
        UNION SELECT 'weather/' || poll_id FROM points
        UNION SELECT 'flow/' || poll_id || '/' || point_idx FROM points"""
    assert_same_rows(
        provider_fetch_live(spark, inputs).filter("is_final"),
        run_duckdb_query(inputs, expected_sql),
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", None, BytesIO(b"quota spent"))

    monkeypatch.setattr("waypulse.sources.providers.urlopen", raise_http_error)
    assert http_get("https://provider.example/", 1.0) == (429, "quota spent")


def test_read_connection_parses_config_file(tmp_path):
    config = {
        "connections": 9,
        "endpoints": {
            "weather": {"url": "https://w.example/{request}", "timeout_s": 10}
        },
    }
    config["limits"] = {"weather": {"calls_per_second": 2, "burst": 18}}
    (tmp_path / "providers.json").write_text(json.dumps(config))
    endpoints = {"weather": Endpoint("https://w.example/{request}", None, 10)}
    expected = HttpConnection(
        endpoints, connections=9, limits={"weather": RateLimit(2, 18)}
    )
    assert read_connection(str(tmp_path / "providers.json")) == expected


def test_connection_respects_rate_limit(spark, connection):
    calls = spark.range(30).selectExpr(
        "'flow' AS kind", "string(id) AS request", "string(id) AS request_key"
    )
    start_time = time.monotonic()
    assert connection(calls).filter(F.col("status") == 200).count() == 30
    assert time.monotonic() - start_time >= 30 / connection.calls_per_second


def test_throughput_matches_per_provider_rate_limit_despite_latency(spark, connection):
    def slow_get(url, timeout_s):
        start_time = time.time()
        time.sleep(0.5)
        return 200, str(start_time)

    rates = {"traffic": 60, "weather": 15}
    slow_connection = replace(
        connection,
        get=slow_get,
        limits={name: RateLimit(rate) for name, rate in rates.items()},
    )
    kind_expr = "element_at(array('flow', 'flow', 'flow', 'route', 'weather'), int(id % 5) + 1) AS kind"
    responses = collect_rows(
        slow_connection(
            spark.range(300).selectExpr(
                kind_expr, "'0,0' AS request", "id AS request_key"
            )
        ),
        "kind",
        "body",
    )
    assert len(responses) == 300
    for name, rate in rates.items():
        start_times = sorted(
            float(body)
            for kind, body in responses
            if (kind == "weather") == (name == "weather")
        )
        peak_calls = max(
            sum(window_start <= ts < window_start + 2 for ts in start_times)
            for window_start in start_times
        )
        # Allow some tolerance: a thread may wake slightly after its token becomes available.
        assert 2 * rate * 0.95 <= peak_calls <= 2 * rate * 1.05 + 1


def test_token_bucket_staggers_tasks_and_caps_tokens_at_burst_size(monkeypatch):
    def acquire_tokens(bucket, count):
        return [bucket.take() or clock.now for _ in range(count)]

    def fake_sleep(seconds):
        clock.now += seconds

    clock = SimpleNamespace(now=0.0, sleep=fake_sleep, time=lambda: clock.now)
    monkeypatch.setattr("waypulse.sources.rate_limits.time", clock)
    buckets = [TokenBucket(RateLimit(4, burst=4), task_idx, 2) for task_idx in range(2)]
    assert acquire_tokens(buckets[0], 3) == [0, 0.5, 1]
    clock.now = 0.0
    assert acquire_tokens(buckets[1], 3) == [0.25, 0.75, 1.25]
    clock.now = 100.0
    assert acquire_tokens(buckets[1], 4) == [100, 100, 100.25, 100.75]


def test_traffic_stream_fetches_from_live_providers(spark, inputs, output, connection):
    append_parquet_file(inputs, "roads", [road(1)])
    append_parquet_file(inputs, "topic_messages", [poll(7, 1)])
    store = Store(spark, output, base=inputs)
    polls = stream_table(spark, inputs, "topic_messages")
    ingest_traffic(
        polls, store, create_live_response_source(connection)
    ).awaitTermination()
    assert collect_rows(store.traffic.read(), "latitude", "current_speed") == [
        (0.0, 40),
        (0.006, 40),
    ]
    assert collect_values(store.weather.read(), "weather_conditions") == [
        "Sunny",
        "Sunny",
    ]


def test_redaction_masks_only_keys_from_the_same_url(spark):
    cases = {
        "https://p.example/abc?key=ab&x=1&key=abc#key=z": (
            "https://p.example/****?key=****&x=1&key=****#key=z",
            "x=1",
        ),
        "https://p.example/?KEY=a&cachekey=c7&key=": (
            "https://p.example/?KEY=a&cachekey=c7&key=",
            "KEY=a&cachekey=c7",
        ),
        "https://p.example/?q=a?key=b&&key=$1.": (
            "https://p.example/?q=a?key=b&&key=****",
            "q=a?key=b&",
        ),
        "https://p.example/key=a": ("https://p.example/key=a", ""),
    }
    calls = make_df(
        spark, "provider_responses", [response("flow", url=url) for url in cases] * 2
    )
    assert [row[2:] for row in collect_rows(redact_requests(calls))] == list(
        cases.values()
    )


@pytest.mark.parametrize("other_keys", [0, 100_000])
def test_leak_redaction_uses_leftmost_longest_match_for_any_key_count(
    spark, other_keys
):
    keys = make_df(
        spark, "key string", [("abc",), ("abcde",), ("cdx",), ("a.c|\\E é🔑",)]
    )
    keys = keys.union(spark.range(other_keys).selectExpr("'made-up-' || id"))
    lines = [
        "abcde abc",
        "abcdx",
        "ABC a-c",
        "x\na.c|\\E é🔑!",
        "abcabc",
        "",
        "ab",
        "c",
    ]
    redacted_df = redact_leaked_keys(
        make_df(spark, "log_entries", [log_entry(line=line) for line in lines]), keys
    )
    assert [
        row[1:] for row in collect_rows(redacted_df, "entry_id", "leaks", "masked_line")
    ] == [
        (2, "**** ****"),
        (1, "****dx"),
        (1, "x\n****!"),
        (2, "********"),
    ]


def test_substring_prefilter_has_low_false_positive_rate(spark):
    keys = materialize(
        spark.range(100_000).selectExpr(
            "binary('made-up-' || md5(string(id * 100))) AS piece"
        )
    )
    lines = spark.range(20_000).selectExpr(
        "'call with made-up-' || md5(string(id)) || ' failed' AS line"
    )
    assert (
        200
        <= with_candidate_substrings(lines, "line", keys)
        .select(F.explode("pieces"))
        .count()
        <= 205
    )


def test_api_is_marked_down_only_by_route_failure_at_five_or_more_failures(spark):
    success = ("route", 200)
    route_failure = ("route", 503)
    quota_exceeded = ("flow", 429)
    daily_outcomes = [
        [success, *[route_failure] * 5],
        [*[route_failure] * 5, success],
        [route_failure, *[quota_exceeded] * 5],
        [*[quota_exceeded] * 3, ("flow", None), ("flow", 500), route_failure],
        [],
        [("flow", 500), ("map", 500)],
    ]
    calls = [
        call
        for day, outcomes in enumerate(daily_outcomes)
        for call in make_sequential_calls(*outcomes, start=at(days=day))
    ]
    status = (
        daily_status(make_df(spark, "provider_responses", calls * 2))
        .filter(F.col("api") == "traffic")
        .drop("api")
    )
    assert collect_rows(status) == [
        (date(2025, 4, 13), 6, 1, 5, True),
        (date(2025, 4, 14), 6, 1, 0, False),
        (date(2025, 4, 15), 6, 0, 6, False),
        (date(2025, 4, 16), 6, 0, 5, True),
        (date(2025, 4, 17), 0, 0, 0, False),
        (date(2025, 4, 18), 1, 0, 0, False),
        (date(2025, 4, 19), 0, 0, 0, False),
    ]


def test_calls_are_ordered_by_time_then_id_at_int64_bounds(spark):
    outcomes = [
        (0, 2**63 - 1, 503),
        (1, -(2**63), 503),
        (1, 1 - 2**63, 200),
        (1, 2 - 2**63, 503),
        (2, 3 - 2**63, 503),
    ]
    calls = [
        response(
            "route", "{}", status, call_id=call_id, fetched_at=at(microseconds=offset)
        )
        for offset, call_id, status in outcomes
    ]
    assert collect_rows(
        daily_status(make_df(spark, "provider_responses", calls)).filter("calls > 0"),
        "failures",
    ) == [(2,)]


def test_outage_spans_midnight_and_ignored_calls(spark):
    calls = make_sequential_calls(*[("flow", 429)] * 3, ("flow", 500))
    calls += make_sequential_calls(
        ("route", None),
        ("route", 500),
        ("flow", 200),
        *[("route", 429)] * 4,
        start=at(days=1),
    )
    calls += make_sequential_calls(*[("weather", 503)] * 5)
    assert collect_rows(
        find_outage_periods(make_df(spark, "provider_responses", calls * 2))
    ) == [
        (
            "traffic",
            calls[0]["call_id"],
            at(),
            at(days=1, seconds=1),
            5,
            3,
            at(days=1, seconds=2),
        ),
        ("weather", calls[-5]["call_id"], at(), at(seconds=4), 5, 0, None),
    ]


def test_status_stream_handles_out_of_order_data_duplicates_and_restarts(
    spark, data_dir, inputs, output
):
    def run_stream():
        calls = stream_table(spark, inputs, "provider_responses")
        track_api_status(
            calls, output, period=timedelta(hours=12), shards=3
        ).awaitTermination()

    first, second, third = split_table(data_dir, "provider_responses", "hash(call_id)")
    append_parquet_file(inputs, "provider_responses", first)
    run_stream()
    append_parquet_file(inputs, "provider_responses", second)
    with failing_append("api_status"):
        run_stream()
    for chunk in (third, first):
        append_parquet_file(inputs, "provider_responses", chunk)
    run_stream()
    assert_same_rows(
        status_table(spark, output).read(),
        run_duckdb_query(data_dir, load_sql("api_status_stream")),
    )
