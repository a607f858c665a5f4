"""Tests that micro-batch cost does not grow with stream history and that late data is never dropped."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import flow, log_entry, poll, response, road, route, weather
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    executed_plans,
    make_df,
    append_parquet_file,
    collect_rows,
    corrupt_parquet_rows,
)
from waypulse.jobs.upkeep import check_health
from waypulse.plans.sql import load_sql
from waypulse.sources import folders
from waypulse.sources.datasets import stream_table
from waypulse.sources.periods import PeriodTable
from waypulse.sources.store import Store
from waypulse.streaming.api_status import status_table, track_api_status
from waypulse.streaming.ingest import ingest_traffic, create_recorded_response_source
from waypulse.streaming.logs import metrics_table, track_log_metrics

VALUES = "at timestamp, value int"


@pytest.fixture
def listed(monkeypatch):
    """Record every directory listed through ``folders.children``."""
    paths, original_children = [], folders.children
    monkeypatch.setattr(
        folders,
        "children",
        lambda *args: paths.append(args[1]) or original_children(*args),
    )
    return paths


def test_period_lookup_reads_at_most_one_delta_chain(spark, output, listed):
    table = PeriodTable(
        spark, output, VALUES, ["at"], "at", timedelta(hours=1), chain_length=2
    )
    table.upsert(make_df(spark, VALUES, [(at(), 0), (at(hours=-1), 0)]), "first")
    for batch_id in range(1, 6):
        table.upsert(
            make_df(spark, VALUES, [(at(minutes=batch_id % 2 + 1), batch_id)]),
            f"batch-{batch_id}",
        )
    table.upsert(make_df(spark, VALUES, [(at(), 9), (at(hours=1), 9)]), "batch-5")
    assert [value for _, value in collect_rows(table.read())] == [0, 0, 4, 5, 9]
    listed.clear()
    matched_df = table.lookup(make_df(spark, VALUES, [(at(), None)]))
    assert collect_rows(matched_df) == [(at(), 0)] and len(matched_df.inputFiles()) == 2
    assert all(f"period={at().timestamp():.0f}" in path for path in listed)


def test_open_windows_skip_table_reads_and_closed_windows_are_evicted_from_state(
    spark, inputs, output
):
    def run_stream(*entries):
        append_parquet_file(inputs, "log_entries", entries)
        with executed_plans(spark) as plans:
            query = track_log_metrics(
                stream_table(spark, inputs, "log_entries"), output, shards=1
            )
            query.awaitTermination()
        reads_table = any("chain#" in plan for plan in plans)
        return query.lastProgress.stateOperators[0].numRowsTotal, reads_table

    assert run_stream(
        *(log_entry(at(days=-days)) for days in range(4)), log_entry(at(hours=12))
    ) == (2, False)
    assert run_stream(
        log_entry(at(minutes=1), level="ERROR"), log_entry(at(hours=13))
    ) == (1, False)
    assert run_stream(log_entry(at(minutes=2), ingested_at=at(hours=13))) == (1, True)
    assert_same_rows(
        metrics_table(spark, output).read(),
        run_duckdb_query(inputs, load_sql("log_metrics_stream")),
    )


def test_deduplicates_across_state_eviction_and_late_success_resets_failure_streak(
    spark, inputs, output
):
    failures = [
        response("route", "{}", 503, fetched_at=at(minutes=40 * i)) for i in range(9)
    ]
    success = response("route", "{}", fetched_at=at(minutes=130))
    for calls in (
        failures[:5] * 2,
        failures[3:],
        [success, failures[0], failures[-1]],
        [success],
    ):
        append_parquet_file(
            inputs, "provider_responses", random.Random(0).sample(calls, len(calls))
        )
    query = track_api_status(
        stream_table(spark, inputs, "provider_responses", files_per_batch=1), output
    )
    query.awaitTermination()
    status = status_table(spark, output).read()
    assert collect_rows(status, "calls", "successes", "failures", "is_down") == [
        (10, 1, 5, True)
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_batch_without_new_routes_skips_route_parsing_and_old_files(
    spark, inputs, output, listed
):
    def ingest_poll(poll_id, *routes):
        append_parquet_file(
            inputs, "topic_messages", [poll(poll_id, 1, at(minutes=poll_id))]
        )
        responses = [*routes, weather(poll_id), flow(poll_id), flow(poll_id, 1)]
        append_parquet_file(
            f"{inputs}/provider_responses.parquet/load={poll_id}",
            "provider_responses",
            responses,
        )
        listed.clear()
        with executed_plans(spark) as plans:
            polls = stream_table(spark, inputs, "topic_messages")
            ingest_traffic(
                polls, store, create_recorded_response_source(inputs)
            ).awaitTermination()
        return any("lengthInMeters" in plan for plan in plans)

    append_parquet_file(inputs, "roads", [road(1)])
    store = Store(spark, output, base=inputs)
    assert ingest_poll(1, route(1, (0.0,)))
    # Corrupt the file so that any attempt to open it fails.
    next(
        Path(inputs).glob("provider_responses.parquet/load=1/*/*.parquet")
    ).write_bytes(b"unreadable")
    assert not ingest_poll(2) and not any("load=1" in path for path in listed)
    ingest_poll(3, route(1, (5.0,), fetched_at=at(hours=-1)))
    ingest_poll(4, route(1, (1.0, 2.0), fetched_at=at(hours=1)))
    readings = collect_rows(store.traffic.read(), "recorded_at", "latitude")
    assert [(recorded_at.minute, latitude) for recorded_at, latitude in readings] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (4, 2),
    ]
    assert (
        len(store.traffic.read((at(minutes=2), at(minutes=2, seconds=30))).inputFiles())
        == 1
    )


def test_health_check_uses_metadata_without_scanning_rows(spark, output):
    store = Store(spark, output)
    store.roads.append(make_df(spark, "roads", [road(9, created_at=None)]))
    for hours in ([-30, 0, -2], [], [-1]):
        store.traffic.append(
            make_df(
                spark,
                "traffic_data",
                [{"recorded_at": at(hours=hour)} for hour in hours],
            )
        )
        store.roads.append(
            make_df(
                spark,
                "roads",
                [road(hour, created_at=at(hours=hour - 1)) for hour in hours],
            )
        )
    corrupt_parquet_rows(output)
    report = check_health(spark, output, at())
    assert collect_rows(report) == [
        ("roads", 5, at(hours=-1), True),
        ("traffic_data", 4, at(), False),
    ]
    assert store.roads.highest_id() == 9
