"""Tests that SQL console inserts, updates and deletes preserve ids, unique keys and referential integrity."""

import uuid
from pathlib import Path

import pytest

from tests.builders import reading, road
from tests.support import (
    at,
    executed_plans,
    failing_append,
    make_df,
    append_parquet_file,
    collect_rows,
    collect_values,
)
from waypulse.jobs.catalog import SqlError, bootstrap_store, run_sql
from waypulse.jobs.changes import delete_rows
from waypulse.jobs.upkeep import check_health
from waypulse.sources.datasets import read_table, stream_table
from waypulse.sources.schemas import TABLE_SCHEMAS
from waypulse.sources.store import Store
from waypulse.sources.tables import Table
from waypulse.streaming.runner import start_stream
from waypulse.workspace import unique_name

INSERT_ROAD_SQL = (
    "INSERT INTO roads (road_name, start_lat, start_lon, end_lat, end_lon)"
)
NOON_SQL = "TIMESTAMP '2025-04-13 12:00:00Z'"
REJECTED_STATEMENTS = {
    "INSERT INTO roads SELECT * FROM roads WHERE road_id = 1": r"key \(road_id\) of roads",
    f"{INSERT_ROAD_SQL} VALUES ('Road 1', 0, 0, 0, 0)": r"key \(road_name\) of roads.*Road 1",
    f"{INSERT_ROAD_SQL} SELECT 'same', 0, 0, 0, 0 FROM range(2)": r"key \(road_name\)",
    f"{INSERT_ROAD_SQL} VALUES (repeat('x', 256), 0, 0, 0, 0)": "at most 255",
    f"INSERT INTO weather_data (latitude, longitude, recorded_at) VALUES (1, 2, {NOON_SQL})": "latitude, longitude, rec",
    "INSERT INTO weather_data (weather_id) VALUES ('used')": r"key \(weather_id\)",
    f"INSERT INTO traffic_data (road_id, recorded_at) VALUES (1, {NOON_SQL})": "road_id, recorded_at",
    "INSERT INTO traffic_data (road_id) VALUES (9)": "road_id would refer to no row of roads.*9",
    "INSERT INTO traffic_data (weather_id) VALUES ('USED')": "weather_id would refer to no row",
    "FROM range(1) INSERT INTO traffic_data (road_id) SELECT 1 INSERT INTO traffic_data (road_id) SELECT 1": "only one",
    "UPDATE roads SET road_name = 'same'": r"key \(road_name\)",
    "UPDATE roads SET road_name = 'Twin' WHERE road_id = 1": r"key \(road_name\)",
    "UPDATE roads SET road_id = 7 WHERE road_id = 3": "road_id cannot change",
    "UPDATE roads SET start_lat = NULL": "start_lat must not be null",
    "UPDATE roads SET colour = 'red'": "colour is no column",
    "UPDATE roads SET start_lat = 1 / (road_id - 2)": "DIVIDE_BY_ZERO",
    "UPDATE traffic_data SET road_id = 1 WHERE road_id = 2": "road_id, recorded_at",
    "UPDATE traffic_data SET weather_id = 'gone' WHERE road_id = 2": "weather_id would refer to no row",
    "DELETE FROM weather_data": "weather_id would refer to no row of weather_data.*used",
}


@pytest.fixture
def console(spark, inputs, output):
    """Return a SQL console for a store with existing violations: a duplicate road name and an orphaned reading."""
    append_parquet_file(inputs, "roads", [road(1), road(2, "Twin"), road(3, "Twin")])
    append_parquet_file(
        inputs,
        "weather_data",
        [("used", 1.0, 2.0, "Fog", None, None, at()), ("idle", *[None] * 5, at())],
    )
    foreign_keys = [(1, "used"), (2, None), (9, "gone")]
    append_parquet_file(
        inputs,
        "traffic_data",
        [
            reading(i, road_id=road_id, weather_id=weather_id)
            for i, (road_id, weather_id) in enumerate(foreign_keys, 1)
        ],
    )
    schema = unique_name("roads_traffic")
    bootstrap_store(spark, output, inputs, schema)
    return lambda statement, **params: run_sql(spark, statement, schema, params)


def test_invalid_statement_raises_descriptive_error_and_leaves_files_unchanged(
    console, output
):
    files_before = set(Path(output).rglob("*"))
    for statement, error_pattern in REJECTED_STATEMENTS.items():
        with pytest.raises(SqlError, match=error_pattern):
            console(statement)
    assert set(Path(output).rglob("*")) == files_before


def test_insert_generates_stable_ids_and_allows_nulls_in_keys(spark, console, output):
    console(
        "INSERT INTO roads VALUES (NULL, 'road 1', 0, 0, 0, 0, NULL), (500, 'Road 1 ', 0, 0, 0, 0, NULL)"
    )
    console("INSERT INTO roads VALUES (4, 'Low', 0, 0, 0, 0, NULL)")
    console(
        f"{INSERT_ROAD_SQL} SELECT 'New ' || id, 0, 0, 0, 0 FROM range(0, 30, 1, 4)"
    )
    road_ids = {
        name: road_id
        for road_id, name in collect_rows(
            console("SELECT road_id, road_name FROM roads")
        )
    }
    assert len(set(road_ids.values())) == len(road_ids) == 35
    assert (
        500
        == road_ids["Road 1 "]
        < road_ids["road 1"]
        < min(road_ids[f"New {i}"] for i in range(30))
    )

    console(
        f"INSERT INTO weather_data (latitude, recorded_at) SELECT 1, {NOON_SQL} FROM range(2)"
    )
    generated_ids = set(collect_values(console("TABLE weather_data"), "weather_id")) - {
        "used",
        "idle",
    }
    assert len(set(map(uuid.UUID, generated_ids))) == 2
    insert_sql = f"""INSERT INTO traffic_data (road_id, weather_id, recorded_at)
        SELECT :road, :weather, {NOON_SQL} FROM range(:n)"""
    console(insert_sql, road=road_ids["New 7"], weather=min(generated_ids), n=1)
    console(insert_sql, road=None, weather=None, n=2)
    assert (
        len(set(collect_values(Store(spark, output).traffic.read(), "traffic_id"))) == 6
    )


def test_update_supports_arbitrary_predicates_and_ignores_existing_violations(
    spark, console, output
):
    console(
        "update ROADS set Road_Name = if(road_id = 1, 'Twin', 'Road ' || (road_id - 1))"
    )
    console(
        "UPDATE traffic_data AS t SET t.current_speed = t.current_speed + :more, road_closure = DEFAULT",
        more=5,
    )
    console(
        """WITH foggy AS (SELECT * FROM weather_data WHERE weather_conditions = 'Fog')
        UPDATE traffic_data
        SET recorded_at = recorded_at + INTERVAL 48 HOURS, latitude = (SELECT max(latitude) FROM foggy)
        WHERE weather_id IN (SELECT weather_id FROM foggy)"""
    )
    assert collect_rows(console("TABLE roads"), "road_id", "road_name") == [
        (1, "Twin"),
        (2, "Road 1"),
        (3, "Road 2"),
    ]
    traffic_df = read_table(spark, output, "traffic_data")
    readings = collect_rows(
        traffic_df, "road_id", "current_speed", "road_closure", "latitude"
    )
    assert readings == [(1, 35, False, 1.0), (2, 35, False, 0.0), (9, 35, False, 0.0)]
    assert collect_values(
        Store(spark, output).traffic.read((at(days=2), at(days=3))), "traffic_id"
    ) == [1]
    files_before = set(Path(output).rglob("*"))
    for noop_statement in (
        "UPDATE roads SET road_name = road_name",
        "DELETE FROM roads WHERE road_id = NULL",
    ):
        console(noop_statement)
    assert set(Path(output).rglob("*")) == files_before


def test_road_delete_cascades_to_traffic_atomically(spark, console, inputs, output):
    def get_remaining_road_ids():
        return [
            collect_values(console(f"TABLE {table}"), "road_id")
            for table in ("roads", "traffic_data")
        ]

    for table in ("roads", "traffic_data"):
        with failing_append(table, after_writing=True):
            console("DELETE FROM roads WHERE road_id = 1")
        assert get_remaining_road_ids() == [[1, 2, 3], [1, 2, 9]]
    # Bypass the catalog to simulate a crash just after the delete is committed.
    delete_rows(Store(spark, output), "roads", make_df(spark, "roads", [road(1)]))
    assert get_remaining_road_ids() == [[2, 3], [2, 9]]
    console("DELETE FROM weather_data")
    bootstrap_store(spark, output, inputs, schema := unique_name("roads_traffic"))
    assert run_sql(spark, "TABLE weather_data", schema).count() == 0
    assert collect_values(check_health(spark, output, at()), "row_count") == [2, 2]


def test_store_stream_reads_each_row_exactly_once_across_rewrite(spark, inputs, output):
    def copy_new_rows():
        start_stream(
            stream_table(spark, store.location, "roads"), sink.append, output, "copy"
        ).awaitTermination()

    append_parquet_file(inputs, "roads", [road(1)])
    store = Store(spark, f"{output}/store", base=inputs)
    sink = Table(spark, f"{output}/copy", TABLE_SCHEMAS["roads"])
    store.roads.append(make_df(spark, "roads", [road(2), road(3)]))
    copy_new_rows()
    delete_rows(store, "roads", make_df(spark, "roads", [road(2)]))
    store.roads.append(make_df(spark, "roads", [road(4)]))
    copy_new_rows()
    assert collect_values(store.roads.read(), "road_id") == [
        1,
        3,
        4,
    ] and collect_values(sink.read(), "road_id") == [2, 3, 4]


def test_rejected_insert_writes_once_and_valid_insert_gets_contiguous_ids(
    spark, console
):
    insert_sql = "INSERT INTO traffic_data (road_id, recorded_at) SELECT {}, timestamp_seconds(id) FROM range(0, 900, 1, 9)"
    with executed_plans(spark) as plans, pytest.raises(
        SqlError, match="road_id would refer to no row"
    ):
        console(insert_sql.format(9))
    assert sum("InsertIntoHadoopFsRelationCommand" in plan for plan in plans) == 1
    console(insert_sql.format(1) + " WHERE id NOT BETWEEN 150 AND 449")
    assert collect_values(
        console("SELECT traffic_id FROM traffic_data"), "traffic_id"
    ) == list(range(1, 604))
