"""Tests for output tables, the catalog, exports, database configuration and store maintenance."""

import csv
import json
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import message, reading, road, road_item
from tests.support import (
    assert_same_rows,
    at,
    executed_plans,
    failing_append,
    make_df,
    append_parquet_file,
    collect_rows,
    settings,
    collect_values,
)
from waypulse.jobs.catalog import (
    SqlError,
    attach_store,
    bootstrap_store,
    list_tables,
    run_sql,
)
from waypulse.jobs.roads import load_roads
from waypulse.jobs.upkeep import (
    archive_readings,
    check_health,
    read_archive,
    rewrite_store,
)
from waypulse.operators.quality import (
    TABLE_RULES,
    audit_table,
    validate_columns,
    find_orphans,
)
from waypulse.plans.store.queries import store_bootstrap_job
from waypulse.sources import exports, folders
from waypulse.sources.database import get_configured_database
from waypulse.sources.datasets import read_table, stream_table
from waypulse.sources.schemas import STORED_TABLES, TABLE_SCHEMAS
from waypulse.sources.store import Store
from waypulse.sources.tables import KeyedTable, Table
from waypulse.streaming.runner import start_stream
from waypulse.workspace import (
    materialize,
    run_concurrently,
    create_scratch_dir,
    get_shared_dir,
    short_lived_intermediates,
    unique_name,
)

EDGE_CASE_STRINGS = [
    'a,"b"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf\r",
    " outer\t",
    "#hash",
    "é🚗",
    "null",
    '""',
    " ",
]


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def test_named_load_is_idempotent_and_failed_load_leaves_no_files(spark, output):
    table = Table(spark, output, "id bigint")
    table.append(spark.range(2), "first")
    table.append(spark.range(5), "first")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(9).select(
                F.when(F.col("id") < 8, F.col("id"))
                .otherwise(F.raise_error("lost"))
                .alias("id")
            )
        )
    table.append_missing(spark.range(3), ["id"])
    table.append(spark.range(0))
    assert collect_values(table.read(), "id") == [0, 1, 2]
    assert table.highest_id() == 2
    assert sorted(path.name for path in Path(output).iterdir()) == table.loads()


def test_daily_loads_assign_ids_in_one_shuffle_despite_timestamp_skew(spark, output):
    table = Table(spark, output, "id bigint, key bigint, at timestamp", "at")
    skewed_df = spark.range(9000).selectExpr(
        "id AS key", "timestamp_seconds(if(id % 2 = 0, 0, id * 30)) AS at"
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), executed_plans(spark) as plans:
        first_load, second_load = (
            table.read_loads(table.append(skewed_df, number_by=["key"]))
            for _ in range(2)
        )
    assert plans[-1].split("== Initial Plan ==")[0].count("Exchange") == 1
    assert len(set(collect_values(table.read(), "id"))) == 18_000
    assert (
        0
        < max(collect_values(first_load, "id"))
        < min(collect_values(second_load, "id"))
    )
    assert (
        max(collect_values(first_load.groupBy(F.input_file_name()).count(), "count"))
        < 9000 / 4
    )


def test_upsert_keeps_latest_row_per_key(spark, output):
    schema = "at timestamp, value int"
    table = KeyedTable(Table(spark, output, schema), ["at"])
    table.upsert(make_df(spark, schema, [(at(), 1), (at(days=1), 1)]), "z")
    table.upsert(make_df(spark, schema, [(at(), None)]), "a")
    assert collect_rows(table.read()) == [(at(), None), (at(days=1), 1)]
    assert collect_rows(
        table.lookup(make_df(spark, schema, [(at(days=1), 5), (at(days=2), 5)]))
    ) == [(at(days=1), 1)]


def test_keyed_table_reads_from_latest_snapshot(spark, output):
    schema = "key int, value int"
    table = KeyedTable(Table(spark, output, schema), ["key"], snapshot_every=2)
    for batch_id, key in enumerate([1, 2, 3, 2, 4]):
        table.upsert(make_df(spark, schema, [(key, batch_id)]), f"batch-{batch_id}")
    assert collect_rows(table.read()) == [(1, 0), (2, 3), (3, 2), (4, 4)]
    assert all("batch-4" in path for path in table.read().inputFiles())


def test_deleted_key_is_hidden_immediately_and_purged_from_next_snapshot(spark, output):
    schema = "key int, stays boolean"
    table = KeyedTable(
        Table(spark, output, schema), ["key"], snapshot_every=2, alive="stays"
    )
    for batch_id, (rows, expected_keys) in enumerate(
        [([(1, True), (2, True)], [1, 2]), ([(1, False)], [2]), ([(2, False)], [])]
    ):
        table.upsert(make_df(spark, schema, rows), f"batch-{batch_id}")
        assert collect_values(table.read(), "key") == expected_keys
    assert 1 not in collect_values(
        table.changes.read_loads(table.changes.loads()[-1:]), "key"
    )


def test_time_range_read_prunes_loads_without_matching_days(spark, output):
    table = Table(spark, output, "at timestamp", "at")
    for load_name, days in {"early": [0, 1], "wide": [-9, 9], "late": [2, 3]}.items():
        table.append(
            make_df(spark, "at timestamp", [(at(days=day),) for day in days]), load_name
        )
    filtered_df = table.read((at(days=2), at(days=9, microseconds=-1)))
    assert collect_values(filtered_df, "at") == [at(days=2), at(days=3)]
    assert not any("early" in path for path in filtered_df.inputFiles())


def test_reads_and_streams_table_partitioned_by_data_column(
    spark, small_data_dir, inputs, output
):
    responses = read_table(spark, small_data_dir, "provider_responses")
    responses.write.partitionBy("kind").parquet(f"{inputs}/provider_responses.parquet")
    assert collect_rows(
        read_table(spark, inputs, "provider_responses")
    ) == collect_rows(responses)
    sink = Table(spark, output, TABLE_SCHEMAS["provider_responses"])
    start_stream(
        stream_table(spark, inputs, "provider_responses"), sink.append, output, "copy"
    ).awaitTermination()
    assert collect_rows(sink.read()) == collect_rows(responses)


def test_jobs_and_sql_console_share_bootstrapped_store(spark, inputs, output):
    schema = unique_name("roads_traffic")
    append_parquet_file(inputs, "roads", [road(70)])
    bootstrap_store(spark, output, inputs, schema)
    store = Store(spark, output)
    store.roads.append(
        make_df(spark, "roads", [road(0, "New")]), number_by=["road_name"]
    )
    [seeded_road, (new_id, new_name)] = collect_rows(
        store.roads.read(), "road_id", "road_name"
    )
    assert seeded_road == (70, "Road 70") and new_name == "New" and new_id > 70
    assert_same_rows(run_sql(spark, "SELECT * FROM roads", schema), store.roads.read())


def test_reads_externally_written_rows_regardless_of_file_name(spark, output):
    schema = unique_name("roads_traffic")
    store = Store(spark, output)
    append_parquet_file(output, "roads", [road(20, "Stored")])
    next(Path(output).glob("roads.parquet/*")).rename(
        f"{output}/roads.parquet/data_[0].parquet"
    )
    bootstrap_store(spark, output, schema=schema)

    def load_named_roads(*names):
        load_roads(
            store,
            make_df(
                spark,
                "topic_messages",
                [message(1, "road-topic", list(map(road_item, names)))],
            ),
        )

    load_named_roads("Stored", "First")
    run_sql(spark, "INSERT INTO roads VALUES (5000, 'Typed', 0, 0, 0, 0, NULL)", schema)
    load_named_roads("Typed", "Second")
    stored_roads = collect_rows(
        read_table(spark, output, "roads"), "road_id", "road_name"
    )
    assert [name for _, name in stored_roads] == ["Stored", "First", "Typed", "Second"]
    assert collect_rows(store.roads.read(), "road_id", "road_name") == stored_roads


def test_table_partitioned_by_data_column_is_readable_but_rejects_appends(
    spark, output
):
    spark.range(4).selectExpr("id", "id % 2 AS side").write.partitionBy("side").parquet(
        output
    )
    table = Table(spark, output, "id bigint, side bigint")
    assert collect_rows(table.read()) == [(0, 0), (1, 1), (2, 0), (3, 1)]
    with pytest.raises(ValueError, match="partitioned"):
        table.append(table.read())


def test_scratch_dir_requires_shared_storage_on_cluster(spark):
    assert create_scratch_dir(spark, "test").startswith(get_shared_dir(spark))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_micro_batch_cleans_up_intermediate_tables(spark):
    with short_lived_intermediates(spark):
        [df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert df.count() == 3
    assert not any(folders.exists(spark, path) for path in df.inputFiles())


def test_csv_export_round_trips_except_empty_strings_become_null(spark, output):
    rows = [
        reading(i, at(microseconds=i), road_name=name, latitude=0.1 + 0.2)
        for i, name in enumerate([*EDGE_CASE_STRINGS, "", None])
    ]
    traffic = make_df(spark, "traffic_data", rows)
    exports.export_csv(traffic, output)
    assert_same_rows(
        exports.read_csv(spark, output, TABLE_SCHEMAS["traffic_data"]),
        traffic.replace("", None),
    )

    names = []
    for path in get_data_file_mtimes(output):
        with path.open(newline="", encoding="utf-8") as file:
            names += [record["road_name"] for record in csv.DictReader(file)]
    assert sorted(names) == sorted([*EDGE_CASE_STRINGS, "", ""])
    with pytest.raises(FileExistsError):
        exports.export_csv(traffic, output)


def test_json_export_keeps_null_fields(spark, output):
    rows = [
        (str(i), 1e-7, None, text, None, None, at(microseconds=1))
        for i, text in enumerate([*EDGE_CASE_STRINGS, "", None])
    ]
    weather = make_df(spark, "weather_data", rows)
    exports.export_json(weather, output)
    assert_same_rows(
        exports.read_json(spark, output, TABLE_SCHEMAS["weather_data"]),
        weather.withColumn("field_count", F.lit(7)),
    )
    records = [
        json.loads(line)
        for path in get_data_file_mtimes(output)
        for line in path.read_bytes().splitlines()
    ]
    assert [list(record) for record in records] == [weather.columns] * len(rows)


def test_column_rules_and_unique_keys_are_audited(spark):
    rows = [
        reading(1),
        reading(2),
        reading(3, road_id=None),
        reading(4, road_id=None),
        reading(5, None, "x" * 51),
    ]
    traffic = make_df(spark, "traffic_data", rows)
    validated_df = validate_columns(traffic, TABLE_RULES["traffic_data"])
    assert set(collect_rows(validated_df, "road_closure", "violation")) == {
        (False, None),
        (False, "recorded_at_missing"),
    }
    assert collect_rows(audit_table(traffic, TABLE_RULES["traffic_data"])) == [
        ("duplicate_key", 1),
        ("recorded_at_missing", 1),
        ("traffic_condition_too_long", 1),
    ]


@pytest.mark.parametrize(
    "age_us, stale", [(-1, False), (1_200_000_000, False), (1_200_000_001, True)]
)
def test_table_is_stale_strictly_after_twenty_minutes(
    spark, inputs, caplog, age_us, stale
):
    append_parquet_file(inputs, "roads", [road(1, created_at=None)])
    append_parquet_file(inputs, "traffic_data", [reading(1)])
    report = check_health(spark, inputs, at(microseconds=age_us))
    assert collect_rows(report) == [
        ("roads", 1, None, True),
        ("traffic_data", 1, at(), stale),
    ]
    assert (
        "roads is stale" in caplog.text
        and ("traffic_data is stale" in caplog.text) == stale
    )


def test_bootstrap_seeds_each_table_once(spark, small_data_dir):
    tables = {name: read_table(spark, small_data_dir, name) for name in STORED_TABLES}
    summary = store_bootstrap_job(spark, small_data_dir)
    assert collect_rows(summary, "table_name", "column_names", "row_count") == [
        (name, ",".join(sorted(table.columns)), table.count())
        for name, table in sorted(tables.items())
    ]
    assert_same_rows(
        spark.table(f"{summary.first().schema_name}.traffic_data"),
        tables["traffic_data"],
    )


def test_sql_console_persists_successful_writes_and_raises_on_errors(
    spark, inputs, output
):
    schema = unique_name("roads_traffic")
    bootstrap_store(spark, output, schema=schema)
    run_sql(
        spark,
        "\n insert INTO traffic_data (traffic_id) VALUES (:id) ",
        schema,
        {"id": 5},
    )
    for failing_sql in [
        "SELEC 1",
        "SELECT * FROM missing",
        "INSERT INTO traffic_data (traffic_id) SELECT 1 / id FROM range(3)",
        "INSERT INTO traffic_data (traffic_id, recorded_at) VALUES (6, now()), (7, NULL)",
        "INSERT OVERWRITE traffic_data (traffic_id) SELECT 1 / id FROM range(3)",
        "WITH t AS (SELECT 1 / id FROM range(3)) /* */ insert overwrite TABLE traffic_data (traffic_id) TABLE t",
        "BEGIN INSERT OVERWRITE traffic_data (traffic_id) SELECT 1 / id FROM range(3); END",
        "EXECUTE IMMEDIATE 'INSERT OVERWRITE traffic_data (traffic_id) SELECT 1 / id FROM range(3)'",
        "SELECT 1 / (traffic_id - 5) FROM traffic_data",
    ]:
        with pytest.raises(SqlError):
            run_sql(spark, failing_sql, schema)
    append_parquet_file(inputs, "traffic_data", [reading(1)])
    bootstrap_store(spark, output, inputs, schema)

    query = (
        "WITH t AS (SELECT traffic_id, road_closure FROM traffic_data) SELECT * FROM t"
    )
    assert collect_rows(run_sql(spark, query, schema, csv_path=f"{output}/result")) == [
        (5, False)
    ]
    assert [path.read_text() for path in get_data_file_mtimes(f"{output}/result")] == [
        "traffic_id,road_closure\n5,false\n"
    ]
    assert list_tables(spark, schema) == [
        (schema, name) for name in sorted(STORED_TABLES)
    ]
    assert spark.catalog.currentDatabase() == "default"


def test_insert_applies_same_default_timestamp_to_all_rows(spark, output):
    schema = unique_name("roads_traffic")
    start_time = datetime.now(timezone.utc)
    bootstrap_store(spark, output, schema=schema)
    run_sql(
        spark,
        "INSERT INTO weather_data (weather_id) SELECT string(id) FROM range(0, 50, 1, 5)",
        schema,
    )
    [recorded_at] = set(
        collect_values(
            run_sql(spark, "SELECT * FROM weather_data", schema), "recorded_at"
        )
    )
    assert start_time <= recorded_at <= datetime.now(timezone.utc)
    assert (
        collect_values(Store(spark, output).weather.read(), "recorded_at")
        == [recorded_at] * 50
    )


def test_attached_data_dir_is_read_only(spark, inputs, output):
    schema = unique_name("roads_traffic")
    Store(spark, inputs).roads.append(make_df(spark, "roads", [road(1)]))
    attach_store(spark, output, inputs, schema)
    with pytest.raises(SqlError):
        run_sql(spark, "INSERT INTO roads SELECT * FROM roads", schema)
    assert collect_rows(run_sql(spark, "SELECT * FROM roads", schema)) == [
        tuple(road(1).values())
    ]


@pytest.mark.parametrize("stop_at", STORED_TABLES)
def test_retiring_roads_leaves_no_orphans_even_after_failed_write(
    spark, inputs, output, stop_at
):
    append_parquet_file(inputs, "roads", [road(1), road(2)])
    append_parquet_file(
        inputs, "weather_data", [{"weather_id": "w", "recorded_at": at()}]
    )
    append_parquet_file(
        inputs,
        "traffic_data",
        [
            reading(i, road_id=road_id, weather_id="w")
            for i, road_id in enumerate([1, 2, 9, None])
        ],
    )
    original_mtimes = get_data_file_mtimes(inputs)
    source = Store(spark, f"{output}/old", base=inputs)
    target = Store(spark, f"{output}/new")
    retired_ids = make_df(spark, "road_id bigint", [(1,), (9,)])
    with failing_append(stop_at):
        rewrite_store(source, target, retired_ids)
    assert find_orphans(
        target.traffic.read(), target.roads.read(), target.weather.read()
    ).isEmpty()
    rewrite_store(source, target, retired_ids)
    assert collect_values(target.roads.read(), "road_id") == [2]
    assert collect_values(target.traffic.read(), "road_id") == [None, 2, 9]
    assert (
        target.weather.read().count() == 1
        and get_data_file_mtimes(inputs) == original_mtimes
    )


def test_archive_includes_late_rows_and_recovers_after_failure(
    spark, output, monkeypatch
):
    weather = make_df(
        spark,
        "weather_data",
        [
            {"weather_id": "w", "recorded_at": at()},
            {"weather_id": "2", "recorded_at": at()},
        ],
    )
    rows = [
        reading(1, at(), weather_id="w"),
        reading(2, at(days=1)),
        reading(3, at(days=1)),
        reading(4, at(days=2)),
    ]
    archive_readings(make_df(spark, "traffic_data", rows[:2]), weather, output)
    original_mtimes = get_data_file_mtimes(f"{output}/day=2025-04-13")

    def fail_on_last_partition(session, source, target, move=folders.move):
        if "2025-04-15" in target:
            raise OSError("stopped")
        move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "move", fail_on_last_partition)
        archive_readings(make_df(spark, "traffic_data", rows), weather, output)
    archive_readings(make_df(spark, "traffic_data", rows), weather, output)

    expected = [
        (row["traffic_id"], row["recorded_at"].date(), "weather_id" in row)
        for row in rows
    ]
    assert (
        collect_rows(read_archive(spark, output), "traffic_id", "day", "has_weather")
        == expected
    )
    assert get_data_file_mtimes(f"{output}/day=2025-04-13") == original_mtimes


def test_database_is_configured_from_spark_conf(spark):
    with pytest.raises(ValueError, match="spark.waypulse.jdbc.url"):
        get_configured_database(spark)
    # Dummy URL and password.
    jdbc_conf = {
        "spark.waypulse.jdbc.url": "jdbc:postgresql://db.example/roads",
        "spark.waypulse.jdbc.password": "made-up",
    }
    with settings(spark, jdbc_conf):
        database = get_configured_database(spark)
    assert database.options == {"password": "made-up"} and "made-up" not in repr(
        database
    )
