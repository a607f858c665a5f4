"""Queries for store administration and maintenance."""

import logging
from contextlib import nullcontext
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.functions.time import timestamp_literal
from waypulse.jobs.catalog import (
    STORE_SCHEMA,
    SqlError,
    attach_store,
    bootstrap_store,
    list_tables,
    run_sql,
)
from waypulse.jobs.changes import ConstraintViolationError
from waypulse.jobs.upkeep import (
    archive_readings,
    check_health,
    read_archive,
    rewrite_store,
)
from waypulse.operators.congestion import speed_over_time
from waypulse.operators.quality import TABLE_RULES, audit_table, find_orphans
from waypulse.operators.skew import repartition_across_cores
from waypulse.plans.defaults import AS_OF
from waypulse.sources import exports
from waypulse.sources.buckets import BucketedLinks
from waypulse.sources.database import get_configured_database, is_configured
from waypulse.sources.datasets import read_table, read_tables
from waypulse.sources.schemas import STORED_TABLES, TABLE_SCHEMAS
from waypulse.sources.store import Store
from waypulse.workspace import (
    materialize,
    create_scratch_dir,
    get_shuffle_partitions,
    unique_name,
)

log = logging.getLogger(__name__)

ROAD_RETENTION_CUTOFF = datetime(2025, 1, 15, tzinfo=timezone.utc)
FIRST_ARCHIVE_LOAD_BEFORE = datetime(2025, 3, 24, 12, tzinfo=timezone.utc)

CLOSURE_STATEMENTS = [
    "CREATE TABLE closures USING parquet AS SELECT * FROM traffic_data WHERE false",
    "INSERT INTO closures SELECT * FROM traffic_data WHERE road_closure",
]
CLOSURE_REPORT_SQL = """
    WITH closed AS (
        SELECT road_id, count(*) AS closed_readings,
               count(DISTINCT floor(unix_seconds(recorded_at) / 86400)) AS closed_days,
               min(recorded_at) AS first_at, max(recorded_at) AS last_at
        FROM closures
        GROUP BY road_id
    )
    SELECT road_id, road_name, closed_readings, closed_days, first_at, last_at
    FROM closed JOIN roads USING (road_id)"""

# The console rejects the second and third statements, which violate a unique key and a foreign key respectively.
CORRECTION_STATEMENTS = [
    "UPDATE traffic_data SET current_speed = NULL, traffic_condition = NULL WHERE current_speed > 200",
    "UPDATE roads SET road_name = 'same'",
    "DELETE FROM weather_data WHERE weather_conditions IS NULL",
    "DELETE FROM roads WHERE created_at IS NULL",
    "DELETE FROM traffic_data WHERE recorded_at < TIMESTAMP '2025-03-15 00:00:00Z'",
    """DELETE FROM weather_data AS weather
       WHERE recorded_at < TIMESTAMP '2025-03-15 00:00:00Z'
         AND NOT EXISTS (SELECT * FROM traffic_data WHERE weather_id = weather.weather_id)""",
]
REMAINING_ROWS_SQL = """
    SELECT 'roads' AS table_name, string(road_id) AS row_id, road_name AS label, int(NULL) AS current_speed FROM roads
    UNION ALL SELECT 'weather_data', weather_id, weather_conditions, NULL FROM weather_data
    UNION ALL SELECT 'traffic_data', string(traffic_id), traffic_condition, current_speed FROM traffic_data"""


def table_health_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the row count, latest timestamp and staleness of the roads and traffic tables."""
    return check_health(spark, data_dir, as_of)


def store_bootstrap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the store in a new schema, twice to exercise idempotency, and describe the resulting catalog tables."""
    schema = unique_name(STORE_SCHEMA)
    location = create_scratch_dir(spark, "bootstrap")
    for _ in range(2):
        bootstrap_store(spark, location, data_dir, schema)

    def describe_table(schema_name: str, table_name: str) -> DataFrame:
        table = spark.table(f"{schema_name}.{table_name}")
        column_names = ",".join(sorted(table.columns))
        summary = table.agg(
            F.lit(schema_name), F.lit(table_name), F.lit(column_names), F.count("*")
        )
        return summary.toDF("schema_name", "table_name", "column_names", "row_count")

    return reduce(
        DataFrame.union,
        (describe_table(*identifier) for identifier in list_tables(spark, schema)),
    )


def sql_console_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of road closures through the SQL console and report closures per road."""
    schema = unique_name(STORE_SCHEMA)
    location = create_scratch_dir(spark, "console")
    attach_store(spark, f"{location}/tables", data_dir, schema)
    for statement in CLOSURE_STATEMENTS:
        run_sql(spark, statement, schema)
    return run_sql(spark, CLOSURE_REPORT_SQL, schema, csv_path=f"{location}/report")


def console_update_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run updates and deletes on a copy of the store through the SQL console and return the remaining rows."""
    schema = unique_name(STORE_SCHEMA)
    bootstrap_store(spark, create_scratch_dir(spark, "corrections"), data_dir, schema)
    for statement in CORRECTION_STATEMENTS:
        try:
            run_sql(spark, statement, schema)
        except SqlError as error:
            if not isinstance(error.__cause__, ConstraintViolationError):
                raise
            log.warning("refused %s: %s", statement, error)
    return run_sql(spark, REMAINING_ROWS_SQL, schema)


def store_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table that violate a NOT NULL, length or unique constraint."""
    audits = (
        audit_table(read_table(spark, data_dir, name), TABLE_RULES[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in STORED_TABLES
    )
    return reduce(DataFrame.union, audits)


def traffic_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic rows that reference a missing road or weather row."""
    return find_orphans(
        *read_tables(spark, data_dir, "traffic_data", "roads", "weather_data")
    )


def bucketed_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy traffic and weather into tables bucketed by their join key, then find orphaned traffic without a shuffle."""
    location = create_scratch_dir(spark, "buckets")
    store = Store(spark, f"{location}/store", base=data_dir)
    return (
        BucketedLinks(store, location, get_shuffle_partitions(store.traffic.read()))
        .catch_up()
        .find_orphans()
    )


def traffic_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the first ``n`` traffic rows with their position in a chart of speed over time."""
    return speed_over_time(read_table(spark, data_dir, "traffic_data"), n)


def traffic_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the traffic table as CSV and read it back."""
    path = f"{create_scratch_dir(spark, 'export')}/traffic_data"
    exports.export_csv(
        repartition_across_cores(read_table(spark, data_dir, "traffic_data")), path
    )
    return exports.read_csv(spark, path, TABLE_SCHEMAS["traffic_data"])


def weather_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weather table as JSON records and read them back."""
    path = f"{create_scratch_dir(spark, 'export')}/weather_data"
    exports.export_json(
        repartition_across_cores(read_table(spark, data_dir, "weather_data")), path
    )
    return exports.read_json(spark, path, TABLE_SCHEMAS["weather_data"])


def road_cascade_delete(
    spark: SparkSession, data_dir: str, created_before: datetime = ROAD_RETENTION_CUTOFF
) -> DataFrame:
    """Copy the store, excluding roads created before the cutoff and their traffic, and return the remaining rows."""
    location = create_scratch_dir(spark, "cascade")
    source = Store(spark, f"{location}/before", base=data_dir)
    target = Store(spark, f"{location}/after")
    rewrite_store(
        source,
        target,
        source.roads.read().filter(
            F.col("created_at") < timestamp_literal(created_before)
        ),
    )
    remaining_dfs = [
        target.roads.read().selectExpr("'roads'", "string(road_id)", "road_id"),
        target.traffic.read().selectExpr(
            "'traffic_data'", "string(traffic_id)", "road_id"
        ),
        target.weather.read().selectExpr("'weather_data'", "weather_id", "NULL"),
    ]
    return reduce(
        DataFrame.union,
        (df.toDF("table_name", "row_id", "road_id") for df in remaining_dfs),
    )


def history_archive_job(
    spark: SparkSession,
    data_dir: str,
    first_load_before: datetime = FIRST_ARCHIVE_LOAD_BEFORE,
) -> DataFrame:
    """Archive readings in two overlapping loads (those before the cutoff, then all) and summarize each archived day."""
    archive_dir = create_scratch_dir(spark, "archive")
    traffic, weather = read_tables(spark, data_dir, "traffic_data", "weather_data")
    archive_readings(
        traffic.filter(F.col("recorded_at") < timestamp_literal(first_load_before)),
        weather,
        archive_dir,
    )
    archive_readings(traffic, weather, archive_dir)
    archived_readings = read_archive(spark, archive_dir)
    return archived_readings.groupBy("day").agg(
        F.count("*").alias("readings"),
        F.count_if("has_weather").alias("with_weather"),
        F.count_distinct("road_id").alias("roads"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
    )
