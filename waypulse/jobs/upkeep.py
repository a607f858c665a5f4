"""Store maintenance jobs: health checks, compaction, road deletion, and archiving."""

import logging
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.functions.time import utc_day
from waypulse.operators.congestion import with_weather
from waypulse.operators.health import MAX_AGE, table_health
from waypulse.operators.history import (
    find_new_rows,
    lookup_parents,
    get_time_spans,
    filter_by_time_spans,
)
from waypulse.operators.loading import cascade_delete
from waypulse.sources import folders
from waypulse.sources.datasets import empty_table
from waypulse.sources.schemas import TABLE_SCHEMAS
from waypulse.sources.store import Store
from waypulse.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

_FRESHNESS_COLUMNS = {"roads": "created_at", "traffic_data": "recorded_at"}
_ARCHIVE_SCHEMA = f"""
    {TABLE_SCHEMAS["traffic_data"]}, weather_conditions string, temperature double, humidity double, has_weather boolean,
    day date"""


def check_health(
    spark: SparkSession, data_dir: str, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return a freshness report for the roads and traffic tables, logging a warning for each stale table.

    Rows loaded into a store by the jobs are not scanned, since every load records its totals.
    """
    store = Store(spark, data_dir)
    table_totals = {
        name: store.table(name).totals(column)
        for name, column in _FRESHNESS_COLUMNS.items()
    }
    report = materialize(table_health(table_totals, as_of, max_age))
    for row in report.filter("is_stale").collect():
        log.warning(
            "table %s is stale: no new row in the %s before %s",
            row.table_name,
            max_age,
            as_of,
        )
    return report


def rewrite_store(
    source: Store, target: Store, retired_roads: DataFrame | None = None
) -> None:
    """Copy a store as a single load per table, excluding ``retired_roads`` and their traffic.

    Without ``retired_roads``, this compacts the many small loads written by a stream. The source
    is not modified. Traffic is written after its parent tables, so an interrupted run leaves no
    orphaned rows, and a rerun writes only the tables that are still missing.
    """
    if folders.qualify_path(source.spark, source.location) == folders.qualify_path(
        target.spark, target.location
    ):
        raise ValueError("a store cannot be rewritten into itself")
    roads, traffic = source.roads.read(), source.traffic.read()
    if retired_roads is not None:
        roads, traffic = cascade_delete(roads, traffic, retired_roads)
    run_concurrently(
        source.spark,
        lambda: target.roads.append(roads, "rewrite"),
        lambda: target.weather.append(source.weather.read(), "rewrite"),
    )
    target.traffic.append(traffic, "rewrite")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all archived readings, including their weather columns and UTC ``day``."""
    if not folders.children(spark, archive_dir, "day="):
        return empty_table(spark, _ARCHIVE_SCHEMA)
    return (
        spark.read.schema(f"{_ARCHIVE_SCHEMA}, load string")
        .parquet(archive_dir)
        .drop("load")
    )


def archive_readings(traffic: DataFrame, weather: DataFrame, archive_dir: str) -> None:
    """Append new readings to the archive, enriched with weather and partitioned by UTC day.

    Each day's new rows are committed atomically, and partitions without new rows are untouched.
    After an interruption, a rerun skips the committed days and writes the rest.
    """
    spark = traffic.sparkSession
    spans = get_time_spans(traffic, "recorded_at")
    archived = read_archive(spark, archive_dir).filter(
        F.col("day").between(spans[0][0].date(), spans[-1][1].date())
    )
    new_readings = find_new_rows(
        filter_by_time_spans(archived, "recorded_at", *spans), traffic, ["traffic_id"]
    )
    matched_weather = lookup_parents(traffic, weather, "weather_id", "recorded_at")
    enriched = with_weather(new_readings, matched_weather).withColumn(
        "day", utc_day("recorded_at")
    )
    load_partition = f"load={uuid.uuid4().hex}"
    with folders.staging(spark, archive_dir) as staging_dir:
        enriched.hint("rebalance", "day").write.partitionBy("day").parquet(staging_dir)
        for day_partition in folders.children(spark, staging_dir, "day="):
            folders.move(
                spark,
                f"{staging_dir}/{day_partition}",
                f"{archive_dir}/{day_partition}/{load_partition}",
            )
