"""Live road state and congestion alerts, computed from the stream of stored traffic readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waypulse.functions.time import floor_time
from waypulse.operators.congestion import (
    filter_known_locations,
    is_blocked,
    with_weather,
)
from waypulse.operators.history import lookup_parents
from waypulse.sources.datasets import read_table, table_path
from waypulse.sources.periods import PeriodTable
from waypulse.sources.schemas import SPOT_KEY
from waypulse.sources.tables import KeyedTable, Table
from waypulse.streaming.runner import start_stream
from waypulse.workspace import materialize

ALERT_WINDOW = timedelta(minutes=15)
MIN_READINGS_FOR_ALERT = 3

_ROAD_WINDOW_KEY = ["road_id", "window_ts"]
_WINDOW_COUNTS_SCHEMA = (
    "road_id bigint, window_ts timestamp, readings bigint, bad bigint, min_speed int"
)
_SPOT_STATE_SCHEMA = """
    road_id bigint, latitude double, longitude double, traffic_id bigint, recorded_at timestamp, current_speed int,
    traffic_condition string, road_closure boolean, weather_conditions string, readings bigint"""


def spot_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table holding each spot's latest reading, the weather for that reading, and the reading count."""
    return KeyedTable(
        Table(spark, table_path(location, "road_state"), _SPOT_STATE_SCHEMA), SPOT_KEY
    )


def track_spots(
    traffic: DataFrame, data_dir: str, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`spot_table`, enriching readings with weather from ``data_dir``.

    The state has one row per spot, so it grows with the road network rather than over time.
    """
    spots = spot_table(traffic.sparkSession, location).held()
    reading = F.struct(
        "recorded_at",
        "traffic_id",
        "current_speed",
        "traffic_condition",
        "road_closure",
        "weather_id",
    )
    latest = (
        filter_known_locations(traffic)
        .groupBy(*SPOT_KEY)
        .agg(F.max(reading).alias("latest"), F.count("*").alias("readings"))
    )

    def process_batch(updates: DataFrame, load_id: str) -> None:
        weather = read_table(traffic.sparkSession, data_dir, "weather_data")
        spots.upsert(
            with_weather(
                updates, lookup_parents(updates, weather, "weather_id", "recorded_at")
            ),
            load_id,
        )

    return start_stream(
        latest.select(*SPOT_KEY, "latest.*", "readings"),
        process_batch,
        location,
        "road_state",
        every,
        "update",
    )


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return the active alerts, at most one per road and window."""
    return (
        _alert_table(spark, location)
        .read()
        .select(*_ROAD_WINDOW_KEY, "road_name", "readings", "bad", "min_speed")
    )


def raise_alerts(
    traffic: DataFrame, data_dir: str, location: str, every: str | None = None
) -> StreamingQuery:
    """Raise an alert per road in ``data_dir`` and 15-minute window where most readings are severe or closed.

    An arbitrarily late reading can still raise or retract an alert. To avoid unbounded state, the counts are
    stored in a table, from which each micro-batch reads only a few files per day it covers.
    """
    spark = traffic.sparkSession
    schema = f"{_WINDOW_COUNTS_SCHEMA}, was_raised boolean"
    alerts = _alert_table(spark, location).held()
    window_counts = PeriodTable(
        spark,
        table_path(location, "road_windows"),
        schema,
        _ROAD_WINDOW_KEY,
        "window_ts",
    )
    is_raised = (F.col("readings") >= MIN_READINGS_FOR_ALERT) & (
        2 * F.col("bad") > F.col("readings")
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        batch_counts = materialize(
            _combine_counts(batch.withColumn("was_raised", F.lit(False)))
        )
        prior_counts = window_counts.lookup(batch_counts).withColumn(
            "was_raised", is_raised
        )
        window_counts.upsert(
            materialize(_combine_counts(batch_counts.unionByName(prior_counts))),
            load_id,
        )
        alert_updates = (
            window_counts.lookup(batch_counts)
            .withColumn("is_raised", is_raised)
            .filter("is_raised OR was_raised")
        )
        alerts.upsert(
            alert_updates.join(read_table(spark, data_dir, "roads"), "road_id"), load_id
        )

    readings = traffic.filter(F.isnotnull("road_id")).select(
        "road_id",
        floor_time("recorded_at", ALERT_WINDOW).alias("window_ts"),
        F.lit(1).alias("readings"),
        is_blocked().cast("int").alias("bad"),
        F.col("current_speed").alias("min_speed"),
    )
    return start_stream(readings, process_batch, location, "congestion_alerts", every)


def _alert_table(spark: SparkSession, location: str) -> KeyedTable:
    schema = f"{_WINDOW_COUNTS_SCHEMA}, road_name string, is_raised boolean"
    return KeyedTable(
        Table(spark, table_path(location, "congestion_alerts"), schema),
        _ROAD_WINDOW_KEY,
        alive="is_raised",
    )


def _combine_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_ROAD_WINDOW_KEY).agg(
        F.sum("readings").alias("readings"),
        F.sum("bad").alias("bad"),
        F.min("min_speed").alias("min_speed"),
        F.bool_or("was_raised").alias("was_raised"),
    )
