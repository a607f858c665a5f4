"""Raise one alert per road and severe-weather session by joining the weather and traffic streams.

Either side of the join can arrive first, with unbounded delay, so no watermark could safely evict the state of a
stream-stream join. Both sides are stored in narrow tables instead. A reading is matched first against weather in its own
time range, then against the full history of severe weather. Unmatched readings stay pending until their weather arrives.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waypulse.functions.time import MICROSECOND, floor_time, micros
from waypulse.operators.history import prune_history, get_time_spans
from waypulse.operators.skew import salted_join
from waypulse.sources.datasets import table_path
from waypulse.sources.tables import KeyedTable, Table
from waypulse.streaming.runner import start_stream
from waypulse.workspace import materialize

SEVERE_WEATHER = ("thunder", "heavy rain", "snow", "fog")
MAX_GAP = timedelta(minutes=60)

_ALERT_SCHEMA = "road_id bigint, started_at timestamp, ended_at timestamp, readings bigint, min_speed int"
_ALERT_KEY_COLUMNS = ["road_id", "started_at"]
_WEATHER_SCHEMA = "weather_id string, recorded_at timestamp, is_severe boolean"
_READING_SCHEMA = "traffic_id bigint, weather_id string, recorded_at timestamp, road_id bigint, current_speed int"


def read_weather_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return each severe-weather session's road, first and last reading time, reading count and minimum speed."""
    return _get_alert_table(spark, location).read().drop("stands")


def raise_weather_alerts(
    weather: DataFrame,
    traffic: DataFrame,
    location: str,
    keywords: Sequence[str] = SEVERE_WEATHER,
    max_gap: timedelta = MAX_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert per session of a road's readings, at most ``max_gap`` apart, whose weather matches a keyword.

    A late reading extends or merges adjacent sessions, and the superseded alerts are retracted.
    """
    spark = traffic.sparkSession

    def open_table(name: str, schema: str, time_column: str | None = None) -> Table:
        return Table(
            spark,
            table_path(location, name),
            schema,
            time_column,
            lookup_column="weather_id",
        ).held()

    weather_history = open_table("seen_weather", _WEATHER_SCHEMA, "recorded_at")
    alerts = _get_alert_table(spark, location).held()
    severe_history = KeyedTable(
        open_table("severe_weather", "weather_id string"), ["weather_id"]
    )
    pending_log = open_table("waiting_readings", f"{_READING_SCHEMA}, waits boolean")
    pending_readings = KeyedTable(
        pending_log, ["weather_id", "traffic_id"], alive="waits"
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        batch = materialize(batch, spark)
        weather_reports, readings = (
            batch.filter(f"is_severe IS {null_check}")
            for null_check in ("NOT NULL", "NULL")
        )
        severe_ids = weather_reports.filter("is_severe").select("weather_id")
        weather_history.append(weather_reports, load_id)
        severe_history.upsert(severe_ids, load_id)
        weather_in_range = weather_history.read(
            *get_time_spans(readings, "recorded_at")
        ).drop("recorded_at")
        weather_lookup = prune_history(weather_in_range, readings, ["weather_id"])
        joined = materialize(
            salted_join(
                readings.drop("is_severe"),
                weather_lookup,
                ["weather_id"],
                ["traffic_id"],
                "left",
            )
        )
        severe_matches, unmatched = (
            joined.filter(condition).drop("is_severe")
            for condition in ("is_severe", "is_severe IS NULL")
        )
        fallback_matches = unmatched.join(
            materialize(
                severe_history.lookup(unmatched.select("weather_id").distinct())
            ),
            "weather_id",
        )
        resolved = materialize(
            pending_readings.lookup(weather_reports.select("weather_id")).drop("waits")
        )
        severe_readings = severe_matches.unionByName(fallback_matches).unionByName(
            resolved.join(severe_ids, "weather_id", "left_semi")
        )
        batch_sessions = materialize(_build_partial_sessions(severe_readings, max_gap))
        prior_sessions = materialize(
            alerts.lookup(batch_sessions.select("road_id")).drop("stands")
        )
        merged_sessions = _merge_sessions(
            batch_sessions.unionByName(prior_sessions), max_gap
        )
        retracted = prior_sessions.join(
            merged_sessions, _ALERT_KEY_COLUMNS, "left_anti"
        ).withColumn("stands", F.lit(False))
        alerts.upsert(
            merged_sessions.subtract(prior_sessions)
            .withColumn("stands", F.lit(True))
            .unionByName(retracted),
            load_id,
        )
        # Update the pending readings last; otherwise a replay would no longer find the ones this batch resolved.
        unresolved = unmatched.join(
            fallback_matches, "traffic_id", "left_anti"
        ).withColumn("waits", F.lit(True))
        pending_readings.upsert(
            unresolved.unionByName(resolved.withColumn("waits", F.lit(False))), load_id
        )

    conditions = _ascii_lower(F.coalesce("weather_conditions", F.lit("")))
    is_severe = reduce(
        or_,
        (conditions.contains(_ascii_lower(F.lit(keyword))) for keyword in keywords),
        F.lit(False),
    )
    linked_traffic = traffic.filter(
        "road_id IS NOT NULL AND weather_id IS NOT NULL"
    ).select(*pending_readings.changes.columns[:-1])
    flagged_weather = weather.withColumn("is_severe", is_severe).select(
        *weather_history.columns
    )
    return start_stream(
        linked_traffic.unionByName(flagged_weather, allowMissingColumns=True),
        process_batch,
        location,
        "weather_alerts",
        every,
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _get_alert_table(spark: SparkSession, location: str) -> KeyedTable:
    changes = Table(
        spark,
        table_path(location, "weather_alerts"),
        f"{_ALERT_SCHEMA}, stands boolean",
    )
    return KeyedTable(changes, _ALERT_KEY_COLUMNS, alive="stands")


def _build_partial_sessions(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate by ``max_gap`` bucket, whose readings share a session, so even busy roads have few rows to sort."""
    single_reading_sessions = readings.selectExpr(
        "road_id",
        "recorded_at AS started_at",
        "recorded_at AS ended_at",
        "1 AS readings",
        "current_speed AS min_speed",
    )
    return _aggregate_sessions(
        single_reading_sessions.withColumn(
            "spell", floor_time("started_at", max(max_gap, MICROSECOND))
        )
    )


def _merge_sessions(sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    road_window = Window.partitionBy("road_id").orderBy("started_at", "ended_at")
    max_prior_end = F.max("ended_at").over(
        road_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = sessions.withColumn(
        "is_apart",
        F.unix_micros("started_at") - F.unix_micros(max_prior_end) > micros(max_gap),
    )
    return _aggregate_sessions(
        with_gap_flag.withColumn("spell", F.count_if("is_apart").over(road_window))
    )


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    agg_funcs = {
        "started_at": F.min,
        "ended_at": F.max,
        "readings": F.sum,
        "min_speed": F.min,
    }
    return (
        partial_sessions.groupBy("road_id", "spell")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .drop("spell")
    )
