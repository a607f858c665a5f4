"""Queries over the stored traffic readings."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.functions.time import timestamp_literal
from waypulse.jobs.learning import train_congestion_classifier, learn_speed
from waypulse.models.road_profiles import cluster_profiles, build_road_profiles
from waypulse.operators import congestion, health
from waypulse.operators.detours import (
    MAX_WEATHER_AGE,
    SNAP_RADIUS_M,
    recommend_routes,
    trips_from_roads,
)
from waypulse.operators.pace import (
    READING_RADIUS_M,
    aggregate_pace_by_location,
    compute_way_paces,
)
from waypulse.operators.spatial import build_way_segments
from waypulse.operators.zones import find_risk_zones
from waypulse.plans.defaults import AS_OF, SCORING_PERIOD
from waypulse.sources.datasets import read_table, read_tables, stream_table
from waypulse.streaming.road_state import (
    raise_alerts,
    read_alerts,
    spot_table,
    track_spots,
)
from waypulse.streaming.weather_alerts import (
    MAX_GAP,
    SEVERE_WEATHER,
    raise_weather_alerts,
    read_weather_alerts,
)
from waypulse.workspace import create_scratch_dir


def road_congestion_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize speed, delay and congestion per road and hour."""
    return congestion.hourly_congestion(read_table(spark, data_dir, "traffic_data"))


def congestion_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of congestion classes and speeds across weather conditions."""
    return congestion.congestion_by_weather(
        *read_tables(spark, data_dir, "traffic_data", "weather_data")
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time and duration of congestion episodes at each sampled location."""
    return congestion.find_congestion_episodes(
        read_table(spark, data_dir, "traffic_data")
    )


def road_closure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closure and reopening times of each sampled location."""
    return congestion.find_closure_periods(read_table(spark, data_dir, "traffic_data"))


def worst_roads_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Rank the top ``n`` roads by mean delay for each day."""
    return congestion.worst_roads_daily(
        *read_tables(spark, data_dir, "traffic_data", "roads"), n
    )


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings with speeds far below the baseline for their road and hour of day."""
    return congestion.find_speed_anomalies(read_table(spark, data_dir, "traffic_data"))


def speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles for each road."""
    return congestion.speed_percentiles(read_table(spark, data_dir, "traffic_data"))


def road_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find roads that were missed by polling or have long gaps between readings."""
    return health.road_freshness(
        *read_tables(spark, data_dir, "roads", "traffic_data"), as_of
    )


def road_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into a state table and return the latest reading and weather for each location."""
    location = create_scratch_dir(spark, "road-state")
    track_spots(
        stream_table(spark, data_dir, "traffic_data"), data_dir, location
    ).awaitTermination()
    return spot_table(spark, location).read()


def congestion_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return alerts for 15-minute windows in which a road was mostly severely congested or closed."""
    location = create_scratch_dir(spark, "alerts")
    raise_alerts(
        stream_table(spark, data_dir, "traffic_data"), data_dir, location
    ).awaitTermination()
    return read_alerts(spark, location)


def congestion_class_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train a congestion classifier on road, time and weather features, and return predictions for the last week."""
    return train_congestion_classifier(
        spark,
        data_dir,
        f"{create_scratch_dir(spark, 'class')}/model",
        as_of - SCORING_PERIOD,
    )


def speed_forecast_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train a model of each location's next speed on prior readings, time and weather, and forecast the last week."""
    forecasts = learn_speed(
        spark,
        data_dir,
        f"{create_scratch_dir(spark, 'speed')}/model",
        as_of - SCORING_PERIOD,
    )
    return forecasts.drop("baseline_speed")


def road_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roads by their daily congestion profile, such as morning peak, evening peak or always free-flowing."""
    return cluster_profiles(
        build_road_profiles(read_table(spark, data_dir, "traffic_data"))
    )


def severe_weather_alert_stream(
    spark: SparkSession,
    data_dir: str,
    severe_conditions: Sequence[str] = SEVERE_WEATHER,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Stream weather and traffic readings and return one alert per road and severe weather episode."""
    location = create_scratch_dir(spark, "weather-alerts")
    weather, traffic = (
        stream_table(spark, data_dir, name) for name in ("weather_data", "traffic_data")
    )
    raise_weather_alerts(
        weather, traffic, location, severe_conditions, max_gap
    ).awaitTermination()
    return read_weather_alerts(spark, location)


def traffic_risk_zones(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 500.0,
    least_incidents: int = 5,
) -> DataFrame:
    """Find spatial clusters of closures and severe congestion, and report each zone's incident frequency."""
    return find_risk_zones(
        read_table(spark, data_dir, "traffic_data"), radius_m, least_incidents
    )


def way_weather_pace(
    spark: SparkSession, data_dir: str, radius_m: float = READING_RADIUS_M
) -> DataFrame:
    """Match readings to road ways and compute the mean pace per way and weather condition."""
    segments, traffic, weather = _read_map_and_readings(spark, data_dir)
    return compute_way_paces(
        aggregate_pace_by_location(traffic, weather), segments, radius_m
    )


def weather_route_recommendation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    snap_radius_m: float = SNAP_RADIUS_M,
    max_weather_age: timedelta = MAX_WEATHER_AGE,
) -> DataFrame:
    """Recommend a route between each road's endpoints that avoids slow or risky segments in the weather at ``as_of``."""
    segments, traffic, weather = _read_map_and_readings(spark, data_dir)
    trips = trips_from_roads(read_table(spark, data_dir, "roads"), as_of)
    as_of_filter = F.col("recorded_at") <= timestamp_literal(as_of)
    recommendations = recommend_routes(
        trips,
        segments,
        traffic.filter(as_of_filter),
        weather,
        snap_radius_m,
        max_weather_age,
    )
    return recommendations.withColumnRenamed("trip_id", "road_id")


def trip_route_recommendation(
    spark: SparkSession,
    data_dir: str,
    snap_radius_m: float = SNAP_RADIUS_M,
    max_weather_age: timedelta = MAX_WEATHER_AGE,
) -> DataFrame:
    """Recommend a route for each requested trip, using the weather at its departure time and all stored readings."""
    trips = read_table(spark, data_dir, "trips")
    return recommend_routes(
        trips, *_read_map_and_readings(spark, data_dir), snap_radius_m, max_weather_age
    )


def _read_map_and_readings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    segments = build_way_segments(
        *read_tables(spark, data_dir, "map_ways", "map_nodes")
    )
    return [segments, *read_tables(spark, data_dir, "traffic_data", "weather_data")]
