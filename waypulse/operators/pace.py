"""Compute pace (speed relative to free flow) per way and weather type from nearby traffic readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.operators.congestion import (
    filter_valid_coordinates,
    with_weather,
    with_weather_kind,
)
from waypulse.operators.skew import salted_join
from waypulse.operators.spatial import find_ways_near_places
from waypulse.workspace import materialize

READING_RADIUS_M = 100.0
# Fraction of free-flow speed assigned to a road that is closed or at a standstill.
MIN_PACE = 0.05


def aggregate_pace_by_location(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate and materialize ``readings``, ``closures`` and summed ``paces`` per location and ``weather``.

    A reading's pace is its current speed divided by its free-flow speed, clamped to ``[MIN_PACE, 1]``.
    """
    valid_traffic = filter_valid_coordinates(traffic).filter(
        "current_speed IS NOT NULL AND free_flow_speed > 0"
    )
    speed_ratio = F.least(
        F.greatest(F.col("current_speed") / F.col("free_flow_speed"), F.lit(MIN_PACE)),
        F.lit(1.0),
    )
    readings = with_weather_kind(with_weather(valid_traffic, weather))
    location_stats = readings.groupBy(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "weather"
    ).agg(
        F.count("*").alias("readings"),
        F.count_if("road_closure").alias("closures"),
        F.sum(F.when(F.col("road_closure"), MIN_PACE).otherwise(speed_ratio)).alias(
            "paces"
        ),
    )
    return materialize(location_stats)


def compute_base_paces(location_stats: DataFrame) -> DataFrame:
    """Compute ``base_pace`` per weather type as the mean over all readings, including those not near a way."""
    return location_stats.groupBy("weather").agg(
        (F.sum("paces") / F.sum("readings")).alias("base_pace")
    )


def compute_way_paces(
    location_stats: DataFrame, segments: DataFrame, radius_m: float = READING_RADIUS_M
) -> DataFrame:
    """Aggregate ``readings``, ``closures`` and mean ``pace`` within the radius per way and weather; add ``base_pace``."""
    nearby_ways = find_ways_near_places(
        location_stats.withColumn("radius_m", F.lit(float(radius_m))), segments
    )
    way_stats = (
        location_stats.join(nearby_ways, ["lat", "lon"])
        .groupBy("way_id", "weather")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("closures").alias("closures"),
            (F.sum("paces") / F.sum("readings")).alias("pace"),
        )
    )
    joined = salted_join(
        way_stats,
        compute_base_paces(location_stats),
        ["weather"],
        ["way_id"],
        keys_from=location_stats,
    )
    return joined.select(
        "way_id", "weather", "readings", "closures", "pace", "base_pace"
    )
