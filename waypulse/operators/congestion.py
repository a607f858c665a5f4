"""Reports over the stored traffic readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.text import null_if_empty, strip
from waypulse.functions.time import floor_time, utc_day, utc_hour
from waypulse.operators.keyed import top_per_key
from waypulse.operators.readings import CONGESTED_CLASSES
from waypulse.operators.runs import collapse_runs
from waypulse.operators.skew import salted_join
from waypulse.sources.schemas import SPOT_KEY, WEATHER_VALUE_COLUMNS

_DELAY_SQL = "cast(current_travel_time AS bigint) - free_flow_travel_time"


def speed_share() -> Column:
    """Return speed / free-flow speed, clamped to [0, 1]; null if either is null or free-flow speed is not positive.

    The result is a decimal so that sums are deterministic regardless of aggregation order.
    """
    speed = F.col("current_speed")
    free_flow = F.col("free_flow_speed")
    share = F.least(F.greatest(speed / free_flow, F.lit(0.0)), F.lit(1.0))
    return F.when(speed.isNotNull() & (free_flow > 0), share).cast("decimal(16, 15)")


def is_blocked() -> Column:
    """Return whether a reading reports severe congestion or a closure; never null."""
    return F.col("traffic_condition").eqNullSafe("Severe") | F.col(
        "road_closure"
    ).eqNullSafe(True)


def with_weather(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join weather values to each reading, and flag matched rows with ``has_weather``."""
    weather_values = weather.select(
        F.col("weather_id").alias("_link"), *WEATHER_VALUE_COLUMNS
    )
    # Avoid null-key skew: fall back to traffic_id to spread readings without a weather_id across partitions.
    join_key = F.coalesce("weather_id", F.col("traffic_id").cast("string"))
    joined = traffic.join(
        weather_values, (join_key == F.col("_link")) & F.isnotnull("weather_id"), "left"
    )
    return joined.select(
        *traffic.columns,
        *WEATHER_VALUE_COLUMNS,
        F.isnotnull("_link").alias("has_weather"),
    )


def with_weather_kind(df: DataFrame) -> DataFrame:
    """Add ``weather``: the trimmed, lowercased conditions, or ``unknown`` if they are null or blank."""
    return df.withColumn(
        "weather",
        F.coalesce(
            F.lower(null_if_empty(strip("weather_conditions"))), F.lit("unknown")
        ),
    )


def preview(df: DataFrame, key: str, n: int = 100) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``."""
    return df.orderBy(key).limit(n)


def speed_over_time(traffic: DataFrame, n: int = 100) -> DataFrame:
    """Return the first ``n`` readings by id, each with a chronological ``chart_position``."""
    columns = [
        "traffic_id",
        "road_id",
        "road_name",
        "recorded_at",
        "current_speed",
        "traffic_condition",
    ]
    point = F.struct("recorded_at", "traffic_id", F.struct(*columns).alias("reading"))
    chart = preview(traffic, "traffic_id", n).agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return chart.select(F.posexplode("points.reading")).selectExpr(
        "col.*", "pos + 1 AS chart_position"
    )


def hourly_congestion(traffic: DataFrame) -> DataFrame:
    """Aggregate reading counts, congestion, closures, speed and delay per road and UTC hour."""
    has_speeds = F.isnotnull("current_speed") & (F.col("free_flow_speed") > 0)
    actual, free_flow = (
        F.sum(F.when(has_speeds, F.col(name)))
        for name in ("current_speed", "free_flow_speed")
    )
    return (
        traffic.filter(F.isnotnull("road_id"))
        .groupBy(
            "road_id", floor_time("recorded_at", timedelta(hours=1)).alias("hour_ts")
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("traffic_condition").isin(CONGESTED_CLASSES)).alias(
                "congested"
            ),
            F.count_if("road_closure").alias("closed"),
            F.avg("current_speed").alias("mean_speed"),
            (actual / free_flow).alias("speed_ratio"),
            F.sum(F.expr(_DELAY_SQL)).alias("delay_s"),
        )
    )


def congestion_by_weather(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the distribution of congestion classes for each weather condition."""
    classified = with_weather_kind(
        with_weather(traffic.filter(F.isnotnull("traffic_condition")), weather)
    )
    stats = classified.groupBy("weather", "traffic_condition").agg(
        F.count("*").alias("readings"),
        F.avg("current_speed").alias("mean_speed"),
        F.avg("humidity").alias("mean_humidity"),
    )
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy("weather"))
    return stats.select(
        "weather",
        "traffic_condition",
        "readings",
        share.alias("share"),
        "mean_speed",
        "mean_humidity",
    )


def find_congestion_episodes(
    traffic: DataFrame, max_gap: timedelta = timedelta(minutes=20)
) -> DataFrame:
    """Find runs of consecutive heavy or severe readings at each location."""
    condition = F.col("traffic_condition")
    classified = filter_known_locations(traffic).filter(condition.isNotNull())
    events = classified.select(
        *SPOT_KEY,
        "recorded_at",
        "traffic_id",
        condition.isin(CONGESTED_CLASSES).alias("congested"),
        F.lit(1).alias("readings"),
        (condition == "Severe").cast("int").alias("severe"),
        F.col("current_speed").alias("min_speed"),
    )
    aggregations = {"readings": F.sum, "severe": F.sum, "min_speed": F.min}
    runs = collapse_runs(
        events,
        SPOT_KEY,
        "recorded_at",
        "traffic_id",
        "congested",
        aggregations,
        max_gap,
    )
    return runs.filter("congested").selectExpr(
        "first_id AS first_traffic_id",
        *SPOT_KEY,
        "started_at",
        "ended_at",
        *aggregations,
    )


def find_closure_periods(traffic: DataFrame) -> DataFrame:
    """Find the closure periods at each location, and when it was next reported open, if ever.

    Gaps in polling do not end a closure. Readings with a null ``road_closure`` neither extend nor end it.
    """
    readings = filter_known_locations(traffic).filter(F.isnotnull("road_closure"))
    events = readings.select(
        *SPOT_KEY,
        "recorded_at",
        "traffic_id",
        "road_closure",
        F.lit(1).alias("readings"),
    )
    runs = collapse_runs(
        events,
        SPOT_KEY,
        "recorded_at",
        "traffic_id",
        "road_closure",
        {"readings": F.sum},
    )
    return runs.filter("road_closure").selectExpr(
        "first_id AS first_traffic_id",
        *SPOT_KEY,
        "started_at",
        "ended_at",
        "readings",
        "next_at AS reopened_at",
    )


def filter_known_locations(traffic: DataFrame) -> DataFrame:
    """Keep readings with a non-null road and position."""
    return traffic.filter(" AND ".join(f"{name} IS NOT NULL" for name in SPOT_KEY))


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows whose ``latitude`` and ``longitude`` are in range."""
    return df.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )


def worst_roads_daily(traffic: DataFrame, roads: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` roads by mean delay for each UTC day, considering only those in ``roads``."""
    delays = traffic.select(
        "road_id",
        utc_day("recorded_at").alias("day"),
        F.expr(_DELAY_SQL).alias("delay"),
    )
    daily_delays = (
        delays.filter(F.isnotnull("delay"))
        .groupBy("day", "road_id")
        .agg(
            F.count("*").alias("readings"),
            (F.sum("delay") / F.count("*")).alias("mean_delay_s"),
        )
    )
    with_road_names = daily_delays.join(roads.select("road_id", "road_name"), "road_id")
    ranked = top_per_key(
        with_road_names, ["day"], [F.desc("mean_delay_s"), "road_id"], n, "place"
    )
    return ranked.select(
        "day", "place", "road_id", "road_name", "readings", "mean_delay_s"
    )


def find_speed_anomalies(
    traffic: DataFrame, min_readings: int = 10, threshold_ratio: float = 0.5
) -> DataFrame:
    """Find readings slower than ``threshold_ratio`` times their road's median speed for that hour of the day.

    The exact median is computed from a speed histogram, which avoids shuffling a group's readings to one task.
    """
    group_keys = ["road_id", "hour"]
    readings = traffic.filter(
        F.isnotnull("road_id") & F.isnotnull("current_speed")
    ).select(
        "traffic_id",
        "road_id",
        "recorded_at",
        "current_speed",
        utc_hour("recorded_at").alias("hour"),
    )
    median = F.percentile("current_speed", 0.5, frequency=F.col("count"))
    baselines = (
        readings.groupBy(*group_keys, "current_speed")
        .count()
        .groupBy(*group_keys)
        .agg(median.alias("usual_speed"), F.sum("count").alias("group_size"))
        .filter(F.col("group_size") >= min_readings)
    )
    with_baseline = salted_join(readings, baselines, group_keys, ["traffic_id"])
    return with_baseline.filter(
        F.col("current_speed") < threshold_ratio * F.col("usual_speed")
    ).select(
        "traffic_id",
        "road_id",
        "recorded_at",
        "current_speed",
        "usual_speed",
        "group_size",
    )


def speed_percentiles(
    traffic: DataFrame, percentiles: Sequence[int] = (15, 50, 85), accuracy: int = 1000
) -> DataFrame:
    """Estimate speed percentiles ``p<N>`` per road, using a mergeable sketch with rank error ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "current_speed", [percentile / 100 for percentile in percentiles], accuracy
    )
    readings = traffic.filter(F.isnotnull("road_id") & F.isnotnull("current_speed"))
    road_stats = readings.groupBy("road_id").agg(
        F.count("*").alias("readings"), estimates.alias("speeds")
    )
    return road_stats.selectExpr(
        "road_id",
        "readings",
        *(f"speeds[{i}] AS p{p}" for i, p in enumerate(percentiles)),
    )
