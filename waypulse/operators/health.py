"""Data freshness checks per table and per road."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.time import timestamp_literal

MAX_AGE = timedelta(minutes=20)


def is_stale(latest: Column, as_of: datetime, max_age: timedelta = MAX_AGE) -> Column:
    """Return whether ``latest`` is null or strictly more than ``max_age`` before ``as_of``."""
    return latest.isNull() | (latest < timestamp_literal(as_of - max_age))


def table_health(
    table_stats: Mapping[str, DataFrame], as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Report stats and staleness per table, given a one-row (row count, latest timestamp) DataFrame for each name."""
    named_stats = (
        stats.select(F.lit(name), "*") for name, stats in table_stats.items()
    )
    report = reduce(DataFrame.union, named_stats).toDF(
        "table_name", "row_count", "latest_at"
    )
    return report.withColumn("is_stale", is_stale(F.col("latest_at"), as_of, max_age))


def road_freshness(
    roads: DataFrame, traffic: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return each road's reading count, latest timestamp, longest gap in whole seconds, and staleness.

    Sub-second gaps count as 0, so readings are pre-aggregated per second. Gaps are then computed within
    each day and across days, which bounds the size of every sort regardless of a road's data volume.
    """
    per_second = (
        traffic.filter(F.isnotnull("road_id"))
        .selectExpr(
            "road_id",
            "unix_micros(recorded_at) AS at",
            "unix_seconds(recorded_at) AS second",
        )
        .groupBy("road_id", "second")
        .agg(
            F.count("*").alias("readings"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
        .selectExpr(
            "*", "if(readings > 1, 0L, NULL) AS gap", "floor(second / 86400) AS day"
        )
    )
    road_stats = _merge_periods(_merge_periods(per_second, "road_id", "day"), "road_id")
    return (
        roads.join(road_stats, "road_id", "left")
        .selectExpr(
            "road_id",
            "coalesce(readings, 0) AS readings",
            "timestamp_micros(last) AS latest_at",
            "gap div 1000000 AS longest_gap_s",
        )
        .withColumn("is_stale", is_stale(F.col("latest_at"), as_of, max_age))
    )


def _merge_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Merge the disjoint periods of each key, keeping the longest gap inside or between them."""
    gap_from_previous = F.col("first") - F.lag("last").over(
        Window.partitionBy(*keys).orderBy("first")
    )
    return (
        periods.withColumn("gap", F.greatest("gap", gap_from_previous))
        .groupBy(*keys)
        .agg(
            F.sum("readings").alias("readings"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("gap").alias("gap"),
        )
    )
