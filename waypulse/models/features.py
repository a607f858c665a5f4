"""Time and weather features for the traffic models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.time import utc_day, utc_hour
from waypulse.operators.congestion import with_weather, with_weather_kind

# Inclusive UTC hour range of each daytime period; all other hours are night.
_DAYTIME_PERIODS = {"morning": (6, 10), "midday": (11, 15), "evening": (16, 21)}
PERIODS = ["night", *_DAYTIME_PERIODS]


def day_period(hour: Column) -> Column:
    """Map an hour to its period of the day."""
    daytime_cases = [
        F.when(hour.between(*bounds), name) for name, bounds in _DAYTIME_PERIODS.items()
    ]
    return F.coalesce(*daytime_cases, F.lit("night"))


def with_context_features(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Add each reading's ``weather``, ``hour``, ``period`` and ``is_weekend``."""
    return (
        with_weather_kind(with_weather(traffic, weather))
        .withColumns(
            {
                "hour": utc_hour("recorded_at"),
                "is_weekend": F.weekday(utc_day("recorded_at")) >= 5,
            }
        )
        .withColumn("period", day_period(F.col("hour")))
    )
