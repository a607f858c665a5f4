"""Forecast the speed at a location from its last reading, the time and the weather.

A linear regression predicts the speed as a fraction of the free-flow speed. The weight of the last
reading decays with age, shifting the prediction towards the average time and weather effects.
"""

from datetime import timedelta
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypulse.models.features import with_context_features
from waypulse.operators.congestion import filter_known_locations, speed_share
from waypulse.operators.skew import salted_join
from waypulse.sources import folders
from waypulse.sources.schemas import SPOT_KEY
from waypulse.workspace import run_concurrently

LEAD_TIME = timedelta(seconds=30)
LOOKBACK = timedelta(hours=1)

_SLOT_DURATION = timedelta(seconds=10)
_FACTORS = {"time": ["hour", "is_weekend"], "weather": ["weather"]}
_TERMS = ["time_term", "weather_term", "recent_term"]
# Shrink effects towards zero by adding this many pseudo-observations at the global mean to each factor level.
_SMOOTHING = 50


def forecast_inputs(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Return readings with context features and their location's ``recent_share``, lagged by at least ``LEAD_TIME``.

    ``freshness`` decays linearly from 1 to 0 as the age of the lagged reading approaches ``LOOKBACK``.
    """
    slot = F.floor(F.unix_seconds("recorded_at") / _SLOT_DURATION.total_seconds())
    valid_readings = filter_known_locations(traffic).filter(
        F.isnotnull("current_speed")
    )
    readings = valid_readings.withColumns({"share": speed_share(), "slot": slot})
    with_lags = salted_join(
        readings,
        _recent_speed_shares(readings),
        [*SPOT_KEY, "slot"],
        ["traffic_id"],
        "left",
    )
    return with_context_features(with_lags, weather).select(
        "traffic_id",
        "recorded_at",
        "current_speed",
        "free_flow_speed",
        "share",
        "recent_share",
        "freshness",
        *(name for columns in _FACTORS.values() for name in columns),
    )


def train(inputs: DataFrame, path: str) -> None:
    """Fit the model and save it as small tables: an effects table per factor and a single-row weights table."""
    folders.publish(inputs.sparkSession, path, partial(_fit_and_save, inputs))


def score(inputs: DataFrame, path: str) -> DataFrame:
    """Apply the saved model, returning ``actual_speed``, ``predicted_speed`` and ``baseline_speed`` per reading."""
    model = inputs.sparkSession.read.parquet(f"{path}/weights").first()
    share = sum((model[term] * F.col(term) for term in _TERMS), F.lit(model.intercept))
    speed = F.when(
        F.col("free_flow_speed") > 0, share * F.col("free_flow_speed")
    ).otherwise(model.mean_speed)
    return _with_regression_terms(inputs, path, model.mean_share).select(
        "traffic_id",
        F.col("current_speed").alias("actual_speed"),
        F.greatest(speed, F.lit(0.0)).alias("predicted_speed"),
        F.lit(model.mean_speed).alias("baseline_speed"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline that predicts the mean training speed."""
    return predictions.agg(
        F.count("*").alias("scored_rows"),
        F.avg(F.abs(F.col("predicted_speed") - F.col("actual_speed"))).alias(
            "mean_error"
        ),
        F.avg(F.abs(F.col("baseline_speed") - F.col("actual_speed"))).alias(
            "baseline_error"
        ),
    )


def _recent_speed_shares(readings: DataFrame) -> DataFrame:
    """For each location and time slot, return the speed share of the latest slot available at forecast time.

    The window is partitioned by day to avoid sorting a location's full history in one task. Slots within
    ``LOOKBACK`` before midnight are replicated into the next day, so lookups can cross the day boundary.
    """
    slots_per_day, lookback, lead = (
        duration // _SLOT_DURATION
        for duration in (timedelta(days=1), LOOKBACK, LEAD_TIME)
    )
    slot = F.col("slot")
    slot_day = F.floor(slot / slots_per_day)
    slots = (
        readings.groupBy(*SPOT_KEY, "slot")
        .agg(F.avg("share").cast("double").alias("share"))
        .withColumn(
            "day",
            F.explode(F.sequence(slot_day, F.floor((slot + lookback) / slots_per_day))),
        )
    )
    window = (
        Window.partitionBy(*SPOT_KEY, "day")
        .orderBy("slot")
        .rangeBetween(Window.unboundedPreceding, -lead - 1)
    )
    age = slot - F.max(F.when(F.isnotnull("share"), slot)).over(window)
    return (
        slots.withColumns(
            {
                "recent_share": F.last("share", True).over(window),
                "freshness": 1 - age / lookback,
            }
        )
        .filter((F.col("day") == slot_day) & (F.col("freshness") > 0))
        .drop("day", "share")
    )


def _fit_and_save(inputs: DataFrame, folder: str) -> None:
    spark = inputs.sparkSession
    examples = inputs.filter(F.isnotnull("share"))
    example_count, mean_share, mean_speed = inputs.agg(
        F.count("share"),
        F.coalesce(F.avg("share").cast("double"), F.lit(1.0)),
        F.coalesce(F.avg("current_speed"), F.lit(0.0)),
    ).first()

    def save_effects(factor: str) -> None:
        effect = (F.sum("share").cast("double") - mean_share * F.count("*")) / (
            F.count("*") + _SMOOTHING
        )
        examples.groupBy(*_FACTORS[factor]).agg(
            effect.alias(f"{factor}_effect")
        ).write.parquet(f"{folder}/{factor}")

    run_concurrently(spark, *(partial(save_effects, factor) for factor in _FACTORS))
    if example_count > len(_TERMS):
        weights = _fit_regression(_with_regression_terms(examples, folder, mean_share))
    else:
        weights = {"intercept": mean_share, **dict.fromkeys(_TERMS, 1.0)}
    params = {"mean_share": mean_share, "mean_speed": mean_speed, **weights}
    weights_df = spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in params.items())
    )
    weights_df.write.parquet(f"{folder}/weights")


def _fit_regression(examples: DataFrame) -> dict[str, float]:
    vectors = VectorAssembler(inputCols=_TERMS, outputCol="features").transform(
        examples
    )
    model = LinearRegression(labelCol="share", solver="normal", regParam=1e-6).fit(
        vectors
    )
    weights = {
        "intercept": model.intercept,
        **dict(zip(_TERMS, model.coefficients.toArray().tolist())),
    }
    # Round off floating-point noise, which depends on task completion order.
    return {name: round(weight, 6) for name, weight in weights.items()}


def _with_regression_terms(
    inputs: DataFrame, path: str, mean_share: float
) -> DataFrame:
    """Add the regression terms, using the effects saved at ``path``."""
    freshness = F.coalesce("freshness", F.lit(0.0))
    terms = {
        "recent_term": F.coalesce(
            freshness * (F.col("recent_share") - mean_share), F.lit(0.0)
        )
    }
    joined = inputs
    for factor, columns in _FACTORS.items():
        effects = inputs.sparkSession.read.parquet(f"{path}/{factor}")
        joined = salted_join(
            joined, effects, columns, ["traffic_id"], "left", keys_from=inputs
        )
        terms[f"{factor}_term"] = (1 - freshness) * F.coalesce(
            f"{factor}_effect", F.lit(0.0)
        )
    return joined.withColumns(terms)
