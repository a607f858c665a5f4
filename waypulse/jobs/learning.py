"""Train the traffic models on historical readings and score later readings with the saved models."""

import json
import logging
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.functions.time import timestamp_literal
from waypulse.models import congestion_class, speed_forecast
from waypulse.sources import folders
from waypulse.sources.datasets import read_tables
from waypulse.workspace import materialize

log = logging.getLogger(__name__)


def train_congestion_classifier(
    spark: SparkSession, data_dir: str, model_path: str, score_from: datetime
) -> DataFrame:
    """Train a congestion classifier, save it and its accuracy to a new ``model_path``, and return its predictions."""
    readings = congestion_class.labelled_readings(
        *read_tables(spark, data_dir, "traffic_data", "weather_data")
    )
    return _train_and_score(
        congestion_class, materialize(readings), model_path, score_from
    )


def learn_speed(
    spark: SparkSession, data_dir: str, model_path: str, score_from: datetime
) -> DataFrame:
    """Train a next-speed model, save it and its error metrics to a new ``model_path``, and return its forecasts."""
    inputs = speed_forecast.forecast_inputs(
        *read_tables(spark, data_dir, "traffic_data", "weather_data")
    )
    return _train_and_score(speed_forecast, materialize(inputs), model_path, score_from)


def _train_and_score(
    model: ModuleType, readings: DataFrame, model_path: str, score_from: datetime
) -> DataFrame:
    is_training_row = F.col("recorded_at") < timestamp_literal(score_from)
    model.train(readings.filter(is_training_row), model_path)
    predictions = materialize(
        model.score(readings.filter(~is_training_row), model_path)
    )
    metrics_json = json.dumps(model.evaluate(predictions).first().asDict())
    folders.write_text(
        readings.sparkSession, f"{model_path}/quality.json", metrics_json
    )
    log.info(
        "model at %s, on the readings from %s: %s", model_path, score_from, metrics_json
    )
    return predictions
