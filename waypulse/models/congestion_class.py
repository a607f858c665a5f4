"""Predict a reading's congestion class from its road, time and weather.

The model is naive Bayes with uniform priors, so that majority classes do not dominate rare ones.
Its log-likelihood ratios are stored in tables and applied with joins: there is a row for every road,
which is too much for an MLlib model held in a single process.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.models.features import with_context_features
from waypulse.operators.readings import CONGESTION_CLASSES
from waypulse.operators.skew import salted_join
from waypulse.sources import folders
from waypulse.workspace import materialize, run_concurrently

_FACTORS = {
    "time": ["hour", "is_weekend"],
    "weather": ["weather"],
    "road": ["road_id", "period"],
}
_FACTOR_COLUMNS = [name for columns in _FACTORS.values() for name in columns]
# Pseudocount added to each factor level, split according to the overall class distribution.
_SMOOTHING = 40


def labelled_readings(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Return readings with a known class as the label ``actual``, keeping only the columns the model may use."""
    readings = with_context_features(
        traffic.filter(F.col("traffic_condition").isin(CONGESTION_CLASSES)), weather
    )
    return readings.select(
        "traffic_id",
        "recorded_at",
        *_FACTOR_COLUMNS,
        F.col("traffic_condition").alias("actual"),
    )


def train(readings: DataFrame, path: str) -> None:
    """Compute per-class log-likelihood ratios for each factor level and save them to ``path``."""
    spark = readings.sparkSession
    counts = materialize(_class_counts(readings))
    overall = counts.filter(F.isnull("factor")).first()
    evidence = _evidence(overall.counts if overall else [0] * len(CONGESTION_CLASSES))

    def save_factor(model_dir: str, name: str) -> None:
        levels = counts.filter(F.col("factor") == name).select(
            *_FACTORS[name], evidence.alias(f"{name}_evidence")
        )
        levels.write.parquet(f"{model_dir}/{name}")

    def save_model(model_dir: str) -> None:
        run_concurrently(
            spark, *(partial(save_factor, model_dir, name) for name in _FACTORS)
        )

    folders.publish(spark, path, save_model)


def score(readings: DataFrame, path: str) -> DataFrame:
    """Return ``(traffic_id, actual, predicted)`` using the saved model. Unseen factor levels contribute 0."""

    def class_score(index: int) -> Column:
        return F.expr(
            " + ".join(f"coalesce({name}_evidence[{index}], 0)" for name in _FACTORS)
        )

    unscored = readings
    for name, join_keys in _FACTORS.items():
        evidence = readings.sparkSession.read.parquet(f"{path}/{name}")
        readings = salted_join(
            readings, evidence, join_keys, ["traffic_id"], "left", keys_from=unscored
        )
    scores = F.array(*map(class_score, range(len(CONGESTION_CLASSES))))
    predicted = F.element_at(
        F.lit(CONGESTION_CLASSES),
        F.array_position(scores, F.array_max(scores)).cast("int"),
    )
    return readings.select("traffic_id", "actual", predicted.alias("predicted"))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute balanced accuracy (mean per-class recall) and the baseline for a constant prediction."""
    recall = F.avg((F.col("predicted") == F.col("actual")).cast("int")).alias("recall")
    per_class = predictions.groupBy("actual").agg(recall, F.count("*").alias("rows"))
    return per_class.agg(
        F.sum("rows").alias("scored_rows"),
        F.avg("recall").alias("balanced_accuracy"),
        F.try_divide(F.lit(1), F.count("*")).alias("baseline_accuracy"),
    )


def _class_counts(readings: DataFrame) -> DataFrame:
    """Compute per-class ``counts`` for every factor level in one pass. The null ``factor`` row holds the totals."""
    counts = F.array(
        *(F.count_if(F.col("actual") == name) for name in CONGESTION_CLASSES)
    )
    factor = F.coalesce(
        *(
            F.when(F.grouping(columns[0]) == 0, name)
            for name, columns in _FACTORS.items()
        )
    )
    grouped = readings.groupingSets([*_FACTORS.values(), []], *_FACTOR_COLUMNS)
    return grouped.agg(counts.alias("counts"), factor.alias("factor"))


def _evidence(overall_counts: list[int]) -> Column:
    """Return each class's log ratio of smoothed frequency at a level to overall frequency, up to a shared constant."""
    total = sum(overall_counts) + len(overall_counts)
    prior_counts = [_SMOOTHING * (count + 1) / total for count in overall_counts]
    return F.array(
        *(
            F.log1p(F.col("counts")[index] / prior)
            for index, prior in enumerate(prior_counts)
        )
    )
