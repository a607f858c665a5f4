"""Cluster roads by how their speed varies over the day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.time import utc_hour
from waypulse.models.features import PERIODS, day_period
from waypulse.operators.congestion import speed_share
from waypulse.workspace import materialize

_MIN_PARTITIONS = 4
_ROADS_PER_PARTITION = 50_000


def build_road_profiles(traffic: DataFrame) -> DataFrame:
    """Compute the mean speed share per road and period of the day, imputing missing periods with the road's mean."""

    def mean(share: Column) -> Column:
        return F.try_divide(F.sum(share).cast("double"), F.count(share))

    shares = traffic.select(
        "road_id",
        day_period(utc_hour("recorded_at")).alias("period"),
        speed_share().alias("share"),
    )
    share = F.col("share")
    by_period = [
        F.coalesce(mean(F.when(F.col("period") == name, share)), mean(share)).alias(
            name
        )
        for name in PERIODS
    ]
    return (
        shares.filter(F.isnotnull("road_id") & share.isNotNull())
        .groupBy("road_id")
        .agg(*by_period)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Add each profile's k-means ``cluster_id``; clusters are numbered from the slowest to the fastest."""
    profiles = materialize(profiles)
    road_count, distinct_count = profiles.agg(
        F.count("*"), F.count_distinct(*PERIODS)
    ).first()
    if distinct_count < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = VectorAssembler(inputCols=PERIODS, outputCol="features").transform(
        profiles
    )
    # Initial centroids depend on partitioning and row order, so make both deterministic for a given dataset.
    num_partitions = _MIN_PARTITIONS + road_count // _ROADS_PER_PARTITION
    repartitioned = vectors.repartition(num_partitions, "road_id").sortWithinPartitions(
        "road_id"
    )
    model = KMeans(
        k=min(num_clusters, distinct_count), seed=seed, maxIter=30, tol=1e-3
    ).fit(repartitioned)
    sorted_centroids = sorted(
        enumerate(model.clusterCenters()), key=lambda item: item[1].sum()
    )
    cluster_id = (
        F.array_position(
            F.lit([index for index, _ in sorted_centroids]), F.col("prediction")
        )
        - 1
    )
    return model.transform(vectors).select(
        *profiles.columns, cluster_id.cast("int").alias("cluster_id")
    )
