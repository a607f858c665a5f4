"""Operators must return identical results when recomputed after executor loss."""

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from waypulse.operators.keyed import assign_ids, assign_ids_in_place, top_per_key
from waypulse.operators.runs import collapse_runs
from waypulse.operators.skew import salted_join
from waypulse.workspace import materialize

# Operators that number rows, depend on partitioning, or truncate lineage.
OPERATORS = {
    "ids": lambda df: assign_ids(df, "new_id", ["id"], 0),
    "ids in place": lambda df: assign_ids_in_place(
        df.repartitionByRange("at", "id").sortWithinPartitions("at", "id"), "new_id", 0
    ),
    "top rows": lambda df: top_per_key(df, ["key"], ["at", "id"], 5, "place"),
    "runs": lambda df: collapse_runs(
        df, ["key"], "at", "id", "state", {"events": F.sum}
    ),
    "salted join": lambda df: salted_join(
        df, df.groupBy("key").count(), ["key"], ["id"], rows_per_salt=100
    ),
    "intermediate table": lambda df: materialize(
        df.withColumn("draw", F.rand())
    ).repartition("id"),
}


def simulate_shuffle_loss(spark):
    """Unregister all shuffle output, as Spark does when the executor holding it is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", OPERATORS)
def test_recomputation_after_shuffle_loss_is_deterministic(spark, name):
    df = spark.range(5000, numPartitions=5).selectExpr(
        "id",
        "id % 3 AS key",
        "timestamp_seconds(id * 37 % 900) AS at",
        "id % 7 = 0 AS state",
        "1 AS events",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = OPERATORS[name](df)
        before = sorted(result.collect(), key=str)
        simulate_shuffle_loss(spark)
        assert before and sorted(result.collect(), key=str) == before
