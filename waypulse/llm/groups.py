"""Per-group aggregates and ranks for skewed data, where a single group may hold most of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.workspace import materialize, get_shuffle_partitions

# A key is hot once it has about a quarter of a shuffle partition's rows. The sample is sized so that such a key
# appears about _SAMPLED_ROWS_PER_HOT_KEY times.
_HOT_KEYS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_HOT_KEY = 64


def with_group_totals(rows: DataFrame, key: str, /, **aggs: Column) -> DataFrame:
    """Add aggregates over the rows that share a non-null ``key``. ``rows`` is scanned several times.

    Regular keys use one shuffle and a window. Hot keys are pre-aggregated map-side and their totals joined back with
    a broadcast of at most about four rows per shuffle partition. Sampling for hot keys does not affect the result.
    """
    sample_size = (
        _HOT_KEYS_PER_PARTITION
        * get_shuffle_partitions(rows)
        * _SAMPLED_ROWS_PER_HOT_KEY
    )
    sample = rows.select(key).sample(
        sample_size / max(rows.count(), sample_size), seed=0
    )
    hot_keys = (
        sample.groupBy(key).count().filter(F.col("count") >= _SAMPLED_ROWS_PER_HOT_KEY)
    )
    hot_rows = rows.join(F.broadcast(hot_keys), key, "left_semi")
    hot_totals = hot_rows.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    hot_totals = F.broadcast(materialize(hot_totals.coalesce(1)))
    window_aggs = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggs.items()
    }
    return (
        rows.join(hot_totals, key, "left_anti")
        .withColumns(window_aggs)
        .unionByName(rows.join(hot_totals, key))
    )


def with_rank(
    rows: DataFrame,
    group: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by ``bucket`` then ``order``. ``rows`` is scanned twice.

    Each bucket is sorted separately and offset by the row count of the preceding buckets, so ``bucket`` should split
    every group into a bounded number of evenly sized parts. Neither ``bucket`` nor the group columns may be null.
    """
    bucket_keys = [*group, "_bucket"]
    bucketed = rows.withColumn("_bucket", bucket)
    offset = F.sum("count").over(Window.partitionBy(*group).orderBy("_bucket")) - F.col(
        "count"
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("_earlier"))
    )
    rank = (
        F.col("_earlier")
        + F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order))
        - 1
    )
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumn(rank_col, rank)
        .drop("_bucket", "_earlier")
    )


def with_running_totals(
    rows: DataFrame,
    group: str,
    bucket: Column,
    order: str,
    agg_func: Callable[[Column], Column],
    /,
    **values: Column,
) -> DataFrame:
    """Add an exclusive running total of each of ``values`` per group, ordered by ``order`` and starting at 0.

    ``agg_func`` must be ``F.sum`` or ``F.bit_xor``, and ``bucket`` must be non-decreasing in ``order``. As in
    :func:`with_rank`, each bucket is sorted separately and ``rows`` is scanned twice.
    """

    def merge(left: Column, right: Column) -> Column:
        return left.bitwiseXOR(right) if agg_func is F.bit_xor else left + right

    def agg_preceding(
        value: Column, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(agg_func(value).over(window), F.lit(0))

    bucket_keys = [group, "_bucket"]
    bucketed = rows.withColumn("_bucket", bucket)
    subtotals = bucketed.groupBy(*bucket_keys).agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    offsets = subtotals.select(
        *bucket_keys,
        *(
            agg_preceding(F.col(name), [group], "_bucket").alias(f"_{name}")
            for name in values
        ),
    )
    totals = {
        name: merge(agg_preceding(value, bucket_keys, order), F.col(f"_{name}"))
        for name, value in values.items()
    }
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumns(totals)
        .drop("_bucket", *(f"_{name}" for name in values))
    )
