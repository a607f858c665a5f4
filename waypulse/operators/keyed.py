"""Deduplication, ranking and id assignment by key, without shuffling all of a hot key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.workspace import get_shuffle_partitions

_RANKING_SHARDS = 256
# ``monotonically_increasing_id`` stores a row's position within its partition in this many low bits.
POSITION_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the SQL expressions ``order_by``. Each task shuffles one row per key."""
    return _one_per_key(df, keys, order_by, "min")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by the SQL expressions ``order_by``. Each task shuffles one row per key."""
    return _one_per_key(df, keys, order_by, "max")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
    has_copies: bool = False,
) -> DataFrame:
    """Return the top ``n`` distinct rows per key by the total order ``order_by``, ranked from 1 in ``rank_column``.

    Each shard of a key is ranked separately first, so the final ranking processes a bounded number of rows.
    """

    def keep_top_n(candidates: DataFrame, *partition_columns: str) -> DataFrame:
        rank = F.dense_rank().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return candidates.withColumn(rank_column, rank).filter(F.col(rank_column) <= n)

    sharded = df.withColumn("_shard", F.spark_partition_id() % _RANKING_SHARDS)
    top_per_shard = keep_top_n(sharded, *keys, "_shard").drop("_shard", rank_column)
    return keep_top_n(top_per_shard.distinct() if has_copies else top_per_shard, *keys)


def assign_ids(
    df: DataFrame, id_column: str, key: Sequence[str], above: int
) -> DataFrame:
    """Assign each row, identified by its unique ``key``, a distinct id greater than ``above``.

    Rows are hashed into buckets and ids are interleaved across the buckets. This costs one balanced
    shuffle, leaves few gaps, and is deterministic across task retries.
    """
    num_buckets = 8 * get_shuffle_partitions(df)
    row_index = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("bigint")
        - 1
    )
    bucketed = df.withColumn("_lane", F.pmod(F.xxhash64(*key), num_buckets))
    return bucketed.withColumn(
        id_column, row_index * num_buckets + F.col("_lane") + (above + 1)
    ).drop("_lane")


def assign_ids_in_place(df: DataFrame, id_column: str, above: int) -> DataFrame:
    """Assign ids like :func:`assign_ids` but without a shuffle, for rows just shuffled and sorted by a unique key.

    The existing partitions act as the buckets. A retried task reads the same rows and sorts them in the same order.
    """
    row_index = F.monotonically_increasing_id() % 2**POSITION_BITS
    return df.withColumn(
        id_column,
        row_index * get_shuffle_partitions(df) + F.spark_partition_id() + (above + 1),
    )


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    """Aggregate one struct of sort keys and values. Copies far less than ``min_by``, but does not support maps."""
    value_columns = [name for name in df.columns if name not in keys]
    fields = [
        *order_by,
        *(f"`{name}`" for name in value_columns if name not in order_by),
    ]
    aggregated = df.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({', '.join(fields)})) AS _row")
    )
    return aggregated.selectExpr(*keys, *(f"_row.`{name}`" for name in value_columns))
