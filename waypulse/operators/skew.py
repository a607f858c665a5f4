"""Mitigate data skew by repartitioning small inputs, detecting hot keys and salting joins.

Adaptive query execution automatically splits skewed partitions in a join between two plain tables. It cannot
do so when one side is aggregated on the join key, and it does not detect skew caused by join fan-out.
Use :func:`salted_join` for those joins.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.workspace import estimate_input_bytes, get_shuffle_partitions

ROWS_PER_SALT = 10_000
# Number of hot keys to salt per shuffle partition. Any other key accounts for less than a quarter of a task's rows.
HOT_KEYS_PER_PARTITION = 4

_MIN_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_SALT = 32
_SKETCH_SHARDS = 256
_BYTES_PER_ROW = 50
# Compressed bytes per core: the minimum to justify a parsing task, and the size at which Spark splits the scan itself.
_MIN_BYTES_PER_TASK = 128 * 1024
_WELL_SPLIT_BYTES = 16 * 1024 * 1024


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition by the first column, an id, ahead of CPU-intensive work such as parsing.

    Text compresses so well that one Parquet row group, read by a single task, can take minutes to
    process. The shuffle is skipped if the input already has enough bytes or files to use all cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    num_tasks = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    if (
        num_tasks <= 1
        or input_bytes >= num_cores * _WELL_SPLIT_BYTES
        or len(df.inputFiles()) >= num_tasks
    ):
        return df
    return df.repartition(num_tasks, df.columns[0])


def estimate_frequent_values(
    df: DataFrame, value: Column, tolerance: float
) -> DataFrame:
    """Return approximate counts of frequent values as ``(value, estimate)``.

    ``tolerance`` is a fraction of the row count. The result includes at least every value whose frequency
    exceeds it, and it also bounds the error of each estimate.

    Runs in a single pass and shuffles only fixed-size frequent-items sketches, regardless of cardinality.
    """
    # A sketch of n items has an error of up to 3.5 / n of its rows, and may omit a value with twice that count.
    sketch_size = math.ceil(7 / tolerance)
    sharded_df = df.select(
        value.alias("value"), (F.spark_partition_id() % _SKETCH_SHARDS).alias("shard")
    )
    sketches = sharded_df.groupBy("shard").agg(
        F.expr(f"approx_top_k(value, {sketch_size}, {sketch_size}) AS frequent")
    )
    shard_estimates = sketches.selectExpr("inline(frequent) AS (value, estimate)")
    return shard_estimates.groupBy("value").agg(F.sum("estimate").alias("estimate"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join with hot keys salted. Equivalent to ``df.join(lookup, join_keys, how)``.

    Rows for each hot key, including null, are distributed across salts by a hash of ``salt_columns``, and
    only the ``lookup`` rows for those keys are replicated. Hot keys are detected eagerly by a job over
    the key columns of ``df``, or of ``keys_from``, an optional cheaper source of the same keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    key_hash = f"xxhash64({', '.join(join_keys)})"
    hot_keys = _find_hot_keys(
        df if keys_from is None else keys_from, F.expr(key_hash), rows_per_salt
    )
    if not hot_keys:
        return df.join(lookup, list(join_keys), how)

    # Round salt counts up to powers of two so that a few set lookups cover any number of hot keys.
    keys_by_salt_count = defaultdict(list)
    max_salts = 8 * get_shuffle_partitions(df)
    for key, required_salts in hot_keys:
        keys_by_salt_count[
            min(2 ** math.ceil(math.log2(required_salts)), max_salts)
        ].append(f"{key}L")
    cases = (
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in keys_by_salt_count.items()
    )
    salt_count_sql = f"CASE {' '.join(cases)} ELSE 1 END"
    salted_df = df.withColumn(
        "_salt", F.expr(f"pmod(hash({', '.join(salt_columns)}), {salt_count_sql})")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salt_count_sql} - 1))")
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    df: DataFrame, key: Column, rows_per_salt: int
) -> list[tuple[int, float]]:
    """Estimate hot keys and their required salt counts from a sample. Skip inputs that fit in about one salt."""
    if estimate_input_bytes(df) <= rows_per_salt * _BYTES_PER_ROW:
        return []
    samples_per_salt = min(_SAMPLED_ROWS_PER_SALT, rows_per_salt)
    key_counts = (
        df.sample(samples_per_salt / rows_per_salt, seed=0).groupBy(key).count()
    )
    hot_keys = key_counts.filter(F.col("count") > samples_per_salt).orderBy(
        F.desc("count")
    )
    max_keys = max(HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df), _MIN_HOT_KEYS)
    return [
        (value, count / samples_per_salt) for value, count in hot_keys.take(max_keys)
    ]
