"""Shard a corpus by proportional stratified interleaving, preserving its source mixture in every shard.

Each source is shuffled by a seeded hash, and its row ``r`` of ``n`` gets the fractional rank ``(r + 1/2) / n``. Sorting
by fractional rank spreads every source evenly, so any contiguous range, such as a shard, preserves the mixture.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypulse.llm.groups import with_group_totals, with_rank
from waypulse.workspace import materialize, get_shuffle_partitions, unique_name


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) to ``docs``, both zero-based and contiguous.

    Shard row counts differ by at most one. Assignments are computed from ids, sources and ``seed`` alone; the other
    columns, including null or very long texts, are shuffled once and passed through unchanged.

    Null sources form their own stratum. Ties in fractional rank are broken by the seeded hash, then by id and source.
    Rows with a null id are dropped, and duplicate rows each get their own slot. Empty input returns no rows. Existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    # Prefix non-null sources so that null can be encoded as an empty string without collisions.
    stratum = F.coalesce(
        F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")
    ).alias("stratum")
    join_key = unique_name("key")
    slots_col = unique_name("places")
    assignments = _cut(
        _with_fractional_ranks(
            valid_docs.select(F.col("doc_id").alias("id"), stratum), seed
        ),
        num_shards,
    )
    by_key = assignments.groupBy(F.concat("id", "stratum").alias(join_key))
    lookup = by_key.agg(
        F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias(slots_col)
    )
    assignment = F.element_at(
        slots_col,
        F.row_number().over(Window.partitionBy(join_key).orderBy(F.xxhash64("text"))),
    )
    joined = (
        valid_docs.withColumn(join_key, F.concat("doc_id", stratum))
        .join(lookup, join_key)
        .withColumn(slots_col, assignment)
    )
    return joined.withColumns(
        {"shard": F.col(slots_col)["shard"], "slot": F.col(slots_col)["slot"]}
    ).drop(join_key, slots_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=<n>`` Parquet partition. Reading its files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_fractional_ranks(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's fractional rank within its stratum and materialize the result."""
    hashed = materialize(df.withColumn("draw", F.xxhash64(F.lit(seed), "id")))
    with_counts = with_group_totals(hashed, "stratum", stratum_rows=F.count("*"))
    leading_bits = F.shiftright("draw", 64 - _num_buckets(df).bit_length())
    ranked = with_rank(
        materialize(with_counts), ["stratum"], leading_bits, ["draw", "id"], "rank"
    )
    return materialize(
        ranked.select(
            "id", "stratum", "draw", F.expr("(rank + 0.5D) / stratum_rows AS fraction")
        )
    )


def _cut(df: DataFrame, num_shards: int) -> DataFrame:
    total = max(df.count(), 1)
    bucket = F.floor(F.col("fraction") * _num_buckets(df))
    ordered = with_rank(
        df, [], bucket, ["fraction", "draw", "id", "stratum"], "position"
    )
    sharded = ordered.withColumn(
        "shard", F.expr(f"int(position * {num_shards} div {total})")
    )
    return sharded.withColumn(
        "slot",
        F.expr(f"position - (shard * {total}L + {num_shards - 1}) div {num_shards}"),
    )


def _num_buckets(df: DataFrame) -> int:
    return 16 * get_shuffle_partitions(df)
