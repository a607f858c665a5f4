"""Read corpus tables and filter documents by id without shuffling the other texts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypulse.llm.arrays import SLICE_BYTES
from waypulse.operators.key_filter import MAX_KEYS_PER_WORD, split_by_bloom_filter
from waypulse.sources.datasets import table_path
from waypulse.workspace import (
    estimate_input_bytes,
    materialize,
    get_shuffle_partitions,
    unique_name,
)

# Maximum number of ids to broadcast directly.
MAX_BROADCAST_IDS = 4_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_INPUT_BYTES_PER_FILE = 32 * 1024 * 1024
_OPPOSITE_JOIN = {"left_semi": "left_anti", "left_anti": "left_semi"}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with all its columns, since each corpus has its own metadata columns."""
    return spark.read.parquet(table_path(data_dir, name))


def store(df: DataFrame) -> DataFrame:
    """Call :func:`materialize` on shuffled data, avoiding small files even if AQE partition coalescing is disabled."""
    spark = df.sparkSession
    num_files = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // _INPUT_BYTES_PER_FILE,
    )
    is_coalescing = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
    return materialize(
        df
        if is_coalescing or 4 * num_files > get_shuffle_partitions(df)
        else df.repartition(num_files)
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the user has set one, since each batch sent to Python is copied off-heap."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string, and limit the Arrow batch size."""
    limit_arrow_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), _text_or_empty().alias("text"))


def get_text_versions(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, version)`` for non-null ids. For duplicate ids, the highest version takes precedence."""
    return (
        select_id_and_text(docs)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("version", _version_hash())
    )


def join_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``df``, which must have no null ids, with ``ids``, a materialized single-column table.

    Small id sets are broadcast. Larger ones use a Bloom filter, whose false positives are identified from the id
    column alone and then corrected. Only id sets too large for the filter require one evenly distributed shuffle.
    """
    if (num_ids := ids.count()) <= MAX_BROADCAST_IDS:
        return df.join(F.broadcast(ids), ids.columns, how)
    if num_ids > MAX_KEYS_PER_WORD * MAX_BROADCAST_IDS:
        return df.join(ids, ids.columns, how)
    candidates, non_matches = split_by_bloom_filter(df, ids)
    false_positives = store(candidates.select(*ids.columns).subtract(ids))
    if false_positives.count() <= MAX_BROADCAST_IDS:
        verified = candidates.join(
            F.broadcast(false_positives), ids.columns, _OPPOSITE_JOIN[how]
        )
    else:
        verified = candidates.join(ids, ids.columns, how)
    return verified if how == "left_semi" else verified.unionByName(non_matches)


def lookup_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one ``(doc_id, text)`` row for each document in ``ids``."""
    matched = join_ids(get_text_versions(docs), ids, "left_semi")
    return matched.groupBy("doc_id").agg(F.max_by("text", "version").alias("text"))


def drop_documents(docs: DataFrame, ids_to_drop: DataFrame | None = None) -> DataFrame:
    """Drop rows whose id is null or in ``ids_to_drop`` and deduplicate the rest by id, preserving all columns."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    id_flags = valid_docs.selectExpr("doc_id", "true AS stays")
    if ids_to_drop is not None:
        id_flags = id_flags.union(ids_to_drop.selectExpr("doc_id", "false"))
    id_counts = id_flags.groupBy("doc_id").agg(
        F.bool_and("stays").alias("stays"), F.count("*").alias("mentions")
    )
    flagged = store(id_counts.filter("mentions > 1"))
    result = join_ids(valid_docs, flagged.select("doc_id"), "left_anti")
    dup_ids = flagged.filter("stays").select("doc_id")
    if dup_ids.count():
        rank_col = unique_name("turn")
        window = Window.partitionBy("doc_id").orderBy(_version_hash().desc())
        ranked = join_ids(valid_docs, dup_ids, "left_semi").withColumn(
            rank_col, F.row_number().over(window)
        )
        result = result.union(ranked.filter(F.col(rank_col) == 1).drop(rank_col))
    return result.select(*quoted_column_names(docs))


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return all column names, quoted so that dots and backticks are treated literally."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _version_hash() -> Column:
    return F.xxhash64(_text_or_empty())
