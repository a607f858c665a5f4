"""Synthetic documents and helpers for the corpus tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df
from waypulse.llm.sql import load_sql

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = "version size count kept score draw stratum key component copies target shard slot a.b c`d".split()
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def generate_words(seed: object, length: int) -> list[str]:
    """Generate a deterministic pseudorandom word sequence that differs for each seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(50_000)}" for _ in range(length)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns to test name collisions. Texts may be strings or word lists."""
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text, *rest)
        for doc_id, text, *rest in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, text_rows).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_sql(query_name)).to_arrow_table()
