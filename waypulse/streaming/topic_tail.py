"""A materialized view of the latest messages on each topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waypulse.operators.keyed import top_per_key
from waypulse.sources.datasets import empty_table, table_path
from waypulse.sources.schemas import TABLE_SCHEMAS
from waypulse.sources.tables import Snapshots
from waypulse.sources.topics import filter_after_initial_offsets
from waypulse.streaming.runner import start_stream

_RECENCY_ORDER_COLUMNS = ["sent_at", "topic_partition", "topic_offset", "message_id"]


def tail_topics(
    messages: DataFrame,
    location: str,
    n: int = 10,
    start_after: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a view of the latest ``n`` distinct messages per topic at ``location``.

    By default the view starts from the earliest message. To start from the latest, pass the existing messages as
    ``start_after``: their max offsets are saved on the first run, and messages up to those offsets are skipped.
    """
    spark = messages.sparkSession
    newest_first = [F.desc(name) for name in _RECENCY_ORDER_COLUMNS]
    if start_after is not None:
        messages = filter_after_initial_offsets(
            messages, start_after, table_path(location, "tail_start")
        )

    def process_batch(batch: DataFrame, _: str) -> None:
        current_tail = read_tail(spark, location).drop("recency")
        candidates = batch.select(*current_tail.columns).union(current_tail)
        latest_messages = top_per_key(
            candidates, ["topic"], newest_first, n, "recency", has_copies=True
        )
        _get_tail_snapshots(spark, location).replace(latest_messages.write.parquet)

    return start_stream(messages, process_batch, location, "tail", every)


def read_tail(spark: SparkSession, location: str) -> DataFrame:
    """Read the materialized view. ``recency`` is 1 for each topic's latest message."""
    schema = f"{TABLE_SCHEMAS['topic_messages']}, recency int"
    snapshot_path = _get_tail_snapshots(spark, location).current()
    view = (
        spark.read.schema(schema).parquet(snapshot_path)
        if snapshot_path
        else empty_table(spark, schema)
    )
    return view.select(
        "topic",
        "recency",
        "message_id",
        "topic_partition",
        "topic_offset",
        "sent_at",
        "payload",
    )


def _get_tail_snapshots(spark: SparkSession, location: str) -> Snapshots:
    return Snapshots(spark, f"{location}/tail")
