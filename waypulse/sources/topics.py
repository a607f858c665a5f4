"""Message topics, backed either by directories that a file stream can read or by a Kafka cluster.

Both expose the ``topic_messages`` columns, so every consumer works with either backend.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waypulse.operators.history import (
    find_new_rows,
    get_time_spans,
    filter_by_time_spans,
)
from waypulse.operators.keyed import assign_ids
from waypulse.sources import folders
from waypulse.sources.datasets import table_path
from waypulse.sources.schemas import TABLE_SCHEMAS
from waypulse.sources.tables import Table
from waypulse.workspace import materialize

# A Kafka record's ID packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16


class Outbox:
    """Stores published messages in the ``topic_messages`` table at ``location``.

    Each message also has a ``message_key``: the ID of the run or road it refers to.
    """

    def __init__(self, spark: SparkSession, location: str, num_partitions: int = 2):
        schema = f"{TABLE_SCHEMAS['topic_messages']}, message_key bigint"
        self._table = Table(spark, table_path(location, "topic_messages"), schema)
        self._partitions = num_partitions

    def publish(self, messages: DataFrame) -> None:
        """Publish ``(topic, message_key, sent_at, payload)`` rows, skipping any that were already published."""
        if self._table.loads():
            messages = materialize(messages)
            published = filter_by_time_spans(
                self._table.read(), "sent_at", *get_time_spans(messages, "sent_at")
            )
            messages = find_new_rows(
                published, messages, ["topic", "message_key", "sent_at"]
            )
        with_ids = assign_ids(
            messages, "message_id", ["sent_at", "message_key"], self._table.highest_id()
        )
        partition = F.pmod("message_key", self._partitions).cast("int")
        self._table.append(
            with_ids.withColumns(
                {"topic_partition": partition, "topic_offset": F.col("message_id")}
            )
        )

    def read(self, topic: str) -> DataFrame:
        """Return all messages published to ``topic``."""
        return self._table.read().filter(F.col("topic") == topic)


def filter_after_initial_offsets(
    messages: DataFrame, existing: DataFrame, path: str
) -> DataFrame:
    """Return the ``messages`` past the initial max offsets of ``existing``, saved to ``path`` on the first call."""
    spark = messages.sparkSession
    partition_key = ["topic", "topic_partition"]
    offsets = existing.groupBy(*partition_key).agg(
        F.max("topic_offset").alias("last_skipped")
    )
    if not folders.exists(spark, path):
        folders.publish(spark, path, offsets.write.parquet)
    with_offsets = messages.join(
        spark.read.schema(offsets.schema).parquet(path), partition_key, "left"
    )
    return with_offsets.filter(
        "last_skipped IS NULL OR topic_offset > last_skipped"
    ).select(*messages.columns)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages. A redelivered record keeps its ``message_id``."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows. They have no key, so a busy road does not create a hot partition."""
    return messages.select("topic", F.col("payload").cast("binary").alias("value"))


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    records_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from comma-separated Kafka topics. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
    }
    if records_per_batch:
        options["maxOffsetsPerTrigger"] = str(records_per_batch)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def relay_to_kafka(
    messages: DataFrame, servers: str, checkpoint: str
) -> StreamingQuery:
    """Forward a stream of messages, such as an outbox, to Kafka with at-least-once delivery."""
    options = {"kafka.bootstrap.servers": servers, "checkpointLocation": checkpoint}
    return (
        to_kafka_records(messages)
        .writeStream.format("kafka")
        .options(**options)
        .start()
    )
