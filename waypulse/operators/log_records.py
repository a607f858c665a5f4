"""Format application log records as text lines and as push payloads for a log server."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.json import to_json_with_nulls
from waypulse.functions.text import strip
from waypulse.functions.time import epoch_nanos, format_utc
from waypulse.operators.log_payloads import STREAMS_SCHEMA
from waypulse.operators.skew import repartition_across_cores

# Default label values for records with null origin fields.
ORIGIN_DEFAULTS = {
    "job": "default_job",
    "component": "default_component",
    "service_name": "default_service",
    "stage": "unknown",
}
STREAM_LABELS = ["level", *ORIGIN_DEFAULTS]
MESSAGE_PATTERN = r"- (?:DEBUG|INFO|WARNING|ERROR|CRITICAL) - ([^\n]*)"
ENTRIES_PER_PAYLOAD = 200


def format_records(records: DataFrame) -> DataFrame:
    """Fill null origin fields with defaults, and add ``level`` and ``text`` (``TIME - LEVEL - MESSAGE``)."""
    millis = F.lpad(F.pmod(F.unix_millis("logged_at"), 1000).cast("string"), 3, "0")
    timestamp = F.concat_ws(",", format_utc("logged_at"), millis)
    return (
        records.fillna(ORIGIN_DEFAULTS)
        .withColumn("level", F.upper("level_name"))
        .withColumn(
            "text",
            F.concat_ws(
                " - ", timestamp, "level", F.coalesce("message", F.lit("None"))
            ),
        )
    )


def extract_message(text: Column | str) -> Column:
    """Extract the rest of the line after a formatted record's first standard log level, or null if it has none."""
    return strip(F.get(F.regexp_extract_all(text, F.lit(MESSAGE_PATTERN)), 0))


def encode_push_payloads(
    records: DataFrame, entries_per_payload: int = ENTRIES_PER_PAYLOAD
) -> DataFrame:
    """Batch records by label set into payloads, each with a JSON ``body`` and its ``record_ids``.

    Records are batched within their input partition, up to ``entries_per_payload`` per batch,
    so a high-volume label set produces many payloads instead of one oversized payload.
    """
    line = F.struct(
        "level",
        extract_message("text").alias("message"),
        format_utc("logged_at").alias("timestamp"),
        "stage",
    )
    value = F.array(epoch_nanos("logged_at").cast("string"), to_json_with_nulls(line))
    entries = format_records(repartition_across_cores(records)).select(
        *STREAM_LABELS,
        F.spark_partition_id().alias("split"),
        "logged_at",
        "record_id",
        value.alias("value"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*STREAM_LABELS, "split").orderBy("logged_at", "record_id")
    )
    batches = (
        entries.withColumn("payload_no", F.ceil(row_number / entries_per_payload))
        .groupBy(*STREAM_LABELS, "split", "payload_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("logged_at", "record_id", "value"))
            ).alias("entries")
        )
    )
    stream = F.struct(
        F.struct(*STREAM_LABELS).alias("stream"), F.col("entries.value").alias("values")
    )
    return batches.select(
        F.array_min("entries.record_id").alias("payload_id"),
        F.lit("push").alias("kind"),
        F.lit(None).cast("string").alias("job"),
        F.array_max("entries.logged_at").alias("received_at"),
        F.to_json(F.struct(F.array(stream).alias("streams"))).alias("body"),
        F.col("entries.record_id").alias("record_ids"),
    )


def decode_shipped_entries(payloads: DataFrame) -> DataFrame:
    """Decode the labels, timestamp and message of each entry in payloads from :func:`encode_push_payloads`."""
    streams = payloads.select(
        F.inline(F.from_json("body", f"streams {STREAMS_SCHEMA}")["streams"])
    )
    line = F.from_json(F.col("pair")[1], "timestamp string, message string")
    return streams.select("stream", F.explode("values").alias("pair")).select(
        *(F.col("stream")[name].alias(name) for name in STREAM_LABELS),
        F.col("pair")[0].cast("bigint").alias("ts_ns"),
        F.inline(F.array(line)).alias("time_text", "message"),
    )
