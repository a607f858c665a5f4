"""Parse log server push payloads and query responses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.json import (
    json_field,
    json_string,
    with_json_variant,
    with_json_struct,
)
from waypulse.functions.labels import format_labels, sorted_labels
from waypulse.functions.text import is_full_match, strip
from waypulse.functions.time import epoch_nanos, micros
from waypulse.operators.quality import to_quarantine_records
from waypulse.operators.skew import repartition_across_cores

STREAMS_SCHEMA = (
    "array<struct<stream: map<string, string>, values: array<array<string>>>>"
)
EVENT_NUMERIC_SCHEMA = "user_id bigint, product_id bigint, amount double"
MAX_ENTRY_AGE = timedelta(hours=168)
MESSAGE_SEPARATOR = " - "

ENTRY_POSITION = ["payload_id", "stream_no", "entry_no"]
ENTRY_IDENTITY = ["label_set", "ts_ns", "line"]


def is_too_old(
    ts_ns: Column, received_at: Column | str, max_age: timedelta = MAX_ENTRY_AGE
) -> Column:
    """Return whether an entry was strictly older than ``max_age`` when it was received."""
    return ts_ns < epoch_nanos(received_at) - micros(max_age) * 1000


def decode_pushes(payloads: DataFrame) -> DataFrame:
    """Explode push payloads into one row per ``[time, line]`` pair or unparseable body.

    ``fault`` is null for valid entries. Otherwise it is unreadable_body or bad_pair, with the raw text in ``evidence``.
    """
    bodies = with_json_variant(
        repartition_across_cores(payloads.filter(F.col("kind") == "push")),
        "document",
        "body",
    )
    streams = bodies.select(
        "payload_id",
        "received_at",
        F.isnull("document").alias("unreadable"),
        F.when(F.isnull("document"), F.col("body")).alias("body"),
        F.posexplode_outer(json_field("document", "$.streams", STREAMS_SCHEMA)).alias(
            "stream_no", "element"
        ),
    )
    pairs = (
        streams.withColumn(
            "labels", F.coalesce(sorted_labels("element.stream"), F.array())
        )
        .withColumn("label_set", format_labels("labels"))
        .select("*", F.posexplode_outer("element.values").alias("entry_no", "pair"))
        .filter(F.col("unreadable") | F.isnotnull("entry_no"))
    )
    raw_ts, line = F.get("pair", 0), F.get("pair", 1)
    parsed = pairs.withColumns(
        {
            "ts_ns": F.when(is_full_match(raw_ts, "[0-9]+"), raw_ts.try_cast("bigint")),
            "line": line,
        }
    )
    error_code = F.when(F.col("unreadable"), "unreadable_body").when(
        F.isnull("ts_ns") | F.isnull("line"), "bad_pair"
    )
    return parsed.withColumn("fault", error_code).selectExpr(
        "payload_id",
        "stream_no + 1 AS stream_no",
        "entry_no + 1 AS entry_no",
        "received_at",
        "labels",
        *ENTRY_IDENTITY,
        "fault",
        "if(fault IS NULL, NULL, coalesce(body, to_json(pair))) AS evidence",
    )


def find_late_entries(
    entries: DataFrame, max_age: timedelta = MAX_ENTRY_AGE
) -> DataFrame:
    """Return the valid entries from :func:`decode_pushes` that were older than ``max_age`` on arrival."""
    return entries.filter(
        F.isnull("fault") & is_too_old(F.col("ts_ns"), "received_at", max_age)
    )


def deduplicate_deliveries(
    deliveries: DataFrame, max_age: timedelta = MAX_ENTRY_AGE
) -> DataFrame:
    """Deduplicate entries, returning total ``deliveries``, the earliest arrival time and the ``status`` at that time."""
    entries = deliveries.groupBy(*ENTRY_IDENTITY).agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("received_at").alias("received_at"),
        F.min("labels").alias("labels"),
    )
    too_old = is_too_old(F.col("ts_ns"), "received_at", max_age)
    return entries.withColumn(
        "status", F.when(too_old, "too_old").otherwise("accepted")
    )


def parse_viewer_entries(payloads: DataFrame) -> DataFrame:
    """Extract ``log_id``, ``raw_log`` and the parsed ``document`` from query responses, dropping non-JSON lines."""
    responses = with_json_variant(
        repartition_across_cores(payloads.filter(F.col("kind") == "query")),
        "answer",
        "body",
    )
    entries = (
        responses.select(
            "payload_id",
            "job",
            F.posexplode(
                json_field("answer", "$.data.result", STREAMS_SCHEMA)["values"]
            ),
        )
        .selectExpr(
            "payload_id",
            "job",
            "pos + 1 AS stream_no",
            "posexplode(col) AS (position, pair)",
        )
        .selectExpr(
            "payload_id",
            "stream_no",
            "position + 1 AS entry_no",
            "job",
            "get(pair, 0) AS log_id",
            "get(pair, 1) AS raw_log",
        )
    )
    return with_json_variant(entries, "document", "raw_log").filter(
        F.isnotnull("document")
    )


def extract_nested_events(entries: DataFrame) -> DataFrame:
    """Extract the business events embedded as a trailing JSON object in viewer entry messages."""
    parsed = with_json_variant(
        entries.withColumn("pieces", _message_parts()),
        "event",
        "try_element_at(pieces, -1)",
    )
    events = with_json_struct(parsed, "numbers", "event", EVENT_NUMERIC_SCHEMA).filter(
        F.isnotnull("numbers")
    )

    def get_string_field(column: str, name: str, default: str) -> Column:
        return F.coalesce(
            json_field(column, f"$.{name}", "string"), F.lit(default)
        ).alias(name)

    return events.select(
        *ENTRY_POSITION,
        "log_id",
        get_string_field("document", "level", "UNKNOWN"),
        "numbers.*",
        get_string_field("event", "status", "N/A"),
        get_string_field("event", "random_string", "N/A"),
    )


def split_messages(entries: DataFrame) -> DataFrame:
    """Split the first three parts of each viewer message into columns; ``error_message`` is null if there are fewer."""
    column_names = ["time_text", "log_level", "error_message"]
    return entries.withColumn("pieces", _message_parts()).select(
        *ENTRY_POSITION,
        "log_id",
        "raw_log",
        *(strip(F.get("pieces", i)).alias(name) for i, name in enumerate(column_names)),
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return quarantine records for the rows from :func:`split_messages` with fewer than three parts."""
    malformed = messages.filter(F.isnull("error_message"))
    return to_quarantine_records(
        malformed, "log_message", ENTRY_POSITION, F.lit("too_few_pieces"), "raw_log"
    )


def _message_parts() -> Column:
    return F.split(json_string("document", "$.message"), MESSAGE_SEPARATOR)
