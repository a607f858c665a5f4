"""Daily API counters per provider, updated incrementally as calls arrive.

There are only two counters per day, so keying state by counter would skew nearly all calls into one task. Instead, the
state holds recent calls, evenly sharded, for deduplication. The counters are merged from partial aggregates, which also
makes them independent of arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waypulse.operators.answers import CALL_ORDER
from waypulse.operators.api_usage import (
    API_DAY,
    api_calls,
    call_totals,
    combine_totals,
    streak_spans,
    with_failure_streak,
)
from waypulse.sources.datasets import table_path
from waypulse.sources.periods import PeriodTable
from waypulse.streaming.open_keys import StatefulKeyAggregator
from waypulse.streaming.runner import start_stream
from waypulse.workspace import materialize

_CALL_ID_SCHEMA = "fetched_at timestamp, call_id bigint"
_CALL_SCHEMA = f"{_CALL_ID_SCHEMA}, day date, api string, kind string, outcome string"
_STATUS_SCHEMA = """
    day date, api string, calls bigint, successes bigint, failures bigint, is_down boolean,
    last_success decimal(38, 0), last_route_failure decimal(38, 0), midnight timestamp"""


def status_table(spark: SparkSession, location: str) -> PeriodTable:
    """Return the table of counters per UTC day and API."""
    return PeriodTable(
        spark, table_path(location, "api_status"), _STATUS_SCHEMA, API_DAY, "midnight"
    )


def track_api_status(
    responses: DataFrame,
    location: str,
    every: str | None = None,
    period: timedelta = StatefulKeyAggregator.period,
    shards: int = StatefulKeyAggregator.shards,
) -> StreamingQuery:
    """Maintain :func:`status_table`, counting each call once no matter how late a duplicate arrives.

    When a ``period`` closes, its calls are evicted from state to a history table. Only late calls are looked up there,
    each in its own period. Failures are stored separately, since a late success can end a failure streak at any point.
    Set ``period`` and ``shards`` once per location, so that a shard has at most a few hundred thousand calls per period.
    """
    spark = responses.sparkSession
    history = PeriodTable(
        spark,
        table_path(location, "api_calls"),
        _CALL_ID_SCHEMA,
        CALL_ORDER,
        "fetched_at",
        period,
    )
    failures = PeriodTable(
        spark,
        table_path(location, "api_failures"),
        _CALL_SCHEMA,
        CALL_ORDER,
        "fetched_at",
    )
    status = status_table(spark, location)

    def update_counters(calls: DataFrame, load_id: str) -> None:
        midnight = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86_400)
        batch_totals = materialize(
            combine_totals(call_totals(calls)).withColumn("midnight", midnight)
        )
        totals = materialize(
            combine_totals(
                batch_totals.union(
                    status.lookup(batch_totals).select(*batch_totals.columns)
                )
            )
        )
        failures.upsert(calls.filter("outcome = 'failure'"), load_id)
        counters = with_failure_streak(totals, failures.read(*streak_spans(totals)))
        status.upsert(materialize(counters.withColumn("midnight", midnight)), load_id)

    def process_batch(changes: DataFrame, load_id: str) -> None:
        change_types = changes.agg(F.collect_set("change")).first()[0]
        if "late" in change_types:
            duplicates = history.lookup(changes.filter("change = 'late'"))
            changes = materialize(changes.join(duplicates, CALL_ORDER, "left_anti"))
        if {"open", "late"} & set(change_types):
            update_counters(changes.filter("change != 'closed'"), load_id)
        # Write the history last; otherwise a replay would treat this batch's own late calls as duplicates.
        history.upsert(changes.filter("change != 'open'"), load_id)

    deduplicator = StatefulKeyAggregator(
        failures.columns, "fetched_at", period=period, shards=shards
    )
    changes = deduplicator.track(api_calls(responses), "fetched_at")
    return start_stream(
        changes, process_batch, location, "api_counters", every, "update"
    )
