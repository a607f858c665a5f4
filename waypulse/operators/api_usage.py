"""Provider API health metrics: daily usage, failure streaks and outages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.time import EPOCH, MICROSECOND, utc_day
from waypulse.operators.answers import CALL_ORDER, HTTP_OK, HTTP_RATE_LIMITED
from waypulse.operators.history import Span, merge_ranges
from waypulse.operators.readings import with_weather_report
from waypulse.operators.runs import collapse_runs
from waypulse.workspace import materialize

# Maps each metered call kind to the API whose quota it counts against.
API_BY_KIND = {"route": "traffic", "flow": "traffic", "weather": "weather"}
OUTAGE_FAILURE_THRESHOLD = 5
API_DAY = ["day", "api"]

_MICROS_PER_DAY = 86_400_000_000
_POSITIONS_PER_MICROSECOND = 10**20


def api_calls(responses: DataFrame) -> DataFrame:
    """Return metered calls with their ``day``, ``api`` and ``outcome`` (success, failure or ignored).

    Flow calls that return an error status other than rate limiting are ignored, as they do not reflect
    provider health. Rows are not deduplicated.
    """
    status, kind = F.col("status"), F.col("kind")
    outcome = (
        F.when(
            F.col("is_good") | ((status == HTTP_OK) & (kind != "weather")), "success"
        )
        .when((kind == "flow") & (status != HTTP_RATE_LIMITED), "ignored")
        .otherwise("failure")
    )
    api = F.coalesce(
        *(
            F.when(kind == call_kind, api_name)
            for call_kind, api_name in API_BY_KIND.items()
        )
    )
    return with_weather_report(responses.filter(kind.isin(*API_BY_KIND))).select(
        *CALL_ORDER,
        utc_day("fetched_at").alias("day"),
        api.alias("api"),
        "kind",
        "status",
        outcome.alias("outcome"),
    )


def call_totals(calls: DataFrame) -> DataFrame:
    """Map each already deduplicated call to a row of partial daily totals for :func:`combine_totals`."""
    succeeded = F.col("outcome") == "success"
    return calls.select(
        *API_DAY,
        F.lit(1).cast("bigint").alias("calls"),
        succeeded.cast("bigint").alias("successes"),
        F.when(succeeded, _call_sort_key()).alias("last_success"),
        F.when(~succeeded & (F.col("kind") == "route"), _call_sort_key()).alias(
            "last_route_failure"
        ),
    )


def combine_totals(totals: DataFrame) -> DataFrame:
    """Aggregate partial totals into one row per day and API. Input order does not matter."""
    return totals.groupBy(*API_DAY).agg(
        F.sum("calls").alias("calls"),
        F.sum("successes").alias("successes"),
        F.max("last_success").alias("last_success"),
        F.max("last_route_failure").alias("last_route_failure"),
    )


def with_failure_streak(totals: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the number of ``failures`` since the day's last success, and the ``is_down`` flag.

    An API is down if the fifth or any later failure in that streak was a route call. Comparing each
    failure with two sort keys from the totals avoids sorting a day's calls in one task.
    """
    # Safe to broadcast: the totals have at most two rows per calendar day, regardless of call volume.
    failures = calls.filter(F.col("outcome") == "failure").join(
        F.broadcast(totals), API_DAY
    )
    streaks = (
        failures.filter(
            F.isnull("last_success") | (_call_sort_key() > F.col("last_success"))
        )
        .groupBy(*API_DAY)
        .agg(
            F.count("*").alias("failures"),
            (
                F.count_if(_call_sort_key() <= F.col("last_route_failure"))
                >= OUTAGE_FAILURE_THRESHOLD
            ).alias("is_down"),
        )
    )
    return totals.join(streaks, API_DAY, "left").fillna(
        {"failures": 0, "is_down": False}
    )


def streak_spans(totals: DataFrame) -> list[Span]:
    """Return the time ranges :func:`with_failure_streak` needs: each day in ``totals`` from its last success on."""
    day_start = F.unix_date("day").cast("bigint") * _MICROS_PER_DAY
    last_success_at = F.expr(f"last_success div {_POSITIONS_PER_MICROSECOND}BD - 1")
    bounds = totals.select(
        F.greatest(day_start, last_success_at), day_start + (_MICROS_PER_DAY - 1)
    )
    return [
        (EPOCH + start * MICROSECOND, EPOCH + end * MICROSECOND)
        for start, end in merge_ranges(bounds.collect())
    ]


def daily_status(responses: DataFrame) -> DataFrame:
    """Return daily calls, successes, failure streak and down flag per API, through the day after the last call."""
    calls = materialize(api_calls(responses).drop("status").distinct())
    totals = materialize(combine_totals(call_totals(calls)))
    status = with_failure_streak(totals, calls)
    days = totals.agg(
        F.sequence(F.min("day"), F.date_add(F.max("day"), 1)).alias("days")
    )
    date_spine = days.select(F.explode("days").alias("day")).withColumn(
        "api", F.explode(F.lit(sorted(set(API_BY_KIND.values()))))
    )
    defaults = {"calls": 0, "successes": 0, "failures": 0, "is_down": False}
    return (
        date_spine.join(status, API_DAY, "left")
        .select(*API_DAY, *defaults)
        .fillna(defaults)
    )


def find_outage_periods(
    responses: DataFrame, min_failures: int = OUTAGE_FAILURE_THRESHOLD
) -> DataFrame:
    """Find periods of at least ``min_failures`` consecutive failures for each API. Periods can span days."""
    rate_limited = (
        F.col("status")
        .eqNullSafe(HTTP_RATE_LIMITED)
        .cast("bigint")
        .alias("rate_limited")
    )
    calls = api_calls(responses).filter(F.col("outcome") != "ignored")
    events = (
        calls.select("api", *CALL_ORDER, "outcome", rate_limited)
        .distinct()
        .withColumn("failures", F.lit(1))
    )
    runs = collapse_runs(
        events,
        ["api"],
        *CALL_ORDER,
        "outcome",
        {"failures": F.sum, "rate_limited": F.sum},
    )
    return runs.filter(
        (F.col("outcome") == "failure") & (F.col("failures") >= min_failures)
    ).selectExpr(
        "api",
        "first_id AS first_call_id",
        "started_at",
        "ended_at",
        "failures",
        "rate_limited",
        "next_at AS recovered_at",
    )


def _call_sort_key() -> Column:
    """Encode call time and id as one numeric sort key. Taking the max of a struct would make Spark sort all calls."""
    return F.expr(
        f"cast(unix_micros(fetched_at) AS decimal(18, 0)) * {_POSITIONS_PER_MICROSECOND}BD + call_id"
    )
