"""Call the provider APIs and write the results to ``provider_responses`` for downstream jobs."""

import time
from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypulse.functions.json import is_json_object, json_field, with_json_variant
from waypulse.jobs.landed_answers import PollResponses, LandedResponses
from waypulse.operators.answers import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    MAX_ATTEMPTS,
    POLL_KINDS,
)
from waypulse.operators.discovery import valid_runs
from waypulse.operators.history import prune_history
from waypulse.operators.keyed import assign_ids, top_per_key
from waypulse.operators.messages import decode_polls
from waypulse.operators.redaction import masked_url
from waypulse.operators.requests import (
    jitter_points,
    build_map_requests,
    build_point_requests,
    build_route_requests,
)
from waypulse.sources.datasets import empty_table, read_tables, table_path
from waypulse.sources.providers import Connection, provider, request_key
from waypulse.sources.schemas import TABLE_SCHEMAS
from waypulse.sources.tables import Table
from waypulse.workspace import materialize

# A route is reused by all later polls of its road, so failed, empty or stale routes are refetched.
ROUTE_RETRY_AFTER = timedelta(minutes=15)
ROUTE_MAX_AGE = timedelta(days=7)

_REQUEST_COLUMNS = [
    "kind",
    "run_id",
    "road_id",
    "poll_id",
    "point_idx",
    "subject",
    "request",
]
_RESPONSES_SCHEMA = f"{TABLE_SCHEMAS['provider_responses']}, request string, request_key string, is_good boolean, is_final boolean"


class Fetcher:
    """Sends requests through ``connection`` and writes every attempt to the response table at ``location``.

    If set, ``quota`` caps the number of calls per provider. It is allocated to whole polls, oldest first, and
    a poll's flow is requested only once its weather requests are final. Requests that exceed the quota, or
    target a provider paused by rate limiting, are deferred to a later run.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        connection: Connection,
        quota: int | None = None,
    ):
        self.responses = Table(
            spark, table_path(location, "provider_responses"), _RESPONSES_SCHEMA
        )
        self._landed = LandedResponses(spark, location, location)
        self._connection = connection
        self._quota = quota
        self._spent, self._paused_until = Counter(), {}

    def fetch(self, requests: DataFrame, retry_after: timedelta | None = None) -> None:
        """Send each distinct pending request until it returns a JSON object, for up to three attempts.

        Each attempt is written before the next begins, so downstream steps cannot re-execute a call. With
        ``retry_after``, a request starts over once its failed attempts are that old, or its response has expired.
        """
        pending = self._unfinished(requests, retry_after)
        if self._quota is not None:
            pending = materialize(self._within_quota(pending))
            self._finish(pending.filter("kind != 'flow'"))
            pending_weather = self._unfinished(
                pending.filter("kind = 'weather'").select(*_REQUEST_COLUMNS), None
            )
            pending = pending.filter("kind = 'flow'").join(
                pending_weather, "poll_id", "left_anti"
            )
        self._finish(pending)

    def fetch_for_polls(
        self,
        polls: DataFrame,
        roads: DataFrame,
        extra_requests: DataFrame | None = None,
    ) -> PollResponses:
        """Fetch missing routes for the polled roads, then each poll's weather and flow.

        Any ``extra_requests`` are sent in the same batch as the route requests.
        """
        polled_roads = roads.join(
            polls.select("road_id").distinct(), "road_id", "left_semi"
        )
        requests = build_route_requests(polled_roads)
        if extra_requests is not None:
            requests = requests.unionByName(extra_requests, allowMissingColumns=True)
        self.fetch(requests, ROUTE_RETRY_AFTER)
        self._landed.catch_up()
        points = self._landed.points(polls).join(polled_roads, "road_id", "left_semi")
        self.fetch(
            build_point_requests(
                jitter_points(polls, points), ("query_lat", "query_lon")
            )
        )
        return self._landed.for_polls(polls)

    def _unfinished(
        self, requests: DataFrame, retry_after: timedelta | None
    ) -> DataFrame:
        """Return the pending requests with their ``request_key`` and next ``attempt`` number."""
        empty_requests = empty_table(requests.sparkSession, _RESPONSES_SCHEMA).select(
            *_REQUEST_COLUMNS
        )
        aligned = empty_requests.unionByName(requests, allowMissingColumns=True)
        keyed = aligned.select(*_REQUEST_COLUMNS, request_key().alias("request_key"))
        if not self.responses.loads():
            return keyed.withColumn("attempt", F.lit(1))

        keyed = materialize(keyed)
        self._landed.catch_up()
        request_stats = keyed.agg(
            F.min("poll_id"),
            F.max("poll_id"),
            F.count_if(~F.col("kind").isin(POLL_KINDS)),
        )
        min_poll_id, max_poll_id, non_poll_count = request_stats.fillna(0).first()
        history = self._landed.responses(
            [(min_poll_id, max_poll_id)], non_poll_count > 0, _RESPONSES_SCHEMA
        )
        history = prune_history(history, keyed, ["request_key"])
        if retry_after is not None:
            ttl = F.when(F.col("is_good"), ROUTE_MAX_AGE).otherwise(retry_after)
            history = history.filter(F.col("fetched_at") > F.current_timestamp() - ttl)
        progress = history.groupBy("request_key").agg(
            F.max("attempt").alias("made"), F.max("is_final").alias("done")
        )
        pending = keyed.join(progress, "request_key", "left").filter("done IS NOT TRUE")
        return pending.selectExpr(*keyed.columns, "coalesce(made, 0) + 1 AS attempt")

    def _finish(self, pending: DataFrame) -> None:
        pending = self._call(pending)
        while not pending.isEmpty():
            pending = self._call(pending)

    def _call(self, pending: DataFrame) -> DataFrame:
        """Attempt each request once, write the responses, and return the requests to retry."""
        paused = [
            name
            for name, until in self._paused_until.items()
            if time.monotonic() < until
        ]
        allowed = self._within_quota(pending.filter(~provider().isin(paused)))
        calls = assign_ids(
            allowed, "call_id", ["request_key"], self.responses.highest_id()
        )
        responses = with_json_variant(
            self._connection(calls), "answer", f"if(status = {HTTP_OK}, body, NULL)"
        )
        # A speed reading is only valid at poll time, so failed flow calls are not retried.
        is_last_attempt = (F.col("kind") == "flow") | (F.col("attempt") >= MAX_ATTEMPTS)
        has_content = (F.col("kind") != "route") | json_field(
            "answer", "$.routes[0].legs[0].points[0]"
        ).isNotNull()
        classified = responses.withColumns(
            {
                "is_good": is_json_object("answer") & has_content,
                "is_final": is_json_object("answer") | is_last_attempt,
                "url": F.coalesce(masked_url("url"), F.lit("")),
                "fetched_at": F.coalesce("fetched_at", F.current_timestamp()),
            }
        )
        landed = self.responses.read_loads(self.responses.append(classified))
        if self._quota is not None or self._connection.pause_s:
            self._take_stock(landed)
        return landed.filter("NOT is_final").selectExpr(
            *_REQUEST_COLUMNS, "request_key", "attempt + 1 AS attempt"
        )

    def _take_stock(self, responses: DataFrame) -> None:
        provider_stats = responses.groupBy(provider()).agg(
            F.count("*"), F.bool_or(F.col("status") == HTTP_RATE_LIMITED)
        )
        for name, call_count, is_rate_limited in provider_stats.collect():
            self._spent[name] += call_count
            if is_rate_limited:
                self._paused_until[name] = time.monotonic() + self._connection.pause_s

    def _within_quota(self, pending: DataFrame) -> DataFrame:
        """Return the requests before the first poll, run or road that would exceed a provider's quota.

        Polls must fit within both the traffic and weather quotas.
        """
        if self._quota is None:
            return pending
        pending = materialize(pending)
        sort_key = F.coalesce("poll_id", "run_id", "road_id", F.xxhash64("subject"))
        call_counts = pending.groupBy(
            provider().alias("provider"), sort_key.alias("turn")
        ).count()
        oldest = top_per_key(
            call_counts, ["provider"], ["turn"], self._quota + 1, "place"
        )
        quota_used = F.coalesce(
            *(
                F.when(F.col("provider") == name, count)
                for name, count in self._spent.items()
            ),
            F.lit(0),
        )
        running_total = quota_used + F.sum("count").over(
            Window.partitionBy("provider").orderBy("turn")
        )
        over_quota = oldest.withColumn("needed", running_total).filter(
            F.col("needed") > self._quota
        )
        for name, cutoff in over_quota.groupBy("provider").min("turn").collect():
            quota_applies = (provider() == name) | F.isnotnull("poll_id") & F.lit(
                name in ("traffic", "weather")
            )
            pending = pending.filter(~quota_applies | (sort_key < cutoff))
        return pending


def fetch_all(spark: SparkSession, data_dir: str, fetcher: Fetcher) -> DataFrame:
    """Fetch provider data for the discovery runs and polls in ``data_dir``, and return all responses."""
    runs, roads, messages = read_tables(
        spark, data_dir, "discovery_runs", "roads", "topic_messages"
    )
    fetcher.fetch_for_polls(
        materialize(decode_polls(messages)), roads, build_map_requests(valid_runs(runs))
    )
    return fetcher.responses.read()
