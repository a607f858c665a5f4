"""Filter and deduplicate recorded provider responses for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.operators.history import get_value_ranges
from waypulse.operators.keyed import last_per_key

HTTP_OK = 200
HTTP_RATE_LIMITED = 429
MAX_ATTEMPTS = 3
CALL_ORDER = ["fetched_at", "call_id"]
POLL_KINDS = ["flow", "weather"]

_MIN_POLL_RANGE_GAP = 100


def get_successful_responses(
    responses: DataFrame, kind: str, *columns: str
) -> DataFrame:
    """Return ``call_id``, ``columns`` and ``body`` for HTTP 200 responses of ``kind``, deduplicated by call id."""
    return (
        _filter_successful(responses, kind)
        .select("call_id", *columns, "body")
        .dropDuplicates(["call_id"])
    )


def get_latest_responses(responses: DataFrame, kind: str, key: str) -> DataFrame:
    """Return the latest HTTP 200 response of ``kind``, with its ``body``, for each non-null ``key``."""
    successful = (
        _filter_successful(responses, kind)
        .filter(F.col(key).isNotNull())
        .select(key, *CALL_ORDER, "body")
    )
    return last_per_key(successful, [key], CALL_ORDER).select(key, *CALL_ORDER, "body")


def join_responses(
    requests: DataFrame, responses: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join requests to their responses.

    Bodies compress so well that Spark would underestimate their size and broadcast millions of them.
    The sort-merge join hint keeps both the bodies and the downstream parsing distributed.
    """
    return requests.join(responses.hint("merge"), list(join_keys), "left")


def get_poll_id_ranges(polls: DataFrame) -> list[tuple[int, int]]:
    """Return a few id ranges covering all ``polls``, so that scans can skip responses to other polls."""
    return get_value_ranges(polls, F.col("poll_id"), "sent_at", _MIN_POLL_RANGE_GAP)


def _filter_successful(responses: DataFrame, kind: str) -> DataFrame:
    return responses.filter((F.col("kind") == kind) & (F.col("status") == HTTP_OK))
