"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or timezone.utc) - EPOCH
    return value // MICROSECOND


def parse_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc)


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``15m``, ``6h`` or ``7d``."""
    if not (text[:-1].isdecimal() and text[-1] in _UNITS):
        raise ValueError(f"{text!r} is no duration such as 90s, 15m, 6h or 7d")
    return timedelta(**{_UNITS[text[-1]]: int(text[:-1])})


def resolve_time(bound: datetime | timedelta, now: datetime) -> datetime:
    """Resolve a time bound: subtract a duration from ``now``, or return a datetime unchanged."""
    return now - bound if isinstance(bound, timedelta) else bound


def timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(micros(value)))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(ts), 86400) / 3600).cast("int")


def format_utc(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncated to seconds."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(ts), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("string")


def epoch_nanos(ts: Column | str) -> Column:
    """Convert a timestamp to epoch nanoseconds."""
    return F.unix_micros(ts) * 1000


def from_epoch_nanos(nanos: Column | str) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncated to microseconds."""
    return F.timestamp_micros(F.call_function("div", nanos, F.lit(1000)))


def floor_time(ts: Column | str, step: timedelta) -> Column:
    """Round ``ts`` down to a multiple of ``step`` from the epoch."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, micros(step)))


def ceil_time(ts: Column | str, step: timedelta, origin: datetime = EPOCH) -> Column:
    """Round ``ts`` up to a multiple of ``step`` from ``origin``."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros + F.pmod(micros(origin) - epoch_micros, micros(step))
    )
