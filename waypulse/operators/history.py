"""Compare an incoming batch with stored history, at a cost that scales with the batch size.

An anti or outer join can broadcast only its right side, so Spark would shuffle weeks of stored rows
to join them with a minute of new data. Instead, history is pruned to the batch's time range and
filtered by the batch's keys at scan time.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.time import EPOCH, MICROSECOND, floor_time, micros
from waypulse.workspace import estimate_input_bytes, materialize

Span = tuple[datetime, datetime]

# Keys are broadcast as 8-byte hashes, so this many take about 100 MB regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000
# Up to this many keys are pushed down as an IN filter, letting Parquet skip row groups with no matches.
MAX_LISTED_KEYS = 1000
# Pruning costs two extra passes over the batch, so it only pays off from this history size and history-to-batch ratio.
LONG_HISTORY_BYTES = 16 * 1024 * 1024
LONG_HISTORY_RATIO = 10

_MAX_RANGES = 16
_HOUR = timedelta(hours=1)
_MIN_SPAN_GAP = timedelta(minutes=10)


def get_value_ranges(
    df: DataFrame, value: Column, time_column: str, min_gap: int
) -> list[tuple[int, int]]:
    """Return a few ranges covering ``value``, an integer that increases with time, or one empty range if it has no data.

    Late-arriving rows get short ranges of their own instead of widening a single range over everything in between.
    """
    hourly = (
        df.filter(value.isNotNull())
        .groupBy(floor_time(time_column, _HOUR))
        .agg(F.min(value), F.max(value))
    )
    return merge_ranges((row[1:] for row in hourly.collect()), min_gap)


def merge_ranges(
    ranges: Iterable[tuple[int, int]], min_gap: int = 1, most: int = _MAX_RANGES
) -> list[tuple[int, int]]:
    """Merge ``ranges`` across all but the widest gaps to keep the resulting filter predicate short."""
    starts, ends = zip(*sorted(ranges) or [(1, 0)])
    max_ends = list(accumulate(ends, max))
    gaps = sorted(
        ((starts[i] - max_ends[i - 1], i) for i in range(1, len(starts))), reverse=True
    )
    splits = sorted(i for gap, i in gaps[: most - 1] if gap > min_gap)
    return [
        (starts[lo], max_ends[hi - 1])
        for lo, hi in zip([0, *splits], [*splits, len(starts)])
    ]


def get_time_spans(df: DataFrame, column: str) -> list[Span]:
    """Return UTC time spans covering the timestamps in ``column``; see :func:`get_value_ranges`."""
    ranges = get_value_ranges(df, F.unix_micros(column), column, micros(_MIN_SPAN_GAP))
    return [
        (EPOCH + start * MICROSECOND, EPOCH + end * MICROSECOND)
        for start, end in ranges
    ]


def filter_by_time_spans(df: DataFrame, column: str, *spans: Span) -> DataFrame:
    """Keep rows whose timestamp falls in any of the inclusive ``spans``, or all rows if no spans are given."""
    bounds = [
        tuple(f"timestamp_micros({micros(timestamp)})" for timestamp in span)
        for span in spans
    ]
    return df.filter(in_ranges(column, bounds)) if spans else df


def in_ranges(column: str, ranges: Iterable[tuple]) -> Column:
    """Build a pushdown-compatible predicate testing whether ``column`` lies between any pair of SQL literals."""
    return F.expr(
        " OR ".join(
            f"{column} >= {start} AND {column} <= {end}" for start, end in ranges
        )
    )


def prune_history(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``history`` rows whose key appears in ``batch``.

    The batch is counted before its keys are collected or broadcast. If there are too many, history is
    returned unpruned, to be shuffled like any other table.
    """
    if (
        not _is_long_history(history, batch)
        or (batch_count := batch.count()) > MAX_BROADCAST_KEYS
    ):
        return history
    if batch_count <= MAX_LISTED_KEYS and len(keys) == 1:
        return history.filter(
            F.col(keys[0]).isin(
                batch.select(*keys).toArrow()[0].drop_null().unique().to_pylist()
            )
        )
    key_hash = F.xxhash64(
        *(F.col(name).cast(history.schema[name].dataType) for name in keys)
    )
    return history.join(
        F.broadcast(batch.select(key_hash.alias("_key"))),
        key_hash == F.col("_key"),
        "left_semi",
    )


def find_new_rows(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``batch`` rows whose key is not in ``history``."""
    return batch.join(prune_history(history, batch, keys), list(keys), "left_anti")


def lookup_parents(
    batch: DataFrame, parents: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Return a superset of the ``parents`` rows that ``batch`` references by their unique ``key``.

    A parent is usually recorded along with its child, so a large history is searched within the batch's
    time spans first. Only the unmatched keys are then looked up in the full history.
    """
    if not _is_long_history(parents, batch):
        return parents
    children = batch.filter(F.isnotnull(key))
    parents_in_range = materialize(
        prune_history(
            filter_by_time_spans(
                parents, time_column, *get_time_spans(children, time_column)
            ),
            children,
            [key],
        )
    )
    unmatched_keys = materialize(
        children.select(key).distinct().join(parents_in_range, key, "left_anti")
    )
    return parents_in_range.unionByName(
        prune_history(parents, unmatched_keys, [key]).join(
            unmatched_keys, key, "left_semi"
        )
    )


def _is_long_history(history: DataFrame, batch: DataFrame) -> bool:
    history_bytes = estimate_input_bytes(history)
    return (
        history_bytes >= LONG_HISTORY_BYTES
        and history_bytes >= LONG_HISTORY_RATIO * estimate_input_bytes(batch)
    )
