"""Streaming aggregation that keeps recent keys in Spark's state store and never drops late rows.

A key is *open* while more rows are expected for it. Its aggregates are kept in state during that time, so a micro-batch
needs no table reads. An event-time timeout closes keys one period at a time and evicts their state. Rows for a closed
key are emitted as *late*, for the sink to merge with its stored aggregates.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from waypulse.functions.time import floor_time, micros

_STATE_SCHEMA = "totals binary"
_GROUP_KEY = ["closes_ms", "shard"]


@dataclass(frozen=True)
class StatefulKeyAggregator:
    """Aggregates by ``keys``, which include ``time_column``. ``totals`` maps each other column to sum, min or max.

    All keys in a ``period`` close together, ``grace`` after it ends. They are hashed across ``shards`` state rows,
    each updated by a single task. None of these settings may change while a checkpoint is in use.
    """

    keys: Sequence[str]
    time_column: str
    totals: Mapping[str, str] = field(default_factory=dict)
    period: timedelta = timedelta(hours=1)
    grace: timedelta = timedelta(minutes=15)
    shards: int = 16

    def track(self, df: DataFrame, watermark_column: str) -> DataFrame:
        """Return a change stream for the update output mode. The latest ``watermark_column`` value sets the watermark.

        ``change`` is ``open`` for an open key's updated aggregates, ``closed`` for its final aggregates, and ``late``
        for a closed key's aggregates over this batch only. Each task pre-aggregates its rows before the shuffle.
        """
        spark_schema = df.select(*self.keys, *self.totals).schema.toNullable()
        arrow_schema = to_arrow_schema(spark_schema)
        close_time_ms = (
            F.unix_millis(floor_time(self.time_column, self.period))
            + micros(self.period + self.grace) // 1000
        )
        shard = F.pmod(F.xxhash64(*self.keys), self.shards)
        sharded = df.select(
            *spark_schema.names, close_time_ms, shard, watermark_column
        ).toDF(*spark_schema.names, *_GROUP_KEY, "clock")

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (self._pack(batch, arrow_schema) for batch in batches)

        def update_state(
            group_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            incoming = [
                _decode(totals, arrow_schema)
                for pdf in pdfs
                for totals in pdf["totals"]
                if totals
            ]
            yield pd.DataFrame(
                self._update(group_key[0], incoming, state, arrow_schema),
                columns=["change", "totals"],
            )

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                tables = [
                    _decode(totals, arrow_schema)
                    for totals in batch["totals"].to_pylist()
                ]
                change_types = pa.concat_arrays(
                    [
                        pa.repeat(change_type, len(table))
                        for change_type, table in zip(batch["change"], tables)
                    ]
                )
                yield from pa.concat_tables(tables).combine_chunks().append_column(
                    "change", change_types
                ).to_batches()

        packed = sharded.mapInArrow(
            pack_batches,
            f"closes_ms bigint, shard bigint, {_STATE_SCHEMA}, clock timestamp",
        )
        # Only marker rows, which have no totals, carry a timestamp. They advance the watermark, so it drops no late data.
        watermarked = packed.withWatermark("clock", "0 seconds").where(
            F.isnull("clock")
        )
        changes = watermarked.groupBy(*_GROUP_KEY).applyInPandasWithState(
            update_state,
            f"change string, {_STATE_SCHEMA}",
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        return changes.mapInArrow(
            unpack_batches, f"{spark_schema.toDDL()}, change string"
        )

    def combine(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates, such as late and previously stored ones, into one row per key."""
        agg_exprs = (
            F.call_function(agg_func, F.col(name)).alias(name)
            for name, agg_func in self.totals.items()
        )
        return partial_aggregates.groupBy(*self.keys).agg(*agg_exprs)

    def _pack(self, batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
        """Return one row of serialized partial aggregates per group, plus a marker row with the latest timestamp."""
        merged = self._merge(pa.table(batch), _GROUP_KEY).sort_by(
            [(name, "ascending") for name in _GROUP_KEY]
        )
        groups = merged.group_by(_GROUP_KEY).aggregate([([], "count_all")])
        offset = 0
        packed = []
        for group in groups.sort_by(
            [(name, "ascending") for name in _GROUP_KEY]
        ).to_pylist():
            packed.append(
                {
                    **group,
                    "totals": _encode(merged.slice(offset, group["count_all"]), schema),
                }
            )
            offset += group["count_all"]
        fields = [
            *map(batch.field, _GROUP_KEY),
            pa.field("totals", pa.binary()),
            batch.field("clock"),
        ]
        nullable_schema = pa.schema(
            [arrow_field.with_nullable(True) for arrow_field in fields]
        )
        max_timestamp = pc.max(batch["clock"])
        return pa.RecordBatch.from_pylist(
            packed + [{"clock": max_timestamp.value}] * max_timestamp.is_valid,
            nullable_schema,
        )

    def _update(
        self,
        close_time_ms: int,
        incoming: list[pa.Table],
        state: GroupState,
        schema: pa.Schema,
    ) -> list[tuple]:
        is_closed = close_time_ms <= state.getCurrentWatermarkMs()
        if is_closed and not state.exists:
            return [("late", _encode(self._merge(pa.concat_tables(incoming)), schema))]
        changes = []
        totals = state.get[0] if state.exists else None
        if incoming:
            previous = _decode(totals, schema) if totals else schema.empty_table()
            totals = _encode(
                self._merge(pa.concat_tables([previous, *incoming])), schema
            )
            changed_totals = (
                _encode(_subtract_rows(_decode(totals, schema), previous), schema)
                if len(previous)
                else totals
            )
            changes.append(("open", changed_totals))
        if is_closed:
            state.remove()
            return [*changes, ("closed", totals)]
        state.update((totals,))
        state.setTimeoutTimestamp(int(close_time_ms))
        return changes

    def _merge(self, table: pa.Table, extra_keys: Sequence[str] = ()) -> pa.Table:
        merged = table.group_by([*extra_keys, *self.keys], use_threads=False).aggregate(
            list(self.totals.items())
        )
        return merged.rename_columns(
            {f"{name}_{agg_func}": name for name, agg_func in self.totals.items()}
        )


def _subtract_rows(left: pa.Table, right: pa.Table) -> pa.Table:
    """Return the distinct rows of ``left`` that are not in ``right``."""
    tagged = [
        table.append_column("is_other", pa.repeat(table is right, len(table)))
        for table in (left, right)
    ]
    grouped = (
        pa.concat_tables(tagged)
        .group_by(left.column_names, use_threads=False)
        .aggregate([("is_other", "any")])
    )
    return grouped.filter(pc.invert(grouped["is_other_any"]))


def _encode(table: pa.Table, schema: pa.Schema) -> bytes:
    columns = [
        table[column.name].combine_chunks().cast(column.type) for column in schema
    ]
    return pa.record_batch(columns, schema=schema).serialize().to_pybytes()


def _decode(data: bytes, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([pa.ipc.read_record_batch(pa.py_buffer(data), schema)])
