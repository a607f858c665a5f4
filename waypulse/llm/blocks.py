"""Shuffle large numbers of small records, such as one per word, as compressed blocks instead of individual rows."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.llm.arrays import lengths_to_offsets, run_bounds, mix64

BLOCKS_SCHEMA = "part long, records long, block binary"
# Maximum fan-out per shuffle stage. With more partitions, a task's blocks would be too small to compress.
FAN_OUT = 4096


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records of ``width`` 64-bit integers into ``buckets`` buckets, keyed on the first field.

    If ``is_hash`` is set, the key is already a hash and its high bits select the bucket. Large bucket counts use
    multiple shuffle stages.
    """

    buckets: int
    width: int
    is_hash: bool = False

    def send(self, records: np.ndarray) -> pa.Table:
        """Pack ``records`` (one per array row) into compressed blocks with :data:`BLOCKS_SCHEMA`."""
        return self._pack(records, min(self.buckets, FAN_OUT))

    def receive(
        self, blocks: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to all the records of each bucket. Record order is not guaranteed."""
        num_parts = FAN_OUT
        while num_parts < self.buckets:
            blocks = self._refine(blocks, num_parts)
            num_parts *= FAN_OUT
        return blocks.groupBy("part").applyInArrow(
            lambda bucket: func(self._unpack(bucket)), schema
        )

    def _refine(self, blocks: DataFrame, num_parts: int) -> DataFrame:
        """Split each partition further, salting it so that each task handles about one bucket's worth of data."""
        target = min(num_parts * FAN_OUT, self.buckets)
        salt = F.pmod(F.xxhash64("block"), -(-self.buckets // num_parts))
        salted_groups = blocks.withColumn("lane", salt).groupBy("part", "lane")
        return salted_groups.applyInArrow(
            lambda group: self._pack(self._unpack(group), target), BLOCKS_SCHEMA
        )

    def _pack(self, records: np.ndarray, num_parts: int) -> pa.Table:
        """Compress records into one block per partition, grouping bytes by significance since most barely vary."""
        hashes = (
            records[:, 0].astype(np.uint64)
            if self.is_hash
            else mix64(records[:, 0].astype(np.uint64))
        )
        part = (
            (hashes >> np.uint64(32)) * np.uint64(num_parts) >> np.uint64(32)
        ).astype(np.min_scalar_type(num_parts))
        order = np.argsort(part, kind="stable")
        bounds = run_bounds(part[order])
        codec = pa.Codec("zstd")
        data = records.take(order, axis=0).view(np.uint8)
        blocks = [
            codec.compress(data[start:end].T.copy(), asbytes=True)
            for start, end in pairwise(bounds)
        ]
        columns = [
            part[order[bounds[:-1]]].astype(np.int64),
            np.diff(bounds),
            pa.array(blocks, pa.binary()),
        ]
        return pa.table(columns, names=["part", "records", "block"])

    def _unpack(self, blocks: pa.Table) -> np.ndarray:
        offsets = lengths_to_offsets(blocks["records"].to_numpy())
        codec = pa.Codec("zstd")
        records = np.empty((offsets[-1], self.width), np.int64)
        for (start, end), block in zip(pairwise(offsets), blocks["block"]):
            data = records[start:end].view(np.uint8).T
            data[:] = np.frombuffer(
                codec.decompress(block.as_buffer(), data.size), np.uint8
            ).reshape(data.shape)
        return records
