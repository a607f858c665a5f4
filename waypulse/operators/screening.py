"""Prefilter text for multi-pattern substring search using rolling hashes and a Bloom filter (no false negatives)."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB. Beyond four million patterns, the false positive rate gradually increases.
MAX_FILTER_BITS = 2**28

_BITS_PER_STRING = 64
_MIN_FILTER_BITS = 2**16
_NUM_PROBES = 8
_BYTES_PER_PASS = 1024 * 1024
_HASH_BASE = 0x9E3779B97F4A7C15


def with_candidate_substrings(
    df: DataFrame, text_column: str, patterns: DataFrame
) -> DataFrame:
    """Return rows whose non-null ``text_column`` may contain a pattern, with the candidate substrings in ``pieces``.

    ``patterns`` must be a materialized table with a single column, ``piece``, of non-empty binary values.
    """
    num_patterns, pattern_lengths = patterns.agg(
        F.count("*"), F.collect_set(F.length("piece"))
    ).first()
    num_bits = min(
        max(2 ** (num_patterns * _BITS_PER_STRING).bit_length(), _MIN_FILTER_BITS),
        MAX_FILTER_BITS,
    )
    bloom = df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(patterns, num_bits)
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text_column].cast(pa.binary()).to_pylist()
            chunk_ids = np.cumsum([len(value) for value in texts]) // _BYTES_PER_PASS
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
            ):
                if candidates := _find_candidate_substrings(
                    texts[start:end], pattern_lengths, bloom.value
                ):
                    substrings = pa.array(
                        map(sorted, candidates.values()), pa.list_(pa.binary())
                    )
                    yield batch.take(
                        [start + row_idx for row_idx in candidates]
                    ).append_column("pieces", substrings)

    return df.mapInArrow(
        filter_batches, f"{df.schema.toNullable().toDDL()}, pieces array<binary>"
    )


class _RollingHash:
    """Polynomial rolling hash over concatenated texts. Each substring hash is computed from two prefix sums."""

    def __init__(self, texts: list[bytes]):
        self.data = b"".join(texts)
        self.ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        powers = np.cumprod(np.full(len(self.data), _HASH_BASE, np.uint64))
        self._undo = np.cumprod(
            np.full(len(self.data), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.insert(
            np.cumsum(powers * np.frombuffer(self.data, np.uint8) + powers), 0, 0
        )

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._undo[starts]


def _next_probe(hashes: np.ndarray, num_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Remix the hashes and return them with their Bloom filter bit indices."""
    mixed_hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return mixed_hashes, (mixed_hashes >> np.uint64(65 - num_bits.bit_length())).view(
        np.int64
    )


def _build_bloom_filter(patterns: DataFrame, num_bits: int) -> np.ndarray:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hasher = _RollingHash(batch["piece"].to_pylist())
            hashes = hasher.of(np.insert(hasher.ends, 0, 0)[:-1], hasher.ends)
            for _ in range(_NUM_PROBES):
                hashes, bit_indices = _next_probe(hashes, num_bits)
                yield pa.record_batch(
                    {"word": bit_indices >> 6, "bits": 1 << (bit_indices & 63)}
                )

    words = (
        patterns.mapInArrow(compute_bit_masks, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[words[0].to_numpy()] = words[1].to_numpy()
    return bloom


def _find_candidate_substrings(
    texts: list[bytes], lengths: list[int], bloom: np.ndarray
) -> dict[int, set[bytes]]:
    hasher = _RollingHash(texts)
    candidates = defaultdict(set)
    for length in lengths:
        starts = np.arange(max(len(hasher.data) - length + 1, 0))
        hashes = hasher.of(slice(len(starts)), slice(length, None))
        for _ in range(_NUM_PROBES):
            hashes, bit_indices = _next_probe(hashes, 64 * len(bloom))
            hits = np.flatnonzero(bloom[bit_indices >> 6] >> (bit_indices & 63) & 1)
            starts, hashes = starts[hits], hashes[hits]
        for start, row_idx in zip(
            starts.tolist(), np.searchsorted(hasher.ends, starts, "right").tolist()
        ):
            if start + length <= hasher.ends[row_idx]:
                candidates[row_idx].add(hasher.data[start : start + length])
    return candidates
