"""Shared vectorised helpers for slicing Arrow batches and for splitting and hashing words."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 1024 * 1024

_LONG_WORD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding at most ``SLICE_BYTES`` of ``text`` plus one row. Texts are never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_bounds(byte_offsets // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return memory freed by this worker's earlier tasks to the OS, as both allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    return np.flatnonzero(
        np.r_[True, values[1:] != values[:-1], True][: len(values) + 1]
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if is_nonempty.all():
        return words, offsets.astype(np.int64)
    return words.filter(is_nonempty), offsets - np.searchsorted(
        np.flatnonzero(~is_nonempty), offsets
    )


def find_word_boundaries(text: np.ndarray) -> np.ndarray:
    """Return the alternating start and end byte offsets of the words in a text."""
    return np.flatnonzero(
        np.diff((text != 32) & (text - np.uint8(9) > 4), prepend=False, append=False)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts like :func:`split_words`, but lowercase A-Z and replace each word with a 64-bit hash.

    Hashing is vectorised across words, eight bytes at a time. Only the rare very long words are hashed individually.
    """
    encoded = pc.ascii_lower(texts.fill_null("")).cast(pa.binary()).to_pylist()
    buffer = b" ".join([*encoded, b" " * 8])
    boundaries = find_word_boundaries(np.frombuffer(buffer, np.uint8))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    def read_chunks(idx: np.ndarray | slice, offset: int) -> np.ndarray:
        return uint64_view[starts[idx] + offset] << (
            64 - 8 * np.minimum(lengths[idx] - offset, 8)
        ).view(np.uint64)

    hashes = mix64(
        read_chunks(slice(None), 0) + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(hashes[pending] + read_chunks(pending, offset))
        pending = pending[lengths[pending] > offset + 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(buffer[starts[i] : starts[i] + lengths[i]])
        for i in pending
    ]
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of ``n`` hashes into one n-gram hash."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, n):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
