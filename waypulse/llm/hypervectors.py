"""Encode texts as hypervectors of their character n-grams (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. An n-gram is encoded by *binding*: its letter vectors are rotated
by position and multiplied, giving a vector nearly orthogonal to those of other n-grams. A text is encoded by
*bundling*: its n-gram vectors are summed, giving a vector similar to each of them.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waypulse.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_bounds,
    mix64,
)

_SYMBOL_BITS = 16
# Letters outside the Basic Multilingual Plane are mapped into the unused surrogate range, where they may collide.
_SURROGATES = range(0xD800, 0xE000)
_GRAMS_AT_ONCE = 512
# Fixed-point scale for weights. Integer weights make sums independent of summation order.
_WEIGHT_STEPS = 16


class NgramCounts(NamedTuple):
    """Occurrence counts of ``grams`` in the texts indexed by ``owners``. Equal n-grams are contiguous."""

    grams: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class HypervectorEncoder:
    """Encodes n-grams of ``gram_letters`` characters as vectors of size ``dimensions``.

    Unrelated vectors have a cosine similarity of about ``1 / sqrt(dimensions)``, the noise floor of any comparison.
    """

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.dimensions < 64
            or self.dimensions % 64
            or not 1 <= self.gram_letters <= 64 // _SYMBOL_BITS
        ):
            raise ValueError(
                "dimensions must be a positive multiple of 64, and an n-gram have 1 to 4 letters"
            )

    def count_grams(
        self, texts: pa.Array, owners: np.ndarray | None = None
    ) -> NgramCounts:
        """Count n-grams per text, or per group of texts that share an id in ``owners``.

        Case is ignored. Text boundaries and characters other than Unicode letters and marks are treated as spaces.
        """
        padding = " " * (self.gram_letters - 1)
        padded = [padding + text for text in texts.fill_null("").to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in padded])
        joined = "".join([*padded, padding])
        owners = np.arange(len(padded)) if owners is None else owners
        totals = None
        for start in range(0, max(offsets[-1], 1), 2 * SLICE_BYTES):
            end = min(start + 2 * SLICE_BYTES, offsets[-1])
            ngrams = self._grams(joined[start : end + len(padding)])
            chunk_counts = _count_ngrams(
                ngrams, np.repeat(owners, np.diff(offsets.clip(start, end)))
            )
            totals = (
                chunk_counts
                if totals is None
                else _count_ngrams(*map(np.concatenate, zip(totals, chunk_counts)))
            )
        return totals

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one bit vector per n-gram. A set bit represents -1, so multiplication becomes XOR."""
        packed = np.zeros((len(ngrams), self.dimensions // 64), "<u8")
        for position in range(self.gram_letters):
            letters, inverse = np.unique(
                ngrams >> (_SYMBOL_BITS * position) & 0xFFFF, return_inverse=True
            )
            packed ^= np.roll(
                self._letter_vectors(letters).view(np.uint8), position, axis=1
            ).view("<u8")[inverse]
        return np.unpackbits(packed.view(np.uint8), axis=1)

    def bundle(self, ngram_counts: NgramCounts, num_owners: int) -> np.ndarray:
        """Sum the n-gram vectors per owner, weighted by ``sqrt(count)`` so that frequent words do not dominate."""
        weights = np.rint(_WEIGHT_STEPS * np.sqrt(ngram_counts.counts))
        totals = np.bincount(ngram_counts.owners, weights, num_owners)
        # float32 is twice as fast, and exact for integers below 2 ** 24.
        dtype = np.float32 if totals.max(initial=0) < 2**24 else np.float64
        negative_totals = np.zeros((num_owners, self.dimensions), dtype)
        for block, unique_ngrams, col_indices in _iter_ngram_blocks(ngram_counts.grams):
            is_present = (
                np.bincount(ngram_counts.owners[block], minlength=num_owners) > 0
            )
            matrix = np.zeros((np.count_nonzero(is_present), len(unique_ngrams)), dtype)
            matrix[
                np.cumsum(is_present)[ngram_counts.owners[block]] - 1, col_indices
            ] = weights[block]
            negative_totals[is_present] += matrix @ self.bind(unique_ngrams).astype(
                dtype
            )
        return totals[:, None] - 2 * negative_totals

    def _letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        """Hash each letter to a bit vector, so that every task derives the same vectors independently."""
        word_ids = np.arange(
            1, self.dimensions // 64 + 1, dtype=np.uint64
        ) << np.uint64(_SYMBOL_BITS)
        salt = mix64(np.array([self.seed]).astype(np.uint64))
        return mix64(
            mix64(letters.astype(np.uint64)[:, None] | word_ids) + salt
        ).astype("<u8")

    def _grams(self, text: str) -> np.ndarray:
        """Pack each n-gram into an integer, with its last character in the lowest bits. An all-space n-gram is 0."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
        symbol_lookup = np.bincount(code_points)
        unique_code_points = np.flatnonzero(symbol_lookup)
        symbol_lookup[unique_code_points] = [
            _encode_char(chr(code_point)) for code_point in unique_code_points
        ]
        symbols = symbol_lookup[code_points]
        num_ngrams = len(code_points) - self.gram_letters + 1
        ngrams = symbols[:num_ngrams].astype(np.int64)
        for offset in range(1, self.gram_letters):
            ngrams <<= _SYMBOL_BITS
            ngrams |= symbols[offset : offset + num_ngrams]
        return ngrams


def _encode_char(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return 0
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 2**_SYMBOL_BITS
        else _SURROGATES[code_point % len(_SURROGATES)]
    )


def _count_ngrams(
    ngrams: np.ndarray, owners: np.ndarray, counts: np.ndarray | None = None
) -> NgramCounts:
    """Sum counts by (n-gram, owner). If ``counts`` is omitted, each entry counts as one occurrence."""
    encoded = pa.array(ngrams).dictionary_encode()
    num_owners = int(owners.max(initial=0)) + 1
    key_dtype = np.int32 if len(encoded.dictionary) * num_owners < 2**31 else np.int64
    keys = encoded.indices.to_numpy().astype(key_dtype) * num_owners + owners.astype(
        key_dtype
    )
    if counts is None:
        keys.sort()
        bounds = run_bounds(keys)
        counts = np.diff(bounds)
    else:
        order = np.argsort(keys)
        keys = keys[order]
        bounds = run_bounds(keys)
        counts = np.diff(lengths_to_offsets(counts[order])[bounds])
    codes, owners = np.divmod(keys[bounds[:-1]], num_owners)
    ngrams = encoded.dictionary.to_numpy()[codes]
    return NgramCounts(*(column[ngrams != 0] for column in (ngrams, owners, counts)))


def _iter_ngram_blocks(
    ngrams: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (entry slice, distinct n-grams, n-gram index per entry) for each bounded block of distinct n-grams."""
    bounds = run_bounds(ngrams)
    for start, end in pairwise(
        [*range(0, len(bounds) - 1, _GRAMS_AT_ONCE), len(bounds) - 1]
    ):
        yield slice(bounds[start], bounds[end]), ngrams[
            bounds[start:end]
        ], offsets_to_segment_ids(bounds[start : end + 1])
