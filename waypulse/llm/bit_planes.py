"""Exact dot products of integer columns using bit planes and popcounts.

After subtracting its minimum, a column decomposes into a few bit planes weighted by powers of two. A plane packs one
bit from each of 64 rows into a word, so the dot product of two columns is a weighted popcount of their planes' ANDs.
"""

from itertools import combinations_with_replacement

import numpy as np

_WORDS_PER_CHUNK = 2**18


def compute_gram_matrix(rows: np.ndarray) -> np.ndarray:
    """Compute ``rows.T @ rows`` for a non-empty 64-bit integer matrix, returning Python integers to avoid overflow."""
    col_mins = rows.min(axis=0)
    planes = _pack_planes(rows.view(np.uint64) - col_mins.view(np.uint64))
    num_cols = rows.shape[1]
    products = np.zeros((num_cols, num_cols), object)
    sums = np.zeros(num_cols, object)
    for power in range(2 * len(planes) - 1):
        counts = np.zeros((num_cols, num_cols), np.int64)
        for low, high in combinations_with_replacement(range(len(planes)), 2):
            if low + high == power:
                shared_bits = _count_shared_bits(planes[low], planes[high])
                counts += shared_bits if low == high else shared_bits + shared_bits.T
        products += counts.astype(object) << power
    for power, plane in enumerate(planes):
        sums += (
            np.bitwise_count(plane).sum(axis=0, dtype=np.int64).astype(object) << power
        )
    offsets = col_mins.astype(object)
    return (
        products
        + np.outer(offsets, sums)
        + np.outer(sums + len(rows) * offsets, offsets)
    )


def _pack_planes(values: np.ndarray) -> list[np.ndarray]:
    """Pack values into bit planes, least significant first. Each plane has one word per column for every 64 rows."""
    columns = np.zeros(
        (values.shape[1], -(-len(values) // 64) * 64), np.min_scalar_type(values.max())
    )
    columns[:, : len(values)] = values.T
    planes = (
        (columns >> bit & 1).astype(np.uint8)
        for bit in range(int(values.max()).bit_length())
    )
    return [
        np.ascontiguousarray(np.packbits(plane, axis=1).view(np.uint64).T)
        for plane in planes
    ]


def _count_shared_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the rows where both bits are set, for each pair of ``left`` and ``right`` columns."""
    step = max(_WORDS_PER_CHUNK // right.size, 1)
    masks = (
        left[:, start : start + step, None] & right[:, None, :]
        for start in range(0, left.shape[1], step)
    )
    return np.concatenate(
        [np.bitwise_count(mask).sum(axis=0, dtype=np.int32) for mask in masks]
    ).astype(np.int64)
