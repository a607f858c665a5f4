"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

Each delta is split into a ``shift``-bit remainder and a unary quotient. All remainders are stored first, followed by
all quotients. This uses the same number of bits as interleaving them and allows vectorized decoding.
"""

import numpy as np


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode ascending, non-negative 64-bit ``values``. The first byte holds the shift, derived from the mean delta."""
    deltas = np.diff(values, prepend=0)
    shift = max((int(deltas.sum()) // max(len(deltas), 1)).bit_length() - 1, 0)
    remainders = (deltas[:, None] >> np.arange(shift)) & 1
    quotients = np.zeros(int((deltas >> shift).sum()) + len(deltas), np.uint8)
    quotients[np.cumsum((deltas >> shift) + 1) - 1] = 1
    return (
        bytes([shift])
        + np.packbits(
            np.concatenate((remainders.astype(np.uint8).ravel(), quotients))
        ).tobytes()
    )


def decode_sorted(code: bytes, count: int) -> np.ndarray:
    """Decode the ``count`` values in ``code``, as produced by :func:`encode_sorted`."""
    shift = code[0]
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=1))
    remainders = bits[: count * shift].reshape(count, shift) @ (1 << np.arange(shift))
    quotients = np.diff(np.flatnonzero(bits[count * shift :]), prepend=-1) - 1
    return np.cumsum((quotients << shift) | remainders)
