"""Hashes of many overlapping spans of one array, from prefix sums.

A span's hash is a polynomial in its symbols modulo 2**64, so any span costs a few array
operations whatever its length. Equal spans have equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: One random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20240607).integers(0, 2**64, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**k and BASE**-k for k below n."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums that ``span_hash`` needs; ``values`` are 64-bit stand-ins of the symbols."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _up_to(len(values))[0], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of symbols ``start`` to ``end`` (exclusive) for each pair of positions."""
    shift = _up_to(len(sums))[1]
    length = (np.asarray(end) - start).astype(np.uint64)
    return mix((sums[end] - sums[start]) * shift[start] + length)


def gram_hash(sums: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` symbols from each position on."""
    if len(sums) <= n:
        return np.zeros(0, np.uint64)
    return mix((sums[n:] - sums[:-n]) * _up_to(len(sums))[1][:len(sums) - n] + np.uint64(n))
