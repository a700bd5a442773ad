"""Words of many texts as 64-bit hashes, computed on whole arrays.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z in lower case. Two different words share a hash with a chance
of about one in 2**64; nothing here resolves such a clash.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256)
LOWER[65:91] += 32
CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)[LOWER] * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and end of every word, and the index of each text's first word (one more at the end)."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~SPACE[data]
    edge = np.ones(n + 1, bool)
    edge[1:-1] = ~solid[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(solid & edge[:-1])
    edge[:-1] = ~solid
    edge[offsets] = True
    ends = np.flatnonzero(solid & edge[1:]) + 1
    power = np.full(n, MULTIPLIER, np.uint64)
    power[0] = 1
    np.cumprod(power, out=power)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(CODES[data] * power, out=total[1:])
    back = np.full(n, INVERSE, np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    return mixed((total[ends] - total[starts]) * back[starts]), ends, np.searchsorted(starts, offsets)
