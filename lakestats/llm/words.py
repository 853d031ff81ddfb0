"""Word boundaries and 64-bit word hashes of one text, in numpy.

A word is a maximal run of bytes other than space and \\t \\n \\v \\f \\r. Its hash
is a polynomial over the bytes, read off one running sum, so a text of any
length costs a few array passes and no Python step per word.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown on demand."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of every value over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def running_hash(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Prefix sums from which ``span_hash`` reads the hash of any span; ``lower``
    folds A-Z (only) to a-z."""
    table = _BYTE_LOWER if lower else _BYTE
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal bytes give equal hashes."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a byte array."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """One hash per word, in order; ``lower`` folds A-Z (only) to a-z."""
    start, end = word_spans(data)
    return span_hash(running_hash(data, lower), start, end)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_BASE, len(words)), dtype=np.uint64, out=sums[1:])
    return mix((sums[size:] - sums[:n]) * powers(_INVERSE, n))


def as_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; a null counts as empty."""
    return np.frombuffer((text or "").encode(), np.uint8)
