"""Polynomial prefix hashes over byte strings and word sequences, vectorised with numpy.

``prefix[i]`` is the sum of ``value[j] * BASE**j`` for ``j < i``, modulo 2**64.
The hash of any stretch then takes one subtraction and one multiplication, so
stretches anywhere in a text compare in constant time.  Arithmetic wraps
around in 64 bits; ``mix`` spreads the result over all of them.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1
_INVERSE = pow(BASE, -1, 1 << 64)

# One odd random value per byte, so that equal bytes far apart don't cancel out.
BYTE_VALUES = np.random.default_rng(20_231).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# ASCII white space as in [\x20\x09-\x0D]; every other byte belongs to a word.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_tables: dict[str, np.ndarray] = {}


def _powers(name: str, factor: int, n: int) -> np.ndarray:
    table = _tables.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), factor, dtype=np.uint64)
        table[0] = 1
        _tables[name] = table = np.multiply.accumulate(table)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, so that any part of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefixes(values: np.ndarray) -> np.ndarray:
    """Prefix hashes of a sequence of 64-bit values; one longer than the sequence."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers("up", BASE, len(values)), out=out[1:])
    return out


def unmixed(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``[start, end)`` that are good for comparing with each other only."""
    return (prefix[end] - prefix[start]) * _powers("down", _INVERSE, len(prefix))[start]


def stretches(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``[start, end)``."""
    return mix(unmixed(prefix, start, end))


def grams(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of ``size`` values."""
    n = max(len(prefix) - size, 0)
    return mix((prefix[size:] - prefix[:n]) * _powers("down", _INVERSE, n))


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text given as bytes."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = IN_WORD[text]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word of a text given as bytes."""
    start, end = word_bounds(text)
    return stretches(prefixes(BYTE_VALUES[text]), start, end)
