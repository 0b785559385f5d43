"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at a time."""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np

SHINGLE = 3
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_WORD = np.array([b not in b" \t\n\x0b\f\r" for b in range(256)])
_FACTOR = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    powers = [np.full(count, factor, np.uint64) for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64))]
    for factors in powers:
        factors[0] = 1
    return tuple(np.cumprod(factors, dtype=np.uint64) for factors in powers)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: Sequence[str], size: int = SHINGLE) -> list[np.ndarray]:
    """For each text the distinct hashes of its runs of ``size`` words, ascending.

    A-Z count as a-z, and only ASCII white space separates words. A shorter
    text has one shingle, its whole word sequence; one without words has none.
    """
    encoded = [t.encode("utf-8", "replace").translate(_LOWER) for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a polynomial of its bytes: a difference of running sums, shifted back to power 0.
    powers, inverses = _powers(1 << (len(data) - 1).bit_length())
    sums = np.cumsum(data * powers[:len(data)])
    words = _mix((sums[ends - 1] - sums[starts - 1]) * inverses[starts] + (ends - starts).astype(np.uint64))
    runs = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for i in range(size):
        runs = _mix(runs * np.uint64(_FACTOR) + words[i:i + len(runs)])
    first = np.searchsorted(starts, np.cumsum([1, *(len(e) + 1 for e in encoded)]))
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= size:
            own = np.sort(runs[begin:end - size + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            own = np.full(min(1, end - begin), end - begin, np.uint64)
            for word in words[begin:end]:
                own = _mix(own * np.uint64(_FACTOR) + word)
        sets.append(own)
    return sets
