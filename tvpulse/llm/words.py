"""Words and word shingles of a text as 64-bit hashes, computed with numpy over the text's bytes.

A word is a run of bytes other than ASCII white space (0x20 and 0x09 to 0x0D),
with A-Z lower-cased. UTF-8 never uses those bytes inside a longer character,
so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash's base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        both.append(np.cumprod(row, dtype=np.uint64))
    return both[0], both[1]


def _hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash and its first byte's place in ``text``."""
    data = np.frombuffer(text.lower(), np.uint8)  # bytes.lower() changes A-Z only
    up, down = _powers(max(_CHUNK * 2, 1 << len(data).bit_length()))
    edges = np.ones(len(data) + 2, bool)
    edges[1:-1] = SPACE[data]
    bounds = np.flatnonzero(edges[1:] != edges[:-1])
    start, end = bounds[::2], bounds[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64)), start


def _chunks(texts: Sequence[bytes | None]) -> Iterator[list[bytes]]:
    """Neighbouring texts in lists of about ``_CHUNK`` bytes, for few and small numpy calls."""
    held, size = [], 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1])
        if size >= _CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def words(texts: Sequence[bytes | None]) -> Iterator[np.ndarray]:
    """For each text the hashes of its words, in order; none for a missing or blank text."""
    for held in _chunks(texts):
        hashes, start = _hashes(b"\n".join(held))
        ends = np.searchsorted(start, np.cumsum([len(t) + 1 for t in held]))
        yield from np.split(hashes, ends[:-1])


def joined(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` neighbouring words, in order."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count] + np.uint64(n)
    for i in range(1, n):
        out *= np.uint64(_BASE)
        out += hashes[i : i + count]
    return mixed(out)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    out = np.sort(hashes)
    return out[np.concatenate(([True], out[1:] != out[:-1]))] if len(out) else out


def shingle_sets(texts: Sequence[bytes | None], n: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``n``-word shingles, sorted.

    A text of fewer words is one shingle; a text without words has none.
    """
    for hashes in words(texts):
        yield distinct(joined(hashes, min(n, len(hashes)) or 1))
