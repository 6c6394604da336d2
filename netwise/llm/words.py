"""Hashes of the words of many texts at once.

Words are runs without ASCII white space, with A-Z in lower case. A word's
hash is a polynomial over its bytes modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
VALUES = np.random.default_rng(5).integers(1, 2**64, 256, dtype=np.uint64)
SLICE_CHARS = 500_000


def slices(texts: list[str], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Runs of texts whose lengths sum to about ``most``; a longer text is a run of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield texts[first:]


def word_hashes(texts: list[str], endings: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, one text after the other, and each text's number of words.

    With ``endings``, the last eight bits of a hash depend on the word's last
    two bytes only.
    """
    raw = [t.encode() for t in texts]
    flat = np.frombuffer(b" ".join([*raw, b""]).lower(), np.uint8)
    inside = ~SPACE[flat]
    start = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
    bounds = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)
    count = np.diff(np.searchsorted(start, np.concatenate(([0], bounds))))
    if not len(start):
        return np.empty(0, np.uint64), count
    size = np.flatnonzero(inside & np.concatenate((~inside[1:], [True]))) + 1 - start
    first = np.cumsum(size) - size
    place = np.arange(first[-1] + size[-1]) - np.repeat(first, size)
    power = np.full(size.max(), MIX)
    power[0] = 1
    power = np.cumprod(power)
    h = np.add.reduceat(VALUES[flat[inside]] * power[place], first)
    h = (h ^ (h >> np.uint64(32))) * MIX
    h ^= h >> np.uint64(29)
    if endings:
        last = start + size - 1
        pair = (flat[last].astype(np.uint64) << np.uint64(8)) | np.where(size > 1, flat[last - 1], 0).astype(np.uint64)
        h = (h & ~np.uint64(255)) | ((pair * MIX) >> np.uint64(56))
    return h, count
