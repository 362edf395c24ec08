"""Hashes of the words of a text, worked out for all words at once."""

from __future__ import annotations

import numpy as np

# Words are runs of ASCII letters, digits and underscores and of all non-ASCII characters.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() or b == ord("_") for b in range(256)])
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PIECE = 1 << 20  # bytes handled at once


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _hashes(data: np.ndarray) -> np.ndarray:
    inside = WORD_BYTES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64)
    at = np.flatnonzero(inside)
    begins = np.flatnonzero(first[at])
    place = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
    powers = np.cumprod(np.full(int(place.max()) + 1, FACTOR, np.uint64))
    return mixed(np.add.reduceat((data[at].astype(np.uint64) + np.uint64(1)) * powers[place], begins))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-case words of the whole text, in order."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    found, start = [], 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and WORD_BYTES[data[end]]:  # a word belongs to one piece
            end += 1
        found.append(_hashes(data[start:end]))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def gapped_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """For every position, a hash of the words at the given offsets from it; the others do not count."""
    n = len(words) - offsets[-1]
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.full(n, np.uint64(len(offsets)))
    for o in offsets:
        h = (h ^ (h >> np.uint64(27))) * FACTOR + words[o:o + n]
    return mixed(h)
