"""Sets of word shingles as 64-bit hashes, computed over the raw bytes of many texts at once.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z in lower case. A text's set holds
the distinct runs of ``width`` words; a shorter text gives its whole word sequence as one shingle, a
text without words gives the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPAN = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (in place)."""
    x ^= x >> np.uint64(30)
    x *= _MIX[1]
    x ^= x >> np.uint64(27)
    x *= _MIX[2]
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix((_LOWER + np.uint64(1)) * _MIX[0])


def _spans(data: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Cut [start, end) before white space into parts of about _SPAN bytes; a word is never cut."""
    while start < end:
        cut = min(start + _SPAN, end)
        while cut < end and not _IS_SPACE[data[cut]]:
            ahead = np.flatnonzero(_IS_SPACE[data[cut : min(cut + 4096, end)]])
            cut = cut + int(ahead[0]) if len(ahead) else min(cut + 4096, end)
        yield start, cut
        start = cut


def words_by_span(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """The texts in parts of bounded size: bytes from the first word on, which of them belong to words,
    where words begin, and the place of the first byte in ``data``."""
    for start, end in _spans(data, int(offsets[0]), int(offsets[-1])):
        part = data[start:end]
        filled = ~_IS_SPACE[part]
        first = filled.copy()
        first[1:] &= ~filled[:-1]
        inner = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end)] - start
        first[inner] = filled[inner]
        begins = np.flatnonzero(first)
        if len(begins):
            skip = int(begins[0])
            yield part[skip:], filled[skip:], begins - skip, start + skip


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (plus the end)."""
    found, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for part, filled, begins, start in words_by_span(data, offsets):
        place = np.arange(len(part)) - np.repeat(begins, np.diff(begins, append=len(part)))
        value = _BYTE[part] * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1))
        value ^= value >> np.uint64(32)
        value *= _MIX[1]
        value[~filled] = 0
        found.append(mix(np.add.reduceat(value, begins)))
        places.append(begins + start)
    return np.concatenate(found), np.searchsorted(np.concatenate(places), offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles."""
    words, bounds = word_hashes(data, offsets)
    scale = mix(np.arange(1, width + 1, dtype=np.uint64) * _MIX[0]) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * scale[k]
    mix(runs)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= width:
            yield np.unique(runs[start : end - width + 1])
        elif end > start:
            yield mix(np.sum(words[start:end] * scale[: end - start], keepdims=True, dtype=np.uint64) + np.uint64(end - start))
        else:
            yield np.empty(0, np.uint64)
