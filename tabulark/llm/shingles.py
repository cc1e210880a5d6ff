"""Word shingles of texts as 64-bit hashes, computed with array operations."""

from __future__ import annotations

import numpy as np

from tabulark.llm.text import _WORD_BYTES

SHINGLE_WORDS = 5
_SEGMENT = 1 << 20
_random = np.random.default_rng(20310)
_BYTE_VALUES = _random.integers(1, 2 ** 63, 256, np.uint64) | np.uint64(1)
_PLACE_VALUES = _random.integers(1, 2 ** 63, 64, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(blanked: bytes) -> np.ndarray:
    """One hash per blank-delimited word."""
    letters = np.frombuffer(blanked, np.uint8)
    inside = letters != 0x20
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first[inside])
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=int(inside.sum()))
    place = (np.arange(int(lengths.sum())) - np.repeat(starts, lengths)).astype(np.uint64)
    weights = _PLACE_VALUES[place & np.uint64(63)] + (place >> np.uint64(6)) * _STEP
    values = _BYTE_VALUES[letters[inside]] * mix(weights)
    return mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64))


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text
    with words is one shingle. Long texts are hashed piece by piece."""
    if not text:
        return np.empty(0, np.uint64)
    blanked, at, parts = text.translate(_WORD_BYTES), 0, []
    while at < len(blanked):
        end = blanked.find(b" ", at + _SEGMENT)
        end = len(blanked) if end < 0 else end
        parts.append(_word_hashes(blanked[at:end]))
        at = end
    hashes = np.concatenate(parts)
    if not len(hashes):
        return hashes
    count = max(1, len(hashes) - size + 1)
    sums = np.zeros(count, np.uint64)
    for i in range(min(size, len(hashes))):
        sums += hashes[i:i + count] * _PLACE_VALUES[i]
    return np.unique(mix(sums))
