"""Word fingerprints of many texts at once.

Words are runs of characters other than ASCII white space.  A slice of texts
becomes arrays of 64-bit word hashes, computed over the raw UTF-8 bytes without
a Python object per word; hashes of longer word sequences follow from them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20240601))
# A random value per byte, and odd multipliers; fixed, so hashes agree between tasks.
_BYTES = _RANDOM.integers(1, 2**63, 256, np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_BASE, _STEP, _MIX = (np.uint64(int(x) | 1) for x in _RANDOM.integers(2**62, 2**63, 3, np.uint64))
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=4)
def _powers(base: np.uint64, size: int) -> np.ndarray:
    values = np.full(size, base, np.uint64)
    values[0] = 1
    return np.cumprod(values)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


@dataclass(frozen=True)
class Words:
    """Hashes of all words of a slice; text ``k`` owns ``first[k]:first[k + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and hashes of all runs of ``size`` words inside one text."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        room = np.diff(self.first) - size + 1
        full = room > 0
        starts = np.repeat(self.first[:-1][full], room[full]) + _counting(room[full])
        return starts, window_hashes(self.hashes, size)[starts]


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbours, built from runs of doubling length."""
    whole, whole_size, run, run_size = None, 0, hashes, 1
    while True:
        if size & run_size:
            if whole is None:
                whole = run
            else:
                count = min(len(whole), len(run) - whole_size)
                whole = _mixed(whole[:count] * _STEP + run[whole_size:whole_size + count])
            whole_size += run_size
        if whole_size == size:
            return whole[:len(hashes) - size + 1]
        run = _mixed(run[:-run_size] * _STEP + run[run_size:]) if len(run) > run_size else run[:0]
        run_size *= 2


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Find and hash the words of a column of texts; a null text has none.

    ``fold_case`` treats the letters A-Z as a-z.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = 1 << max(21, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTES)[data] * _powers(_BASE, size)[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[begins]) * _powers(_INVERSE, size)[begins]
    return Words(_mixed(hashes + (ends - begins).astype(np.uint64)), np.searchsorted(begins, offsets))


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Per text its distinct runs of ``size`` words, case folded, as sorted hashes.

    A shorter text has its whole word sequence as the only one; a text without
    words has none.
    """
    words = split_words(texts, fold_case=True)
    runs = window_hashes(words.hashes, size) if len(words.hashes) >= size else words.hashes[:0]
    sets = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - start >= size:
            found = np.sort(runs[start:end - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif end > start:
            sets.append(window_hashes(words.hashes[start:end], end - start) + np.uint64(end - start))
        else:
            sets.append(words.hashes[:0])
    return sets
