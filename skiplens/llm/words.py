"""Words of Arrow string batches as flat numpy arrays, and hashes of runs of them.

The operators that scan whole texts share this helper: a batch of texts stays one
byte buffer, words are pairs of offsets into it, and a run of bytes or of words is
hashed from prefix sums, so the cost per text doesn't depend on Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITESPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# Everything in ASCII but letters and digits; bytes of other scripts belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

SLICE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each run, equal for equal runs."""
    global _powers
    if len(_powers[0]) < len(values):
        size = max(SLICE_BYTES, len(values))
        steps = np.full((2, size), [[_BASE], [_INVERSE]], dtype=np.uint64)
        steps[:, 0] = 1
        _powers = tuple(np.multiply.accumulate(steps, axis=1))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][: len(values)], out=sums[1:])
    hashes = sums[ends] - sums[starts]
    hashes *= _powers[1][np.minimum(starts, max(len(values) - 1, 0))] if len(values) else np.uint64(0)
    return mix(hashes)


@dataclass
class Words:
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return run_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)

    def owner(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``width`` words inside one text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        begin = np.flatnonzero(np.arange(len(hashes)) + width <= last)
        return begin, run_hashes(hashes, begin, begin + width)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its texts; null is empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = WHITESPACE, lower: bool = False) -> Words:
    """Find the words of each text: the longest runs of bytes that part no words."""
    data, offsets = buffers(pc.utf8_lower(texts) if lower else texts)
    solid = ~separators[data]
    begin, end = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[first], end[last] = solid[first], solid[last]
    starts = np.flatnonzero(begin)
    return Words(data, offsets, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Part a batch into runs of rows whose texts hold about ``most_bytes`` together.

    A longer text gets a slice of its own, so memory follows the longest text.
    """
    sizes = np.cumsum(text_bytes(batch.column(column)))
    row = 0
    while row < batch.num_rows:
        before = sizes[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


def text_bytes(texts: pa.Array) -> np.ndarray:
    """Length of each text in bytes; null counts as 0."""
    return np.diff(buffers(texts)[1])


class Lookup:
    """Finds the members of a set of 64-bit hashes in long arrays of them."""

    def __init__(self, keys: np.ndarray, bits: int = 20):
        self.keys, self.mask = np.unique(keys), np.uint64((1 << bits) - 1)
        self.maybe = np.zeros(1 << bits, bool)
        self.maybe[self.keys & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of members in ``hashes`` and their numbers in ``keys``."""
        at = np.flatnonzero(self.maybe[hashes & self.mask])
        if not len(at):
            return at, at
        number = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        found = self.keys[number] == hashes[at]
        return at[found], number[found]
