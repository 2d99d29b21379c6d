"""Texts of an Arrow batch as flat numpy arrays of words and word hashes.

Whole batches are split and hashed at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: A-Z to a-z, other bytes unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``most`` bytes; a longer text comes alone."""
    _, ends = flat_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


@dataclass
class Words:
    """Words of many texts: byte ranges in ``data``; text t has words first[t] to first[t + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each text begins; NULL counts as empty."""
    texts = texts.cast(pa.large_binary())  # a NULL takes no bytes
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Split every text at runs of separator bytes."""
    data, offsets = flat_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A text's end also ends its last word, and the next text starts a new one.
    borders = offsets[1:-1]
    joined = borders[inside[borders] & inside[borders + 1]] if len(borders) else borders
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def _powers_to(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, for exponents 0 to n at least."""
    global _powers
    if _powers.shape[1] <= n:
        table = np.ones((2, max(n + 1, 1 << 16)), np.uint64)
        for row, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table[row, 1:] = np.uint64(base)
            np.multiply.accumulate(table[row], out=table[row])
        _powers = table
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of values[start:end], from one running sum over all values."""
    power, inverse = _powers_to(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return range_hashes(words.data.astype(np.uint64) + np.uint64(1), words.starts, words.ends)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive words, by the run's first word."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return range_hashes(hashes, starts, starts + length)
