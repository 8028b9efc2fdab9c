"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

Separators are ASCII bytes, which never occur inside a multi-byte UTF-8
character, so words can be found on bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = b" \t\n\v\f\r"
#: Everything in ASCII that is neither a digit nor a lower-case letter.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, (1 << 20) + 1)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = tuple(both)
    return _powers[0][:n], _powers[1][:n]


class Words(NamedTuple):
    """Words of consecutive texts: ``text`` counts from ``first``, positions are in ``data``."""

    first: int
    texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    def per_text(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.texts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words that start at each word, and whether they lie in one text."""
        count = max(0, len(self.hash) - n + 1)
        total = np.zeros(count, np.uint64)
        for i in range(n):
            total = total * np.uint64(_BASE) + self.hash[i : i + count]
        return mixed(total), self.text[:count] == self.text[n - 1 : n - 1 + count]


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def span_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to the 64-bit hashes of what lies between them; equal spans have equal hashes.

    ``data`` holds bytes, or hashes as unsigned 64-bit numbers.
    """
    values = _BYTE[data] if data.dtype == np.uint8 else data
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * power[: len(data)], out=sums[1:])
    return lambda start, end: mixed((sums[end] - sums[start]) * inverse[start])


def texts_of(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) for runs of texts of about ``limit`` bytes; null is the empty text.

    Only a text that is longer than the limit makes a run larger.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def words_of(column: pa.Array, separators: bytes = SPACE, lower: bool = True) -> Iterator[Words]:
    """Split texts at runs of separators, with A-Z lower-cased, and hash every word to 64 bits."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    for first, offsets, data in texts_of(column):
        data = _LOWER[data] if lower else data
        n = len(data)
        word = np.zeros(n + 2, bool)
        word[1:-1] = inside[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        start = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        end = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        text = np.searchsorted(offsets, start, "right") - 1
        yield Words(first, len(offsets) - 1, text, start, end, span_hashes(data)(start, end), data)
