"""Words of Arrow text columns as flat numpy arrays of 64-bit hashes.

Texts are read as the UTF-8 bytes that Arrow already holds. A word's hash is
a polynomial of its bytes modulo 2**64, taken from prefix sums, so a slice of
texts costs a few passes over its bytes and no Python object per word.
Slices are cut by bytes, so memory does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def separator_table(separators: bytes) -> np.ndarray:
    """A table of 256 flags that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = separator_table(b" \t\n\x0b\x0c\r")
#: Every ASCII byte but digits and letters.
NOT_ALPHANUMERIC = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            self._tables = []
            for base in self._bases:
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                self._tables.append(np.cumprod(factors, dtype=np.uint64))
        return self._tables[0][:n], self._tables[1][:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``first[i]:first[i + 1]`` are the words of row ``row + i`` of the batch.
    ``data[offsets[i]:offsets[i + 1]]`` are that row's bytes, ``data[start[k]:end[k]]``
    those of word k.
    """

    row: int
    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.first) - 1

    def owner(self) -> np.ndarray:
        """For every word, the text of the slice that holds it."""
        return np.repeat(np.arange(self.rows), np.diff(self.first))

    def sums(self) -> np.ndarray:
        """Prefix sums from which ``span_hashes`` takes the hash of any run of words."""
        return prefix_sums(self.hashes)


def prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Prefix sums of word hashes, each weighed by a power of its position."""
    powers, _ = _WORD_POWERS.upto(len(hashes) + 1)
    out = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[:-1], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rolling (Rabin-Karp) hashes of the runs of words ``start:end``."""
    _, inverse = _WORD_POWERS.upto(len(sums))
    return mix((sums[end] - sums[start]) * inverse[start])


def runs_of(sums: np.ndarray, length: int) -> np.ndarray:
    """Rolling hashes of every run of ``length`` consecutive words."""
    n = max(0, len(sums) - length)
    _, inverse = _WORD_POWERS.upto(len(sums))
    return mix((sums[length : length + n] - sums[:n]) * inverse[:n])


def words_of(texts: pa.Array, separators: np.ndarray = WHITESPACE, lower: bool = False) -> Iterator[Words]:
    """The hashed words of a string column, slice by slice. A null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield _slice(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], row, separators, lower)
        row = stop


def _slice(data: np.ndarray, offsets: np.ndarray, row: int, separators: np.ndarray, lower: bool) -> Words:
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = separators[data]
    begins = ~gap[1:-1] & gap[:-2]
    ends = ~gap[1:-1] & gap[2:]
    # A text's end also ends a word: texts lie next to each other in the buffer.
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins[borders] = ~gap[borders + 1]
    ends[borders - 1] = ~gap[borders]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverse = _BYTE_POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(((_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    return Words(row, hashes, np.searchsorted(start, offsets), data, offsets, start, end)
