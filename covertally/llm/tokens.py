"""Word and shingle hashes of whole Arrow text columns, without a loop per document.

A text column is one UTF-8 buffer plus offsets. Words are found by comparing
neighbouring bytes and hashed with a running polynomial sum, so the cost is a
few vector operations per byte, whatever the lengths of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15


def _byte_class(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


#: Bytes of words split at blanks only.
NON_BLANK = _byte_class([0x20, *range(0x09, 0x0E)])
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = _byte_class([b for b in range(128) if not chr(b).isalnum()])


@dataclass
class Slice:
    """Some consecutive rows of a text column: one byte buffer, row offsets into it."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


@dataclass
class Words:
    """Words in order; `row` is the row inside the slice, `hash` is of the lower-cased bytes."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole rows of about max_bytes; nulls count as empty.

    A row longer than that forms a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate(([np.uint64(1)], np.full(size, b, dtype=np.uint64))).cumprod(dtype=np.uint64)
                 for b in (_BASE, inverse))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def running_hash(data: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums S and inverse powers Q: the hash of data[a:b] is (S[b] - S[a]) * Q[a].

    With fold_case, A-Z count as a-z.
    """
    size = max(SLICE_BYTES, 1 << int(len(data)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(fold_case)[data] * powers[: len(data)], out=sums[1:])
    return sums, inverse


def words(part: Slice, word_bytes: np.ndarray = NON_BLANK) -> Words:
    """All words of a slice; a word never crosses from one row into the next."""
    inside = np.zeros(len(part.data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[part.data]
    cut = np.zeros(len(part.data) + 1, dtype=bool)
    cut[part.offsets] = True
    here, before = inside[1:], inside[:-1]
    start = np.flatnonzero(here & (~before | cut))
    end = np.flatnonzero(before & (~here | cut))
    sums, inverse = running_hash(part.data)
    return Words(start, end, np.searchsorted(part.offsets, start, side="right") - 1,
                 mix((sums[end] - sums[start]) * inverse[start]))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of each run of `size` words inside one row."""
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + found.hash[k : k + n]
    at = np.flatnonzero(found.row[:n] == found.row[size - 1 :])
    return at, mix(total[at])
