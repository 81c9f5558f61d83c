"""Words of whole text columns as numpy arrays.

An Arrow string column is one run of UTF-8 bytes with offsets.  Words are found
and hashed over that run at once, so no Python object is made per word.  A word
is a longest run of word bytes; every non-ASCII byte is a word byte, which
makes the byte rule equal to the same rule on characters.  ASCII capitals hash
as their small letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup of 256 flags, False for the bytes in the given inclusive ranges."""
    flags = np.ones(256, dtype=bool)
    for low, high in ranges:
        flags[low:high + 1] = False
    return flags


SPACED = byte_set((0x20, 0x20), (0x09, 0x0D))
"""Word bytes when white space alone parts words."""
ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
"""Word bytes when ASCII punctuation parts words as well."""

_BYTE_VALUES = _byte_values()
_POWER = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_POWER), -1, 1 << 64))
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if len(_tables[0]) <= n:
        size = max(n + 1, PIECE_BYTES + 1)
        for k, base in enumerate((_POWER, _INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _tables[k] = np.multiply.accumulate(steps)
    return _tables


@dataclass
class Texts:
    """A text column as bytes; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def cut(self, start: int, end: int) -> bytes:
        return self.data[start:end].tobytes()


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string or binary column; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return Texts(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0])


def whole_groups(texts: Texts, size: int) -> Iterator[tuple[int, int, Texts]]:
    """Neighbouring whole texts of about ``size`` bytes together, with their first number and the
    one behind the last.  A longer text stands alone."""
    k = 0
    while k < len(texts):
        end = max(k + 1, int(np.searchsorted(texts.bounds, texts.bounds[k] + size, side="right")) - 1)
        low, high = texts.bounds[k], texts.bounds[end]
        yield k, end, Texts(texts.data[low:high], texts.bounds[k:end + 1] - low)
        k = end


def portions(texts: Texts, size: int) -> Iterator[tuple[Texts, np.ndarray]]:
    """The texts in portions of about ``size`` bytes, with the number of the text each part is from.

    Longer texts are cut behind white space, or after ``size`` bytes without any."""
    cuts, owners = [0], []
    for i, (start, end) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())):
        while end - start > size:
            spaces = np.flatnonzero(~SPACED[texts.data[start:start + size]])
            start += int(spaces[-1]) + 1 if len(spaces) else size
            cuts.append(start)
            owners.append(i)
        cuts.append(end)
        owners.append(i)
    bounds, owner = np.array(cuts, np.int64), np.array(owners, np.int64)
    k = 0
    while k < len(owner):
        end = max(k + 1, int(np.searchsorted(bounds, bounds[k] + size, side="right")) - 1)
        yield Texts(texts.data[bounds[k]:bounds[end]], bounds[k:end + 1] - bounds[k]), owner[k:end]
        k = end


@dataclass
class Words:
    """Words of a column in order; those of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def spans_of(texts: Texts, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end."""
    inside = word_bytes[texts.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = texts.bounds[:-1][texts.bounds[:-1] < len(inside)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    # A word ends where the next byte parts words or belongs to another text.
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def cut_words(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of spans that follow one another, as an Arrow column."""
    if not len(starts):
        return pa.array([], pa.large_binary())
    bounds = np.column_stack([starts, ends]).astype(np.int64).ravel()
    with_gaps = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(texts.data)])
    return with_gaps.take(pa.array(np.arange(0, len(bounds) - 1, 2)))


def hash_spans(items: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of spans of ``items``, whose starts and ends both ascend.

    ``values`` gives each item's number when the items are not hashes themselves.
    Works on pieces of about ``PIECE_BYTES`` items that never cut a span, so
    memory does not follow the length of a text."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + PIECE_BYTES, side="right")))
        size = int(ends[j - 1] - base)
        powers, inverses = _powers(size)
        sums = np.zeros(size + 1, np.uint64)
        piece = items[base:base + size]
        np.cumsum((piece if values is None else values[piece]) * powers[:size], out=sums[1:])
        at = starts[i:j] - base
        hashes[i:j] = (sums[ends[i:j] - base] - sums[at]) * inverses[at]
        i = j
    return mix(hashes)


def words_of(texts: Texts, word_bytes: np.ndarray = SPACED) -> Words:
    starts, ends = spans_of(texts, word_bytes)
    return Words(starts, ends, np.searchsorted(starts, texts.bounds), hash_spans(texts.data, starts, ends, _BYTE_VALUES))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` neighbouring items (texts' borders are not heeded)."""
    n = max(0, len(hashes) - length + 1)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= _POWER
        total += hashes[k:n + k]
    return mix(total + np.uint64(length))
