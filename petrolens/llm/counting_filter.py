"""Exact counts of tuples of small numbers, held as counting quotient filters.

A tuple is packed into one integer, whose bits a one-to-one function then
scatters.  Its top bits choose the share (the task that adds it up), the next
ones are the quotient, and all the others the remainder.  A filter keeps its
entries sorted, so a quotient is not stored but follows from how many entries
have it; remainders are stored in full.  So nothing is lost: filters are merged
exactly, and the tuples are read back from them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from petrolens.llm.words import mix

_FACTOR = 0x9E3779B97F4A7C15
_LANE = 64


@dataclass(frozen=True)
class Packing:
    """How tuples of ``size`` numbers of ``bits`` bits each are packed.

    Integers wider than 64 bits take several lanes, the highest first."""

    size: int
    bits: int

    @property
    def width(self) -> int:
        """Bits of the lowest lane."""
        return min(_LANE, self.size * self.bits)

    @property
    def lanes(self) -> int:
        return -(-self.size * self.bits // _LANE)

    @property
    def upper_bytes(self) -> list[int]:
        """Bytes that each lane but the lowest takes."""
        upper = self.size * self.bits - self.width
        return [-(-min(_LANE, upper - _LANE * k) // 8) for k in reversed(range(self.lanes - 1))]

    def _scatter(self, lowest: np.ndarray, upper: list[np.ndarray], back: bool) -> np.ndarray:
        mask, half = np.uint64((1 << self.width) - 1), np.uint64(-(-self.width // 2))
        factor = pow(_FACTOR, -1, 1 << self.width) if back else _FACTOR % (1 << self.width)
        salt = np.zeros(1, np.uint64)
        for lane in upper:
            salt = mix(lane + salt)
        x = lowest if back else lowest ^ (salt & mask)
        # Shifting by half the width undoes itself.
        x = x ^ (x >> half)
        x = (x * np.uint64(factor)) & mask
        x = x ^ (x >> half)
        return x ^ (salt & mask) if back else x

    def pack(self, numbers: list[np.ndarray]) -> list[np.ndarray]:
        """Lanes of scattered integers from the tuples' first numbers, second numbers and so on."""
        lanes = [np.zeros(len(numbers[0]), np.uint64) for _ in range(self.lanes)]
        up, down = np.uint64(self.bits), np.uint64(_LANE - self.bits)
        for column in numbers:
            for k in range(self.lanes - 1):
                lanes[k] = (lanes[k] << up) | (lanes[k + 1] >> down)
            lanes[-1] = (lanes[-1] << up) | column.astype(np.uint64)
        return [*lanes[:-1], self._scatter(lanes[-1], lanes[:-1], back=False)]

    def unpack(self, lanes: list[np.ndarray]) -> list[np.ndarray]:
        """The tuples' numbers from what ``pack`` gave."""
        lanes = [*lanes[:-1], self._scatter(lanes[-1], lanes[:-1], back=True)]
        mask, up, down = np.uint64((1 << self.bits) - 1), np.uint64(_LANE - self.bits), np.uint64(self.bits)
        numbers = []
        for _ in range(self.size):
            numbers.append(lanes[-1] & mask)
            for k in range(self.lanes - 1, 0, -1):
                lanes[k] = (lanes[k] >> down) | (lanes[k - 1] << up)
            lanes[0] = lanes[0] >> down
        return numbers[::-1]


def add_up(lanes: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct entries in order with their summed counts; without ``counts``, each entry counts once."""
    if not len(lanes[-1]):
        return lanes, np.zeros(0, np.int64)
    if len(lanes) == 1 and counts is None:
        lanes = [np.sort(lanes[0])]
    else:
        order = np.argsort(lanes[0], kind="stable") if len(lanes) == 1 else np.lexsort(lanes)
        lanes, counts = [lane[order] for lane in lanes], None if counts is None else counts[order]
    new = np.zeros(len(lanes[0]), dtype=bool)
    new[0] = True
    for lane in lanes:
        new[1:] |= lane[1:] != lane[:-1]
    at = np.flatnonzero(new)
    total = np.diff(np.append(at, len(new))) if counts is None else np.add.reduceat(counts, at)
    return [lane[at] for lane in lanes], total


def _narrow(values: np.ndarray, n_bytes: int) -> bytes:
    """The lowest bytes of 64-bit numbers, first all lowest ones, then all second ones and so on."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n_bytes].T.tobytes()


def _widen(data: bytes, n_bytes: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(n_bytes, -1) if n_bytes else np.zeros((0, 0), np.uint8)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, :n_bytes] = planes.T
    return wide.view("<u8").ravel()


def _bytes_for(values: np.ndarray) -> int:
    return max(1, -(-int(values.max()).bit_length() // 8))


def _layout(packing: Packing, share_bits: int, n: int) -> tuple[int, int]:
    """Bits of the quotient and of the remainder in the lowest lane, for a filter of ``n`` entries."""
    left = packing.width - share_bits
    quotient = min(left, max(0, math.ceil(math.log2(n)))) if n else 0
    return quotient, left - quotient


def to_filters(packing: Packing, lanes: list[np.ndarray], counts: np.ndarray, share_bits: int) -> dict[int, bytes]:
    """One filter for each share that sorted, distinct entries fall in."""
    if not len(counts):
        return {}
    shares = lanes[-1] >> np.uint64(packing.width - share_bits) if share_bits else np.zeros(len(counts), np.uint64)
    opening = np.flatnonzero(np.append(True, shares[1:] != shares[:-1]))
    filters = {}
    for a, b in zip(opening.tolist(), [*opening[1:].tolist(), len(counts)]):
        quotient_bits, rest = _layout(packing, share_bits, b - a)
        lowest = lanes[-1][a:b]
        quotients = (lowest >> np.uint64(rest)) & np.uint64((1 << quotient_bits) - 1) if rest < _LANE else np.zeros(b - a, np.uint64)
        remainders = lowest & np.uint64((1 << rest) - 1)
        occupied = np.bincount(quotients.astype(np.int64), minlength=1 << quotient_bits)
        widths = [_bytes_for(occupied), -(-rest // 8), *packing.upper_bytes, _bytes_for(counts[a:b])]
        columns = [occupied, remainders, *(lane[a:b] for lane in lanes[:-1]), counts[a:b]]
        header = np.array([b - a, widths[0], widths[-1]], np.int64)
        filters[int(shares[a])] = header.tobytes() + b"".join(map(_narrow, columns, widths))
    return filters


def from_filter(packing: Packing, data: bytes, share: int, share_bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted entries of a filter and their counts."""
    n, quotient_width, count_width = np.frombuffer(data, np.int64, 3).tolist()
    quotient_bits, rest = _layout(packing, share_bits, n)
    at, columns = 24, []
    for size, width in ((1 << quotient_bits, quotient_width), (n, -(-rest // 8)), *((n, w) for w in packing.upper_bytes), (n, count_width)):
        columns.append(_widen(data[at:at + size * width], width) if width else np.zeros(size, np.uint64))
        at += size * width
    occupied, remainders, *upper, counts = columns
    top = (share << quotient_bits) + np.repeat(np.arange(1 << quotient_bits), occupied.astype(np.int64))
    lowest = (top.astype(np.uint64) << np.uint64(rest)) | remainders if rest < _LANE else remainders
    return [*upper, lowest], counts.astype(np.int64)
