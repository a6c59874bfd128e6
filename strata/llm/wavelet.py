"""A wavelet matrix: a number sequence as bit-planes that answer rank and select."""

from __future__ import annotations

import struct

import numpy as np

_BLOCK = 64  # bytes of a plane whose set bits are counted once


class WaveletMatrix:
    """Numbers below ``2**bits`` as one bit-plane per bit, the highest first.

    In each plane the numbers are ordered by the bits above it, zeros first, so
    a position is followed from plane to plane by counting bits before it.  The
    counts of set bits before every block are kept, so a rank reads one block.
    """

    def __init__(self, length: int, planes: list[np.ndarray], ranks: list[np.ndarray]) -> None:
        self.length = length
        self.planes = planes
        self.ranks = ranks

    @classmethod
    def build(cls, numbers: np.ndarray, bits: int) -> WaveletMatrix:
        """Encode numbers; each must fit in ``bits``."""
        now, planes, ranks = numbers.astype(np.uint16 if bits <= 16 else np.uint32), [], []
        for bit in reversed(range(bits)):
            ones = (now & now.dtype.type(1 << bit)) != 0
            plane = np.packbits(ones)
            plane = np.concatenate([plane, np.zeros(-len(plane) % _BLOCK, np.uint8)])
            planes.append(plane)
            counts = np.bitwise_count(plane).reshape(-1, _BLOCK).sum(axis=1, dtype=np.uint32)
            ranks.append(np.concatenate([[0], np.cumsum(counts, dtype=np.uint32)]).astype(np.uint32))
            now = np.concatenate([now.compress(~ones), now.compress(ones)])
        return cls(len(numbers), planes, ranks)

    def to_bytes(self) -> bytes:
        """The length, the number of planes, and each plane with its ranks."""
        parts = [part.tobytes() for pair in zip(self.planes, self.ranks) for part in pair]
        return struct.pack("<QB", self.length, len(self.planes)) + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        """Undo ``to_bytes`` without copying."""
        length, bits = struct.unpack_from("<QB", data)
        blocks = -(-length // (8 * _BLOCK))
        width, step = blocks * _BLOCK, blocks * _BLOCK + 4 * (blocks + 1)
        planes = [np.frombuffer(data, np.uint8, width, 9 + i * step) for i in range(bits)]
        return cls(length, planes, [np.frombuffer(data, "<u4", blocks + 1, 9 + i * step + width) for i in range(bits)])

    def decode(self) -> np.ndarray:
        """All numbers in order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        now = np.zeros(self.length, kind)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            zeros, out = self.length - int(np.count_nonzero(ones)), np.empty(self.length, kind)
            out[np.flatnonzero(~ones)] = now[:zeros]
            out[np.flatnonzero(ones)] = now[zeros:] | kind(1 << bit)
            now = out
        return now

    def _rank(self, plane: int, end: int) -> int:
        """Set bits of a plane before ``end``."""
        block, whole, rest = end // (8 * _BLOCK), end // 8, end % 8
        inside = int(np.bitwise_count(self.planes[plane][block * _BLOCK : whole]).sum())
        part = int(self.planes[plane][whole]) >> (8 - rest) if rest else 0
        return int(self.ranks[plane][block]) + inside + part.bit_count()

    def _zeros(self, plane: int) -> int:
        return self.length - int(self.ranks[plane][-1])

    def _select(self, plane: int, one: bool, nth: np.ndarray) -> np.ndarray:
        """The positions of the ``nth`` set bits of a plane, or unset ones, counted from 0."""
        before = self.ranks[plane].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * (8 * _BLOCK) - before
        block = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits(self.planes[plane].reshape(-1, _BLOCK)[block], axis=1) == one
        inside = np.cumsum(bits, axis=1, dtype=np.int32) > (nth - before[block])[:, None]
        return block * (8 * _BLOCK) + inside.argmax(axis=1)

    def access(self, at: int) -> int:
        """The number at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        number = 0
        for p, plane in enumerate(self.planes):
            one = int(plane[at >> 3]) >> (7 - (at & 7)) & 1
            before = self._rank(p, at)
            at = self._zeros(p) + before if one else at - before
            number = number << 1 | one
        return number

    def _range(self, number: int, end: int) -> tuple[int, int]:
        """Where a number's occurrences before ``end`` stand below the last plane."""
        start = 0
        for p in range(len(self.planes)):
            low, high = self._rank(p, start), self._rank(p, end)
            if number >> (len(self.planes) - 1 - p) & 1:
                start, end = self._zeros(p) + low, self._zeros(p) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, number: int, end: int | None = None) -> int:
        """How often a number occurs before ``end``."""
        if number < 0 or number >> len(self.planes):
            return 0
        start, end = self._range(number, self.length if end is None else end)
        return end - start

    def find(self, number: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The positions of a number in order: its occurrences ``first`` to before ``last``, counted from 0."""
        if not self.count(number):
            return np.zeros(0, np.int64)
        start, end = self._range(number, self.length)
        at = np.arange(start, end, dtype=np.int64)[first:last]
        pieces = []
        for i in range(0, len(at), 4096):  # bounded memory for frequent numbers
            piece = at[i : i + 4096]
            for p in reversed(range(len(self.planes))):
                one = bool(number >> (len(self.planes) - 1 - p) & 1)
                piece = self._select(p, one, piece - self._zeros(p) if one else piece)
            pieces.append(piece)
        return np.concatenate([np.zeros(0, np.int64), *pieces])
