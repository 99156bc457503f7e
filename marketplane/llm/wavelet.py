"""Wavelet matrices: sequences of small integers as bit planes that can be read, counted and searched in place.

Plane k holds one bit of every value, from the highest bit down, in the order left by a stable split of the values at the
plane before (zeros first).  Counts of ones are kept for every 512 bits, so a place is carried from one plane to the next
by one lookup and at most eight words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK = 512
_WORDS = np.arange(_BLOCK // 64, dtype=np.int64) * 64
# Selections expand whole blocks, this many at a time.
_CHUNK = 4096


def _smallest(depth: int) -> type[np.unsignedinteger]:
    """The type that moves values of so many bits fastest."""
    return np.uint16 if depth <= 16 else np.uint32


@dataclass
class Plane:
    zeros: int
    bits: np.ndarray  # bytes, lowest bit first, padded to whole blocks
    ones: np.ndarray  # ones before each block

    @classmethod
    def of(cls, values: np.ndarray) -> Plane:
        bits = np.zeros(-(-len(values) // _BLOCK) * (_BLOCK // 8), np.uint8)
        bits[: -(-len(values) // 8)] = np.packbits(values, bitorder="little")
        ones = np.cumsum(np.bitwise_count(bits.view(np.uint64)).reshape(-1, len(_WORDS)).sum(1, dtype=np.uint32), dtype=np.uint32)
        return cls(len(values) - int(np.count_nonzero(values)), bits, np.concatenate([np.zeros(1, np.uint32), ones]))

    def expanded(self, size: int) -> np.ndarray:
        return np.unpackbits(self.bits, count=size, bitorder="little").view(bool)

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        block = places // _BLOCK
        inside = np.clip((places % _BLOCK)[:, None] - _WORDS, 0, 64)
        words = np.concatenate([self.bits.view(np.uint64), np.zeros(len(_WORDS), np.uint64)]).reshape(-1, len(_WORDS))
        # Shifting by 64 leaves a word as it is, so empty parts are masked in two steps.
        mask = np.where(inside > 0, np.uint64(2**64 - 1) >> (64 - np.maximum(inside, 1)).astype(np.uint64), np.uint64(0))
        return self.ones[block].astype(np.int64) + np.bitwise_count(words[block] & mask).sum(1, dtype=np.int64)

    def select(self, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Places of the ones (or zeros) with these numbers, counted from 0."""
        before = self.ones.astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * _BLOCK - before
        out = [np.zeros(0, np.int64)]
        for at in range(0, len(numbers), _CHUNK):
            some = numbers[at : at + _CHUNK]
            block = np.searchsorted(before, some, "right") - 1
            held = np.unpackbits(self.bits.reshape(-1, _BLOCK // 8)[block], axis=1, bitorder="little") == bit
            out.append(block * _BLOCK + np.argmax(np.cumsum(held, 1) > (some - before[block])[:, None], axis=1))
        return np.concatenate(out)


@dataclass
class WaveletMatrix:
    size: int
    planes: list[Plane]

    @classmethod
    def of(cls, values: np.ndarray, depth: int) -> WaveletMatrix:
        """From unsigned integers below 2**depth."""
        planes, kind = [], _smallest(depth)
        values = values.astype(kind)
        for shift in reversed(range(depth)):
            bits = values & kind(1 << shift) != 0
            planes.append(Plane.of(bits))
            # Taking places is faster than taking by a mask of random bits.
            values = np.concatenate([values.take(np.flatnonzero(~bits)), values.take(np.flatnonzero(bits))])
        return cls(len(values), planes)

    def values(self) -> np.ndarray:
        """The whole sequence, by undoing the splits from the last plane up."""
        kind = _smallest(len(self.planes))
        out = np.zeros(self.size, kind)
        for shift, plane in enumerate(reversed(self.planes)):
            bits, order = plane.expanded(self.size), np.empty(self.size, kind)
            order[np.flatnonzero(~bits)] = out[: plane.zeros]
            order[np.flatnonzero(bits)] = out[plane.zeros :] | kind(1 << shift)
            out = order
        return out.astype(np.uint32)

    def access(self, places: np.ndarray) -> np.ndarray:
        """The values at some places, without expanding the others."""
        places, out = places.astype(np.int64), np.zeros(len(places), np.uint32)
        for plane in self.planes:
            bits = plane.bits[places // 8] >> (places % 8).astype(np.uint8) & 1
            ones = plane.ones_before(places)
            places = np.where(bits, plane.zeros + ones, places - ones)
            out = out << np.uint32(1) | bits
        return out

    def _run(self, value: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of a value between two places end up after the last split."""
        ends = np.array([start, stop], np.int64)
        if value >> len(self.planes):
            return 0, 0
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.ones_before(ends)
            ends = plane.zeros + ones if value >> shift & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often a value occurs from ``start`` to before ``stop``."""
        first, last = self._run(value, start, self.size if stop is None else stop)
        return last - first

    def find(self, value: int) -> np.ndarray:
        """All places of a value, in order."""
        places = np.arange(*self._run(value, 0, self.size))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            places = plane.select(bit, places - plane.zeros if bit else places)
        return places
