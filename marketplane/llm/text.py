"""Hashing of words and byte runs over whole Arrow text columns.

A text column is handled as one byte buffer with row offsets.  Polynomial prefix hashes modulo 2**64 give the hash
of any byte run by two lookups, so no step loops over words or characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

# Text is handled in pieces of about this many bytes, which bounds the working arrays; a longer row is one piece.
PIECE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def word_table(separators: bytes, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Per byte value: whether it belongs to a word, and its code (the same for both cases of A-Z if folded)."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    codes = _BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    return inside, codes


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        for k, factor in enumerate((BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, row after the last, their bytes, and row offsets in them.

    A null counts as an empty text.
    """
    column = column.fill_null("")
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def prefix_hashes(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers_to(len(data) + 1)[0][: len(data)], out=out[1:])
    return out


def run_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte run [start, end); equal runs have equal hashes wherever they lie."""
    h = (prefix[ends] - prefix[starts]) * _powers_to(len(prefix))[1][starts]
    return mix(h + (ends - starts).astype(np.uint64) * np.uint64(BASE))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more entry at the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    w = inside[data]
    first, last = w.copy(), w.copy()
    first[1:] &= ~w[:-1]
    last[:-1] &= ~w[1:]
    at = offsets[:-1][offsets[:-1] < len(data)]
    first[at] = w[at]
    at = offsets[1:][offsets[1:] > 0] - 1
    last[at] = w[at]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: tuple[np.ndarray, np.ndarray]):
    """Hash of every word, and for each row the index of its first word."""
    starts, ends, bounds = words(data, offsets, table[0])
    return run_hashes(prefix_hashes(data, table[1]), starts, ends), bounds


def shingle_hashes(word_codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; positions near the end have none and are left out."""
    n = len(word_codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.full(n, length, np.uint64)
    for k in range(length):
        h = h * np.uint64(BASE) + word_codes[k : k + n]
    return mix(h)
