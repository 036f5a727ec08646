"""Vectorised word and shingle hashing over the byte buffers of Arrow text columns.

Word hashes are polynomial hashes with a random 64-bit value per byte, taken
from prefix sums, so a batch of documents is hashed without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20250203)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE_FOLDED = _BYTE_VALUE.copy()
_BYTE_VALUE_FOLDED[65:91] = _BYTE_VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        factors = np.full(size, _BASE, np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
        factors[1:] = _BASE_INVERSE
        _inverses = np.multiply.accumulate(factors)
    return _powers[:size], _inverses[:size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Bijective finaliser that spreads every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets where each text starts and ends; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return (raw[at[0] : at[-1]], at - at[0]) if len(at) else (raw[:0], np.zeros(1, np.int64))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each (one longer text stays whole), to bound working memory."""
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, len(column))
        first = min(last, len(column))


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every position that has as many."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers[:-1], out=total[1:])
    return mixed((total[size:] - total[:-size]) * inverses[: len(data) - size + 1])


class Words:
    """Words of several texts: byte spans, the first word of each text, and 64-bit hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False):
        space = _SPACE[data]
        word = ~space
        opens = word.copy()
        opens[1:] &= space[:-1]
        closes = word.copy()
        closes[:-1] &= space[1:]
        inner = offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        opens[inner] = word[inner]
        closes[inner - 1] = word[inner - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.count = np.diff(self.first)
        powers, inverses = _power_tables(len(data) + 1)
        values = (_BYTE_VALUE_FOLDED if fold_case else _BYTE_VALUE)[data]
        values *= powers[:-1]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        self.hash = mixed((total[self.end] - total[self.start]) * inverses[self.start])

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.count)), self.count)

    def shingles(self, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and where each text's runs start.

        A text with fewer words counts as one run of all its words if ``short``.
        """
        runs = np.maximum(self.count - size + 1, 0)
        n = max(len(self.hash) - size + 1, 0)
        joined = np.zeros(n, np.uint64)
        for i in range(size):
            joined += self.hash[i : i + n] * _PLACE[i]
        at = np.concatenate([[0], np.cumsum(runs)])
        index = np.arange(at[-1]) + np.repeat(self.first[:-1] - at[:-1], runs)
        found = joined[index]
        if short and (few := np.flatnonzero((self.count > 0) & (self.count < size))).size:
            whole = np.array([(self.hash[self.first[k] : self.first[k + 1]] * _PLACE[size : size + self.count[k]]).sum(dtype=np.uint64) for k in few])
            found = np.insert(found, at[few], whole)
            runs[few] = 1
            at = np.concatenate([[0], np.cumsum(runs)])
        return mixed(found), at


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
