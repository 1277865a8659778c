"""Wu-Manber multi-pattern search for equal-length patterns over integer symbols.

A window slides along the text. The hash of its last few symbols, the block, is looked up in a
shift table, which gives how far the window can advance without skipping a match. Candidate
patterns with that suffix are fetched and compared only where the shift is 0.

To vectorise the search in NumPy, the text is split into lanes whose windows advance together.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from heliolake.llm.words import mix64

_LANE_SIZE = 128


class ShiftTable:
    """Shift table for equal-length patterns. Exceeding its capacity only adds false positives.

    Tables with the same length and capacity merge by the element-wise minimum of their ``shifts``.
    """

    def __init__(self, length: int, capacity: int) -> None:
        self.length = length
        self._block = min(3, (length + 1) // 2)
        self._table_bits = max(12, (16 * capacity).bit_length())
        self._longest_shift = length - self._block + 1
        self.shifts = np.full(
            2**self._table_bits, self._longest_shift, np.min_scalar_type(length)
        )

    def add(self, symbols: np.ndarray, starts: np.ndarray) -> None:
        """Add the patterns that begin at the given offsets in ``symbols``."""
        for offset in range(self._longest_shift):
            slots = self._slots(symbols, starts + offset)
            self.shifts[slots] = np.minimum(
                self.shifts[slots], self._longest_shift - 1 - offset
            )

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows that the shift table cannot rule out."""
        num_windows = len(symbols) - self.length + 1
        starts = np.arange(0, num_windows, _LANE_SIZE)
        lane_ends = np.minimum(starts + _LANE_SIZE, num_windows)
        candidates = [starts[:0]]
        while len(starts):
            shifts = self.shifts[
                self._slots(symbols, starts + self.length - self._block)
            ]
            candidates.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            active = starts < lane_ends
            starts = starts[active]
            lane_ends = lane_ends[active]
        return np.concatenate(candidates)

    def _slots(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the block at each start offset to an index into the shift table."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = hashes * np.uint64(0x9E3779B1) + symbols[starts + offset].astype(
                np.uint64
            )
        return (mix64(hashes) >> (64 - self._table_bits)).view(np.int64)


class WuManber(ShiftTable):
    """Matcher for a set of distinct patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        super().__init__(patterns.shape[1], len(patterns))
        self.patterns = patterns
        symbols = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        self.add(symbols, starts)
        keys = self._bucket_keys(symbols, starts)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_key]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        starts = self.stops(symbols)
        keys = self._bucket_keys(symbols, starts)
        cursor = np.searchsorted(self._keys, keys)
        end = np.searchsorted(self._keys, keys, "right")
        matches = np.full(len(starts), -1)
        pending = np.flatnonzero(cursor < end)
        while len(pending):
            candidates = self._by_key[cursor[pending]]
            windows = sliding_window_view(symbols, self.length)[starts[pending]]
            is_match = (windows == self.patterns[candidates]).all(axis=1)
            matches[pending[is_match]] = candidates[is_match]
            cursor[pending] += 1
            pending = pending[~is_match & (cursor[pending] < end[pending])]
        return starts[matches >= 0], matches[matches >= 0]

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build each window's key: the suffix hash selects a bucket, the prefix hash filters it."""
        suffix_hash = self._slots(symbols, starts + self.length - self._block)
        return suffix_hash << self._table_bits | self._slots(symbols, starts)
