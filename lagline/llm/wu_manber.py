"""Wu-Manber (1994) multi-pattern search over sequences of integer symbols."""

import numpy as np

from lagline.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges

BLOCK = 2

# The input is scanned in segments of this length, with one cursor each, all advanced in lockstep.
_SEGMENT_LENGTH = 256


def _hash_runs(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` symbols beginning at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + symbols[starts + offset].astype(np.uint64)) * GOLDEN_GAMMA
    return mix64(hashes)


class WuManber:
    """Finds all occurrences of distinct, equal-length patterns, given as rows of a matrix.

    The shift table maps a window's suffix block to the distance the window can advance without
    missing a match. When the shift is zero, candidate patterns are looked up in that suffix's
    bucket, filtered by prefix hash and then verified symbol by symbol.
    """

    def __init__(self, patterns: np.ndarray):
        n_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._block = min(BLOCK, self.length)
        self._lead = self.length - self._block
        # Allocate at least eight slots per pattern so that most entries keep the maximum shift.
        self._table_bits = np.uint64(max(n_patterns.bit_length() + 3, 16))

        symbols = patterns.ravel()
        starts = np.arange(n_patterns) * self.length
        max_shift = self._lead + 1
        self._shifts = np.full(
            1 << int(self._table_bits), max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self._shifts[self._slots(symbols, starts + offset)] = self._lead - offset
        keys = self._bucket_keys(symbols, starts)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def _slots(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash_runs(symbols, starts, self._block) >> (
            np.uint64(64) - self._table_bits
        )

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build a key per window: suffix bucket in the high bits, prefix hash in the low bits."""
        bucket = self._slots(symbols, starts + self._lead) << (
            np.uint64(64) - self._table_bits
        )
        return bucket | _hash_runs(symbols, starts, self._lead) >> self._table_bits

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows (those with a shift of zero)."""
        n_windows = len(symbols) - self.length + 1
        cursors = np.arange(0, n_windows, _SEGMENT_LENGTH)
        limits = np.minimum(cursors + _SEGMENT_LENGTH, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(symbols, cursors + self._lead)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern row index of every match."""
        candidates = self.stops(symbols)
        keys = self._bucket_keys(symbols, candidates)
        left = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - left
        starts = np.repeat(candidates, counts)
        rows = self._by_bucket[concat_ranges(left, counts)]
        for offset in range(self.length):
            is_match = symbols[starts + offset] == self._patterns[rows, offset]
            starts, rows = starts[is_match], rows[is_match]
        return starts, rows
