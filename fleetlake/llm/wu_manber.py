"""Wu-Manber search for many patterns of equal length, over sequences of word ids.

Wu and Manber, "A fast algorithm for multi-pattern searching", 1994. The last few words of the search window form a
*block*. The shift table gives how far the cursor can advance without skipping a match. When the shift is zero,
the block's hash selects the bucket of patterns with that suffix, and these are verified against the text.
"""

import numpy as np

from fleetlake.llm.arrays import GOLDEN_GAMMA, expand_runs

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 128


def _hash(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 32-bit hash of the ``length`` ids at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + ids[starts + offset]) * GOLDEN_GAMMA
    return hashes >> 32


class WuManber:
    """Multi-pattern matcher for ``patterns``, a matrix of unsigned word ids with one pattern per row."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        self._prefix = self.length - self._block
        ids = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length

        self._shifts = np.full(
            32 * len(patterns) + 1021, min(self._prefix + 1, 255), np.uint8
        )
        for offset in range(self._prefix + 1):
            self._shifts[self._slots(ids, starts + offset)] = min(
                self._prefix - offset, 255
            )

        keys = self._bucket_keys(ids, starts)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def _slots(self, ids: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return _hash(ids, block_starts, self._block) % len(self._shifts)

    def _bucket_keys(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix hash, then sort by prefix hash, since templated items share suffixes."""
        return _hash(ids, starts + self._prefix, self._block) << 32 | _hash(
            ids, starts, self._prefix
        )

    def stops(self, ids: np.ndarray) -> np.ndarray:
        """Return candidate start offsets, where the shift is zero. The scan is vectorized with one cursor per chunk."""
        end = max(0, len(ids) - self.length + 1)
        cursors = np.arange(0, end, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(ids, cursors + self._prefix)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and pattern indices of all matches, including overlapping ones."""
        candidates = self.stops(ids)
        keys = self._bucket_keys(ids, candidates)
        bucket_starts = np.searchsorted(self._keys, keys)
        candidate_idx, bucket_offsets = expand_runs(
            np.searchsorted(self._keys, keys, side="right") - bucket_starts
        )
        starts = candidates[candidate_idx]
        pattern_idx = self._by_key[bucket_starts[candidate_idx] + bucket_offsets]

        is_match = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_match &= ids[starts + offset] == self.patterns[pattern_idx, offset]
        return starts[is_match], pattern_idx[is_match]
