"""Vectorized byte-pair encoding (BPE) merges over batches of words stored in flat arrays.

BPE repeatedly merges the lowest-ranked adjacent pair, taking the leftmost on ties, until no
mergeable pair remains. Words are independent, so each pass applies one merge to every word at
once, then compacts the arrays to the words that are still merging.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

ABSORBED = -1
# Each merge in a word takes one pass, which is quadratic for a very long word. Words with more
# symbols than this use an equivalent heap-based algorithm.
LONGEST_IN_PASSES = 256

_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules sorted by pair key. The last entry is a sentinel for unmergeable pairs."""

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, merges: Mapping[tuple[int, int], tuple[int, int]]) -> Self:
        """Build a table from a mapping of (left symbol, right symbol) -> (rank, merged symbol)."""
        rows = sorted(
            (left << 32 | right, *rule) for (left, right), rule in merges.items()
        )
        columns = np.array([*rows, (np.iinfo(np.int64).max, _NO_RANK, ABSORBED)]).T
        return cls(*map(np.ascontiguousarray, columns))

    def merge(self, symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Apply merges within each word; `is_start` marks the first symbol of each word.

        A merged symbol takes the position of its first part; its other positions become ABSORBED.
        """
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(symbols))
        is_long = lengths > LONGEST_IN_PASSES
        short_mask = np.repeat(~is_long, lengths)
        result = np.empty_like(symbols)
        result[short_mask] = self._merge_in_passes(
            symbols[short_mask], is_start[short_mask]
        )
        if is_long.any():
            merges = dict(
                zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
            )
            for start, stop in zip(starts[is_long], (starts + lengths)[is_long]):
                result[start:stop] = _merge_from_heap(
                    symbols[start:stop].tolist(), merges
                )
        return result

    def _merge_in_passes(self, symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        result = np.full_like(symbols, ABSORBED)
        positions = np.arange(len(symbols))
        entries = self._entries(symbols, is_start, positions)
        while len(symbols):
            starts = np.flatnonzero(is_start)
            # Pack the index into the low bits so that rank ties go to the leftmost pair.
            best = np.minimum.reduceat(
                self.ranks[entries] << 32 | np.arange(len(symbols)), starts
            )
            has_merge = best >> 32 != _NO_RANK
            is_active = np.repeat(has_merge, np.diff(starts, append=len(symbols)))
            result[positions[~is_active]] = symbols[~is_active]

            left_idx = best[has_merge] & 0xFFFFFFFF
            symbols[left_idx] = self.merged[entries[left_idx]]
            is_active[left_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[left_idx] = is_stale[left_idx - 1] = True

            active_idx = np.flatnonzero(is_active)
            symbols, is_start, positions, entries = (
                a[active_idx] for a in (symbols, is_start, positions, entries)
            )
            stale_idx = np.flatnonzero(is_stale[active_idx])
            entries[stale_idx] = self._entries(symbols, is_start, stale_idx)
        return result

    def _entries(
        self, symbols: np.ndarray, is_start: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the merge table index of the pair starting at each position in `left_idx`."""
        keys = symbols[left_idx].astype(np.int64) << 32 | symbols.take(
            left_idx + 1, mode="wrap"
        )
        entries = np.searchsorted(self.keys, keys)
        is_match = (self.keys[entries] == keys) & ~is_start.take(
            left_idx + 1, mode="wrap"
        )
        return np.where(is_match, entries, len(self.keys) - 1)


def _merge_from_heap(
    symbols: list[int], merges: Mapping[int, tuple[int, int]]
) -> list[int]:
    end = len(symbols)
    next_idx = list(range(1, end + 1))
    prev_idx = list(range(-1, end))

    def lookup_merge(left: int) -> tuple[int, int] | None:
        if left < 0 or next_idx[left] == end or symbols[left] == ABSORBED:
            return None
        return merges.get(symbols[left] << 32 | symbols[next_idx[left]])

    heap = [
        merge[0] << 32 | left for left in range(end) if (merge := lookup_merge(left))
    ]
    heapq.heapify(heap)
    while heap:
        rank, left = divmod(heapq.heappop(heap), 1 << 32)
        merge = lookup_merge(left)
        if merge is None or merge[0] != rank:
            continue
        right = next_idx[left]
        symbols[left], symbols[right] = merge[1], ABSORBED
        next_idx[left] = next_idx[right]
        prev_idx[next_idx[left]] = left
        for position in (prev_idx[left], left):
            if merge := lookup_merge(position):
                heapq.heappush(heap, merge[0] << 32 | position)
    return symbols
