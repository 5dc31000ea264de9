"""A suffix array over the words of one shard, with batched pattern search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fiscalign.llm.arrays import counts_to_offsets, run_offsets


@dataclass(frozen=True)
class SuffixArray:
    """The sorted ``order`` of the suffixes of ``symbols``, which must be non-negative and end in a unique sentinel."""

    symbols: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> SuffixArray:
        """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
        size = len(symbols)
        base = max(len(symbols), int(symbols.max(initial=0))) + 1
        order = np.arange(size)
        tied_idx = np.arange(size)
        rank = symbols.astype(np.int64)
        step = 1
        while len(tied_idx):
            tied_suffixes = order[tied_idx]
            keys = (
                rank[tied_suffixes] * base
                + rank[np.minimum(tied_suffixes + step, size - 1)]
            )
            key_order = np.argsort(keys)
            order[tied_idx] = tied_suffixes = tied_suffixes[key_order]
            runs = run_offsets(keys[key_order])
            run_lengths = np.diff(runs)
            rank[tied_suffixes] = np.repeat(tied_idx[runs[:-1]], run_lengths)
            tied_idx = tied_idx[np.repeat(run_lengths > 1, run_lengths)]
            step *= 2
        return cls(symbols.astype(np.int32), order.astype(np.int32))

    def search(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index, first position in ``order`` and occurrence count of each slice of ``pattern`` that occurs.

        In ``pattern``, -1 never matches. The last element must be -1.
        """
        cum_unknown = counts_to_offsets(pattern < 0)
        candidates = np.flatnonzero(
            cum_unknown[starts + lengths] == cum_unknown[starts]
        )
        starts = starts[candidates]
        lengths = lengths[candidates]
        bucket_offsets = counts_to_offsets(
            np.bincount(self.symbols, minlength=pattern.max(initial=0) + 1)
        )
        low = bucket_offsets[pattern[starts]]
        high = bucket_offsets[pattern[starts] + 1]
        active, depth = np.arange(len(candidates)), 1
        while len(
            active := active[(low[active] < high[active]) & (depth < lengths[active])]
        ):
            targets = pattern[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
            depth += 1
        return candidates[low < high], low[low < high], (high - low)[low < high]

    def longest_matches(self, split: int) -> tuple[np.ndarray, np.ndarray]:
        """For each position before ``split``, return the start and length of its longest match at or after ``split``.

        The longest match is the nearest preceding or following eligible suffix in sorted order.
        """
        ranks = np.argsort(self.order)[:split]
        candidate_ranks = np.flatnonzero(self.order >= split)
        neighbours = np.concatenate([[-1], self.order[candidate_ranks], [-1]])[
            np.searchsorted(candidate_ranks, ranks) + [[0], [1]]
        ]
        lengths = np.array([self._shared_lengths(side) for side in neighbours])
        return np.where(lengths[0] >= lengths[1], *neighbours), lengths.max(axis=0)

    def _shared_lengths(self, neighbours: np.ndarray) -> list[int]:
        """Return the longest common prefix (LCP) length of each suffix and its neighbour.

        As in Kasai's algorithm, the length drops by at most one per position, so the total time is linear.
        """
        symbols = memoryview(self.symbols)
        lengths = []
        lcp = 0
        for position, neighbour in enumerate(neighbours.tolist()):
            lcp = max(lcp - 1, 0) if neighbour >= 0 else 0
            while (
                neighbour >= 0 and symbols[position + lcp] == symbols[neighbour + lcp]
            ):
                lcp += 1
            lengths.append(lcp)
        return lengths

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for each target's lower bound at ``depth``, in ranges that share a prefix of that length.

        Consecutive duplicate searches, as produced by sorted patterns with a common prefix, run only once.
        """
        is_new = (
            (np.diff(targets, prepend=-1) != 0)
            | (np.diff(low, prepend=-1) != 0)
            | (np.diff(high, prepend=-1) != 0)
        )
        targets = targets[is_new]
        low = low[is_new]
        high = high[is_new]
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low[np.cumsum(is_new) - 1]
