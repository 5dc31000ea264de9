"""Vectorized byte-pair encoding (BPE) merges over a batch of sequences stored as one ragged array.

Each round merges the lowest-ranked pair in every sequence, taking the leftmost on ties, exactly as a sequential
tokenizer does. Only the two pairs adjacent to a merge are looked up again, and sequences with no remaining merges are
removed from the working arrays.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise

import numpy as np

from fiscalign.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets, concat_ranges

# Symbol pairs and merges are each packed into one integer. A merge has its rank in the high half and the resulting
# symbol in the low half.
HALF_BITS = 32
LOW_HALF_MASK = 2**HALF_BITS - 1
NO_MERGE = np.iinfo(np.int64).max & ~LOW_HALF_MASK
# Each merge takes one round, so the cost is quadratic in sequence length. Longer sequences use a heap instead.
MAX_ROUNDS = 128
SLOTS_PER_PAIR = 4


class MergeTable:
    """Lookup table of BPE merges, built from (left symbol, right symbol, rank, resulting symbol) tuples.

    Entries are sorted by a bijective hash of the pair. Its leading bits locate an entry to within one or two probes.
    """

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]):
        left, right, rank, result = np.array(list(merges), np.int64).reshape(-1, 4).T
        pairs = left << HALF_BITS | right
        hashes, first_idx = np.unique(
            pairs.view(np.uint64) * GOLDEN_RATIO_64, return_index=True
        )
        self._pairs = pairs[first_idx]
        self._merges = np.append((rank << HALF_BITS | result)[first_idx], NO_MERGE)
        self._hashes = np.append(hashes, ~np.uint64(0))
        bits = (SLOTS_PER_PAIR * len(self._hashes)).bit_length()
        self._shift = np.uint64(64 - bits)
        self._firsts = np.searchsorted(
            hashes, np.arange(2**bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the packed merge for each symbol pair, or ``NO_MERGE`` if there is none."""
        pair_hashes = (left << HALF_BITS | right).view(np.uint64) * GOLDEN_RATIO_64
        slots = self._firsts.take((pair_hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes.take(slots) < pair_hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._hashes.take(slots[pending]) < pair_hashes[pending]]
        return np.where(
            self._hashes.take(slots) == pair_hashes, self._merges.take(slots), NO_MERGE
        )

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each sequence and return the resulting symbols and updated offsets."""
        symbols, keep_mask, lengths = (
            symbols.astype(np.int64),
            np.ones(len(symbols), bool),
            np.diff(offsets),
        )
        for seq_idx in np.flatnonzero(lengths > MAX_ROUNDS):
            span = slice(offsets[seq_idx], offsets[seq_idx + 1])
            symbols[span], keep_mask[span] = self._merge_by_heap(symbols[span].tolist())
        use_rounds = (lengths > 1) & (lengths <= MAX_ROUNDS)
        self._merge_in_rounds(
            symbols, keep_mask, offsets[:-1][use_rounds], lengths[use_rounds]
        )
        return (
            symbols[keep_mask].astype(np.int32),
            counts_to_offsets(keep_mask)[offsets],
        )

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        keep_mask: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge in place. ``positions`` indexes the active symbols; ``merges`` holds each one's merge with the next."""

        def lookup_merges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self.merges_of(symbols.take(left), symbols.take(right))

        positions = concat_ranges(starts, lengths)
        merges = lookup_merges(positions, np.roll(positions, -1))
        merges[np.cumsum(lengths) - 1] = NO_MERGE
        while len(lengths):
            offsets = counts_to_offsets(lengths)
            best = np.minimum.reduceat(
                merges & ~LOW_HALF_MASK | np.arange(len(merges)), offsets[:-1]
            )
            has_merge = best < NO_MERGE
            idx = best[has_merge] & LOW_HALF_MASK
            symbols[positions[idx]], keep_mask[positions[idx + 1]] = (
                merges[idx] & LOW_HALF_MASK,
                False,
            )

            with_left = idx[idx > offsets[:-1][has_merge]]
            with_right = idx[idx + 2 < offsets[1:][has_merge]]
            merges[idx] = NO_MERGE
            merges[with_left - 1] = lookup_merges(
                positions[with_left - 1], positions[with_left]
            )
            merges[with_right] = lookup_merges(
                positions[with_right], positions[with_right + 2]
            )
            is_active = np.repeat(has_merge, lengths)
            is_active[idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            positions = positions.take(active_idx)
            merges = merges.take(active_idx)
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, symbols: list[int]) -> tuple[list[int], list[bool]]:
        """Merge one sequence using a heap, in the same order as ``_merge_in_rounds``. Stale entries are skipped."""
        size = len(symbols)
        lookup_merge = self._by_pair.get
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        keep_mask = [True] * size
        candidates = (
            lookup_merge(left << HALF_BITS | right) for left, right in pairwise(symbols)
        )
        heap = [
            (merge >> HALF_BITS, pos, merge)
            for pos, merge in enumerate(candidates)
            if merge is not None
        ]
        heapq.heapify(heap)

        def get_merge_at(pos: int) -> int | None:
            is_pair = pos >= 0 and keep_mask[pos] and next_pos[pos] < size
            return (
                lookup_merge(symbols[pos] << HALF_BITS | symbols[next_pos[pos]])
                if is_pair
                else None
            )

        while heap:
            _, pos, merge = heapq.heappop(heap)
            if get_merge_at(pos) == merge:
                symbols[pos], keep_mask[next_pos[pos]] = merge & LOW_HALF_MASK, False
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (merge := get_merge_at(changed_pos)) is not None:
                        heapq.heappush(heap, (merge >> HALF_BITS, changed_pos, merge))
        return symbols, keep_mask

    @cached_property
    def _by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merges[:-1].tolist(), strict=True))
