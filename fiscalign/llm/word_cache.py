"""Per-worker cache of token ids for short words, with vectorized batch lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fiscalign.llm.arrays import GOLDEN_RATIO_64, MIX_MULTIPLIER_1

KEY_BYTES = 16
SLOTS_PER_WORD = 4
# A key is the word's bytes padded with 0xFF, which never occurs in UTF-8. There is one mask per word length.
PADDING_MASKS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)


def compute_word_keys(
    buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each word into a key of two uint64 values. Keys are unique for words shorter than ``KEY_BYTES``."""
    windows = np.ndarray(
        len(buffer), f"V{KEY_BYTES}", np.pad(buffer, (0, KEY_BYTES)), strides=(1,)
    )
    return windows[starts].view(np.uint64).reshape(-1, 2) | PADDING_MASKS.take(
        lengths, axis=0, mode="clip"
    )


class WordCache:
    """Direct-mapped cache of token ``ids`` for up to ``capacity`` words. Index 0 is reserved for cache misses.

    Entries are never evicted. Frequent words tend to be inserted first, so hash collisions mostly exclude rare words.
    """

    def __init__(self, id_type: pa.DataType, capacity: int = 2**20):
        bits = (SLOTS_PER_WORD * capacity - 1).bit_length()
        self.ids = pa.array([[]], pa.list_(id_type))
        self._numbers = np.zeros(2**bits, np.int32)
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros((capacity + 1, 2), np.uint64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each word's index in ``ids``, or 0 on a cache miss."""
        indices = self._numbers.take(self._slots(keys))
        key_diffs = self._keys.take(indices, axis=0) ^ keys
        return indices * (key_diffs[:, 0] | key_diffs[:, 1] == 0)

    def add(self, keys: np.ndarray, ids: pa.Array) -> None:
        """Insert distinct words up to capacity, skipping any that are too long or hash to an occupied slot."""
        if n_free := len(self._keys) - len(self.ids):
            slots = self._slots(keys)
            eligible = np.flatnonzero(
                (keys.view(np.uint8)[:, -1] == 0xFF) & (self._numbers.take(slots) == 0)
            )[:n_free]
            self._numbers[slots[eligible[::-1]]] = eligible[::-1]
            added = eligible[self._numbers.take(slots[eligible]) == eligible]
            offset = len(self.ids)
            self._numbers[slots[added]] = offset + np.arange(len(added))
            self._keys[offset : offset + len(added)] = keys.take(added, axis=0)
            self.ids = pa.concat_arrays([self.ids, ids.take(added)])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys[:, 0] * GOLDEN_RATIO_64 + keys[:, 1] * MIX_MULTIPLIER_1 >> self._shift
        ).view(np.int64)
