"""Index a benchmark's distinct word windows (n-grams) and search for them in a shard of training text.

A window shared by many items, such as a common instruction, is searched once and maps to a single item set. Its cost
is therefore O(occurrences + items) rather than O(occurrences * items).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fiscalign.llm.arrays import (
    EncodedWords,
    to_list_array,
    merge_overlapping_spans,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from fiscalign.llm.suffix_array import SuffixArray

# Translation table that lowercases ASCII letters and maps non-alphanumeric ASCII bytes to spaces.
WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
MATCH_FIELDS = ["start", "length", "item_id", "item_start"]


@dataclass(frozen=True)
class IndexedTexts:
    """Suffix array over concatenated, integer-encoded texts, with text boundaries in ``offsets``.

    Text n ends with the unique sentinel n, so matches cannot cross text boundaries. Symbols above the sentinels encode
    the words in ``vocabulary``.
    """

    vocabulary: pa.Array
    offsets: np.ndarray
    suffixes: SuffixArray

    @classmethod
    def of(cls, texts: pa.Array) -> IndexedTexts:
        raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        words = EncodedWords.of(
            pa.array(
                [text.translate(WORD_BYTE_TABLE) for text in raw_texts], pa.binary()
            ).view(pa.string())
        )
        symbols = np.insert(
            words.codes + len(raw_texts), words.offsets[1:], np.arange(len(raw_texts))
        )
        return cls(
            words.vocabulary,
            counts_to_offsets(words.counts + 1),
            SuffixArray.of(symbols),
        )

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each global position to a text index and a word offset within that text."""
        text_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return text_idx, positions - self.offsets[text_idx]


class BenchmarkWindowIndex:
    """Sorted index of the distinct n-grams of ``window`` words in a benchmark. Shorter items are indexed in full.

    ``items`` must have ``item_id``, ``id_hash`` and ``text`` columns. ``members`` maps each ``item_set`` to its ids.
    """

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].combine_chunks()
        self._items = IndexedTexts.of(items["text"].combine_chunks())
        self._window, symbols, order = (
            window,
            self._items.suffixes.symbols,
            self._items.suffixes.order,
        )
        item_idx = offsets_to_segment_ids(self._items.offsets)[order]
        widths = np.minimum(self._items.n_words, window).astype(np.int32)[item_idx]
        is_valid = (widths > 0) & (order + widths < self._items.offsets[1:][item_idx])
        self._starts = order[is_valid]
        item_idx = item_idx[is_valid]
        widths = widths[is_valid]

        is_new = np.diff(widths, prepend=0) != 0
        for offset in range(window):
            is_new |= (offset < widths) & (
                np.diff(symbols.take(self._starts + offset, mode="clip"), prepend=0)
                != 0
            )
        self._edges = np.flatnonzero(np.append(is_new, True)).astype(np.int32)
        self._widths = widths[is_new]

        window_idx, member_idx = np.divmod(
            np.unique(
                offsets_to_segment_ids(self._edges) * np.int64(len(items)) + item_idx
            ),
            max(len(items), 1),
        )
        member_offsets = np.searchsorted(window_idx, np.arange(len(self._edges)))
        self._item_sets = np.add.reduceat(
            items["id_hash"].to_numpy()[member_idx], member_offsets[:-1]
        )
        _, unique_idx = np.unique(self._item_sets, return_index=True)
        member_rows = concat_ranges(
            member_offsets[unique_idx], np.diff(member_offsets)[unique_idx]
        )
        columns = self._item_sets[window_idx[member_rows]], self._ids.take(
            member_idx[member_rows]
        )
        self.members = pa.table(columns, ["item_set", "item_id"])

    def search(self, shard: IndexedTexts) -> tuple[pa.Array, pa.Array]:
        """For each text in ``shard``, return its maximal matches and the ``item_set`` of every matched window."""
        n_docs = len(shard.n_words)
        shard_codes = pc.index_in(self._items.vocabulary, shard.vocabulary)
        symbol_map = np.append(
            np.full(len(self._ids), -1),
            pc.add(shard_codes, n_docs).fill_null(-1).to_numpy(),
        )
        pattern = symbol_map[self._items.suffixes.symbols]
        matched_windows, start_ranks, counts = shard.suffixes.search(
            pattern, self._starts[self._edges[:-1]], self._widths
        )
        hits = matched_windows.repeat(counts)
        positions = shard.suffixes.order[concat_ranges(start_ranks, counts)].astype(
            np.int64
        )
        item_positions = self._starts[self._edges[hits]]
        lengths = self._widths[hits].astype(np.int64)

        if (is_full := lengths == self._window).any():
            full_idx = matched_windows[self._widths[matched_windows] == self._window]
            pattern_starts = self._starts[
                concat_ranges(
                    self._edges[full_idx],
                    self._edges[full_idx + 1] - self._edges[full_idx],
                )
            ]
            extended = _extend_matches(
                shard.suffixes.symbols,
                positions[is_full],
                pattern,
                pattern_starts,
                self._window,
            )
            item_positions[is_full], lengths[is_full] = extended
        order = np.lexsort([-lengths, positions])
        maximal_idx = order[
            np.diff(np.maximum.accumulate((positions + lengths)[order]), prepend=0) > 0
        ]
        (doc_idx, start), (item_idx, item_start) = shard.locate(
            positions[maximal_idx]
        ), self._items.locate(item_positions[maximal_idx])
        fields = pa.StructArray.from_arrays(
            [start, lengths[maximal_idx], self._ids.take(item_idx), item_start],
            MATCH_FIELDS,
        )
        matches = to_list_array(fields, np.searchsorted(doc_idx, np.arange(n_docs + 1)))

        doc_idx, item_set = np.unique(
            [shard.locate(positions)[0], self._item_sets[hits]], axis=1
        )
        return matches, to_list_array(
            item_set, np.searchsorted(doc_idx, np.arange(n_docs + 1))
        )


def _extend_matches(
    symbols: np.ndarray,
    text_starts: np.ndarray,
    pattern: np.ndarray,
    pattern_starts: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """For each window start in ``text_starts``, return the position and length of its longest match in ``pattern``.

    Only words inside matched windows can match, so a small second suffix array over those words from both sides
    is sufficient.
    """
    (text_positions, text_ends), (pattern_positions, pattern_ends) = (
        _get_covered_positions(text_starts, window),
        _get_covered_positions(pattern_starts, window),
    )
    sentinel_idx = np.append(text_ends, pattern_ends + len(text_positions))
    combined = np.append(symbols[text_positions], pattern[pattern_positions]) + len(
        sentinel_idx
    )
    combined[sentinel_idx] = np.arange(len(sentinel_idx))
    match_positions, lengths = SuffixArray.of(combined).longest_matches(
        len(text_positions)
    )
    query_idx = np.searchsorted(text_positions, text_starts)
    return (
        pattern_positions[match_positions[query_idx] - len(text_positions)],
        lengths[query_idx],
    )


def _get_covered_positions(
    starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions covered by the windows, and the indices of the sentinels among them.

    Each merged span includes one extra trailing position for its sentinel.
    """
    _, starts, ends = merge_overlapping_spans(
        np.zeros_like(starts), starts, starts + window + 1
    )
    return concat_ranges(starts, ends - starts), np.cumsum(ends - starts) - 1
