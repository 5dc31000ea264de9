"""Sliding word windows for detecting duplicate passages regardless of line and sentence boundaries.

A window is the shortest word sequence that starts or ends at a given word and reaches a minimum character length. Any
passage of at least that length is fully covered by its windows, as is each of its copies.

A window's anchor (minimizer) is the minimum hash of the shorter n-grams it contains. Identical windows have the same
anchor and adjacent windows usually share one, so counting the few anchors prunes most windows with no false negatives.

The remaining windows are grouped into runs by content-defined chunking. All copies of a passage therefore produce the
same runs, except at their boundaries, and only one copy has to be compared window by window.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fiscalign.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_strings,
    lookup_sorted,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
)

ANCHOR_FRACTION = 1 / 3
WINDOWS_PER_RUN = 64
SPACE, LETTER, SIGN = range(3)
# Scripts written without spaces, such as Thai, Khmer, Chinese and Japanese. Each character is treated as a word.
UNSPACED_SCRIPT_RANGES = [
    (0xE00, 0x10A0),
    (0x1780, 0x1800),
    (0x2E80, 0xA000),
    (0xF900, 0xFB00),
    (0xFF61, 0xFFA0),
    (0x20000, 0x40000),
]


def _kinds() -> np.ndarray:
    char_classes = np.full(sys.maxunicode + 1, LETTER, np.uint8)
    for start, stop in UNSPACED_SCRIPT_RANGES:
        char_classes[start:stop] = SIGN
    char_classes[
        [code_point for code_point in range(2**16) if chr(code_point).isspace()]
    ] = SPACE
    return char_classes


CHAR_CLASSES = _kinds()


def normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


class Spans(NamedTuple):
    """Parallel arrays holding each span's text index, start and end offsets in code points, and hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


class TextWindows:
    """Ordered sliding windows of ``n_chars`` over a batch of texts. Consecutive whitespace counts as one character.

    ``cuts`` holds the row indices, starts and ends of removed spans. Windows with no word outside them are skipped.
    """

    def __init__(
        self, texts: list[str], n_chars: int, cuts: tuple[np.ndarray, ...] | None = None
    ):
        offsets = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        char_classes = CHAR_CLASSES[code_points]
        starts, ends = _word_spans(char_classes)
        hashes, lengths = _hash_normalized_words(
            code_points[char_classes != SPACE], ends - starts
        )
        norm_starts = counts_to_offsets(lengths + (char_classes[starts] == LETTER))[:-1]
        norm_ends = norm_starts + lengths
        word_idx = np.arange(len(starts))
        self._rows = offsets_to_segment_ids(np.searchsorted(starts, offsets))
        self._starts, self._ends = (
            _include_indentation(starts, code_points) - offsets[self._rows],
            ends - offsets[self._rows],
        )
        self._hash = _make_polynomial_hasher(hashes)

        forward_last = np.searchsorted(norm_ends, norm_starts + n_chars)
        skipped_last = np.flatnonzero(
            np.bincount(forward_last, minlength=len(word_idx))[: len(word_idx)] == 0
        )
        backward_first = (
            np.searchsorted(norm_starts, norm_ends[skipped_last] - n_chars, "right") - 1
        )
        first = np.insert(word_idx, backward_first + 1, backward_first)
        last = np.insert(forward_last, backward_first + 1, skipped_last)
        rows = np.append(self._rows, len(texts))
        is_valid = rows[first] == rows[last]
        if cuts is not None:
            retained_counts = counts_to_offsets(
                ~_is_in_removed_span(
                    starts, offsets[cuts[0]] + cuts[1], offsets[cuts[0]] + cuts[2]
                )
            )
            is_valid &= (
                retained_counts.take(last + 1, mode="clip") > retained_counts[first]
            )
        self._first = first[is_valid]
        self._last = last[is_valid]

        self._short_last = np.searchsorted(
            norm_ends, norm_starts + max(int(ANCHOR_FRACTION * n_chars), 1)
        )
        self._short = self._hash(word_idx, self._short_last.clip(max=len(word_idx) - 1))
        ngram_ranges = np.column_stack(
            [word_idx, np.searchsorted(self._short_last, forward_last, "right")]
        )
        self._anchors = np.minimum.reduceat(
            np.append(self._short, 0), ngram_ranges.ravel()
        )[::2][self._first]

    def by_anchor(self) -> Spans:
        """Merge the adjacent windows around each anchor occurrence into one span, using the anchor as its hash."""
        steps = np.diff(self._first)
        starts_with_anchor = self._short[self._first] == self._anchors
        is_past_anchor = (steps > 1) | ((steps == 1) & starts_with_anchor[:-1])
        first_windows, last_windows = self._groups(
            is_past_anchor | (np.diff(self._anchors) != 0)
        )
        return self._spans(first_windows, last_windows)._replace(
            hashes=self._anchors[first_windows]
        )

    def by_run(self) -> tuple[Spans, np.ndarray]:
        """Group windows into runs and return them with the first anchor of each run.

        Each text is assumed to be an excerpt of shared anchors. Windows that extend beyond its first or last anchor
        may be unique to that text, so they are grouped separately.
        """
        first_anchor, last_anchor = map(self._anchor_places, self._groups(False))
        edge_flags = (self._first < first_anchor) + 2 * (
            self._last > self._short_last[last_anchor]
        )
        is_split_point = self._hash(self._first, self._last) % WINDOWS_PER_RUN == 0
        first_windows, last_windows = self._groups(
            (np.diff(edge_flags) != 0) | (is_split_point & (edge_flags == 0))[1:]
        )
        return self._spans(first_windows, last_windows), self._anchors[first_windows]

    def one_by_one(self) -> tuple[Spans, np.ndarray]:
        """Return the span and anchor of every window."""
        return self._spans(*self._groups(True)), self._anchors

    def _groups(self, breaks: np.ndarray | bool) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's first and last window index, splitting at ``breaks`` and at text boundaries."""
        is_boundary = np.ones(len(self._first) + 1, bool)
        is_boundary[1:-1] = breaks | (np.diff(self._rows[self._first]) != 0)
        return np.flatnonzero(is_boundary[:-1]), np.flatnonzero(is_boundary[1:])

    def _spans(self, first_windows: np.ndarray, last_windows: np.ndarray) -> Spans:
        first = self._first[first_windows]
        last = self._last[last_windows]
        return Spans(
            self._rows[first],
            self._starts[first],
            self._ends[last],
            self._hash(first, last),
        )

    def _anchor_places(self, selected: np.ndarray) -> np.ndarray:
        """For every window, return the word index where the anchor of its text's single ``selected`` window starts."""
        rows = self._rows[self._first[selected]]
        matches = np.flatnonzero(
            self._short == lookup_sorted(rows, self._anchors[selected], self._rows, 0)
        )
        return lookup_sorted(
            rows,
            matches[np.searchsorted(matches, self._first[selected])],
            self._rows[self._first],
            0,
        )


def _word_spans(char_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = (
        np.flatnonzero(
            (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == SIGN)
        )
        + 1
    )
    return (
        boundaries[char_classes[boundaries] != SPACE],
        boundaries[char_classes[boundaries - 1] != SPACE],
    )


def _hash_normalized_words(
    code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and length after ``normalize_text``. Each distinct word is normalized only once."""
    buffers = [
        None,
        pa.py_buffer(code_points.itemsize * counts_to_offsets(lengths)),
        pa.py_buffer(code_points),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), buffers
    ).dictionary_encode()
    distinct = (
        "\n".encode("utf-32-le")
        .join(encoded.dictionary.to_numpy(zero_copy_only=False))
        .decode("utf-32-le")
    )
    normalized = pa.array(normalize_text(distinct).split("\n"))
    codes = encoded.indices.to_numpy()
    return hash_strings(normalized)[codes], pc.utf8_length(normalized).to_numpy()[codes]


def _is_in_removed_span(starts: np.ndarray, *bounds: np.ndarray) -> np.ndarray:
    n_started, n_ended = (
        np.bincount(np.searchsorted(starts, bound), minlength=len(starts) + 1)
        for bound in bounds
    )
    return np.cumsum(n_started - n_ended)[:-1] > 0


def _make_polynomial_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that uses prefix sums to compute the polynomial hash of inclusive word ranges."""
    bases = GOLDEN_RATIO_64, pow(int(GOLDEN_RATIO_64), -1, 2**64)
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64)) for base in bases
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return lambda first, last: mix64(
        (prefix_sums[last + 1] - prefix_sums[first]) * inverses[first]
    ).view(np.int64)


def _include_indentation(starts: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Return a copy of ``starts`` with each line's first word extended back to the start of the line."""
    line_starts = np.flatnonzero(code_points == ord("\n")) + 1
    first_words = np.searchsorted(starts, line_starts)
    starts = starts.copy()
    non_blank_lines = np.flatnonzero(np.diff(first_words))
    starts[first_words[non_blank_lines]] = line_starts[non_blank_lines]
    return starts
