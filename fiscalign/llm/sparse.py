"""Compressed sparse row (CSR) matrices, with only the operations that token alignment needs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fiscalign.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)


@dataclass(frozen=True)
class SparseMatrix:
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``, sorted by column."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(cls, offsets: np.ndarray) -> SparseMatrix:
        """Build a matrix whose row ``i`` has ones in columns ``offsets[i]:offsets[i + 1]``. Offsets must start at 0."""
        return cls(
            offsets,
            np.arange(offsets[-1]),
            np.ones(offsets[-1], np.int32),
            int(offsets[-1]),
        )

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return offsets_to_segment_ids(self.offsets).astype(np.int64)

    def transposed(self) -> SparseMatrix:
        order = np.argsort(self.columns, kind="stable")
        offsets = counts_to_offsets(np.bincount(self.columns, minlength=self.width))
        return SparseMatrix(
            offsets, self.rows[order], self.values[order], len(self.offsets) - 1
        )

    def __getitem__(self, rows: slice) -> SparseMatrix:
        offsets = self.offsets[rows.start : rows.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseMatrix(
            offsets - offsets[0],
            self.columns[entries],
            self.values[entries],
            self.width,
        )

    def __matmul__(self, other: SparseMatrix) -> SparseMatrix:
        """Multiply using Gustavson's algorithm: each output row is a weighted sum of rows of ``other``.

        All rows are accumulated at once with a stable sort of their terms, which takes one pass on presorted input.
        """
        counts = np.diff(other.offsets)[self.columns]
        other_idx = concat_ranges(other.offsets[self.columns], counts)
        row_starts = np.arange(len(self.offsets)) * other.width
        flat_idx = (
            np.repeat(row_starts[:-1], np.diff(counts_to_offsets(counts)[self.offsets]))
            + other.columns[other_idx]
        )
        order = np.argsort(flat_idx, kind="stable")
        flat_idx = flat_idx[order]
        terms = (np.repeat(self.values, counts) * other.values[other_idx])[order]
        run_starts = run_offsets(flat_idx)[:-1]
        flat_idx = flat_idx[run_starts]
        sums = np.add.reduceat(terms, run_starts)
        return SparseMatrix(
            np.searchsorted(flat_idx, row_starts),
            flat_idx % max(other.width, 1),
            sums,
            other.width,
        )
