"""A piece table: text stored as descriptors over immutable buffers, allowing zero-copy splitting and reordering."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple


class PieceDescriptor(NamedTuple):
    """The byte range ``[start, end)`` of the buffer at index ``buffer``."""

    buffer: int
    start: int
    end: int


@dataclass(frozen=True)
class PieceTable:
    buffers: tuple[memoryview, ...]
    descriptors: tuple[PieceDescriptor, ...]

    @classmethod
    def of(cls, *buffers: bytes | memoryview) -> PieceTable:
        """Create a table that concatenates ``buffers``, with one descriptor per buffer."""
        views = tuple(memoryview(buffer).toreadonly() for buffer in buffers)
        return cls(
            views,
            tuple(
                PieceDescriptor(index, 0, len(view)) for index, view in enumerate(views)
            ),
        )

    def split(self, index: int, offsets: Sequence[int]) -> PieceTable:
        """Return the same text with piece ``index`` split at ascending relative ``offsets``. Parts may be empty."""
        buffer, start, end = self.descriptors[index]
        parts = (
            PieceDescriptor(buffer, *span)
            for span in pairwise([start, *(start + offset for offset in offsets), end])
        )
        return PieceTable(
            self.buffers,
            (*self.descriptors[:index], *parts, *self.descriptors[index + 1 :]),
        )

    def arranged(self, order: Sequence[int]) -> PieceTable:
        """Return a table with the descriptors at the given indices, in that order."""
        return PieceTable(
            self.buffers, tuple(self.descriptors[index] for index in order)
        )

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for piece in self._pieces():
            digest.update(piece)
        return digest.hexdigest()

    def __bytes__(self) -> bytes:
        return b"".join(self._pieces())

    def _pieces(self) -> Iterator[memoryview]:
        return (
            self.buffers[buffer][start:end] for buffer, start, end in self.descriptors
        )


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of the permutation ``order``."""
    return sorted(range(len(order)), key=order.__getitem__)
