"""Parity sketches of shingle sets, used to bound Jaccard similarity.

Each shingle flips one bit of a set's sketch. Shared shingles flip the same bits, so the Hamming distance between two
sketches is a lower bound on the size of the sets' symmetric difference, even after folding them into fewer bits. The
full sketch is 2**64 bits wide and never materialized: each block is represented by the XOR of its set bits' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fiscalign.llm.arrays import (
    EncodedWords,
    hash_ngrams,
    hash_strings,
    mix64,
    run_offsets,
    text_slices,
)

MIN_BAND = 6
FOLDED_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts are similar if their sets of ``words``-word shingles have a Jaccard index of at least ``threshold``."""

    threshold: Fraction
    words: int

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes. A text below the shingle size forms a single shingle."""
        for chunk in text_slices(texts):
            words = EncodedWords.of(pc.ascii_lower(texts[chunk]))
            hashes = hash_strings(words.vocabulary)[words.codes]
            shingles = hash_ngrams(hashes, self.words)
            for start, end in pairwise(words.offsets.tolist()):
                if end - start >= self.words:
                    sorted_shingles = np.sort(shingles[start : end - self.words + 1])
                    yield sorted_shingles[run_offsets(sorted_shingles)[:-1]]
                else:
                    yield hash_ngrams(hashes[start:end], max(end - start, 1))

    def bands(self, size: int) -> range:
        """Return the size bands covering a set and any smaller set that could be similar to it.

        Band ``b`` splits a sketch into ``2**b`` blocks, two to four times as many as can differ. That is enough to skip
        common blocks, yet few enough that each selected block holds several shingles and rarely matches by chance.
        """
        min_band, max_band = (
            self._differing(n).bit_length() + 1
            for n in (self._smallest_partner(size), size)
        )
        return range(max(min_band, MIN_BAND), max(max_band, MIN_BAND) + 1)

    def blocks_offered(self, size: int) -> int:
        """Return how many leading blocks to use as join keys: the maximum that can differ, plus a quarter."""
        return self._differing(size) + self._differing(size) // 4 + 1

    def blocks_agreeing(self, size: int) -> int:
        """Return the minimum number of join keys that a set shares with any similar set."""
        return self._differing(self._smallest_partner(size)) // 4 + 1

    def allows(
        self, difference: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets with this symmetric difference and combined size meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return difference * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def links(
        self, sets: list[np.ndarray], groups: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the indices and intersection size of each pair of similar sets in different ``groups``.

        The caller may merge groups during iteration to skip the remaining pairs within them.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = _fold_sketches(sets)
        for i in range(len(sets) - 1):
            candidates = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
            distance = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            for j in candidates[
                self.allows(distance, sizes[i] + sizes[candidates])
            ].tolist():
                if groups[j] != groups[i]:
                    merged = np.sort(np.concatenate([sets[i], sets[j]]), kind="stable")
                    n_shared = np.count_nonzero(merged[1:] == merged[:-1])
                    if self.allows(len(merged) - 2 * n_shared, len(merged)):
                        yield i, j, n_shared

    def _differing(self, size: int) -> int:
        """Return the maximum number of shingles, and hence blocks, by which a set can differ from a similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _smallest_partner(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)


def block_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """Split the sketch into ``2**band`` blocks and return the sorted keys of the non-empty ones.

    Denser blocks sort first, since they are the least likely to match between unrelated texts.
    """
    block_offsets = run_offsets(shingles >> np.uint64(64 - band))
    parities = np.bitwise_xor.reduceat(
        mix64(shingles + np.uint64(band)), block_offsets[:-1]
    )
    sparsity = 4 - np.minimum(block_offsets[1:] - block_offsets[:-1], 4)
    return np.sort(sparsity << 61 | (parities >> np.uint64(3)).view(np.int64))


def _fold_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Build sketches XOR-folded to a common width, with one row of 64-bit words per set."""
    width = max(64, FOLDED_BITS_PER_SHINGLE << max(map(len, sets)).bit_length())
    sketches = np.zeros((len(sets), width // 64), np.uint64)
    for sketch, shingles in zip(sketches, sets, strict=True):
        word, bit = np.divmod(shingles % np.uint64(width), np.uint64(64))
        np.bitwise_xor.at(sketch, word, np.uint64(1) << bit)
    return sketches
