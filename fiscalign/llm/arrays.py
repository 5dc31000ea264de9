"""Array helpers for code that runs inside tasks.

Many texts are laid end to end in one array. ``offsets`` says where each begins, and has one more entry for the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class EncodedWords:
    """The running words of several texts, each as its position in ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split at ASCII white space. A null text has no words."""
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = pieces.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = pieces.offsets.to_numpy()
        blanks = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, blanks),
            offsets - np.searchsorted(blanks, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """The mean of one value per running word, for each text; 0 for a text without words."""
        return segment_sums(values, self.offsets) / np.maximum(self.counts, 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive hashes."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.full(count, length, np.uint64)
    for shift in range(length):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + count]
    return mix64(combined)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the segment that holds it."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.uint32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, …`` for each start, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def overlap_offsets(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """For spans in order of row and start, the offsets of the groups that overlap, directly or through others."""
    shift = rows.astype(np.int64) * (ends.max(initial=0) + 1)
    is_edge = np.ones(len(rows) + 1, bool)
    is_edge[1:-1] = (shift + starts)[1:] >= np.maximum.accumulate(shift + ends)[:-1]
    return np.flatnonzero(is_edge)


def merge_overlapping_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans in order, with those of one row that overlap joined."""
    order = np.lexsort([starts, rows])
    firsts = overlap_offsets(rows[order], starts[order], ends[order])[:-1]
    return (
        rows[order[firsts]],
        starts[order[firsts]],
        np.maximum.reduceat(ends[order], firsts),
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=np.float64)
    return sums


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float
) -> np.ndarray:
    """The value of each wanted key, by binary search in the sorted ``keys``."""
    if not len(keys):
        return np.full(len(wanted), missing, values.dtype)
    slots = np.searchsorted(keys[:-1], wanted)
    return np.where(keys[slots] == wanted, values[slots], missing)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most, not counting each slice's last element."""
    return [
        slice(*ends)
        for ends in pairwise(
            run_offsets(counts_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def text_slices(texts: pa.Array, limit: int = 2 * 2**20) -> list[slice]:
    """Slices of about ``limit`` bytes, which bound the working memory of a task. No text is cut."""
    # A worker outlives its tasks, and Arrow would keep what the hungriest of them once took.
    pa.default_memory_pool().release_unused()
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and the offsets of lists that are not null."""
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each segment, without a copy."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the offsets of texts that are not null, without a copy."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        if len(texts)
        else counts_to_offsets([])
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_utf8_start_byte(raw: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 is the first of its character."""
    return raw & 0xC0 != 0x80


def decode_code_points(raw: np.ndarray) -> np.ndarray:
    return np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), "<u4")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
