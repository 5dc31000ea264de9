"""Token alignment between two tokenizers, for model distillation or tokenizer transfer.

Both tokenizers encode the same bytes. Given their token-by-byte incidence matrices A and B, ``A @ B.T`` gives the byte
overlap of each token pair. An alignment group ends wherever two tokens end at the same byte offset. The same product
over the token-by-group incidence matrices gives all token pairs within each group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_byte_buffers,
    slice_by_size,
    flatten_lists,
    counts_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    text_slices,
)
from fiscalign.llm.sparse import SparseMatrix
from fiscalign.llm.vocabularies import Vocabulary, load_vocabulary
from fiscalign.sources.scratch import materialize_as_parquet

BYTES_AT_ONCE = 2**15
TOKENS_AT_ONCE = 2**17
# Token id pairs are bit-packed into one integer, leaving the high bits for the row index within the batch.
ID_BITS = 21
ALIGNMENT_SCHEMA = (
    "doc_id long, a_ids array<int>, b_ids array<int>,"
    " a_links array<int>, b_links array<int>, shared_bytes array<smallint>, end_together array<boolean>"
)
GROUP_LINK_SCHEMA = "doc_id long, a_link int, b_link int, a_id int, b_id int"
ALIGNMENT_STATS_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, repeats array<int>"


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Return each row's ``doc_id``, both tokenizations (``a_ids``, ``b_ids``) and links between overlapping tokens.

    Both tokenizers encode the text with a leading space and treat special-token strings as plain text. Links are stored
    in four parallel arrays: the token positions (``a_links``, ``b_links``), their overlap (``shared_bytes``), and
    whether they end at the same offset and so end a group (``end_together``). Texts are never truncated.

    The arrays are empty if the text is null, empty or does not round-trip byte for byte through both tokenizers.
    Duplicate rows and rows with a null id are aligned individually. Empty input produces empty output. Other columns
    are ignored.
    """
    return _map_alignments(docs, a_path, b_path, iter, ALIGNMENT_SCHEMA)


def group_links(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Return the document positions and token ids of every token pair within each ``align_tokens`` group."""
    return _map_alignments(docs, a_path, b_path, _pair_group_tokens, GROUP_LINK_SCHEMA)


def count_links(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Count how often each ``(a_id, b_id)`` pair ends a group. ``is_best`` flags the highest ``n`` per ``b_id``."""
    counts_df = _counts(
        _map_alignments(
            docs, a_path, b_path, _compute_alignment_stats, ALIGNMENT_STATS_SCHEMA
        )
    )
    a_id = F.shiftright("pair", ID_BITS)
    b_id = F.col("pair") % 2**ID_BITS
    return counts_df.select(
        a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), "n", "is_best"
    )


def summarize_alignments(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Summarize each ``align_tokens`` row with token counts, group counts and corpus-wide link frequencies.

    ``n_links`` counts the group-ending links, ``n_best`` counts those flagged ``is_best`` by ``count_links`` (including
    ties), and ``count_sum`` sums their corpus counts. ``groups_sha256`` hashes the ids serialized as
    ``a1,a2|b1;a3|b2,b3``. Rows without tokens get zero counts and an empty digest.
    """
    stats_df = materialize_as_parquet(
        _map_alignments(
            docs, a_path, b_path, _compute_alignment_stats, ALIGNMENT_STATS_SCHEMA
        )
    )
    # Safe to collect: when two tokens end at the same offset, one is a suffix of the other, so the number of distinct
    # pairs is roughly bounded by the byte size of the two vocabularies, regardless of corpus size.
    pair_counts = _counts(stats_df).toArrow().sort_by("pair")
    pair_keys, counts, is_best = (column.to_numpy() for column in pair_counts.columns)

    def score_chunk(pairs: pa.Array, frequencies: pa.Array) -> pa.Array:
        (pairs, offsets), (frequencies, _) = flatten_lists(pairs), flatten_lists(
            frequencies
        )
        idx = np.searchsorted(pair_keys, pairs)
        sums = [
            np.diff(counts_to_offsets(frequencies * weight)[offsets])
            for weight in (1, is_best[idx], counts[idx])
        ]
        return pa.StructArray.from_arrays(sums, ["n_links", "n_best", "count_sum"])

    def score_batch(pairs: pa.Array, frequencies: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_chunk(pairs[chunk], frequencies[chunk])
                for chunk in _list_slices(pairs)
            ]
        )

    sums = F.arrow_udf(
        score_batch, "n_links long, n_best long, count_sum long"
    ).asNondeterministic()("pairs", "repeats")
    return stats_df.withColumn("sums", sums).select(
        "doc_id", "n_a", "n_b", "n_groups", "sums.*", "groups_sha256"
    )


def _map_alignments(
    docs: DataFrame, a_path: str, b_path: str, transform: Callable, schema: str
) -> DataFrame:
    """Align the texts and apply ``transform`` in the same task, since alignment batches are 10x the input size."""
    a = load_vocabulary(a_path)
    b = load_vocabulary(b_path)
    if max(len(a.spellings), len(b.spellings)) > 2**ID_BITS:
        raise ValueError(f"a vocabulary may have {2**ID_BITS} ids at most")
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        lambda batches: transform(_align_batches(a, b, batches)), schema
    )


def _align_batches(
    a: Vocabulary, b: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        texts = rows["text"].fill_null("").cast(pa.string())
        (a_ids, a_is_lossless), (b_ids, b_is_lossless) = _encode(a, texts), _encode(
            b, texts
        )
        is_alignable = pc.and_(
            pc.and_(a_is_lossless, b_is_lossless), pc.not_equal(texts, "")
        )
        a_ids, b_ids = (
            pc.if_else(is_alignable, ids, pa.scalar([], ids.type))
            for ids in (a_ids, b_ids)
        )
        for chunk in _list_slices(a_ids):
            id_columns = {
                "doc_id": rows["doc_id"][chunk],
                "a_ids": a_ids[chunk],
                "b_ids": b_ids[chunk],
            }
            yield pa.record_batch(
                id_columns | _links(*_edges(a, a_ids[chunk]), *_edges(b, b_ids[chunk]))
            )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Encode each text with a leading space. Return the token ids and whether they round-trip exactly."""
    prefixed = pc.binary_join_element_wise("", texts, " ")
    ids = vocabulary.encode(texts if vocabulary.adds_space else prefixed)
    decoded, byte_offsets = get_byte_buffers(vocabulary.spellings.take(ids.values))
    return ids, pc.equal(
        to_binary_array(decoded, byte_offsets[ids.offsets.to_numpy()]),
        prefixed.cast(pa.binary()),
    )


def _edges(vocabulary: Vocabulary, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's byte offset and each text's token offset within the concatenated texts."""
    token_ids, offsets = flatten_lists(ids)
    return (
        counts_to_offsets(pc.binary_length(vocabulary.spellings).to_numpy()[token_ids]),
        offsets,
    )


def _links(
    a_bounds: np.ndarray,
    a_offsets: np.ndarray,
    b_bounds: np.ndarray,
    b_offsets: np.ndarray,
) -> dict:
    """Build the link columns, multiplying one block of A's rows at a time to limit memory use on long texts."""
    blocks = [np.empty((3, 0), np.int64)]
    for chunk in slice_by_size(np.diff(a_bounds), BYTES_AT_ONCE):
        start_byte = a_bounds[chunk.start]
        end_byte = a_bounds[chunk.stop]
        b_start = np.searchsorted(b_bounds, start_byte, "right") - 1
        b_end = np.searchsorted(b_bounds, end_byte)
        a_incidence = SparseMatrix.incidence(
            a_bounds[chunk.start : chunk.stop + 1] - start_byte
        )
        b_incidence = SparseMatrix.incidence(
            b_bounds[b_start : b_end + 1].clip(start_byte, end_byte) - start_byte
        )
        overlap = a_incidence @ b_incidence.transposed()
        blocks.append(
            [overlap.rows + chunk.start, overlap.columns + b_start, overlap.values]
        )
    a_idx, b_idx, n_bytes = np.concatenate(blocks, axis=1)
    link_offsets = np.searchsorted(a_idx, a_offsets)
    fields = {
        "a_links": (a_idx - np.repeat(a_offsets[:-1], np.diff(link_offsets))).astype(
            np.int32
        ),
        "b_links": (b_idx - np.repeat(b_offsets[:-1], np.diff(link_offsets))).astype(
            np.int32
        ),
        "shared_bytes": n_bytes.astype(np.int16),
        "end_together": a_bounds[a_idx + 1] == b_bounds[b_idx + 1],
    }
    return {
        name: to_list_array(values, link_offsets) for name, values in fields.items()
    }


@dataclass(frozen=True)
class _AlignmentSide:
    """One tokenizer's flattened token ids, with text boundaries in ``offsets`` and group boundaries in ``edges``."""

    ids: np.ndarray
    offsets: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, side: str) -> _AlignmentSide:
        (ids, offsets), (positions, link_offsets) = flatten_lists(
            rows[f"{side}_ids"]
        ), flatten_lists(rows[f"{side}_links"])
        ends = 1 + positions + np.repeat(offsets[:-1], np.diff(link_offsets))
        return cls(
            ids, offsets, np.append(0, ends[flatten_lists(rows["end_together"])[0]])
        )


def _iter_alignment_sides(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, _AlignmentSide, _AlignmentSide]]:
    return (
        (rows["doc_id"], _AlignmentSide.of(rows, "a"), _AlignmentSide.of(rows, "b"))
        for rows in batches
    )


def _list_slices(lists: pa.Array) -> list[slice]:
    return slice_by_size(pc.list_value_length(lists).to_numpy() + 1, TOKENS_AT_ONCE)


def _pair_group_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, a, b in _iter_alignment_sides(batches):
        a_to_group = SparseMatrix.incidence(a.edges).transposed()
        group_to_b = SparseMatrix.incidence(b.edges)
        token_to_doc = offsets_to_segment_ids(a.offsets)
        for chunk in slice_by_size(
            np.diff(b.edges)[a_to_group.columns], TOKENS_AT_ONCE
        ):
            pairs = a_to_group[chunk] @ group_to_b
            a_idx = pairs.rows + chunk.start
            b_idx = pairs.columns
            doc_idx = token_to_doc[a_idx]
            positions = (a_idx - a.offsets[doc_idx]).astype(np.int32), (
                b_idx - b.offsets[doc_idx]
            ).astype(np.int32)
            columns = [doc_ids.take(doc_idx), *positions, a.ids[a_idx], b.ids[b_idx]]
            yield pa.record_batch(
                columns, ["doc_id", "a_link", "b_link", "a_id", "b_id"]
            )


def _compute_alignment_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each row's sizes, digest, distinct group-ending id ``pairs`` and their frequencies (``repeats``)."""
    labels = _build_id_labels(0)
    for doc_ids, a, b in _iter_alignment_sides(batches):
        if len(labels) <= 3 * (
            max_id := int(max(a.ids.max(initial=0), b.ids.max(initial=0)))
        ):
            labels = _build_id_labels(2 ** max_id.bit_length())
        group_offsets = np.searchsorted(a.edges, a.offsets)
        key_prefixes = (
            offsets_to_segment_ids(group_offsets).astype(np.int64) << ID_BITS
            | a.ids[a.edges[1:] - 1]
        )
        keys = np.sort(key_prefixes << ID_BITS | b.ids[b.edges[1:] - 1])
        runs = run_offsets(keys)
        doc_idx, pairs = np.divmod(keys[runs[:-1]], 4**ID_BITS)
        offsets = np.searchsorted(doc_idx, np.arange(len(group_offsets)))
        sizes = {
            "doc_id": doc_ids,
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": np.diff(group_offsets),
        }
        lists = {
            "pairs": to_list_array(pairs, offsets),
            "repeats": to_list_array(np.diff(runs).astype(np.int32), offsets),
        }
        yield pa.record_batch(
            sizes | {"groups_sha256": _compute_group_digests(a, b, labels)} | lists
        )


def _build_id_labels(n_ids: int) -> pa.Array:
    """Build three labels per id: ``id,`` (mid-list), ``id|`` (a group's last A token) and ``id;`` (last B token)."""
    id_strings = pa.array(np.arange(n_ids).repeat(3)).cast(pa.string())
    return pc.binary_join_element_wise(
        id_strings, pa.array([",", "|", ";"]).take(np.arange(3 * n_ids) % 3), ""
    )


def _compute_group_digests(
    a: _AlignmentSide, b: _AlignmentSide, labels: pa.Array
) -> pa.Array:
    label_idx = np.empty(len(a.ids) + len(b.ids), np.int32)
    label_idx[np.arange(len(a.ids)) + np.repeat(b.edges[:-1], np.diff(a.edges))] = (
        3 * a.ids
    )
    label_idx[np.arange(len(b.ids)) + np.repeat(a.edges[1:], np.diff(b.edges))] = (
        3 * b.ids
    )
    label_idx[a.edges[1:] + b.edges[:-1] - 1] += 1
    label_idx[a.edges[1:] + b.edges[1:] - 1] += 2
    buffer, byte_offsets = get_byte_buffers(labels.take(label_idx))
    payloads = (
        buffer[start:end]
        for start, end in pairwise(byte_offsets[a.offsets + b.offsets].tolist())
    )
    return pa.array(
        [
            hashlib.sha256(payload[:-1]).hexdigest() if len(payload) else ""
            for payload in payloads
        ]
    )


def _counts(stats_df: DataFrame) -> DataFrame:
    links_df = stats_df.select(F.inline(F.arrays_zip("pairs", "repeats")))
    counts_df = links_df.groupBy(F.col("pairs").alias("pair")).agg(
        F.sum("repeats").alias("n")
    )
    return counts_df.withColumn(
        "is_best",
        F.col("n") == F.max("n").over(Window.partitionBy(F.col("pair") % 2**ID_BITS)),
    )
