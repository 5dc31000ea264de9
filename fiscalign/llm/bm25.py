"""BM25 over token ids: per-document term frequencies and a per-shard inverted index."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fiscalign.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1 = 1.2
B = 0.75
# Terms in more than this fraction of a shard's documents are stored as dense rows, which are faster to sum.
COMMON_TERM_FRACTION = 0.025
SCORES_PER_BATCH = 2**20
GROUPS_PER_RESULT = 8
ROWS_PER_BATCH = 64
ONES = np.ones(ROWS_PER_BATCH, np.float32)


@dataclass(frozen=True)
class TermFrequencies:
    """Each document's distinct ``terms`` and their frequencies (``repeats``), delimited by ``offsets``."""

    terms: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_ids(cls, ids: np.ndarray, offsets: np.ndarray) -> TermFrequencies:
        sorted_ids = ids.copy()
        is_boundary = np.ones(len(ids) + 1, bool)
        for start, end in pairwise(offsets.tolist()):
            # NumPy's stable sort uses radix sort for 16-bit ids.
            sorted_ids[start:end].sort(kind="stable")
        is_boundary[1:-1] = sorted_ids[1:] != sorted_ids[:-1]
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        return cls(
            sorted_ids[run_offsets[:-1]],
            np.diff(run_offsets).astype("<u4"),
            np.searchsorted(run_offsets, offsets),
        )

    def take(self, doc_indices: np.ndarray) -> TermFrequencies:
        counts = np.diff(self.offsets)[doc_indices]
        postings = concat_ranges(self.offsets[doc_indices], counts)
        return TermFrequencies(
            self.terms.take(postings),
            self.repeats.take(postings),
            counts_to_offsets(counts),
        )

    def columns(self) -> dict[str, pa.Array]:
        return {
            "terms": to_binary_array(self.terms, self.offsets),
            "repeats": to_binary_array(self.repeats, self.offsets),
        }

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(counts_to_offsets(self.repeats)[self.offsets])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, doc_slice: slice) -> TermFrequencies:
        offsets = self.offsets[doc_slice.start : doc_slice.stop + 1]
        return TermFrequencies(
            self.terms[offsets[0] : offsets[-1]],
            self.repeats[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )


@dataclass(frozen=True)
class CorpusStats:
    """Values shared by all shards: the token id dtype, inverse document frequencies and mean document length."""

    id_type: np.dtype
    idf: np.ndarray
    mean_length: float

    def bags(self, batch: pa.RecordBatch) -> TermFrequencies:
        """Deserialize the output of ``TermFrequencies.columns``. ``repeats`` may be null for queries."""
        terms, offsets = get_byte_buffers(batch["terms"])
        frequencies, _ = get_byte_buffers(batch["repeats"].fill_null(b""))
        return TermFrequencies(
            terms.view(self.id_type),
            frequencies.view("<u4"),
            offsets // self.id_type.itemsize,
        )

    def weights(self, term_freqs: TermFrequencies) -> np.ndarray:
        """Compute the BM25 weight of each term in each document."""
        length_norm = (K1 * (1 - B + B * term_freqs.lengths / self.mean_length)).astype(
            np.float32
        )
        tf = term_freqs.repeats.astype(np.float32)
        return (
            self.idf.take(term_freqs.terms)
            * tf
            * (K1 + 1)
            / (tf + np.repeat(length_norm, np.diff(term_freqs.offsets)))
        )


class InvertedIndex:
    """Maps each term to the documents in a shard that contain it and its BM25 weight in each."""

    def __init__(self, term_freqs: TermFrequencies, corpus_stats: CorpusStats):
        doc_indices = offsets_to_segment_ids(term_freqs.offsets)
        weights = corpus_stats.weights(term_freqs)
        doc_freqs = np.bincount(term_freqs.terms, minlength=len(corpus_stats.idf))
        is_common = doc_freqs > COMMON_TERM_FRACTION * len(term_freqs)
        self._row_of = np.where(is_common, np.cumsum(is_common), 0)
        self._full_rows = np.zeros((1 + is_common.sum(), len(term_freqs)), np.float32)
        row_indices = self._row_of.take(term_freqs.terms)
        self._full_rows.reshape(-1)[
            row_indices * len(term_freqs) + doc_indices
        ] = weights
        self._full_rows[0] = 0
        rare_indices = np.flatnonzero(row_indices == 0)
        rare_indices = rare_indices[
            np.argsort(term_freqs.terms[rare_indices], kind="stable")
        ]
        self._counts = doc_freqs * ~is_common
        self._docs = doc_indices[rare_indices].astype(np.intp)
        self._weights = weights[rare_indices]
        self._firsts = counts_to_offsets(self._counts)

    def scores(self, queries: TermFrequencies) -> np.ndarray:
        """Compute the query-by-document BM25 score matrix, counting each distinct query term once."""
        row_indices = self._row_of.take(queries.terms)
        n_terms = np.diff(queries.offsets)
        query_matrix = np.zeros((len(queries), len(self._full_rows)), np.float32)
        query_matrix.reshape(-1)[
            np.repeat(np.arange(len(queries)) * len(self._full_rows), n_terms)
            + row_indices
        ] = 1
        scores = query_matrix @ self._full_rows
        rare_indices = np.flatnonzero(row_indices == 0)
        counts = self._counts.take(queries.terms[rare_indices])
        postings = concat_ranges(self._firsts.take(queries.terms[rare_indices]), counts)
        n_postings = np.diff(
            counts_to_offsets(counts)[np.searchsorted(rare_indices, queries.offsets)]
        )
        flat_indices = np.repeat(
            np.arange(len(queries)) * scores.shape[1], n_postings
        ) + self._docs.take(postings)
        np.add.at(scores.reshape(-1), flat_indices, self._weights.take(postings))
        return scores

    def scores_of(self, terms: np.ndarray) -> np.ndarray:
        """Compute ``scores`` for a single query. Dense rows are summed in small batches to stay in the CPU cache."""
        row_indices = self._row_of.take(terms)
        scores = np.zeros(self._full_rows.shape[1], np.float32)
        rare_terms = terms[row_indices == 0]
        row_indices = row_indices[row_indices > 0]
        for start in range(0, len(row_indices), ROWS_PER_BATCH):
            dense_rows = self._full_rows.take(
                row_indices[start : start + ROWS_PER_BATCH], axis=0
            )
            scores += ONES[: len(dense_rows)] @ dense_rows
        postings = concat_ranges(
            self._firsts.take(rare_terms), self._counts.take(rare_terms)
        )
        np.add.at(scores, self._docs.take(postings), self._weights.take(postings))
        return scores

    def best(
        self, queries: TermFrequencies, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, document, score) arrays of each query's top ``k`` positive scores. Earlier documents win ties."""
        n_docs, results = self._full_rows.shape[1], []
        batch_size = max(SCORES_PER_BATCH // max(self._full_rows.shape), 1)
        for start in range(0, len(queries), batch_size):
            scores = self.scores(queries[start : start + batch_size])
            thresholds = np.maximum(
                _top_k_lower_bound(scores, min(k, n_docs)), np.finfo(np.float32).tiny
            )
            query_indices, doc_indices = np.divmod(
                np.flatnonzero(scores >= thresholds[:, None]), n_docs
            )
            order = np.lexsort([-scores[query_indices, doc_indices], query_indices])
            top_k = order[
                np.arange(len(order)) - np.searchsorted(query_indices, query_indices)
                < k
            ]
            results.append(
                (
                    query_indices[top_k] + start,
                    doc_indices[top_k],
                    scores[query_indices[top_k], doc_indices[top_k]],
                )
            )
        return tuple(map(np.concatenate, zip(*results, strict=True)))


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's k-th largest score: the k-th largest maximum of disjoint groups."""
    n_groups = min(GROUPS_PER_RESULT * k, scores.shape[1])
    grouped = scores[:, scores.shape[1] % n_groups :].reshape(len(scores), -1, n_groups)
    return np.partition(grouped.max(axis=1), -k, axis=1)[:, -k]
