"""Top-k BM25 neighbour search for seed documents, using a sharded index over the whole corpus.

Every document is indexed and assigned to a cell by topic and length. Each cell is split into shards of bounded size.
A seed probes all shards of its own cell and of the cells with the highest estimated top score, based on the mean and
variance of their weights for the seed's terms. The number of cells to probe is calibrated per corpus by first scoring
a sample of seeds against every document.

Cells are distributed over a few partitions (*lanes*) per cluster core. Each document is shuffled once, and each seed
once per partition it probes, regardless of the number of shards in that partition. Each task scores seeds against
shards in bounded batches, so the shuffle size scales with the corpus rather than with the number of comparisons.
"""

from __future__ import annotations

import logging
import math
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    mix64,
    offsets_to_segment_ids,
    run_offsets,
    text_slices,
)
from fiscalign.llm.bm25 import TermFrequencies, InvertedIndex, CorpusStats

log = logging.getLogger(__name__)

# Topics are fitted on SAMPLE_DOCS documents, using the PROFILE_TERMS terms with the highest document frequency.
SAMPLE_DOCS = 2000
PROFILE_TERMS = 4096
NUM_TOPICS = 8
TOPIC_ITERATIONS = 6
LENGTH_BUCKETS_PER_DOUBLING = 4
NUM_LENGTH_BUCKETS = 32 * LENGTH_BUCKETS_PER_DOUBLING
# The maximum of many thousands of scores is about this many standard deviations above their mean.
STDDEV_MULTIPLIER = 4
# Recall on the calibration seeds must exceed the target by RECALL_SAFETY_MARGIN standard errors.
CALIBRATION_SEEDS = 500
RECALL_SAFETY_MARGIN = 3
ROWS_PER_BATCH = 1024
CALIBRATION_ROWS_PER_BATCH = 4096
TERM_BYTES_PER_BATCH = 2**20
PARTITIONS_PER_CORE = 3
# Cells with at most this many postings stay in one partition, so that scores of duplicate texts round identically.
MAX_UNSPLIT_CELL_POSTINGS = 2**17
# Seeds are not indexed, so a task can hold more seed postings than shard postings.
SEED_POSTINGS_PER_SHARD_POSTING = 4
# Sentinel cell id for seeds. It exceeds every real cell id, so seeds sort last within a partition.
SEED_CELL = NUM_TOPICS * NUM_LENGTH_BUCKETS
CELL_SUMS_SCHEMA = "cell long, sums binary"
ROUTED_SCHEMA = (
    "lane int, cell int, key long, terms binary, repeats binary, visits binary"
)


def compute_corpus_stats(
    docs: DataFrame, id_type: np.dtype, n_terms: int
) -> CorpusStats:
    """Compute BM25 statistics over ``docs``, which must have ``n_tokens`` and the ``TermFrequencies`` columns."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            np.bincount(
                get_byte_buffers(rows["terms"])[0].view(id_type), minlength=n_terms
            )
            for rows in _parts(batches)
        )
        doc_freqs = sum(counts, np.zeros(n_terms, np.int64))
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    # Collects at most one row per vocabulary token.
    term_counts = (
        docs.select("terms")
        .mapInArrow(count_doc_freqs, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    doc_freqs = np.bincount(
        *(column.to_numpy() for column in term_counts.columns), n_terms
    )
    n_docs, mean_length = docs.agg(F.count("*"), F.avg("n_tokens")).first()
    return CorpusStats(
        id_type,
        np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32),
        mean_length or 1,
    )


def find_bm25_neighbours(
    docs: DataFrame, weighting: CorpusStats, k: int, recall: float, shard_postings: int
) -> DataFrame:
    """Return the top ``k`` non-seed documents per ``is_seed`` document as ``seed``, ``key``, ``score`` and ``rank``.

    ``docs`` must have the ``TermFrequencies`` columns and a uniformly distributed numeric ``key``, which breaks ties.
    ``recall`` is the minimum fraction of true neighbours to find; 1 searches every shard. Documents that share no term
    with a seed are never returned as its neighbours.
    """
    docs = docs.select("key", "is_seed", "terms", "repeats")
    sample = _collect_smallest_key_rows(docs, SAMPLE_DOCS)
    calibration_seeds = _collect_smallest_key_rows(
        docs.where("is_seed"), CALIBRATION_SEEDS
    )
    if not len(calibration_seeds):
        return docs.sparkSession.createDataFrame(
            [], "seed long, key long, score float, rank int"
        )
    cells = _CellIndex.fit(weighting.bags(sample), weighting).measured(docs)
    cells = replace(
        cells,
        n_visited=(
            len(cells.filled)
            if recall >= 1
            else _estimate_probe_count(docs, cells, calibration_seeds, k, recall)
        ),
    )
    log.info("each seed searches %d of %d cells", cells.n_visited, len(cells.filled))

    probed_cells = cells.preferences(weighting.bags(calibration_seeds))[
        :, : cells.n_visited
    ]
    probe_counts = np.bincount(probed_cells.ravel(), minlength=len(cells.filled))
    # Indexing cost scales with a cell's postings; search cost scales with its postings times its probe count.
    costs = cells.postings * (
        1 + probe_counts / np.average(probe_counts, weights=cells.postings)
    )
    n_partitions = (
        PARTITIONS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    )
    route = partial(
        _route_to_partitions,
        cells,
        np.append(0, costs.cumsum()) / costs.sum() * n_partitions,
        n_partitions,
    )
    # Preserve the order of the seeds, because it affects how their scores are rounded.
    sort_cols = "cell", F.when(F.col("cell") != SEED_CELL, F.col("key"))
    partitioned = (
        docs.mapInArrow(route, ROUTED_SCHEMA)
        .repartitionById(n_partitions, "lane")
        .sortWithinPartitions(*sort_cols)
    )
    search = partial(_search_partition, weighting, k, shard_postings)
    return _top_k_per_seed(
        partitioned.mapInArrow(search, "seed long, key long, score float"), k
    )


@dataclass(frozen=True)
class _CellIndex:
    """Assigns documents to cells. ``measured`` adds sizes and weight statistics for the non-empty (``filled``) cells."""

    weighting: CorpusStats
    column_of: np.ndarray
    topics: np.ndarray | None = None
    filled: np.ndarray | None = None
    postings: np.ndarray | None = None
    means: np.ndarray | None = None
    variances: np.ndarray | None = None
    seed_postings: int = 0
    n_visited: int = 0

    @classmethod
    def fit(cls, sample: TermFrequencies, weighting: CorpusStats) -> _CellIndex:
        """Fit the topic centroids with spherical k-means."""
        doc_freqs = np.bincount(sample.terms, minlength=len(weighting.idf))
        top_terms = np.argsort(-doc_freqs, kind="stable")[
            : min(PROFILE_TERMS, np.count_nonzero(doc_freqs))
        ]
        cells = cls(weighting, np.full(len(doc_freqs), len(top_terms)))
        cells.column_of[top_terms] = np.arange(len(top_terms))
        vectors = _l2_normalize(cells.vectors(sample, weighting.weights(sample)))
        centroids = vectors[:NUM_TOPICS]
        for _ in range(TOPIC_ITERATIONS):
            centroids = _l2_normalize(
                np.eye(len(centroids), dtype=np.float32)[
                    (vectors @ centroids.T).argmax(1)
                ].T
                @ vectors
            )
        return replace(cells, topics=centroids)

    def measured(self, docs: DataFrame) -> _CellIndex:
        partial_sums = docs.where("NOT is_seed").mapInArrow(
            self._sums, CELL_SUMS_SCHEMA
        )
        # Collects one row per cell, regardless of corpus size.
        totals = _to_record_batch(
            partial_sums.repartition("cell")
            .mapInArrow(self._totals, CELL_SUMS_SCHEMA)
            .toArrow()
            .sort_by("cell")
        )
        sums = self._table(totals)
        means, mean_squares = (
            half[:, :-1]
            for half in np.hsplit((sums[:, 2:] / sums[:, :1]).astype(np.float32), 2)
        )
        seed_bytes = (
            docs.where("is_seed").agg(F.sum(F.octet_length("terms"))).first()[0]
        )
        sizes = {
            "postings": sums[:, 1].copy(),
            "seed_postings": seed_bytes // self.weighting.id_type.itemsize,
        }
        variances = np.maximum(mean_squares - means**2, 0).T.copy()
        return replace(
            self,
            filled=totals["cell"].to_numpy(),
            means=means.T.copy(),
            variances=variances,
            **sizes,
        )

    def vectors(
        self, term_freqs: TermFrequencies, values: np.ndarray | int
    ) -> np.ndarray:
        vectors = np.zeros((len(term_freqs), self.column_of.max() + 1), np.float32)
        vectors[
            offsets_to_segment_ids(term_freqs.offsets),
            self.column_of.take(term_freqs.terms),
        ] = values
        return vectors[:, :-1]

    def place(self, term_freqs: TermFrequencies) -> np.ndarray:
        """Return each document's cell id."""
        columns = self.column_of.take(term_freqs.terms)
        weights = self.weighting.weights(term_freqs)
        centroids = np.pad(self.topics, [(0, 0), (0, 1)])
        topic = np.argmax(
            [
                np.add.reduceat(
                    centroid.take(columns) * weights, term_freqs.offsets[:-1]
                )
                for centroid in centroids
            ],
            axis=0,
        )
        return topic * NUM_LENGTH_BUCKETS + (
            LENGTH_BUCKETS_PER_DOUBLING * np.log2(term_freqs.lengths)
        ).astype(int)

    def preferences(self, seeds: TermFrequencies) -> np.ndarray:
        """Return each seed's probe order as indices into ``filled``: its own cell, then by descending estimated score."""
        seed_cells = self.place(seeds)
        query_vectors = self.vectors(seeds, 1)
        estimated_scores = np.empty((len(seeds), len(self.filled)), np.float32)
        # Process one topic at a time, since its seeds use only a subset of the terms.
        for topic in np.unique(seed_cells // NUM_LENGTH_BUCKETS):
            rows = np.flatnonzero(seed_cells // NUM_LENGTH_BUCKETS == topic)
            term_cols = np.flatnonzero(query_vectors[rows].max(axis=0))
            topic_queries = query_vectors[rows].take(term_cols, axis=1)
            estimated_scores[rows] = topic_queries @ self.means[
                term_cols
            ] + STDDEV_MULTIPLIER * np.sqrt(topic_queries @ self.variances[term_cols])
        return np.argsort(
            -np.where(seed_cells[:, None] == self.filled, np.inf, estimated_scores),
            axis=1,
            kind="stable",
        )

    @property
    def _width(self) -> int:
        """Number of sums per cell: document count, posting count, per-column weights and per-column squared weights."""
        return 2 + 2 * (int(self.column_of.max()) + 1)

    def _sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((NUM_TOPICS * NUM_LENGTH_BUCKETS, self._width))
        for term_freqs in map(self.weighting.bags, _parts(batches)):
            cell_ids = self.place(term_freqs)
            n_postings = np.diff(term_freqs.offsets)
            np.add.at(
                sums[:, :2],
                cell_ids,
                np.column_stack([np.ones(len(term_freqs)), n_postings]),
            )
            weights = self.weighting.weights(term_freqs).astype(np.float64)
            flat_idx = np.repeat(
                cell_ids * self._width + 2, n_postings
            ) + self.column_of.take(term_freqs.terms)
            np.add.at(sums.reshape(-1), flat_idx, weights)
            np.add.at(sums.reshape(-1), flat_idx + (self._width - 2) // 2, weights**2)
        yield _pack_nonempty_cells(sums)

    def _totals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((NUM_TOPICS * NUM_LENGTH_BUCKETS, self._width))
        for rows in batches:
            for cell, partial_sums in zip(
                rows["cell"].to_pylist(), self._table(rows), strict=True
            ):
                sums[cell] += partial_sums
        yield _pack_nonempty_cells(sums)

    def _table(self, rows: pa.RecordBatch) -> np.ndarray:
        return (
            get_byte_buffers(rows["sums"])[0].view(np.float64).reshape(-1, self._width)
        )


def _pack_nonempty_cells(sums: np.ndarray) -> pa.RecordBatch:
    nonempty_cells = np.flatnonzero(sums[:, 0])
    offsets = np.arange(len(nonempty_cells) + 1) * sums.shape[1]
    return pa.record_batch(
        {
            "cell": nonempty_cells,
            "sums": to_binary_array(sums[nonempty_cells].ravel(), offsets),
        }
    )


def _estimate_probe_count(
    docs: DataFrame,
    cells: _CellIndex,
    calibration_seeds: pa.RecordBatch,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells each seed must probe to reach the target ``recall`` on ``calibration_seeds``."""
    seeds = cells.weighting.bags(calibration_seeds)

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prune candidates that score below a seed's running top k, since they cannot be in its final top k.
        top_scores = np.zeros((len(seeds), 2 * k), np.float32)
        for rows in (
            batch.sort_by("key")
            for batch in _parts(batches, CALIBRATION_ROWS_PER_BATCH)
        ):
            term_freqs = cells.weighting.bags(rows)
            seed, doc, score = InvertedIndex(term_freqs, cells.weighting).best(seeds, k)
            top_scores[seed, np.arange(len(seed)) - np.searchsorted(seed, seed)] = score
            top_scores.sort(axis=1)
            in_top_k = score >= top_scores[seed, k]
            unique_docs, inverse = np.unique(doc[in_top_k], return_inverse=True)
            candidates = [
                seed[in_top_k],
                rows["key"].take(doc[in_top_k]),
                score[in_top_k],
                cells.place(term_freqs.take(unique_docs))[inverse],
            ]
            yield pa.record_batch(candidates, ["seed", "key", "score", "cell"])

    ground_truth = _top_k_per_seed(
        docs.where("NOT is_seed").mapInArrow(
            score_all, "seed long, key long, score float, cell long"
        ),
        k,
    )
    seed, cell = (
        column.to_numpy()
        for column in ground_truth.select("seed", "cell").toArrow().columns
    )
    hits = np.zeros((len(seeds), len(cells.filled)))
    np.add.at(hits, (seed, np.searchsorted(cells.filled, cell)), 1)
    cumulative_hits = np.take_along_axis(hits, cells.preferences(seeds), axis=1)[
        np.unique(seed)
    ].cumsum(axis=1)
    if not len(cumulative_hits):
        return len(cells.filled)
    recalls = cumulative_hits / cumulative_hits[:, -1:]
    return 1 + int(
        np.argmax(
            recalls.mean(axis=0)
            - RECALL_SAFETY_MARGIN * recalls.std(axis=0) / math.sqrt(len(recalls))
            >= recall
        )
    )


def _route_to_partitions(
    cells: _CellIndex,
    edges: np.ndarray,
    n_lanes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route documents and seeds to partitions. Consecutive ``edges`` bound each cell, so large cells span partitions."""

    def get_partition_id(cell: np.ndarray, fraction: np.ndarray | int) -> np.ndarray:
        return (
            (edges[cell] + np.diff(edges)[cell] * fraction)
            .astype(np.int32)
            .clip(max=n_lanes - 1)
        )

    def build_batch(
        rows: pa.RecordBatch,
        partition_id: np.ndarray,
        cell: np.ndarray,
        **extra_columns: pa.Array,
    ) -> pa.RecordBatch:
        columns = {
            "lane": partition_id.astype(np.int32),
            "cell": cell.astype(np.int32),
            "key": rows["key"],
        }
        null_columns = dict.fromkeys(
            ["repeats", "visits"], pa.nulls(len(rows), pa.binary())
        )
        binary_columns = {"terms": rows["terms"]} | null_columns | extra_columns
        return pa.record_batch(
            columns
            | {
                name: values.cast(pa.binary())
                for name, values in binary_columns.items()
            }
        )

    cell_indices = np.arange(len(cells.filled))[:, None]
    partition_ids = np.arange(n_lanes)
    cell_in_partition = (
        (get_partition_id(cell_indices, 0) <= partition_ids)
        & (partition_ids <= get_partition_id(cell_indices, 1))
    ).astype(np.float32)
    for rows in _parts(batches):
        docs = rows.filter(pc.invert(rows["is_seed"]))
        seeds = rows.filter(rows["is_seed"])
        cell = np.searchsorted(
            cells.filled, cells.place(cells.weighting.bags(docs))
        ).clip(max=len(cell_indices) - 1)
        fraction = mix64(docs["key"].to_numpy().view(np.uint64)) / 2.0**64
        fraction[cells.postings[cell] <= MAX_UNSPLIT_CELL_POSTINGS] = 0
        yield build_batch(
            docs, get_partition_id(cell, fraction), cell, repeats=docs["repeats"]
        )

        probe_mask = np.zeros((len(seeds), len(cell_indices)), bool)
        np.put_along_axis(
            probe_mask,
            cells.preferences(cells.weighting.bags(seeds))[:, : cells.n_visited],
            True,
            axis=1,
        )
        (seed, partition_id), bitmaps = np.nonzero(
            probe_mask @ cell_in_partition
        ), np.packbits(probe_mask, axis=1, bitorder="little")
        packed_bitmaps = to_binary_array(
            bitmaps[seed].ravel(), np.arange(len(seed) + 1) * bitmaps.shape[1]
        )
        yield build_batch(
            seeds.select(["key", "terms"]).take(seed),
            partition_id,
            np.full(len(seed), SEED_CELL),
            visits=packed_bitmaps,
        )


def _search_partition(
    weighting: CorpusStats,
    k: int,
    shard_postings: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each seed's top ``k`` in one partition. Shards are spilled to a temporary file and reread per seed batch."""
    shard_bytes = shard_postings * weighting.id_type.itemsize
    seeds = ()
    cell_runs = (
        rows[start:end]
        for rows in _parts(batches)
        for start, end in pairwise(run_offsets(rows["cell"].to_numpy()))
    )
    if (first_run := next(cell_runs, None)) is None:
        return
    with tempfile.TemporaryFile() as spill_file:
        with pa.ipc.new_stream(spill_file, first_run.schema) as writer:
            for cell, rows in groupby(
                chain([first_run], cell_runs), lambda run: run["cell"][0].as_py()
            ):
                if cell == SEED_CELL:
                    seeds = rows
                    break
                for shard in _rebatch_by_size(rows, shard_bytes):
                    writer.write_batch(shard)
        for seed_batch in _rebatch_by_size(
            seeds, SEED_POSTINGS_PER_SHARD_POSTING * shard_bytes
        ):
            spill_file.seek(0)
            yield _top_k_in_shards(
                seed_batch, pa.ipc.open_stream(spill_file), weighting, k
            )


def _top_k_in_shards(
    seeds: pa.RecordBatch,
    shards: Iterable[pa.RecordBatch],
    weighting: CorpusStats,
    k: int,
) -> pa.RecordBatch:
    probe_bitmaps = get_byte_buffers(seeds["visits"])[0].reshape(len(seeds), -1)
    queries = seeds.select(["terms", "repeats"])
    # Each seed's first k slots hold its running top k; the other k receive candidates from the next shard.
    scores = np.zeros((len(seeds), 2 * k), np.float32)
    keys = np.zeros((len(seeds), 2 * k), np.int64)
    for shard in shards:
        byte, bit = divmod(shard["cell"][0].as_py(), 8)
        probing_seeds = np.flatnonzero(probe_bitmaps[:, byte] & (1 << bit))
        if len(probing_seeds):
            index = InvertedIndex(weighting.bags(shard), weighting)
            seed, doc, score = index.best(
                weighting.bags(queries.take(probing_seeds)), k
            )
            slots = probing_seeds[seed], k + np.arange(len(seed)) - np.searchsorted(
                seed, seed
            )
            scores[slots], keys[slots] = score, shard["key"].to_numpy()[doc]
            sort_idx = probing_seeds[:, None], np.lexsort(
                [keys[probing_seeds], -scores[probing_seeds]]
            )
            scores[probing_seeds], keys[probing_seeds] = (
                scores[sort_idx],
                keys[sort_idx],
            )
    seed, slot = np.nonzero(scores[:, :k])
    return pa.record_batch(
        {
            "seed": seeds["key"].take(seed),
            "key": keys[seed, slot],
            "score": scores[seed, slot],
        }
    )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with at most ``max_bytes`` bytes of terms, excluding each batch's last row."""

    def assign_batch_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for rows in batches:
            offsets = bytes_seen + get_byte_buffers(rows["terms"])[1]
            batch_ids, bytes_seen = offsets[:-1] // max(max_bytes, 1), offsets[-1]
            yield from (
                (batch_ids[start], rows[start:end])
                for start, end in pairwise(run_offsets(batch_ids))
            )

    return (
        pa.concat_batches([rows for _, rows in chunks])
        for _, chunks in groupby(assign_batch_ids(), lambda chunk: chunk[0])
    )


def _top_k_per_seed(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("seed").orderBy(F.desc("score"), "key")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def _collect_smallest_key_rows(docs: DataFrame, n_rows: int) -> pa.RecordBatch:
    """Collect the rows with the smallest keys. Find the cutoff key first, so tasks don't each send full candidate rows."""
    cutoff_key = (
        docs.select("key").orderBy("key").limit(n_rows).agg(F.max("key")).first()[0]
    )
    return _to_record_batch(
        docs.where(F.col("key") <= F.lit(cutoff_key))
        .orderBy("key")
        .limit(n_rows)
        .toArrow()
    )


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _parts(
    batches: Iterator[pa.RecordBatch], n_rows: int = ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[start : start + n_rows]
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )
    return (
        chunk[row_slice]
        for chunk in chunks
        for row_slice in text_slices(chunk["terms"], TERM_BYTES_PER_BATCH)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )
