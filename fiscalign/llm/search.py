"""Exact top-k inner product search, pruned by vector norms and by partial inner products in the SVD basis.

Vectors are range-partitioned by norm into blocks of bounded size, which are searched in rounds in descending norm
order. Each query carries its k-th best score forward as a threshold and is routed only to the blocks whose
Cauchy-Schwarz upper bound can still reach it. A block is shuffled once per query group routed to it, and is not
shuffled at all if no query needs it.

Within a tile (one block and one query group), a query likewise terminates early once the product of the norms falls
below its threshold. A vector is pruned if its partial inner product over the leading singular vectors, plus the
product of the residual norms, is below the threshold.
"""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fiscalign.functions.literals import nested_literal
from fiscalign.llm.arrays import slice_by_size, counts_to_offsets
from fiscalign.llm.frames import deterministic_uniform
from fiscalign.sources.scratch import materialize, materialize_as_parquet

LEADING_ENERGY_FRACTION = 0.9
# The SVD's memory use is quadratic in this value. Any further dimensions count towards the residual norm.
MAX_ROTATED_DIMS = 1024
# Bounds are computed in floating point and widened by this relative tolerance, so rounding cannot prune a valid result.
ROUNDING_TOLERANCE = 1e-9
# Each round searches this many times as many blocks as all previous rounds combined.
ROUND_GROWTH_FACTOR = 3
VALUES_PER_BATCH = 2**20
EXACT_DOUBLE_LIMIT = 2**52
MAX_SCORE = 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_bytes: int = 16 * 2**20,
    whole_numbers: bool = False,
) -> DataFrame:
    """Return up to ``k`` top vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Scores are exact integers if both embeddings have an integral type,
    or if ``whole_numbers`` declares them to be integer-valued doubles of any magnitude. A score that overflows 64 bits
    is ranked by its nearest double and returned as null. For other inputs, scores are doubles. Ties are broken by
    ascending ``vec_id``. With ``exclude_self``, a query skips the vector with its own id.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Shorter vectors, including
    empty ones, are zero-padded. Duplicate (query id, vector id) pairs are deduplicated, keeping the highest score. The
    result is empty if either input is empty. Other columns are ignored.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    is_integral = whole_numbers or numeric_type == "long"
    schema = f"query_id long, vec_id long, rounded double, score {'long' if is_integral else 'double'}"
    queries, vectors = materialize_as_parquet(
        _prepare_valid_vectors(queries, numeric_type)
    ), materialize_as_parquet(_prepare_valid_vectors(vectors, numeric_type))
    counts, widths = zip(
        *(df.agg(F.count("*"), F.max("width")).first() for df in (queries, vectors)),
        strict=True,
    )
    top_k_df = _ranked(vectors.sparkSession.createDataFrame([], schema).limit(0), k)
    if all(counts):
        width = max(min(widths), 1)
        search = _TileSearch(
            _top_singular_vectors(vectors, min(width, MAX_ROTATED_DIMS)),
            width,
            k,
            exclude_self,
            is_integral,
        )
        blocks = _VectorBlocks.of(
            vectors,
            counts[1],
            block_rows=max(block_bytes // (8 * max(width, 4 * k)), 1),
        )
        for block_range in blocks.rounds():
            top_k_df = materialize(top_k_df) if block_range.start else top_k_df
            thresholds_df = (
                top_k_df.where(F.col("rank") == k)
                .select("query_id", "rounded")
                .toDF("vec_id", "to_beat")
            )
            if (
                tiles_df := blocks.tiles(
                    queries.join(thresholds_df, "vec_id", "left"), block_range
                )
            ) is None:
                break
            candidates_df = tiles_df.groupBy("task", "tile").applyInArrow(
                lambda tile: search.best(tile), schema
            )
            top_k_df = _ranked(candidates_df.union(top_k_df.drop("rank")), k)
    is_in_range = F.abs("score") < MAX_SCORE if is_integral else F.lit(True)
    return top_k_df.select(
        "query_id", "rank", "vec_id", F.when(is_in_range, F.col("score")).alias("score")
    )


@dataclass(frozen=True)
class _VectorBlocks:
    """Vectors range-partitioned into blocks by descending norm. ``longest`` holds each block's maximum norm."""

    vectors: DataFrame
    longest: np.ndarray
    block_rows: int

    @classmethod
    def of(cls, vectors: DataFrame, n_vectors: int, block_rows: int) -> _VectorBlocks:
        n_blocks = math.ceil(n_vectors / block_rows)
        probabilities = np.linspace(1, 0, n_blocks, endpoint=False).tolist()
        return cls(
            vectors,
            np.array(vectors.approxQuantile("length", probabilities, 0.1 / n_blocks)),
            block_rows,
        )

    def rounds(self) -> Iterator[range]:
        start = 0
        while start < len(self.longest):
            yield (
                block_range := range(
                    start,
                    min(start + max(ROUND_GROWTH_FACTOR * start, 1), len(self.longest)),
                )
            )
            start = block_range.stop

    def tiles(self, queries: DataFrame, block_range: range) -> DataFrame | None:
        """Pair the given blocks with the queries they could improve, partitioned by task; None if no query remains."""
        min_norm = F.when(
            F.col("to_beat") > 0,
            F.try_divide("to_beat", "length") * (1 - ROUNDING_TOLERANCE),
        )
        last_block = F.least(
            self._last_reaching(F.nanvl(F.coalesce(min_norm, F.lit(0)), F.lit(0))),
            F.lit(block_range[-1]),
        )
        queries = queries.withColumn("last", last_block - block_range.start).where(
            "last >= 0"
        )
        last_block_counts = [
            column.to_numpy()
            for column in queries.groupBy("last").count().toArrow().columns
        ]
        query_counts = np.bincount(*last_block_counts)[::-1].cumsum()[::-1]
        if not len(query_counts):
            return None
        spark = queries.sparkSession
        n_cores = spark.sparkContext.defaultParallelism
        group_counts = np.ceil(
            np.maximum(
                query_counts / self.block_rows,
                np.minimum(query_counts, n_cores / len(query_counts)),
            )
        )
        n_groups, first_tile = (
            nested_literal(values.astype(int).tolist(), "array<long>")[F.col("block")]
            for values in (group_counts, counts_to_offsets(group_counts.astype(int)))
        )
        query_tiles_df = queries.withColumn(
            "block", F.explode(F.sequence(F.lit(0), "last"))
        ).withColumns(
            {
                "tile": first_tile + F.pmod(F.xxhash64("vec_id"), n_groups),
                "is_query": F.lit(True),
            }
        )
        norm_bounds = np.append(self.longest, -1)[
            [block_range.start + len(query_counts), block_range.start]
        ].tolist()
        vector_tiles_df = (
            self.vectors.where(
                (F.col("length") > norm_bounds[0]) & (F.col("length") <= norm_bounds[1])
            )
            .withColumn(
                "block", self._last_reaching(F.col("length")) - block_range.start
            )
            .withColumn(
                "tile", F.explode(F.sequence(first_tile, first_tile + n_groups - 1))
            )
            .withColumns({"is_query": F.lit(False), "to_beat": F.lit(None)})
        )
        columns = ["tile", "is_query", "vec_id", "embedding", "to_beat"]
        n_tasks = min(
            int(group_counts.sum()),
            max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        )
        tiles_df = query_tiles_df.select(columns).union(vector_tiles_df.select(columns))
        return tiles_df.withColumn(
            "task", (F.col("tile") % n_tasks).cast("int")
        ).repartitionById(n_tasks, "task")

    def _last_reaching(self, norm: Column) -> Column:
        """Return the index of the last block whose maximum norm is at least ``norm``, or -1 if there is none."""
        negated_max_norms = -self.longest

        def find_last_block(norms: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(negated_max_norms, -norms.to_numpy(), "right") - 1,
                pa.int32(),
            )

        return F.arrow_udf(find_last_block, "int").asNondeterministic()(norm)


def _prepare_valid_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    """Drop invalid rows and add the norm as ``length``, jittered upwards to spread equal norms across blocks."""
    components = F.col("embedding").cast("array<double>")
    valid_df = rows.where(
        F.col("vec_id").isNotNull()
        & F.forall(components, lambda x: F.abs(x) < math.inf)
    )
    norm = F.aggregate(
        components, F.lit(sys.float_info.min), lambda acc, x: acc + x * x, F.sqrt
    )
    columns = (
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{numeric_type}>"),
        F.size("embedding"),
    )
    jittered_norm = norm * (1 + ROUNDING_TOLERANCE * deterministic_uniform("vec_id"))
    return valid_df.select(*columns, jittered_norm).toDF(
        "vec_id", "embedding", "width", "length"
    )


def _ranked(candidates_df: DataFrame, k: int) -> DataFrame:
    max_scores = (F.max(name).alias(name) for name in ("rounded", "score"))
    pairs_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(*max_scores)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("rounded"), F.desc("score"), "vec_id"
        )
    )
    return pairs_df.withColumn("rank", rank).where(F.col("rank") <= k)


def _top_singular_vectors(vectors: DataFrame, width: int) -> np.ndarray:
    """Return, as columns, the right singular vectors that capture most of the energy, using the global Gram matrix."""
    entries_df = vectors.select("embedding", "length").mapInArrow(
        partial(_compute_gram_entries, width), "cell long, value double"
    )
    totals = entries_df.groupBy("cell").sum("value").toArrow()
    gram = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), width * width
    ).reshape(width, width)
    singular_vectors, energy, _ = np.linalg.svd(gram)
    return singular_vectors[
        :,
        : np.searchsorted(np.cumsum(energy), LEADING_ENERGY_FRACTION * energy.sum())
        + 1,
    ]


def _compute_gram_entries(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's nonzero Gram entries. Vectors are normalized so that an outlier cannot dominate the basis."""
    gram = np.zeros((width, width))
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(np.full(len(batch), width), VALUES_PER_BATCH)
    ):
        matrix = (
            _to_embedding_matrix(rows["embedding"], width)
            / rows["length"].to_numpy()[:, None]
        )
        gram += matrix.T @ matrix
    nonzero_idx = np.flatnonzero(gram)
    yield pa.record_batch({"cell": nonzero_idx, "value": gram.ravel()[nonzero_idx]})


def _to_embedding_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    embeddings = pc.list_slice(embeddings, 0, width, return_fixed_size_list=False)
    values = pc.list_flatten(embeddings).to_numpy()
    matrix = np.zeros((len(embeddings), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(embeddings).to_numpy()[:, None]] = (
        values
    )
    return matrix


class _NormSortedVectors:
    """Vectors sorted by descending norm. Each row of ``reduced`` holds the SVD projection and the residual norm."""

    def __init__(self, rows: pa.Table, basis: np.ndarray, width: int):
        matrix = _to_embedding_matrix(rows["embedding"], width)
        norms = np.linalg.norm(matrix, axis=1)
        order = np.argsort(-norms)
        self.ids = rows["vec_id"].to_numpy()[order]
        self.exact = matrix[order]
        self.lengths = norms[order]
        self.to_beat = rows["to_beat"].fill_null(-np.inf).to_numpy()[order]
        projection = self.exact[:, : len(basis)] @ basis
        residual = self.exact.astype(np.float64)
        residual[:, : len(basis)] -= projection @ basis.T
        self.reduced = np.column_stack([projection, np.linalg.norm(residual, axis=1)])


@dataclass(frozen=True)
class _TileSearch:
    basis: np.ndarray
    width: int
    k: int
    exclude_self: bool
    is_whole: bool

    def best(self, tile: pa.Table) -> pa.Table:
        """Return each query's top-k candidates in the tile. Pairs whose bound overflows to NaN are never pruned."""
        tables = tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
        queries, vectors = (
            _NormSortedVectors(rows, self.basis, self.width) for rows in tables
        )
        top_k = (*np.empty((2, 0), np.int64), *self._scores(queries, [], vectors, []))
        pending, start = [], 0
        while start < len(vectors.ids):
            upper_bounds = queries.lengths * vectors.lengths[start]
            thresholds = queries.to_beat - ROUNDING_TOLERANCE * upper_bounds
            active = np.flatnonzero(~(upper_bounds < thresholds))
            if not len(active):
                break
            # Start small and double the batch size, so the thresholds rise before many vectors have been scanned.
            end = start + max(
                min(start + self.k + 1, VALUES_PER_BATCH // len(active)), 1
            )
            query_idx, vector_idx = np.nonzero(
                ~(
                    queries.reduced[active] @ vectors.reduced[start:end].T
                    < thresholds[active, None]
                )
            )
            query_idx = active[query_idx]
            vector_idx = vector_idx + start
            start = end
            rounded, scores = self._scores(queries, query_idx, vectors, vector_idx)
            keep_mask = ~(rounded < thresholds[query_idx]) & (
                (queries.ids[query_idx] != vectors.ids[vector_idx])
                | (not self.exclude_self)
            )
            pending.append(
                (
                    query_idx[keep_mask],
                    vectors.ids[vector_idx[keep_mask]],
                    rounded[keep_mask],
                    scores[keep_mask],
                )
            )
            if 2 * sum(len(candidates[0]) for candidates in pending) >= len(top_k[0]):
                top_k, pending = (
                    _keep_top_k([top_k, *pending], self.k, queries.to_beat),
                    [],
                )
        query_idx, *result_columns = _keep_top_k(
            [top_k, *pending], self.k, queries.to_beat
        )
        return pa.table(
            [queries.ids[query_idx], *result_columns],
            ["query_id", "vec_id", "rounded", "score"],
        )

    def _scores(
        self,
        queries: _NormSortedVectors,
        query_idx: np.ndarray,
        vectors: _NormSortedVectors,
        vector_idx: np.ndarray,
    ) -> tuple:
        """Return each pair's score both as the nearest double and in the output type."""
        scores = np.empty(len(query_idx))
        for chunk in slice_by_size(
            np.full(len(query_idx), self.width), VALUES_PER_BATCH
        ):
            scores[chunk] = np.einsum(
                "ij,ij->i",
                queries.exact[query_idx[chunk]],
                vectors.exact[vector_idx[chunk]],
            )
        if not self.is_whole:
            return scores, scores
        is_exact = (
            queries.lengths[query_idx] * vectors.lengths[vector_idx]
            < EXACT_DOUBLE_LIMIT
        )
        int_scores = np.where(is_exact, scores, 0).astype(np.int64)
        for pair in np.flatnonzero(~is_exact):
            exact_score = sum(
                map(
                    operator.mul,
                    map(int, queries.exact[query_idx[pair]]),
                    map(int, vectors.exact[vector_idx[pair]]),
                )
            )
            scores[pair], int_scores[pair] = (
                max(-limit, min(exact_score, limit))
                for limit in (sys.float_info.max, MAX_SCORE)
            )
        return scores, int_scores


def _keep_top_k(
    candidates: list[tuple], k: int, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``k`` (query index, vector id, rounded, score) rows, deduplicated by vector id.

    Updates ``thresholds`` in place wherever a query's k-th best score is higher.
    """
    query_idx, vec_ids, rounded, scores = map(
        np.concatenate, zip(*candidates, strict=True)
    )
    order = np.lexsort((-scores, -rounded, vec_ids, query_idx))
    order = order[
        (np.diff(query_idx[order], prepend=-1) != 0)
        | (np.diff(vec_ids[order], prepend=0) != 0)
    ]
    order = order[np.lexsort((-scores[order], -rounded[order], query_idx[order]))]
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    kth_idx = order[rank == k - 1]
    top_k_idx = order[rank < k]
    thresholds[query_idx[kth_idx]] = np.maximum(
        thresholds[query_idx[kth_idx]], rounded[kth_idx]
    )
    return (
        query_idx[top_k_idx],
        vec_ids[top_k_idx],
        rounded[top_k_idx],
        scores[top_k_idx],
    )
