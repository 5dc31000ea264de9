"""Near-duplicate detection by an exact Jaccard self-join on word shingles, returning pairs or connected components.

Pigeonhole filtering on parity sketches groups texts into candidate neighbourhoods, which are split into tiles of
bounded size. Within a tile, pairs are filtered by Hamming distance and verified against their shingle sets. Results are
exact at any threshold, but below about 0.7 too many blocks may differ for the sketches to filter out unrelated texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.llm.arrays import text_slices
from fiscalign.llm.components import connected_components
from fiscalign.llm.frames import deduplicate_by_doc_id, get_unused_column_name
from fiscalign.llm.neighbourhoods import find_neighbourhoods
from fiscalign.llm.parity import SimilarityRule
from fiscalign.operators.joins import broadcast_if_small, prepare_for_skew_join
from fiscalign.sources.scratch import materialize

# Large neighbourhoods are split into roughly this many chunks, subject to the chunk size limits below.
TARGET_CHUNKS = 32
MIN_CHUNK_SETS = 96
MAX_CHUNK_SETS = 4096
MAX_CHUNK_SHINGLES = 2_000_000


def find_similar_groups(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per document.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard similarity of their
    shingle sets, compared as 64-bit hashes, is at least ``threshold`` (inclusive). Texts are never truncated. Null
    texts and texts without words match nothing. Rows with a null id also match nothing and get a null component. Rows
    are deduplicated by id, keeping the longest text. Empty input returns no rows. Other columns are ignored.
    """
    return _compute_similar_groups(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), threshold, shingle_words
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_similar_groups``, preserving all columns."""
    docs, join_key = deduplicate_by_doc_id(docs), get_unused_column_name(
        docs, "duplicate_id"
    )
    duplicates = (
        _compute_similar_groups(docs, threshold, shingle_words)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates.toDF(join_key)),
        F.col("doc_id") == F.col(join_key),
        "left_anti",
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return matching pairs: ``doc_id``, a larger ``other_id``, and the ``n_shared`` and ``n_union`` shingle counts.

    These are the edges underlying ``find_similar_groups``. Among documents with identical shingle sets, the smallest id
    is paired with each of the others and represents them in all other pairs. Every match between distinct sets is
    returned, so a large group of near duplicates produces a very large number of rows.
    """
    join = _SimilarityJoin(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), threshold, shingle_words
    )
    n_chunks = F.col("chunks")
    tiles = _explode_chunk_pairs(join.members, _assign_chunk(n_chunks, 0), n_chunks)
    pairs = join.in_tiles(
        tiles,
        _find_tile_pairs,
        "doc_id long, other_id long, n_shared long, n_union long",
    ).distinct()
    exact_duplicates = join.classes.where("doc_id != component_id")
    return pairs.union(
        exact_duplicates.select("component_id", "doc_id", "n_shingles", "n_shingles")
    )


class _SimilarityJoin:
    """Self-join state: groups of identical sets (``classes``), neighbourhood ``members``, and their shingle sets."""

    def __init__(self, docs: DataFrame, threshold: float, shingle_words: int):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        self._rule = rule = SimilarityRule(
            Fraction(threshold).limit_denominator(10**6), shingle_words
        )
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        self.classes, members = find_neighbourhoods(texts, rule)
        self.members = materialize(_with_chunk_counts(materialize(members)))
        candidates = texts.join(
            broadcast_if_small(self.members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        self._sets = materialize(
            candidates.mapInArrow(
                partial(_build_shingle_sets, rule), "doc_id long, shingles binary"
            )
        )

    def in_tiles(
        self, tiles: DataFrame, compare: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        rule = self._rule

        def apply(tile: pa.Table) -> pa.Table:
            return compare(
                rule,
                tile,
                [np.frombuffer(raw, np.uint64) for raw in tile["shingles"].to_pylist()],
            )

        return (
            self._sets.join(broadcast_if_small(tiles), "doc_id")
            .groupBy("pivot", "tile")
            .applyInArrow(apply, schema)
        )


def _compute_similar_groups(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    join = _SimilarityJoin(docs, threshold, shingle_words)

    def find_components(tiles: DataFrame) -> DataFrame:
        return connected_components(
            join.in_tiles(tiles, _merge_components, "one long, other long")
        )

    chunk_components = find_components(_build_intra_chunk_tiles(join.members))
    groups = _relabel_components(join.classes, chunk_components)
    cross_tiles = _build_cross_chunk_tiles(
        _relabel_components(join.members.where("chunks > 1"), chunk_components)
    )
    return (
        groups
        if cross_tiles is None
        else _relabel_components(groups, find_components(cross_tiles))
    )


def _with_chunk_counts(members: DataFrame) -> DataFrame:
    """Add each neighbourhood's chunk count as ``chunks`` and drop single-member neighbourhoods."""
    n_sets = F.count("*")
    sets_per_chunk = F.least(
        F.greatest(n_sets / TARGET_CHUNKS, F.lit(MIN_CHUNK_SETS)), F.lit(MAX_CHUNK_SETS)
    )
    n_chunks = F.ceil(
        F.greatest(n_sets / sets_per_chunk, F.sum("n_shingles") / MAX_CHUNK_SHINGLES)
    )
    sizes = (
        members.groupBy("pivot")
        .agg(n_sets.alias("n_sets"), n_chunks.alias("chunks"))
        .where("n_sets > 1")
    )
    return members.join(prepare_for_skew_join(sizes), "pivot").drop(
        "n_sets", "n_shingles"
    )


def _build_intra_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small neighbourhood; partition large ones twice so near duplicates connect across chunks."""
    n_chunks = F.col("chunks")
    tiles = F.when(n_chunks == 1, F.array(F.lit(0))).otherwise(
        F.array(_assign_chunk(n_chunks, 0), n_chunks + _assign_chunk(n_chunks, 1))
    )
    return members.select(
        "pivot", F.explode(tiles).alias("tile"), "doc_id", "component_id"
    )


def _build_cross_chunk_tiles(members: DataFrame) -> DataFrame | None:
    """Build tiles covering all still-unconnected pairs in large neighbourhoods, or return None if there are none.

    Chunks outside the largest component are paired with every chunk. Chunks inside it are never paired with each other.
    """
    members = materialize(members)
    component_sizes = members.groupBy("pivot", "chunks", "component_id").count()
    largest_fraction = F.max("count") / F.sum("count")
    chunk_counts = component_sizes.groupBy("pivot", "chunks").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest"),
        F.ceil(F.col("chunks") * (1 - largest_fraction)).alias("n_outer"),
        F.ceil(F.col("chunks") * largest_fraction).alias("n_inner"),
    )
    chunk_counts = broadcast_if_small(chunk_counts.where("n_outer > 0").drop("chunks"))
    if not chunk_counts.count():
        return None
    is_inner = F.col("component_id") == F.col("largest")
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    chunk_id = F.when(is_inner, n_outer + _assign_chunk(n_inner, 2)).otherwise(
        _assign_chunk(n_outer, 2)
    )
    return _explode_chunk_pairs(
        members.join(chunk_counts, "pivot"),
        chunk_id,
        F.when(is_inner, n_outer).otherwise(n_outer + n_inner),
    )


def _explode_chunk_pairs(
    members: DataFrame, chunk_id: Column, n_partners: Column
) -> DataFrame:
    """Replicate each member into the tiles that pair its chunk with each of the first ``n_partners`` chunks."""
    partner = F.explode(F.sequence(F.lit(0).cast("long"), n_partners - 1))
    tile_id = F.shiftleft(F.greatest(chunk_id, "partner"), 32) + F.least(
        chunk_id, "partner"
    )
    return members.withColumn("partner", partner).select(
        "pivot", tile_id.alias("tile"), "doc_id", "component_id"
    )


def _assign_chunk(n_chunks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "pivot", "doc_id"), n_chunks)


def _relabel_components(rows: DataFrame, component_map: DataFrame) -> DataFrame:
    joined = rows.join(component_map, F.col("component_id") == F.col("node"), "left")
    return joined.withColumn(
        "component_id", F.coalesce("component", "component_id")
    ).drop("node", "component")


def _build_shingle_sets(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[span] for batch in batches for span in text_slices(batch["text"])
    ):
        sets = [shingles.tobytes() for shingles in rule.shingle_sets(rows["text"])]
        yield pa.record_batch({"doc_id": rows["doc_id"], "shingles": sets})


def _merge_components(
    rule: SimilarityRule, tile: pa.Table, sets: list[np.ndarray]
) -> pa.Table:
    """Return edges connecting the components in a tile, at most one per shingle set."""
    old_ids = tile["component_id"].to_numpy()
    new_ids = old_ids.copy()
    for left, right, _ in rule.links(sets, new_ids):
        min_id, max_id = sorted((new_ids[left], new_ids[right]))
        new_ids[new_ids == max_id] = min_id
    return pa.table(
        {"one": old_ids[old_ids != new_ids], "other": new_ids[old_ids != new_ids]}
    )


def _find_tile_pairs(
    rule: SimilarityRule, tile: pa.Table, sets: list[np.ndarray]
) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    rows = [
        (*sorted(ids[[a, b]]), n, len(sets[a]) + len(sets[b]) - n)
        for a, b, n in rule.links(sets, ids)
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, 4).T),
        ["doc_id", "other_id", "n_shared", "n_union"],
    )
