"""Candidate generation by a pigeonhole join on sketch blocks. Every pair of similar texts shares a neighbourhood.

1. Pick one representative for each group of identical shingle sets, and count the high-frequency blocks.
2. Apply prefix filtering. Similar sets differ in at most ``d`` blocks, so under a global ordering with common blocks
   last, they share ``m`` of each set's first ``d + m`` blocks. Only these prefixes are joined, per size band.
3. Group texts that share a block into a neighbourhood, keyed by one of them, the pivot. Blocks with the same pivot
   share a neighbourhood, so a text belongs to only a few rather than one per block, and no candidate list is built.
4. Prune, since one shared neighbourhood is enough. Remove each text from its largest neighbourhoods as long as they
   cover fewer than ``m`` of its blocks in total. This eliminates neighbourhoods caused only by a shared passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.llm.arrays import (
    to_list_array,
    lookup_sorted,
    mix64,
    run_offsets,
    text_slices,
)
from fiscalign.llm.frames import top_k_by_count
from fiscalign.llm.parity import SimilarityRule, block_keys
from fiscalign.operators.joins import prepare_for_skew_join
from fiscalign.sources.scratch import materialize

# These settings affect performance only, never results. A block is common if it occurs at least
# MIN_COMMON_BLOCK_COUNT times within one slice of texts.
SLICE_BYTES = 16 * 2**20
MIN_COMMON_BLOCK_COUNT = 3
MAX_COMMON_BLOCKS = 1_000_000
SHINGLES_PER_BUCKET = 4_000_000


@dataclass(frozen=True)
class _CommonBlocks:
    keys: np.ndarray
    counts: np.ndarray
    pivots: np.ndarray


def find_neighbourhoods(
    texts: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return the groups of identical shingle sets and the neighbourhoods of their representatives.

    Both have ``doc_id``, ``n_shingles`` and the representative as ``component_id``; the second also has ``pivot``.
    """
    schema = "doc_id long, n long, agreeing long, digest binary, key long"
    stats = materialize(
        texts.mapInArrow(partial(_compute_set_and_block_stats, rule), schema)
    )
    groups = materialize(_group_identical_sets(stats.where("key IS NULL")))
    total_shingles = groups.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        total_shingles // SHINGLES_PER_BUCKET,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    partition_fn = partial(
        _partition_blocks,
        rule,
        _collect_common_blocks(stats.where("key IS NOT NULL")),
        n_buckets,
    )
    members = (
        texts.dropna()
        .mapInArrow(
            partition_fn,
            "bucket long, has_pivots boolean, keys array<long>, doc_ids array<long>",
        )
        .groupBy("bucket")
        .applyInArrow(_match_blocks, "pivot long, doc_id long, blocks long")
        .groupBy("pivot", "doc_id")
        .agg(F.sum("blocks").alias("blocks"))
        .join(groups.where("doc_id = component_id"), "doc_id")
    )
    return groups.drop("agreeing"), _merge_overlapping(
        materialize(_prune_largest_neighbourhoods(materialize(members)))
    )


def _group_identical_sets(set_stats: DataFrame) -> DataFrame:
    digest_counts = set_stats.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("digest").alias("copies")
    )
    joined = set_stats.join(
        prepare_for_skew_join(digest_counts.where("copies > 1")), "digest", "left"
    )
    representative = F.coalesce("first", "doc_id").alias("component_id")
    return joined.select(
        "doc_id", F.col("n").alias("n_shingles"), representative, "agreeing"
    )


def _collect_common_blocks(counts: DataFrame) -> _CommonBlocks:
    totals = counts.groupBy("key").agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("pivot")
    )
    table = top_k_by_count(totals, MAX_COMMON_BLOCKS).toArrow().sort_by("key")
    return _CommonBlocks(*(table[name].to_numpy() for name in ("key", "n", "pivot")))


def _prune_largest_neighbourhoods(members: DataFrame) -> DataFrame:
    """Remove each text from its largest neighbourhoods while its cumulative block count is below ``agreeing``.

    Two similar texts both remain in their smallest shared neighbourhood, since both reach that count by then.
    """
    with_sizes = members.join(
        prepare_for_skew_join(members.groupBy("pivot").count().where("count > 1")),
        "pivot",
    )
    cumulative_blocks = F.sum("blocks").over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "pivot")
    )
    retained = with_sizes.withColumn("counted", cumulative_blocks).where(
        "counted >= agreeing"
    )
    return retained.select("pivot", "doc_id", "n_shingles", "component_id")


def _merge_overlapping(members: DataFrame) -> DataFrame:
    """Merge each neighbourhood into the lowest-keyed one containing its pivot; near duplicates cause many overlaps."""
    targets = members.groupBy(F.col("doc_id").alias("pivot")).agg(
        F.min("pivot").alias("home")
    )
    merged = members.join(prepare_for_skew_join(targets), "pivot", "left").withColumn(
        "pivot", F.coalesce("home", "pivot")
    )
    return merged.drop("home").distinct()


def _compute_set_and_block_stats(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text (shingle set size and digest) and one per common block (count and smallest doc id)."""
    columns = ["doc_id", "n", "agreeing", "digest", "key"]
    for rows in (
        batch[span]
        for batch in batches
        for span in text_slices(batch["text"], SLICE_BYTES)
    ):
        sizes, digests, blocks = [], [], []
        for doc_id, shingles in zip(
            rows["doc_id"].to_pylist(), rule.shingle_sets(rows["text"]), strict=True
        ):
            can_match = doc_id is not None and len(shingles) > 0
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles) if can_match else None)
            if can_match:
                blocks += [
                    (doc_id, block_keys(shingles, band))
                    for band in rule.bands(len(shingles))
                ]
        min_overlaps = list(map(rule.blocks_agreeing, sizes))
        null_keys = pa.nulls(len(rows), pa.int64())
        yield pa.record_batch(
            [
                rows["doc_id"],
                sizes,
                min_overlaps,
                pa.array(digests, pa.binary()),
                null_keys,
            ],
            columns,
        )

        doc_ids, keys = _flatten(blocks)
        sorted_keys = np.sort(keys)
        shifted_keys = sorted_keys[MIN_COMMON_BLOCK_COUNT - 1 :]
        is_common = pc.is_in(
            keys,
            pa.array(shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]),
        )
        common = (
            pa.table({"doc_id": doc_ids, "key": keys})
            .filter(is_common)
            .group_by("key", use_threads=False)
        )
        for stats in common.aggregate(
            [("doc_id", "min"), ("doc_id", "count")]
        ).to_batches():
            null_cols = [
                pa.nulls(len(stats), pa.int64()),
                pa.nulls(len(stats), pa.binary()),
            ]
            yield pa.record_batch(
                [stats["doc_id_min"], stats["doc_id_count"], *null_cols, stats["key"]],
                columns,
            )


def _partition_blocks(
    rule: SimilarityRule,
    common: _CommonBlocks,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each set's prefix blocks into buckets. Common blocks have known pivots and need no co-location."""
    for rows in (
        batch[span]
        for batch in batches
        for span in text_slices(batch["text"], SLICE_BYTES)
    ):
        rare_blocks, known_pivots = [], []
        for doc_id, shingles in zip(
            rows["doc_id"].to_pylist(), rule.shingle_sets(rows["text"]), strict=True
        ):
            prefix_len = rule.blocks_offered(len(shingles))
            for band in rule.bands(len(shingles)) if len(shingles) else ():
                keys = block_keys(shingles, band)
                counts = lookup_sorted(common.keys, common.counts, keys, 0)
                rare_keys = keys[counts == 0][:prefix_len].copy()
                rare_blocks.append((doc_id, rare_keys))
                if len(rare_keys) < prefix_len:
                    common_keys = keys[
                        np.argsort(counts, kind="stable")[len(rare_keys) : prefix_len]
                    ]
                    known_pivots.append(
                        (
                            doc_id,
                            lookup_sorted(common.keys, common.pivots, common_keys, 0),
                        )
                    )
                if len(keys) < prefix_len:
                    # Empty blocks sort last and share one sentinel key per band.
                    rare_blocks.append((doc_id, np.full(prefix_len - len(keys), -band)))
        for has_pivots, (doc_ids, keys) in (
            (False, _flatten(rare_blocks)),
            (True, _flatten(known_pivots)),
        ):
            bucket_ids = mix64(
                (doc_ids if has_pivots else keys).view(np.uint64)
            ) % np.uint64(buckets)
            sort_idx = np.argsort(
                bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
            )
            offsets = run_offsets(bucket_ids[sort_idx])
            columns = {
                "bucket": bucket_ids[sort_idx[offsets[:-1]]].view(np.int64),
                "has_pivots": np.full(len(offsets) - 1, has_pivots),
                "keys": to_list_array(keys[sort_idx], offsets),
                "doc_ids": to_list_array(doc_ids[sort_idx], offsets),
            }
            yield pa.record_batch(columns)


def _match_blocks(packs: pa.Table) -> pa.Table:
    """Count blocks per (pivot, document) in one bucket. A rare block's pivot is the smallest doc id containing it."""
    keys, doc_ids = (
        pc.list_flatten(packs[name]).to_numpy() for name in ("keys", "doc_ids")
    )
    has_pivot = np.repeat(
        packs["has_pivots"].to_numpy(), pc.list_value_length(packs["keys"]).to_numpy()
    )
    sort_idx = np.flatnonzero(~has_pivot)[np.argsort(keys[~has_pivot])]
    member_ids = doc_ids[sort_idx]
    offsets = run_offsets(keys[sort_idx])
    sizes = np.diff(offsets)
    pivots = np.repeat(
        np.minimum.reduceat(member_ids, offsets[:-1])[sizes > 1], sizes[sizes > 1]
    )
    pairs = {
        "pivot": np.concatenate([pivots, keys[has_pivot]]),
        "doc_id": np.concatenate(
            [member_ids[np.repeat(sizes > 1, sizes)], doc_ids[has_pivot]]
        ),
    }
    block_counts = (
        pa.table(pairs)
        .group_by(list(pairs), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return block_counts.rename_columns({"count_all": "blocks"})


def _flatten(
    keys_by_doc: list[tuple[int, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = np.array([doc_id for doc_id, _ in keys_by_doc], np.int64)
    keys = [keys for _, keys in keys_by_doc]
    return np.repeat(doc_ids, list(map(len, keys))), np.concatenate(
        [np.empty(0, np.int64), *keys]
    )
