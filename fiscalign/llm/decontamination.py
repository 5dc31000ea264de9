"""Detect benchmark passages in training text and remove the contaminated documents.

Each task builds suffix arrays over its documents, one shard of a few megabytes at a time, and binary-searches each
shard for the distinct benchmark suffixes. The training text is indexed once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.llm.arrays import to_list_array, counts_to_offsets, text_slices
from fiscalign.llm.benchmark_windows import (
    WORD_BYTE_TABLE,
    BenchmarkWindowIndex,
    IndexedTexts,
)
from fiscalign.llm.frames import get_unused_column_name
from fiscalign.llm.suffix_array import SuffixArray
from fiscalign.operators.joins import broadcast_if_small
from fiscalign.sources.scratch import materialize

SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 16 * 2**20
SHARD_SCHEMA = (
    "doc_id array<long>, text_hash array<long>,"
    " vocabulary array<string>, offsets array<long>, symbols array<int>, order array<int>"
)


class LeakResults(NamedTuple):
    """The ``documents`` from ``find_leaks`` and the ``item_ids`` matched in each, joinable on ``items_key``.

    Documents that match the same items share a key, so each long id list is built only once.
    """

    documents: DataFrame
    items: DataFrame


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, ``n_words`` and longest verbatim benchmark ``matches``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match spans at least
    ``window`` words or an entire shorter item, and has ``start`` and ``length`` in words, ``item_id`` and
    ``item_start``. Matches may overlap, but nested matches are omitted and only one item is reported on a tie. Texts
    are never truncated. The benchmark is sent to executors in blocks of about ``block_bytes``, and longest matches are
    computed per block. With multiple blocks, the suffix arrays are materialized for reuse.

    Null or empty text on either side has no words and no matches. An empty benchmark also matches nothing. Rows are
    deduplicated by id and text, and null ids are preserved. Empty input returns no rows. Other columns are
    ignored.
    """
    return trace_leaks(docs, benchmark, window, block_bytes).documents.drop("items_key")


def trace_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> LeakResults:
    """Return the ``find_leaks`` results along with all benchmark items matched by each document."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    items = (
        benchmark.select("item_id", F.xxhash64("item_id").alias("id_hash"), "text")
        .where("text != ''")
        .distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<start: long, length: long, item_id: {id_type}, item_start: long>"
    )
    result_schema = f"doc_id long, text_hash long, n_words long, matches array<{match_type}>, item_sets array<long>"
    source, shards_of = (
        (texts, _index_shards)
        if n_blocks == 1
        else (materialize(texts.mapInArrow(_index_shards, SHARD_SCHEMA)), iter)
    )

    block_results, item_set_members = [], []
    for block in range(n_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()
        windows = BenchmarkWindowIndex(
            block_items.sort_by([("item_id", "ascending"), ("text", "ascending")]),
            window,
        )
        block_results.append(
            materialize(
                source.mapInArrow(
                    partial(_search_shards, windows, shards_of), result_schema
                )
            )
        )
        item_set_members.append(
            docs.sparkSession.createDataFrame(
                windows.members, f"item_set long, item_id {id_type}"
            )
        )

    agg_exprs = (
        F.sort_array(F.flatten(F.collect_set(name))).alias(name)
        for name in ("matches", "item_sets")
    )
    documents = (
        reduce(DataFrame.union, block_results)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(*agg_exprs)
    )
    documents = documents.withColumn("items_key", F.xxhash64("item_sets"))
    matched_item_sets = (
        documents.select("items_key", "item_sets")
        .distinct()
        .withColumn("item_set", F.explode("item_sets"))
    )
    items_by_key = matched_item_sets.join(
        reduce(DataFrame.union, item_set_members), "item_set"
    ).groupBy("items_key")
    return LeakResults(
        documents.drop("item_sets"),
        items_by_key.agg(F.collect_set("item_id").alias("item_ids")),
    )


def count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one of a document's ``matches``."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        return F.struct(
            (acc["n"] + end - F.greatest(acc["end"], match["start"])).alias("n"),
            end.alias("end"),
        )

    return F.aggregate(
        matches, F.expr("named_struct('n', 0L, 'end', 0L)"), merge_match
    )["n"]


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows with a ``find_leaks`` match, preserving all columns. Rows that share an id are checked independently."""
    join_key = get_unused_column_name(docs, "leaked")
    contaminated = find_leaks(docs, benchmark, window).where(F.size("matches") > 0)
    contaminated = broadcast_if_small(
        contaminated.select(F.concat_ws(":", "doc_id", "text_hash").alias(join_key))
    )
    return docs.join(
        contaminated,
        F.concat_ws(":", "doc_id", F.xxhash64("text")) == F.col(join_key),
        "left_anti",
    )


def drop_residual_leaks(
    docs: DataFrame, originals: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that still contain words from a benchmark match in their ``originals`` version.

    Removing lines from a leak can leave a fragment too short to detect, such as an answer without its question.
    Documents are kept if the leak was fully removed, or if they have no id or no original.
    """
    leaks = materialize(
        find_leaks(originals, benchmark, window).where(F.size("matches") > 0)
    )
    candidate_ids = broadcast_if_small(leaks.select("doc_id"))
    join_key = get_unused_column_name(docs, "leaked")
    original_texts, current_texts = (
        df.select("doc_id", "text").join(candidate_ids, "doc_id", "left_semi")
        for df in (originals, docs)
    )
    original_texts = original_texts.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").alias("original")
    )

    def detect_residual_leaks(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [_has_residual_leak(*(value.as_py() for value in row)) for row in rows],
            pa.bool_(),
        )

    text_pairs = original_texts.join(leaks, ["doc_id", "text_hash"]).join(
        current_texts, "doc_id"
    )
    contaminated_ids = text_pairs.where(
        F.arrow_udf(detect_residual_leaks, "boolean")("original", "matches", "text")
    ).select("doc_id")
    return docs.join(
        broadcast_if_small(contaminated_ids.toDF(join_key)),
        F.col("doc_id") == F.col(join_key),
        "left_anti",
    )


def _has_residual_leak(original: str, matches: list[dict], text: str | None) -> bool:
    """Return True unless the words of ``text`` are a subsequence of the words of ``original`` outside ``matches``."""
    original_words, current_words = (
        version.encode().translate(WORD_BYTE_TABLE).split()
        for version in (original, text or "")
    )
    is_clean = np.ones(len(original_words), bool)
    for match in matches:
        is_clean[match["start"] : match["start"] + match["length"]] = False
    clean_word_iter = compress(original_words, is_clean)
    return not all(word in clean_word_iter for word in current_words)


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a suffix array index for each shard and yield it as a single row."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], SHARD_BYTES)
    ):
        shard = IndexedTexts.of(chunk["text"])
        fields = {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "vocabulary": shard.vocabulary,
        }
        fields |= {
            "offsets": shard.offsets,
            "symbols": shard.suffixes.symbols,
            "order": shard.suffixes.order,
        }
        yield pa.record_batch(
            {
                name: to_list_array(values, counts_to_offsets([len(values)]))
                for name, values in fields.items()
            }
        )


def _search_shards(
    windows: BenchmarkWindowIndex, shards_of: Callable, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in shards_of(batches) for row in batch.to_struct_array()):
        doc_ids, text_hashes, vocabulary, *index_arrays = (
            field.values for field in row.values()
        )
        offsets, symbols, order = (values.to_numpy() for values in index_arrays)
        shard = IndexedTexts(vocabulary, offsets, SuffixArray(symbols, order))
        columns = [doc_ids, text_hashes, shard.n_words, *windows.search(shard)]
        yield pa.record_batch(
            columns, ["doc_id", "text_hash", "n_words", "matches", "item_sets"]
        )
