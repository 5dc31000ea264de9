"""Pack lexically related documents into fixed-length training sequences.

About one document per sequence is sampled as a seed, and a sharded BM25 index retrieves its nearest neighbours from the
whole corpus. Conflicts are resolved in rounds: each document is assigned to the seed that ranks it highest, and each
seed accepts documents until its context window is full. The seed groups and all unassigned documents are then sharded
by a MinHash of their tokens. Within a shard, the group that starts a window is followed by its best unused matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_byte_buffers,
    slice_by_size,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    text_slices,
)
from fiscalign.llm.bm25 import TermFrequencies, InvertedIndex, CorpusStats
from fiscalign.llm.frames import cache_per_worker, deterministic_uniform
from fiscalign.llm.retrieval import find_bm25_neighbours, compute_corpus_stats
from fiscalign.llm.tokens import Encoder, read_tokenizer
from fiscalign.operators.joins import broadcast_if_small
from fiscalign.sources.scratch import materialize, materialize_as_parquet

TOKENS_AT_ONCE = 2**19
TOKENIZED_SCHEMA = "doc_id long, repeat long, n_tokens long, term long, ids binary, terms binary, repeats binary"
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shard_tokens: int = 2_000_000,
    recall: float = 0.9,
    neighbours: int = 10,
    rounds: int = 3,
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens.

    Returns ``sequence_id``, ``n_tokens``, ``input_ids`` (little-endian uint32) and the document ``pieces`` in each
    sequence. Each document is tokenized and terminated with ``end_id``, and every token belongs to exactly one piece.
    A document that overflows a sequence, whatever its length, is split and continues in the next, so only the last
    sequence of a shard can be short. Unless its length is a power of two, that sequence is padded with ``end_id``.
    ``n_tokens`` excludes the padding.

    Each seed queries with all its terms and retrieves a ``recall`` fraction of its top ``neighbours``, which are
    assigned over ``rounds`` rounds. The search cost is proportional to the number of seeds times the candidates per
    seed; ``rounds=0`` skips it and makes packing linear. Ties are broken by hash, and by id within a shard.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Empty input produces no sequences. Other columns are ignored.
    """
    tokenized, corpus_stats = tokenize_documents(docs, tokenizer_path, end_id)
    group_cols = {
        "seed": F.col("key"),
        "seed_id": F.col("doc_id"),
        "seed_term": F.col("term"),
        "rank": F.lit(0),
    }
    if rounds > 0:
        seed_fraction = (
            tokenized.agg(F.avg(F.col("n_tokens") % window)).first()[0] or 0
        ) / window
        with_seed_flag = tokenized.withColumn(
            "is_seed", deterministic_uniform("key") < seed_fraction
        )
        matches = find_bm25_neighbours(
            with_seed_flag,
            corpus_stats,
            neighbours,
            recall,
            shard_postings=shard_tokens // 2,
        )
        tokenized = tokenized.join(
            broadcast_if_small(
                assign_documents_to_seeds(matches, tokenized, window, rounds)
            ),
            "key",
            "left",
        )
        group_cols = {
            name: F.when(F.isnull("seed"), default).otherwise(F.col(name))
            for name, default in group_cols.items()
        }
    grouped_docs = tokenized.withColumns(group_cols)

    # Give each MinHash term a range as long as its documents' total token count, so a hot term spans many shards.
    # This collects at most one row per vocabulary token.
    term_sizes = (
        grouped_docs.groupBy("seed_term")
        .agg(F.sum("n_tokens").alias("span"))
        .toArrow()
        .sort_by("seed_term")
    )
    term_ranges = term_sizes.append_column(
        "first", pa.array(counts_to_offsets(term_sizes["span"].to_numpy())[:-1])
    )
    position = F.col("first") + F.col("span") * deterministic_uniform(
        "seed", "seed_term"
    )
    return (
        grouped_docs.join(
            F.broadcast(docs.sparkSession.createDataFrame(term_ranges)), "seed_term"
        )
        .select(
            F.floor(position / shard_tokens).alias("shard"),
            "seed_id",
            "seed",
            "rank",
            "doc_id",
            "ids",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, corpus_stats, window, end_id),
            SEQUENCE_SCHEMA,
        )
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, including its token ``ids``."""
    pieces = sequences.select("sequence_id", "input_ids", F.inline("pieces"))
    ids = F.col("input_ids").substr(
        (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> tuple[DataFrame, CorpusStats]:
    """Tokenize documents and return a materialized DataFrame along with the corpus statistics.

    Each row has a ``key``, token ``ids``, term frequencies and a MinHash ``term``.
    """
    definition = read_tokenizer(tokenizer_path)
    n_terms = max(Encoder(definition).n_ids, end_id + 1)
    id_type = np.dtype("<u2" if n_terms <= 2**16 else "<u4")
    tokenize = partial(
        _tokenize,
        cache_per_worker(docs.sparkSession, Encoder, definition),
        end_id,
        n_terms,
        id_type,
    )
    tokenized = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, TOKENIZED_SCHEMA
    )
    tokenized = materialize_as_parquet(
        tokenized.withColumn("key", F.xxhash64("doc_id", "repeat", "terms")).drop(
            "repeat"
        )
    )
    corpus_stats = compute_corpus_stats(tokenized, id_type, n_terms)
    corpus_stats.idf[end_id] = 0
    return tokenized, corpus_stats


def assign_documents_to_seeds(
    neighbours: DataFrame, docs: DataFrame, window: int, rounds: int
) -> DataFrame:
    """Assign each document to at most one seed. Documents rejected by a full seed are retried in the next round."""
    capacity = F.pmod(-F.col("n_tokens"), window)
    by_key = docs.groupBy("key").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "term", "n_tokens"))
    )
    seeds = by_key.select("key", "doc_id", "term", capacity).toDF(
        "seed", "seed_id", "seed_term", "room"
    )
    candidates = neighbours.join(seeds, "seed").join(
        by_key.select("key", "n_tokens"), "key"
    )
    assignments = []
    for _ in range(rounds):
        candidates = materialize(candidates.where("room > 0"))
        best_candidate = F.min(
            F.struct(
                "rank",
                -F.col("score"),
                "seed",
                "seed_id",
                "seed_term",
                "room",
                "n_tokens",
            )
        )
        proposed = (
            candidates.groupBy("key")
            .agg(best_candidate.alias("claim"))
            .select("key", "claim.*")
        )
        preceding_tokens = F.sum("n_tokens").over(
            Window.partitionBy("seed").orderBy("rank")
        ) - F.col("n_tokens")
        accepted = proposed.withColumn("fits", preceding_tokens < F.col("room")).where(
            "fits"
        )
        assignments.append(
            materialize(
                accepted.select(
                    "key", "seed", "seed_id", "seed_term", "rank", "n_tokens"
                )
            )
        )
        used_capacity = (
            assignments[-1].groupBy("seed").agg(F.sum("n_tokens").alias("used"))
        )
        candidates = candidates.join(
            assignments[-1].select("key"), "key", "left_anti"
        ).join(used_capacity, "seed", "left")
        candidates = candidates.withColumn(
            "room", F.col("room") - F.coalesce("used", F.lit(0))
        ).drop("used")
    return reduce(DataFrame.union, assignments).drop("n_tokens")


def _tokenize(
    encoder: Callable[[], Encoder],
    end_id: int,
    n_terms: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hashes = mix64(np.arange(1, n_terms + 1, dtype=np.uint64))
    hashes[end_id] = np.iinfo(np.uint64).max
    terms_by_hash = np.argsort(hashes)
    hash_rank = np.argsort(terms_by_hash).astype(id_type)
    for rows in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        encoded = encoder().encode(rows["text"])
        row_numbers = _number_duplicate_ids(rows["doc_id"])
        for chunk in slice_by_size(np.diff(encoded.offsets), TOKENS_AT_ONCE):
            raw_offsets = counts_to_offsets(np.diff(encoded[chunk].offsets))
            ids = np.insert(
                encoded[chunk].flatten().to_numpy().astype(id_type),
                raw_offsets[1:],
                end_id,
            )
            offsets = raw_offsets + np.arange(len(raw_offsets))
            term_freqs = TermFrequencies.of_ids(ids, offsets)
            metadata = {
                "doc_id": rows["doc_id"][chunk],
                "repeat": row_numbers[chunk],
                "n_tokens": np.diff(offsets),
            }
            metadata["term"] = terms_by_hash[
                np.minimum.reduceat(
                    hash_rank[term_freqs.terms], term_freqs.offsets[:-1]
                )
            ]
            yield pa.record_batch(
                metadata | {"ids": to_binary_array(ids, offsets)} | term_freqs.columns()
            )


def _number_duplicate_ids(doc_ids: pa.Array) -> np.ndarray:
    """0, 1, … for the rows that share an id, which sends a mass of identical rows to different shards."""
    codes = doc_ids.dictionary_encode("encode").indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    return np.argsort(order) - np.searchsorted(codes[order], codes)


def _pack_shard(
    shard: pa.Table, corpus_stats: CorpusStats, window: int, pad_id: int
) -> pa.Table:
    def get_token_stream(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = get_byte_buffers(rows["ids"].combine_chunks())
        return raw.view(corpus_stats.id_type), offsets // corpus_stats.id_type.itemsize

    shard = shard.sort_by(
        [(name, "ascending") for name in ("seed_id", "seed", "rank", "ids")]
    )
    (ids, offsets), group_offsets = get_token_stream(shard), run_offsets(
        shard["seed"].to_numpy()
    )
    order = list(
        _iter_packing_order(
            TermFrequencies.of_ids(ids, offsets[group_offsets]), corpus_stats, window
        )
    )
    shard = shard.take(
        concat_ranges(group_offsets[order], np.diff(group_offsets)[order])
    )

    stream, offsets = get_token_stream(shard)
    seq_bounds = np.append(np.arange(0, len(stream), window), len(stream))
    piece_bounds = np.union1d(offsets, seq_bounds)
    doc_idx = np.searchsorted(offsets, piece_bounds[:-1], "right") - 1
    fields = {
        "doc_id": shard["doc_id"].combine_chunks().take(doc_idx),
        "start": piece_bounds[:-1] - offsets[doc_idx],
    }
    fields |= {
        "length": np.diff(piece_bounds),
        "doc_tokens": np.diff(offsets)[doc_idx],
        "offset": piece_bounds[:-1] % window,
    }
    padding = 0 if (len(stream) % window).bit_count() == 1 else -len(stream) % window
    padded = np.pad(stream.astype("<u4"), (0, padding), constant_values=pad_id)
    return pa.table(
        {
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + np.arange(len(seq_bounds) - 1),
            "n_tokens": np.diff(seq_bounds),
            "input_ids": to_binary_array(
                padded, np.append(seq_bounds[:-1], len(padded))
            ),
            "pieces": to_list_array(
                pa.record_batch(fields).to_struct_array(),
                np.searchsorted(piece_bounds, seq_bounds),
            ),
        }
    )


def _iter_packing_order(
    groups: TermFrequencies, corpus_stats: CorpusStats, window: int
) -> Iterator[int]:
    """Yield group indices in greedy packing order, using the group that starts each window as the BM25 query."""
    index = InvertedIndex(groups, corpus_stats)
    lengths = groups.lengths.tolist()
    packed_tokens = 0
    unused = np.ones(len(groups), bool)
    scores = np.zeros(len(groups))
    for _ in lengths:
        best = int(scores.argmax())
        yield best
        unused[best], scores[best] = False, -1
        if lengths[best] > -packed_tokens % window:
            terms = groups.terms[groups.offsets[best] : groups.offsets[best + 1]]
            scores = np.where(unused, index.scores_of(terms), -1)
        packed_tokens += lengths[best]
