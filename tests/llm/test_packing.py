import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalign.llm.arrays import get_byte_buffers, counts_to_offsets
from fiscalign.llm.bm25 import TermFrequencies, InvertedIndex, CorpusStats
from fiscalign.llm.packing import (
    pack_documents,
    explode_pieces,
    assign_documents_to_seeds,
    tokenize_documents,
)
from fiscalign.llm.queries import PACKING_TOKENIZER, packed_pieces
from fiscalign.llm.retrieval import find_bm25_neighbours
from fiscalign.llm.tokens import Encoder, read_tokenizer
from fiscalign.llm.word_cache import WordCache, compute_word_keys
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sample_folder, count_shuffled_rows

EDGE_CASE_FRAGMENTS = [
    *"aZéÉßİΣσ9'.,!<|> \t\n\x1c\x85\xa0́क़😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Word",
]


@pytest.fixture(scope="module")
def encoders():
    return [
        Encoder(read_tokenizer(name))
        for name in (PACKING_TOKENIZER, "byte_bpe_50k.json")
    ]


def encode_token_ids(encoder: Encoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    for encoder in encoders:
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            encode_token_ids(encoder, text) for text in texts
        ]


def test_word_cache_distinguishes_similar_words(encoders):
    stems = ["abcdefghijklmnopqr"[:length] for length in (7, 8, 9, 14, 15, 16, 17)]
    words = [
        stem + suffix
        for stem in stems
        for suffix in ("", "x", "y", "\x00", ".", "é", "É", ".x")
    ]
    texts = [
        *words,
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\x00" * 15,
        "\x00" * 16,
        *map(str.upper, words),
    ]
    for text in texts * 2:
        assert encoders[0].encode(pa.array([text])).to_pylist() == [
            encode_token_ids(encoders[0], text)
        ]


@given(
    st.lists(
        st.sets(st.text("ab\x00é", min_size=1, max_size=20), min_size=1).map(list),
        max_size=4,
    )
)
def test_word_cache_respects_capacity_and_returns_correct_ids(batches):
    cache = WordCache(pa.uint16(), capacity=4)
    for words in batches:
        raw, offsets = get_byte_buffers(pa.array(words))
        keys, ids = compute_word_keys(raw, offsets[:-1], np.diff(offsets)), [
            list(word.encode()) for word in words
        ]
        cache.add(keys, pa.array(ids, cache.ids.type))
        cached = cache.ids.take(cache.find(keys)).to_pylist()
        assert (
            all(
                actual in ([], expected)
                for actual, expected in zip(cached, ids, strict=True)
            )
            and len(cache.ids) <= 5
        )


@pytest.mark.parametrize("n_docs", [1, 3, 24, 25, 500])
def test_shard_top_k_matches_stable_sort(n_docs):
    rng = np.random.default_rng(n_docs)
    offsets = counts_to_offsets(rng.integers(1, 4, n_docs))
    term_freqs = TermFrequencies.of_ids(
        rng.integers(0, 30, offsets[-1]).astype("<u2"), offsets
    )
    index = InvertedIndex(
        term_freqs, CorpusStats(np.dtype("<u2"), np.ones(30, np.float32), 2)
    )
    ranked = (
        (query, row, np.argsort(-row, kind="stable"))
        for query, row in enumerate(index.scores(term_freqs))
    )
    expected = [
        (query, doc, row[doc])
        for query, row, order in ranked
        for doc in order[:3]
        if row[doc] > 0
    ]
    assert list(zip(*index.best(term_freqs, 3), strict=True)) == expected


def test_single_query_score_is_sum_of_term_weights():
    rng = np.random.default_rng(1)
    offsets = counts_to_offsets(rng.integers(1, 900, 200))
    ids = (rng.zipf(1.2, offsets[-1]) % 9000).astype("<u2")
    term_freqs = TermFrequencies.of_ids(ids, offsets)
    stats = CorpusStats(ids.dtype, rng.random(9000, np.float32), 450)
    index = InvertedIndex(term_freqs, stats)
    for doc in range(0, 200, 20):
        query = term_freqs.take(np.array([doc]))
        assert dict(zip(query.terms, query.repeats, strict=True)) == Counter(
            ids[offsets[doc] : offsets[doc + 1]]
        )
        expected = np.add.reduceat(
            stats.weights(term_freqs) * np.isin(term_freqs.terms, query.terms),
            term_freqs.offsets[:-1],
        )
        assert index.scores_of(query.terms) == pytest.approx(expected, rel=1e-4)


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark, encoders):
    texts = read_sample_table(spark, "documents").select("doc_id", "text").collect()
    ids = {
        doc_id: np.array([*encode_token_ids(encoders[0], text), 2], "<u4")
        for doc_id, text in texts
    }
    pieces = packed_pieces(spark, sample_folder()).collect()
    tokens_by_doc = Counter()
    tokens_by_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            tokens_by_doc[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        tokens_by_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == tokens_by_sequence[piece.sequence_id] and piece.length > 0
        )
        tokens_by_sequence[piece.sequence_id] += piece.length
    assert tokens_by_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert max(
        tokens_by_sequence.values()
    ) == 4096 and tokens_by_sequence.total() > 0.99 * 4096 * len(tokens_by_sequence)


def test_window_is_filled_with_documents_on_seed_topic(spark):
    topics = ["apple pear plum", "train bus ship", "red green blue"]
    docs = documents(spark, [(doc_id, topics[doc_id % 3]) for doc_id in range(12)])
    sequences = (
        pack_documents(docs, PACKING_TOKENIZER, end_id=2, window=16)
        .orderBy("sequence_id")
        .collect()
    )
    windows = sorted(sorted(piece.doc_id for piece in row.pieces) for row in sequences)
    assert windows == [[0, 3, 6, 9], [1, 4, 7, 10], [2, 5, 8, 11]]


@pytest.fixture(scope="module")
def bm25_by_hand(spark, encoders):
    """Return the tokenized sample, corpus stats and reference BM25 scores of every tenth document against the rest."""
    docs = read_sample_table(spark, "documents")
    term_freqs = {
        doc_id: Counter(encode_token_ids(encoders[0], text))
        for doc_id, text in docs.select("doc_id", "text").collect()
    }
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    mean_length = sum(counts.total() + 1 for counts in term_freqs.values()) / len(
        term_freqs
    )
    weights = {doc_id: {} for doc_id in term_freqs if doc_id % 10}
    for doc_id in weights:
        length_norm = 1.2 * (
            0.25 + 0.75 * (term_freqs[doc_id].total() + 1) / mean_length
        )
        for term, tf in term_freqs[doc_id].items():
            idf = math.log(
                1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            weights[doc_id][term] = (term != 2) * idf * tf * 2.2 / (tf + length_norm)
    scores = {
        seed: {
            doc_id: sum(doc_weights.get(term, 0) for term in term_freqs[seed])
            for doc_id, doc_weights in weights.items()
        }
        for seed in term_freqs.keys() - weights.keys()
    }
    tokenized, stats = tokenize_documents(docs, PACKING_TOKENIZER, 2)
    return (
        tokenized.withColumns(
            {"key": F.col("doc_id"), "is_seed": F.col("doc_id") % 10 == 0}
        ),
        stats,
        scores,
    )


@pytest.mark.parametrize(("recall", "n_shards"), [(0.9, 5), (0.9, 150), (1, 5)])
def test_neighbours_match_reference_scores_and_meet_target_recall(
    bm25_by_hand, recall, n_shards
):
    docs, stats, scores = bm25_by_hand
    n_postings = docs.agg(F.sum(F.octet_length("terms"))).first()[0] // 2
    neighbours = find_bm25_neighbours(
        docs, stats, 10, recall, n_postings // n_shards
    ).collect()
    assert all(
        row.score == pytest.approx(scores[row.seed][row.key], rel=1e-4)
        for row in neighbours
    )
    top_scores = {
        seed: sorted(filter(None, seed_scores.values()))[-10:]
        for seed, seed_scores in scores.items()
    }
    hits = {
        (row.seed, row.key)
        for row in neighbours
        if scores[row.seed][row.key] >= top_scores[row.seed][0] * (1 - 1e-5)
    }
    assert len(hits) >= recall * sum(map(len, top_scores.values()))


def test_shuffled_rows_do_not_grow_with_shard_count(bm25_by_hand):
    docs, stats, _ = bm25_by_hand
    baseline_count, sharded_count = (
        count_shuffled_rows(find_bm25_neighbours(docs, stats, 10, 0.9, postings))
        for postings in (10**6, 500)
    )
    assert 0 < sharded_count <= baseline_count


def test_shared_candidates_are_assigned_to_best_seed_with_capacity(spark):
    sizes = [(1, 6), (2, 2), (3, 10), (11, 5), (12, 5), (13, 5), (14, 5)]
    docs = spark.createDataFrame(sizes, "key long, n_tokens long").selectExpr(
        "*", "key AS doc_id", "0 AS term"
    )
    candidates = {1: [11, 12], 2: [11, 13, 12], 3: [14]}
    rows = [
        (seed, key, 9.0 - seed, rank)
        for seed, keys in candidates.items()
        for rank, key in enumerate(keys, start=1)
    ]
    neighbours = spark.createDataFrame(
        rows, "seed long, key long, score float, rank int"
    )
    assert_same_rows(
        assign_documents_to_seeds(neighbours, docs, 10, rounds=2).select("seed", "key"),
        [(1, 11), (2, 12), (2, 13)],
    )


def test_assignment_rounds_group_related_documents_across_shards(spark):
    topics = "apple train river stone music paper horse cloud bread glass".split()
    docs = documents(
        spark,
        [
            (n, f"{topics[n % 10]} " * 3 + "the of and to in is it on")
            for n in range(400)
        ],
    )

    def compute_same_topic_rate(rounds: int) -> float:
        packed = pack_documents(
            docs,
            PACKING_TOKENIZER,
            2,
            window=48,
            shard_tokens=48,
            neighbours=40,
            rounds=rounds,
        )
        pairs = [
            pair
            for row in packed.collect()
            for pair in pairwise(piece.doc_id % 10 for piece in row.pieces)
        ]
        return sum(first == second for first, second in pairs) / len(pairs)

    assert compute_same_topic_rate(rounds=3) > compute_same_topic_rate(rounds=0)


@pytest.mark.parametrize(("n_words", "padding"), [(15, 0), (19, 0), (20, 11)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoders, n_words, padding
):
    text = "word " * n_words
    sequences = sorted(
        pack_documents(
            documents(spark, [(1, text)]), PACKING_TOKENIZER, end_id=2, window=16
        ).collect()
    )
    token_ids = np.frombuffer(b"".join(row.input_ids for row in sequences), "<u4")
    assert token_ids.tolist() == encode_token_ids(encoders[0], text) + [2] * (
        1 + padding
    )
    assert sum(row.n_tokens for row in sequences) == n_words + 1


def test_preserves_all_token_ids_for_edge_case_rows(spark, encoders):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(1, 100_000)),
        (4, "twice"),
        (4, "twice"),
    ]
    sequences = pack_documents(
        with_clashing_columns(documents(spark, rows)), PACKING_TOKENIZER, end_id=70_000
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in explode_pieces(sequences).orderBy("sequence_id", "offset").collect():
        actual[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*encode_token_ids(encoders[0], text), 70_000]
    assert actual == expected


def test_duplicate_rows_do_not_skew_shards(at_scale):
    docs = documents(at_scale, [(1, "the same four words")] * 2000)
    tokens_by_shard = Counter()
    for row in pack_documents(
        docs, PACKING_TOKENIZER, end_id=2, window=64, shard_tokens=1000
    ).collect():
        tokens_by_shard[row.sequence_id >> 32] += row.n_tokens
    assert tokens_by_shard.total() == 10_000 and max(tokens_by_shard.values()) < 1500


def test_empty_table(spark):
    assert (
        pack_documents(documents(spark, []), PACKING_TOKENIZER, end_id=2).collect()
        == []
    )
