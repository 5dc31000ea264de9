import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fiscalign.llm import alignment
from fiscalign.llm.alignment import (
    align_tokens,
    group_links,
    count_links,
    summarize_alignments,
)
from fiscalign.llm.arrays import counts_to_offsets
from fiscalign.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_agreement
from fiscalign.llm.sparse import SparseMatrix
from fiscalign.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sample_folder

TOKENIZERS = BYTE_TOKENIZER, PIECE_TOKENIZER
FRAGMENTS = [
    *"aé語😀 \n\t1.",
    "  ",
    " the",
    "believable",
    "2019",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
    "'ll",
    "=====",
]


@pytest.fixture(scope="module")
def tokens_of():
    """Return a function that gets token IDs and end byte offsets directly from both tokenizer libraries."""
    byte_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    byte_tokenizer.encode_special_tokens = True
    piece_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_TOKENIZER))
    )

    def get_piece_bytes(token_id: int) -> bytes:
        piece = piece_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if piece_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def tokenize(text: str | None) -> tuple[list[int], ...]:
        a_ids = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        b_ids = piece_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], []
        a_ends = accumulate(len(byte_tokenizer.id_to_token(n)) for n in a_ids)
        b_ends = accumulate(len(get_piece_bytes(n)) for n in b_ids)
        return a_ids, b_ids, list(a_ends), list(b_ends)

    return tokenize


def get_alignment_groups(
    a_ends: list[int], b_ends: list[int]
) -> list[tuple[range, range]]:
    b_stop_by_end = {end: index for index, end in enumerate(b_ends, start=1)}
    boundaries = [
        (0, 0),
        *(
            (index, b_stop_by_end[end])
            for index, end in enumerate(a_ends, start=1)
            if end in b_stop_by_end
        ),
    ]
    return [
        (range(start[0], stop[0]), range(start[1], stop[1]))
        for start, stop in pairwise(boundaries)
    ]


def summaries(rows: list[tuple], tokens_of) -> list[tuple]:
    doc_stats = []
    counts = Counter()
    max_counts = defaultdict(int)
    for doc_id, text in rows:
        a, b, *ends = tokens_of(text)
        groups = [
            ([a[i] for i in a_range], [b[j] for j in b_range])
            for a_range, b_range in get_alignment_groups(*ends)
        ]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        links = [(a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups]
        digest = serialized and sha256(serialized.encode()).hexdigest()
        doc_stats.append(
            ((doc_id, len(a), len(b), len(groups), len(links)), links, digest)
        )
        counts.update(links)
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    is_best = {link: n == max_counts[link[1]] for link, n in counts.items()}
    return [
        (*sizes, sum(map(is_best.get, links)), sum(map(counts.get, links)), digest)
        for sizes, links, digest in doc_stats
    ]


@given(st.tuples(*[st.integers(0, 6)] * 3), st.integers(0, 999))
def test_sparse_product_and_transpose_match_dense(shape, seed):
    def to_sparse(dense: np.ndarray) -> SparseMatrix:
        return SparseMatrix(
            counts_to_offsets((dense != 0).sum(axis=1)),
            dense.nonzero()[1],
            dense[dense != 0],
            dense.shape[1],
        )

    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-5, 4, (n_rows, shape[2])).clip(min=0) for n_rows in shape[:2]
    )
    actual = to_sparse(left) @ to_sparse(right).transposed()
    expected = to_sparse(left @ right.T)
    assert all(
        np.array_equal(getattr(actual, field), value)
        for field, value in vars(expected).items()
    )


def test_overlaps_group_links_and_link_counts_match_brute_force(
    spark, tokens_of, monkeypatch
):
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", 7)
    monkeypatch.setattr(alignment, "TOKENS_AT_ONCE", 50)
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 15))) for _ in range(80)]
    docs = documents(spark, enumerate(texts))
    expected_links = []
    counts = Counter()
    for row in align_tokens(docs, *TOKENIZERS).collect():
        a, b, a_ends, b_ends = tokens_of(texts[row.doc_id])
        spans = product(
            enumerate(pairwise([0, *a_ends])), enumerate(pairwise([0, *b_ends]))
        )
        pairs = [
            (i, j, min(x[1], y[1]) - max(x[0], y[0]), x[1] == y[1])
            for (i, x), (j, y) in spans
        ]
        assert (row.a_ids, row.b_ids) == (a, b)
        assert list(zip(*row[3:], strict=True)) == [
            pair for pair in pairs if pair[2] > 0
        ]
        expected_links += [
            (row.doc_id, i, j, a[i], b[j])
            for group in get_alignment_groups(a_ends, b_ends)
            for i, j in product(*group)
        ]
        counts.update((a[i], b[j]) for i, j, _, has_same_end in pairs if has_same_end)
    assert_same_rows(group_links(docs, *TOKENIZERS), expected_links)
    is_best = {
        pair: all(n >= m for other, m in counts.items() if other[1] == pair[1])
        for pair, n in counts.items()
    }
    assert_same_rows(
        count_links(docs, *TOKENIZERS),
        [(*pair, n, is_best[pair]) for pair, n in counts.items()],
    )


def test_tokenizer_agreement_on_sample_documents(spark, tokens_of):
    rows = read_sample_table(spark, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        tokenizer_agreement(spark, sample_folder()), summaries(rows, tokens_of)
    )


def test_edge_case_rows(at_scale, tokens_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "a▁b"),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, " "),
        (6, "=" * 30_000),
    ]
    rows.append((7, generate_text(1, 60_000)))
    docs = with_clashing_columns(documents(at_scale, rows))
    expected = summaries(rows, tokens_of)
    assert [row[1:] for row in expected[:3]] == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert_same_rows(summarize_alignments(docs, *TOKENIZERS), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_table_without_tokens(spark, tokens_of, rows):
    docs = documents(spark, rows)
    assert_same_rows(
        summarize_alignments(docs, *TOKENIZERS), summaries(rows, tokens_of)
    )
    assert group_links(docs, *TOKENIZERS).collect() == []
