import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fiscalign.llm import merging
from fiscalign.llm.arrays import counts_to_offsets
from fiscalign.llm.queries import (
    BYTE_TOKENIZER,
    PACKING_TOKENIZER,
    PIECE_TOKENIZER,
    document_token_counts,
)
from fiscalign.llm.token_counts import count_tokens
from fiscalign.llm.vocabularies import load_vocabulary, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sample_folder

EDGE_CASE_FRAGMENTS = [
    *"aestZéß9²'.,!<|>= \t\r\n\x00\x1c\x85\xa0 　▁́語😀\U0001e4d0",
    "'s",
    "'ll",
    "'r",
    " the",
    " " * 17,
]
SPECIAL_TOKENS = ["<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>", "<|startoftext|>"]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS + SPECIAL_TOKENS)).map("".join),
    max_size=5,
)
SYMBOL = st.integers(0, 4)


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_TOKENIZER))
    )


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, PACKING_TOKENIZER])
def tokenizers(request):
    return load_vocabulary(request.param), Tokenizer.from_file(
        str(resolve_tokenizer_path(request.param))
    )


def apply_merges_sequentially(symbols: list[int], merges: dict) -> list[int]:
    while candidates := [
        (merges[pair][0], index, pair)
        for index, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        _, index, pair = min(candidates)
        symbols = [*symbols[:index], merges[pair][1], *symbols[index + 2 :]]
    return symbols


@pytest.mark.parametrize("max_rounds", [1, 6, 128])
@settings(deadline=None)
@given(
    st.dictionaries(st.tuples(SYMBOL, SYMBOL), st.tuples(SYMBOL, SYMBOL)),
    st.lists(st.lists(SYMBOL, max_size=20)),
)
def test_round_and_heap_merges_prefer_lowest_rank_then_leftmost_pair(
    max_rounds, merges, sequences
):
    table = merging.MergeTable((*pair, *merge) for pair, merge in merges.items())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merging, "MAX_ROUNDS", max_rounds)
        symbols, offsets = table.merge(
            np.array(sum(sequences, []), int),
            counts_to_offsets(list(map(len, sequences))),
        )
    actual = [symbols[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [
        apply_merges_sequentially(sequence, merges) for sequence in sequences
    ]


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_ids_and_counts_match_sentencepiece(model, texts):
    vocabulary = load_vocabulary(PIECE_TOKENIZER)
    expected = [model.encode(text or "") for text in texts]
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == expected
    assert vocabulary.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_ids_and_counts_match_huggingface_tokenizers(tokenizers, texts):
    vocabulary, tokenizer = tokenizers

    def get_expected_ids(specials_as_text: bool) -> list[list[int]]:
        tokenizer.encode_special_tokens = specials_as_text
        return [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert vocabulary.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == get_expected_ids(True)
    assert vocabulary.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, get_expected_ids(False))
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    tokenizer.add_tokens(["an ordinary added token"])
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="neither a byte-level BPE"):
        load_vocabulary(str(tmp_path / "other.json"))


def test_query_counts_tokens_for_every_sample_document(spark, model):
    texts = read_sample_table(spark, "documents").select("doc_id", "text").collect()
    counts = [
        (doc_id, len(text.encode()), len(model.encode(text))) for doc_id, text in texts
    ]
    assert_same_rows(
        document_token_counts(spark, sample_folder()),
        [(*row, row[2] > 4096) for row in counts],
    )


def test_handles_edge_case_rows(spark, model):
    long_word = "".join(random.Random(1).choices("etaoin", k=100_000))
    long_texts = [
        generate_text(1, 100_000),
        " " * 100_001,
        "=" * 100_001,
        long_word,
        "語😀" * 50_000,
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "two words"),
        (3, "two words"),
        *enumerate(long_texts, start=4),
    ]
    actual = count_tokens(
        with_clashing_columns(documents(spark, rows)), PIECE_TOKENIZER, limit=2
    )
    sizes = [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(actual, [(*size, size[2] > 2) for size in sizes])


def test_empty_table(spark):
    assert count_tokens(documents(spark, []), PIECE_TOKENIZER).collect() == []
