"""Encode text with a ``tokenizers`` file, caching token ids per word to avoid re-encoding."""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fiscalign.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_byte_buffers,
    slice_by_size,
    counts_to_offsets,
    concat_ranges,
    text_slices,
)
from fiscalign.llm.vocabularies import ByteLevelVocabulary, resolve_tokenizer_path
from fiscalign.llm.word_cache import WordCache, compute_word_keys

# Latin-1 letters, and the ASCII punctuation that cannot start a contraction or a special token.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = '!"#$%&()*+,./:;=?@'
PLAIN_WORD_PATTERN = f"^(?P<stem>[{LETTERS}]+)(?P<marks>[{PUNCTUATION}]*)$"
PROBE_TEXT = (
    f" It's 12 o'clock,\tisn't it?\n\nYes:  THE {LETTERS}{PUNCTUATION} "
    + " ".join(f"Été{x} a{x}b" for x in PUNCTUATION)
)
BYTES_AT_ONCE = 2**13
SYMBOLS_PER_BATCH = 2**17


def read_tokenizer(path: str) -> str:
    """Read the tokenizer definition at ``path``, as resolved by ``resolve_tokenizer_path``."""
    return resolve_tokenizer_path(path).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    If a byte-level BPE encodes a probe text identically word by word and in full, as case-insensitive tokenizers with
    an end-of-word suffix do, texts are assembled from the ids of their distinct words. Any other tokenizer falls back
    to encoding full texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = self.tokenizer.get_vocab_size()
        self._id_type = pa.uint16() if self.n_ids <= 2**16 else pa.uint32()
        self._cache = WordCache(self._id_type)
        self._vocabulary = (
            ByteLevelVocabulary(self.tokenizer)
            if _has_end_of_word_suffix(self.tokenizer)
            else None
        )
        probe = pa.array(
            [
                PROBE_TEXT,
                *(
                    token.content
                    for token in self.tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._by_word = self._vocabulary is not None and self._encode_by_word(
            probe
        ) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Null texts give an empty list."""
        return (self._encode_by_word if self._by_word else self._encode_whole)(
            texts.fill_null("")
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        batches = (
            [encode(text).ids for text in texts[chunk].to_pylist()]
            for chunk in text_slices(texts, BYTES_AT_ONCE)
        )
        return self._chained(
            pa.array(batch, pa.list_(self._id_type)) for batch in batches
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        raw, offsets = get_byte_buffers(texts)
        lowercase, _ = get_byte_buffers(pc.ascii_lower(texts))
        starts, lengths = _split_words(lowercase, offsets)
        keys = compute_word_keys(lowercase, starts, lengths)
        cached_ids = self._cache.ids
        word_idx = self._cache.find(keys)
        misses = np.flatnonzero(word_idx == 0)
        uncached_words = to_binary_array(
            raw[concat_ranges(starts[misses], lengths[misses])],
            counts_to_offsets(lengths[misses]),
        )
        new_words = uncached_words.cast(pa.string()).dictionary_encode()
        codes = new_words.indices.to_numpy()
        new_keys = np.empty((len(new_words.dictionary), 2), np.uint64)
        word_idx[misses], new_keys[codes] = len(cached_ids) + codes, keys[misses]
        new_ids, is_case_invariant = self._encode_words(new_words.dictionary)
        self._cache.add(new_keys[is_case_invariant], new_ids.filter(is_case_invariant))
        return _gather_and_concat_lists(
            self._chained([cached_ids, new_ids]),
            word_idx,
            np.searchsorted(starts, offsets),
        )

    def _encode_words(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's token ids and whether they are case-invariant. Runs of letters use vectorized BPE."""
        matches = pc.extract_regex(words, PLAIN_WORD_PATTERN)
        has_stem = matches.is_valid().to_numpy(zero_copy_only=False)
        stems = pc.utf8_lower(pc.struct_field(matches, "stem").drop_null())
        remainders = pc.coalesce(
            pc.struct_field(matches, "marks"), words
        ).dictionary_encode()
        chunks = slice_by_size(pc.binary_length(stems).to_numpy(), SYMBOLS_PER_BATCH)
        stem_ids = (
            self._vocabulary.encode_pre_tokens(stems[chunk]) for chunk in chunks
        )
        part_ids = self._chained(
            [pa.array([[]]), *stem_ids, self._encode_whole(remainders.dictionary)]
        )
        part_idx = np.column_stack(
            [
                np.cumsum(has_stem) * has_stem,
                1 + len(stems) + remainders.indices.to_numpy(),
            ]
        )
        has_case = pc.match_substring_regex(remainders.dictionary, "[A-Za-z]").take(
            remainders.indices
        )
        return _gather_and_concat_lists(
            part_ids, part_idx.ravel(), np.arange(0, part_idx.size + 1, 2)
        ), ~has_case.to_numpy(zero_copy_only=False)

    def _chained(self, chunks: Iterable[pa.Array]) -> pa.Array:
        list_type = pa.list_(self._id_type)
        return pa.chunked_array(
            [chunk.cast(list_type) for chunk in chunks], list_type
        ).combine_chunks()


def _split_words(
    lowercase: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word starts and lengths, splitting on ASCII whitespace and where punctuation follows an ASCII letter."""
    is_word_byte = (lowercase != ord(" ")) & (
        (lowercase < ord("\t")) | (lowercase > ord("\r"))
    )
    is_boundary = np.ones(len(lowercase) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    candidates = np.flatnonzero(is_word_byte & (lowercase <= ord(max(PUNCTUATION))))
    follows_letter = (lowercase[candidates - 1] >= ord("a")) & (
        lowercase[candidates - 1] <= ord("z")
    )
    is_boundary[
        candidates[
            follows_letter & np.isin(lowercase[candidates], list(PUNCTUATION.encode()))
        ]
    ] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    return starts, np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts


def _has_end_of_word_suffix(tokenizer: Tokenizer) -> bool:
    """Check for a BPE with a pre-tokenizer and a token for every byte, with and without the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix or tokenizer.pre_tokenizer is None:
        return False
    return all(
        tokenizer.token_to_id(byte + end) is not None
        for byte in ByteLevel.alphabet()
        for end in ("", suffix)
    )


def _gather_and_concat_lists(
    lists: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather ``lists`` at ``indices`` and concatenate them into one list per segment of ``indices``."""
    ids = lists.values.to_numpy()
    list_offsets = lists.offsets.to_numpy()
    raw, byte_offsets = get_byte_buffers(
        to_binary_array(ids, list_offsets).take(indices)
    )
    return to_list_array(raw.view(ids.dtype), byte_offsets[offsets] // ids.itemsize)
