"""Tokenizers that return each token's character offsets, loaded from a ``tokenizers`` or ``tiktoken`` rank file."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from fiscalign.llm.arrays import counts_to_offsets

# Standard byte-level BPE pre-tokenization pattern. Consuming whitespace in blocks gives the same matches without
# overflowing the regex engine's stack.
SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{256})*\s+(?!\S)|\s+"


class Tokens(NamedTuple):
    """Token ids and their spans in code points. A character split across tokens is included in each token's span."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class JsonTokenizer:
    """Tokenizer for any ``tokenizers`` JSON definition. Missing special tokens are assigned the next available ids."""

    def __init__(self, definition: str, special_tokens: Sequence[str]):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens(list(special_tokens))

    def encode(self, text: str) -> Tokens:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return Tokens(
            np.array(encoding.ids, np.int32),
            *np.array(encoding.offsets, np.int64).reshape(-1, 2).T,
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class RankTokenizer:
    """Byte-level BPE tokenizer defined by one base64 token and rank per line. Special tokens follow the end-of-text id.

    Tokens cover the text byte for byte, so offsets are cumulative sums and the encoder does not need to track them.
    """

    def __init__(self, definition: str, special_tokens: Sequence[str]):
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(str.split, definition.strip().splitlines())
        }
        special_names = dict.fromkeys(["<|endoftext|>", *special_tokens])
        special_ids = {
            name: token_id
            for token_id, name in enumerate(special_names, max(ranks.values()) + 1)
        }
        self._bpe = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )

        vocab = {token: rank for token, rank in ranks.items() if token}
        vocab |= {name.encode(): token_id for name, token_id in special_ids.items()}
        ids = list(vocab.values())
        byte_offsets = counts_to_offsets(list(map(len, vocab)))[:-1]
        is_char_start = np.frombuffer(b"".join(vocab), np.uint8) >> 6 != 0b10
        self._chars_begun, self._chars_spanned = np.zeros(
            (2, self._bpe.n_vocab), np.int64
        )
        self._chars_begun[ids] = np.add.reduceat(
            is_char_start, byte_offsets, dtype=np.int64
        )
        self._chars_spanned[ids] = self._chars_begun[ids] + ~is_char_start[byte_offsets]

    def encode(self, text: str) -> Tokens:
        ids = self._bpe.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        ends = self._chars_begun[ids].cumsum()
        return Tokens(ids, ends - self._chars_spanned[ids], ends)

    def decode(self, ids: np.ndarray) -> str:
        return self._bpe.decode(ids.tolist())


OffsetTokenizer = JsonTokenizer | RankTokenizer


def offset_tokenizer(
    definition: str, special_tokens: Sequence[str] = ()
) -> OffsetTokenizer:
    """Build a tokenizer from the contents of a JSON or rank file. Rank files encode about ten times faster."""
    tokenizer_cls = (
        JsonTokenizer if definition.lstrip().startswith("{") else RankTokenizer
    )
    return tokenizer_cls(definition, special_tokens)
