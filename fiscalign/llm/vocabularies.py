"""Vectorized BPE tokenizers: a batch of texts is split into pre-tokens, and each distinct pre-token is encoded once.

The tokenizer libraries load their own file formats, but the merges are applied here. Each vocabulary is validated
against its library on load, and tokenizers with unsupported behaviour are rejected.
"""

from __future__ import annotations

import json
import os
import re
import sys
from abc import ABC, abstractmethod
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fiscalign.llm.arrays import (
    EncodedWords,
    to_binary_array,
    to_list_array,
    get_byte_buffers,
    decode_code_points,
    counts_to_offsets,
    is_utf8_start_byte,
)
from fiscalign.llm.merging import MergeTable

SPACE_MARKER = "▁"
PROBE_TEXT = (
    "  It's 2019,\tisn't it?  \r\n\nYes:    THE unbelievable café ﬁ語😀 ▁x \U0010ffff "
)
# Byte-level vocabularies map these bytes to the same code points, and all other bytes to code points from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
UNKNOWN, LETTER, NUMBER, SIGN, SPACE = range(5)


class Vocabulary(ABC):
    """Base BPE vocabulary. ``spellings`` maps token ids to bytes; ``adds_space`` means texts get a prefix space."""

    table: MergeTable
    spellings: pa.Array
    adds_space: bool

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, treating special token strings as plain text. Null texts give an empty list."""
        pre_tokens, ids, offsets = self._merged(texts)
        id_lists = to_list_array(ids, offsets).take(pre_tokens.codes)
        return to_list_array(
            id_lists.values, id_lists.offsets.to_numpy()[pre_tokens.offsets]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count, matching the library when it adds no special tokens."""
        pre_tokens, _, offsets = self._merged(texts)
        return np.diff(
            counts_to_offsets(np.diff(offsets)[pre_tokens.codes])[pre_tokens.offsets]
        )

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token. Pre-tokens must be non-empty and already normalized."""
        return to_list_array(
            *self.table.merge(*self._symbols(*get_byte_buffers(pre_tokens)))
        )

    def _merged(self, texts: pa.Array) -> tuple[EncodedWords, np.ndarray, np.ndarray]:
        pre_tokens = self._pre_tokens(texts.fill_null("").cast(pa.string()))
        return pre_tokens, *self.table.merge(
            *self._symbols(*get_byte_buffers(pre_tokens.vocabulary))
        )

    @abstractmethod
    def _pre_tokens(self, texts: pa.Array) -> EncodedWords:
        """Split texts into pre-tokens, whose boundaries no token can cross."""

    @abstractmethod
    def _symbols(
        self, raw: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols of the pre-tokens before merging, and their offsets."""


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece BPE model with byte fallback. Adjacent symbols can merge if their concatenation is a piece."""

    def __init__(self, model: SentencePieceProcessor):
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i).replace(SPACE_MARKER, " ") for i in ids]
        vocab = {
            pieces[i]: i
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        }
        ranks = np.unique([-model.get_score(i) for i in ids], return_inverse=True)[
            1
        ].tolist()
        splits = (
            (piece[:pos], piece[pos:], i)
            for piece, i in vocab.items()
            for pos in range(1, len(piece))
        )
        self.table = MergeTable(
            (vocab[a], vocab[b], ranks[i], i)
            for a, b, i in splits
            if a in vocab and b in vocab
        )
        piece_bytes = (
            (
                bytes.fromhex(pieces[i][len("<0x") : -1])
                if model.is_byte(i)
                else pieces[i].encode()
            )
            for i in ids
        )
        self.spellings = pa.array(piece_bytes, pa.binary())
        self.adds_space = model.normalize("a").startswith(SPACE_MARKER)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        code_point_to_id = {
            ord(piece): i for piece, i in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        self._is_seam = is_utf8_start_byte(np.arange(2**16) & 0xFF)
        self._is_seam[
            [
                first << 8 | second
                for piece in vocab
                for first, second in pairwise(piece.encode())
            ]
        ] = False
        sample = PROBE_TEXT + "".join(map(chr, range(1, 0xD800))) + " "
        changes_text = model.normalize(sample) != f" {sample}".replace(
            " ", SPACE_MARKER
        )
        self._normalizer = model if changes_text else None

    def _pre_tokens(self, texts: pa.Array) -> EncodedWords:
        """Split between bytes that are adjacent in no piece. The model merges over full texts, but never there."""
        if self._normalizer is None:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        else:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        raw, offsets = get_byte_buffers(pc.replace_substring(texts, SPACE_MARKER, " "))
        is_boundary = np.ones(len(raw) + 1, bool)
        is_boundary[1:-1] = self._is_seam[raw[:-1].astype(np.uint16) << 8 | raw[1:]]
        return _split_at_boundaries(is_boundary, raw, offsets)

    def _symbols(
        self, raw: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_start_byte = is_utf8_start_byte(raw)
        ids = self._character_ids.take(decode_code_points(raw), mode="clip")[
            np.cumsum(is_start_byte) - 1
        ]
        keep_mask = is_start_byte | (ids < 0)
        return (
            np.where(ids < 0, self._byte_ids[raw], ids)[keep_mask],
            counts_to_offsets(keep_mask)[offsets],
        )


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE from the ``tokenizers`` library, with an optional end-of-word suffix."""

    def __init__(self, tokenizer: Tokenizer):
        definition = json.loads(tokenizer.to_str())
        vocab = definition["model"]["vocab"]
        suffix = definition["model"]["end_of_word_suffix"] or ""
        merges = enumerate(definition["model"]["merges"])
        self.table = MergeTable(
            (vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in merges
        )
        byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
            enumerate(NON_PRINTABLE_BYTES, start=0x100)
        )
        tokens = (
            tokenizer.id_to_token(i) or "" for i in range(max(vocab.values()) + 1)
        )
        self.spellings = pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ]
        )
        self.adds_space = bool(definition["pre_tokenizer"].get("add_prefix_space"))
        alphabet = [
            chr(code_point) for code_point in sorted(byte_decoder, key=byte_decoder.get)
        ]
        self._byte_ids, self._last_byte_ids = (
            np.array([vocab[x + end] for x in alphabet]) for end in ("", suffix)
        )
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = "|".join(map(re.escape, special_tokens))
        self._byte_of = byte_decoder
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        changes_text = self._normalizer is not None or self.adds_space
        self._splits_as_usual = (
            definition["pre_tokenizer"].get("use_regex") and not changes_text
        )
        self._kinds = np.full(sys.maxunicode + 1, UNKNOWN, np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count. A special token string counts as one token, the library's default."""
        if not self._specials:
            return super().count(texts)
        parts = pc.split_pattern_regex(texts.fill_null(""), self._specials)
        return (
            np.diff(
                counts_to_offsets(super().count(parts.flatten()) + 1)[
                    parts.offsets.to_numpy()
                ]
            )
            - 1
        )

    def _pre_tokens(self, texts: pa.Array) -> EncodedWords:
        if self._splits_as_usual:
            return self._split_as_usual(*get_byte_buffers(texts))
        normalize = self._normalizer.normalize_str if self._normalizer else str
        pre_tokenized = (
            self._splitter.pre_tokenize_str(normalize(text))
            for text in texts.to_pylist()
        )
        piece_bytes = [
            [piece.translate(self._byte_of).encode("latin-1") for piece, _ in pieces]
            for pieces in pre_tokenized
        ]
        encoded = (
            pa.array(piece_bytes, pa.list_(pa.binary())).flatten().dictionary_encode()
        )
        return EncodedWords(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(list(map(len, piece_bytes))),
        )

    def _split_as_usual(self, raw: np.ndarray, offsets: np.ndarray) -> EncodedWords:
        """Split into runs of letters, numbers, punctuation or whitespace, as the GPT-2 pre-tokenizer regex does.

        A run includes one leading space, if present. Contractions are separate pre-tokens.
        """
        char_classes = self._kinds_of(raw)
        is_text_start = np.zeros(len(raw) + 3, bool)
        is_text_start[offsets] = True
        is_boundary = is_text_start[:-2].copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        last_space = np.flatnonzero(
            (char_classes == SPACE) & is_boundary[1:] & ~is_text_start[1:-2]
        )
        is_boundary[last_space[raw[last_space] == ord(" ")] + 1] = False
        while not (is_start_byte := is_utf8_start_byte(raw[last_space])).all():
            last_space -= ~is_start_byte
        is_boundary[last_space] = True
        apostrophes = np.flatnonzero((raw == ord("'")) & is_boundary[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(contraction[1:], start=1):
                matches = matches[~is_text_start[matches + step]]
                matches = matches[raw[matches + step] == byte]
            is_boundary[matches + 1], is_boundary[matches + len(contraction)] = (
                False,
                True,
            )
        return _split_at_boundaries(is_boundary, raw, offsets)

    def _kinds_of(self, raw: np.ndarray) -> np.ndarray:
        """Return each byte's character class. The library classifies unseen characters, so its Unicode tables apply."""
        non_ascii = np.flatnonzero(raw > 0x7F)
        code_points = decode_code_points(raw[non_ascii])
        unique_code_points = np.union1d(code_points, np.arange(0x80))
        for code_point in unique_code_points[
            self._kinds[unique_code_points] == UNKNOWN
        ].tolist():
            matches = (
                len(self._splitter.pre_tokenize_str(probe + chr(code_point))) == 1
                for probe in "a1!"
            )
            self._kinds[code_point] = next(
                (
                    char_class
                    for char_class, is_match in enumerate(matches, start=LETTER)
                    if is_match
                ),
                SPACE,
            )
        char_classes = self._kinds[raw]
        char_classes[non_ascii] = self._kinds[code_points][
            np.cumsum(is_utf8_start_byte(raw[non_ascii])) - 1
        ]
        return char_classes

    def _symbols(
        self, raw: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        symbols = self._byte_ids[raw]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self._last_byte_ids[raw[last_byte_idx]]
        return symbols, offsets


def resolve_tokenizer_path(path: str) -> Path:
    """Resolve a bare file name against the ``TOKENIZER_DIR`` environment variable. Other paths are used as given."""
    return Path(
        "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", ""), path
    )


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Load and validate a SentencePiece ``.model`` or ``tokenizers`` JSON file, found by ``resolve_tokenizer_path``."""
    file = resolve_tokenizer_path(path)
    if file.suffix == ".model":
        model = SentencePieceProcessor(model_proto=file.read_bytes())
        vocabulary = SentencePieceVocabulary(model)
        probe = PROBE_TEXT
        expected = model.encode(PROBE_TEXT)
    else:
        tokenizer = Tokenizer.from_file(str(file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        probe = PROBE_TEXT + " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        vocabulary = ByteLevelVocabulary(tokenizer)
        expected = tokenizer.encode(probe, add_special_tokens=False).ids
    if vocabulary.encode(pa.array([probe])).to_pylist() != [expected]:
        raise ValueError(
            f"{path} is neither a byte-level BPE nor a SentencePiece BPE with byte fallback"
        )
    return vocabulary


def _split_at_boundaries(
    is_boundary: np.ndarray, raw: np.ndarray, offsets: np.ndarray
) -> EncodedWords:
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(raw, boundaries).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
