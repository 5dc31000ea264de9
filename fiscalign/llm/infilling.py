"""Fill-in-the-middle (FIM) training examples: split a text into three parts and move the middle to the end.

Each document is a piece table over its text and the three sentinels. The text's descriptor is split in three, each
form is a permutation of the resulting six descriptors, and the inverse permutation restores the text.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalign.llm.arrays import get_byte_buffers, is_utf8_start_byte, text_slices
from fiscalign.llm.frames import get_unused_column_name
from fiscalign.llm.piece_table import PieceTable, invert_permutation

SENTINELS = ("<P>", "<S>", "<M>")
PREFIX, MIDDLE, SUFFIX, PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = range(6)
PLAIN_FORM = "plain"
FORM_LAYOUTS = {
    "psm": (PREFIX_MARK, PREFIX, SUFFIX_MARK, SUFFIX, MIDDLE_MARK, MIDDLE),
    "spm": (SUFFIX_MARK, SUFFIX, PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE),
}
EXAMPLE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "text": pa.string(),
        "sha256": pa.string(),
    }
)
RESTORED_SCHEMA = pa.schema({"text": pa.string(), "sha256": pa.string()})


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sequence[str] = SENTINELS,
) -> DataFrame:
    """Return ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``, FIM ``text`` and ``sha256`` per row.

    A unit is a run of ASCII letters or any other single character. Splits fall on unit boundaries; parts may be empty.
    ``percent`` of the texts are reordered: ``spm_percent`` of those as suffix, prefix, middle, and the rest as prefix,
    suffix, middle, with each part preceded by its sentinel. Split points and form are sampled from the SHA-256 of
    ``<seed>:<doc_id>``, so task retries and duplicate rows give identical output. A null id hashes as an empty string.

    Texts that are null, empty or already contain a sentinel stay ``plain``, with both lengths null. Null text becomes
    empty. Texts are never truncated. Empty input returns no rows. Other columns are ignored.
    """
    formatter = _InfillingFormatter(
        seed, percent, spm_percent, _encode_sentinels(sentinels)
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        formatter.transform, from_arrow_schema(EXAMPLE_SCHEMA)
    )


def restore_texts(
    examples: DataFrame, sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """Restore each example's original ``text`` and its ``sha256`` using only ``text`` and ``form``.

    Both are null if the text is null or is missing a sentinel required by its form. Other columns pass through.
    """
    restore = partial(_restore_example, _encode_sentinels(sentinels))
    temp_column = get_unused_column_name(examples, "restored")

    def restore_batch(texts: pa.Array, forms: pa.Array) -> pa.Array:
        chunks = (
            (
                texts[row_slice].cast(pa.binary()).to_pylist(),
                forms[row_slice].to_pylist(),
            )
            for row_slice in text_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.array(map(restore, *chunk), pa.struct(RESTORED_SCHEMA))
                for chunk in chunks
            ]
        )

    restored = F.arrow_udf(
        restore_batch, from_arrow_schema(RESTORED_SCHEMA)
    ).asNondeterministic()("text", "form")
    fields = {field: F.col(temp_column)[field] for field in RESTORED_SCHEMA.names}
    return (
        examples.withColumn(temp_column, restored).withColumns(fields).drop(temp_column)
    )


@dataclass(frozen=True)
class _InfillingFormatter:
    seed: int
    percent: int
    spm_percent: int
    marks: tuple[bytes, ...]

    def transform(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            text_bytes, offsets = get_byte_buffers(chunk["text"].fill_null(""))
            boundaries = _find_unit_boundaries(text_bytes, offsets)
            doc_spans = zip(
                chunk["doc_id"].to_pylist(),
                pairwise(np.searchsorted(boundaries, offsets)),
                strict=True,
            )
            examples = [
                self._example(doc_id, text_bytes, boundaries[first : last + 1])
                for doc_id, (first, last) in doc_spans
            ]
            yield pa.RecordBatch.from_pylist(examples, EXAMPLE_SCHEMA)

    def _example(
        self, doc_id: int | None, text_bytes: np.ndarray, boundaries: np.ndarray
    ) -> dict:
        text = text_bytes[boundaries[0] : boundaries[-1]].tobytes()
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        *split_hashes, rate_hash, form_hash = struct.unpack_from(">4I", digest)
        if (
            not text
            or rate_hash % 100 >= self.percent
            or any(sentinel in text for sentinel in self.marks)
        ):
            table = PieceTable.of(text)
            layout = {"form": PLAIN_FORM}
        else:
            split_points = sorted(
                int(boundaries[split_hash % len(boundaries)] - boundaries[0])
                for split_hash in split_hashes
            )
            form = "spm" if form_hash % 100 < self.spm_percent else "psm"
            table = (
                PieceTable.of(text, *self.marks)
                .split(0, split_points)
                .arranged(FORM_LAYOUTS[form])
            )
            prefix_chars, middle_chars = (
                len(text[start:end].decode())
                for start, end in pairwise([0, *split_points])
            )
            layout = {
                "form": form,
                "prefix_chars": prefix_chars,
                "middle_chars": middle_chars,
            }
        return {
            "doc_id": doc_id,
            "n_units": len(boundaries) - 1,
            **layout,
            "text": bytes(table),
            "sha256": table.sha256(),
        }


def _find_unit_boundaries(text_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each unit, followed by the end offset of the last one."""
    lower = text_bytes | 0x20
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    is_boundary = np.append(is_utf8_start_byte(text_bytes), True)
    is_boundary[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _restore_example(
    marks: tuple[bytes, ...], example: bytes | None, form: str | None
) -> dict:
    if example is None:
        return {}
    table, split_points = PieceTable.of(example), [0]
    if form in FORM_LAYOUTS:
        for sentinel in (
            marks[piece_index - PREFIX_MARK] for piece_index in FORM_LAYOUTS[form][::2]
        ):
            start = example.find(sentinel, split_points[-1])
            split_points += [start, start + len(sentinel)]
        if split_points[1] != 0 or min(split_points) < 0:
            return {}
        table = (
            table.split(0, split_points[2:])
            .arranged(invert_permutation(FORM_LAYOUTS[form]))
            .arranged([PREFIX, MIDDLE, SUFFIX])
        )
    return {"text": bytes(table), "sha256": table.sha256()}


def _encode_sentinels(sentinels: Sequence[str]) -> tuple[bytes, ...]:
    """Encode the sentinels as bytes, rejecting overlaps that could cause a false match at a text-sentinel boundary."""
    alignments = [
        (left, right, offset)
        for left, right in product(sentinels, repeat=2)
        for offset in range(left == right, len(left))
    ]
    has_overlap = any(
        left[offset:].startswith(right) or right.startswith(left[offset:])
        for left, right, offset in alignments
    )
    if len(sentinels) != 3 or len(set(sentinels)) != 3 or has_overlap:
        raise ValueError(
            "sentinels must be three texts that cannot overlap themselves or one another"
        )
    return tuple(sentinel.encode() for sentinel in sentinels)
