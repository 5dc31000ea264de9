"""Format conversations as training examples, with a loss mask aligned using token offsets.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. All three markers are single tokens, so no token crosses a
content boundary and the mask covers exactly a turn's text. In roles and texts, ``<|`` is escaped as ``<\\|``, and one
backslash is added to any already between the two. Escaping is reversible and prevents marker injection.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalign.llm.arrays import text_slices
from fiscalign.llm.frames import cache_per_worker
from fiscalign.llm.offsets import OffsetTokenizer, offset_tokenizer
from fiscalign.llm.tokens import read_tokenizer
from fiscalign.operators.joins import broadcast_if_small

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (START, SEPARATOR, END))), re.DOTALL
)
MARKER_CHARS = len(START + SEPARATOR + END)
BATCH_CHARS = 2**20
EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into its original (role, text) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in TURN_PATTERN.findall(text)
    ]


def make_chat_tokenizer_loader(
    spark: SparkSession, path: str
) -> Callable[[], OffsetTokenizer]:
    """Return a per-worker loader for the tokenizer in a JSON or rank file, with the markers as special tokens."""
    return cache_per_worker(
        spark, offset_tokenizer, read_tokenizer(path), (START, SEPARATOR, END)
    )


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    trained_roles: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    part_chars: int = 2**19,
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``is_whole``, formatted ``text``, ``input_ids`` and ``loss_mask`` for each part.

    The mask covers the text of ``trained_roles``, plus their end markers if ``train_on_end`` is set. Turns are ordered
    by ``turn`` (nulls last), then role and text. A null role or text is treated as empty, duplicate rows are kept, and
    rows with a null ``conv_id`` form one conversation. Empty input returns no rows. Other columns are ignored.

    Long conversations are split at turn boundaries into numbered parts of about ``part_chars``, spread across tasks.
    Concatenating the parts in order restores the conversation; most have only one. Turns are never split or dropped.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    total_chars = F.sum(F.length("role") + F.length("text") + MARKER_CHARS)
    conv_stats = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.ceil(total_chars / part_chars).alias("n_ranges"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
    )
    turn_range = F.coalesce(
        F.width_bucket("turn", "first", F.col("last") + 1.0, "n_ranges"),
        F.col("n_ranges") + 1,
    )
    turns_with_stats = turns.join(
        broadcast_if_small(conv_stats.where("n_ranges > 1")),
        F.expr("conv_id <=> long_id"),
        "left",
    )
    tokenizer = make_chat_tokenizer_loader(turns.sparkSession, tokenizer_path)
    encode = partial(
        _encode_batches, tokenizer, frozenset(trained_roles), train_on_end, part_chars
    )
    return (
        turns_with_stats.select(
            "conv_id", turn_range.alias("range"), "turn", "role", "text"
        )
        .repartition("conv_id", "range")
        .sortWithinPartitions(
            "conv_id", "range", F.asc_nulls_last("turn"), "role", "text"
        )
        .drop("turn")
        .mapInArrow(encode, from_arrow_schema(EXAMPLE_SCHEMA))
    )


def _encode_batches(
    tokenizer: Callable[[], OffsetTokenizer],
    trained_roles: frozenset,
    train_on_end: bool,
    part_chars: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    examples, n_chars = [], 0
    rows = (
        row
        for batch in batches
        for row_slice in text_slices(batch["text"])
        for row in batch[row_slice].to_pylist()
    )
    for (conv_id, turn_range), turns in groupby(rows, itemgetter("conv_id", "range")):
        for part_index, part in enumerate(_parts(turns, part_chars)):
            text, loss_spans = _render_turns(part, trained_roles, train_on_end)
            metadata = {
                "conv_id": conv_id,
                "part": ((turn_range or 0) << 32) + part_index,
                "is_whole": turn_range is None,
            }
            examples.append(metadata | _encode(tokenizer(), text, loss_spans))
            n_chars += len(text)
            if n_chars >= BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(examples, EXAMPLE_SCHEMA)
                examples, n_chars = [], 0
    if examples:
        yield pa.RecordBatch.from_pylist(examples, EXAMPLE_SCHEMA)


def _parts(turns: Iterable[dict], part_chars: int) -> Iterator[list[dict]]:
    part, n_chars = [], 0
    for turn in turns:
        if n_chars >= part_chars:
            yield part
            part, n_chars = [], 0
        part.append(turn)
        n_chars += len(turn["role"]) + len(turn["text"]) + MARKER_CHARS
    yield part


def _render_turns(
    turns: list[dict], trained_roles: frozenset, train_on_end: bool
) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted text and the ordered character spans that contribute to the loss."""
    rendered, loss_spans, length = [], [], 0
    for turn in turns:
        header = START + escape(turn["role"]) + SEPARATOR
        content = escape(turn["text"])
        rendered += [header, content, END]
        start = length + len(header)
        length = length + len(header) + len(content) + len(END)
        if turn["role"] in trained_roles:
            loss_spans.append((start, length if train_on_end else start + len(content)))
    return "".join(rendered), loss_spans


def _encode(
    tokenizer: OffsetTokenizer, text: str, loss_spans: list[tuple[int, int]]
) -> dict:
    tokens = tokenizer.encode(text)
    mask = np.zeros(len(tokens.ids), bool)
    for start, end in loss_spans:
        mask[
            tokens.ends.searchsorted(start, "right") : tokens.starts.searchsorted(
                end, "left"
            )
        ] = True
    return {"text": text, "input_ids": tokens.ids, "loss_mask": mask}
