"""Audit formatted conversations to verify that no turn was lost and that the loss mask covers the right text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalign.llm.arrays import text_slices
from fiscalign.llm.chat import make_chat_tokenizer_loader, parse_turns, unescape
from fiscalign.llm.offsets import OffsetTokenizer

COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss_text"}
SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", *COUNT_COLUMNS], pa.int64())
    | dict.fromkeys(DIGEST_SOURCE_COLUMNS, pa.string())
)
PARSED_PART_SCHEMA = pa.schema(
    [
        *SUMMARY_SCHEMA,
        ("part", pa.int64()),
        *((name, pa.string()) for name in DIGEST_SOURCE_COLUMNS.values()),
    ]
)
BATCH_ROWS = 10_000


def summarize_examples(examples: DataFrame, tokenizer_path: str) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from the output of ``format_conversations``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, as parsed from the formatted text.
    ``loss_sha256`` hashes the decoded, unescaped tokens selected by the loss mask. Text is shuffled only for very long
    conversations, whose parts are hashed incrementally.
    """
    tokenizer = make_chat_tokenizer_loader(examples.sparkSession, tokenizer_path)
    parsed_parts = examples.mapInArrow(
        partial(_parse_example_batches, tokenizer),
        from_arrow_schema(PARSED_PART_SCHEMA),
    )
    sorted_parts = parsed_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(_aggregate_parts, from_arrow_schema(SUMMARY_SCHEMA))


def _parse_example_batches(
    tokenizer: Callable[[], OffsetTokenizer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        parsed_parts = [
            _read(tokenizer(), example) for example in chunk.to_struct_array()
        ]
        output_rows = [
            _summarize_parts([row]) if row.pop("is_whole") else row
            for row in parsed_parts
        ]
        yield pa.RecordBatch.from_pylist(output_rows, PARSED_PART_SCHEMA)


def _read(tokenizer: OffsetTokenizer, example: pa.StructScalar) -> dict:
    text = example["text"].as_py()
    ids = example["input_ids"].values.to_numpy()
    mask = example["loss_mask"].values.to_numpy(zero_copy_only=False)
    loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    loss_text = "".join(
        unescape(tokenizer.decode(ids[start:end])) for start, end in loss_spans
    )
    turns = parse_turns(text)
    return {
        **{name: example[name].as_py() for name in ("conv_id", "part", "is_whole")},
        "transcript": "".join(f"{role}\n{content}\n" for role, content in turns),
        "loss_text": loss_text,
        **dict(
            zip(
                COUNT_COLUMNS,
                (len(turns), len(loss_text), len(text), len(ids), int(mask.sum())),
                strict=True,
            )
        ),
    }


def _summarize_parts(parts: Iterable[dict]) -> dict:
    summary, digests = dict.fromkeys(COUNT_COLUMNS, 0), {
        name: sha256() for name in DIGEST_SOURCE_COLUMNS
    }
    for part in parts:
        summary = {"conv_id": part["conv_id"]} | {
            name: summary[name] + part[name] for name in COUNT_COLUMNS
        }
        for name, source in DIGEST_SOURCE_COLUMNS.items():
            digests[name].update(part[source].encode())
    return summary | {name: digest.hexdigest() for name, digest in digests.items()}


def _aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row_slice in text_slices(batch["transcript"])
        for row in batch[row_slice].to_pylist()
    )
    conversations = groupby(rows, itemgetter("conv_id", "turns_sha256"))
    summaries = (
        next(parts) if digest else _summarize_parts(parts)
        for (_, digest), parts in conversations
    )
    while batch := list(islice(summaries, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch, SUMMARY_SCHEMA)
