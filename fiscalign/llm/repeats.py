"""Corpus-wide deduplication of lines, paragraphs and passages at arbitrary positions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fiscalign.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    overlap_offsets,
    offsets_to_segment_ids,
    text_slices,
)
from fiscalign.llm.frames import deduplicate_by_doc_id, get_unused_column_name
from fiscalign.llm.passage_search import IS_DUPLICATE_EXPR, find_duplicate_passages
from fiscalign.llm.passages import normalize_text
from fiscalign.operators.joins import prepare_for_skew_join
from fiscalign.sources.scratch import materialize_as_parquet

# Delimiters for each unit type, and for sentences within a unit. A delimiter belongs to the preceding text.
UNIT_BREAK_PATTERNS = {
    "line": re.compile(r"\n"),
    "paragraph": re.compile(r"\n(?:[^\S\n]*\n)+"),
}
SENTENCE_BREAK_PATTERN = re.compile(r"[.!?。！？](?:\s++|(?<![.!?]))(?=\S)")
TRAILING_WHITESPACE_PATTERN = re.compile(r"[^\S\n]*\n?")
SPAN_FIELDS = ["start", "end", "kept_in", "kept_start"]
REMOVED_SPANS_TYPE = pa.list_(pa.struct(dict.fromkeys(SPAN_FIELDS, pa.int64())))
CLEANED_TEXT_TYPE = pa.struct({"text": pa.string(), "removed": REMOVED_SPANS_TYPE})


def remove_duplicate_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 32,
    min_run_chars: int = 0,
    split_sentences: bool = False,
    rank: Column | str = "doc_id",
) -> DataFrame:
    """Remove duplicate lines or paragraphs from ``text`` and list the removed spans in ``removed``.

    Units are compared case-insensitively after NFKC normalization and whitespace collapsing. The first occurrence is
    kept, ordered by ``rank`` (nulls last), ``doc_id`` and position, so duplicates within a document are removed too.
    Units shorter than ``min_chars`` characters repeat by chance and are not removed on their own. With
    ``split_sentences``, each sentence of a line is also treated as a unit.

    If ``min_run_chars`` is set, word sequences of at least that many characters that occur earlier are also removed,
    from the first matching word to the last. Such a passage may start and end mid-sentence and span any number of short
    or blank lines. An occurrence entirely within removed units does not count as the first occurrence.

    Each removed span has ``start`` and ``end`` offsets in code points of the original text. ``kept_in`` and
    ``kept_start`` locate the unit's first occurrence, or an earlier occurrence of the passage's opening words.
    Overlapping spans are merged. A span includes its trailing delimiter unless the preceding text still needs it.

    Rows with null or empty text, or a null id, are returned unchanged. For duplicate ids, only the row with the longest
    text is processed and returned. Texts are processed in full regardless of length, and empty input gives empty
    output. Other columns pass through, except that an existing ``removed`` column is overwritten.
    """
    docs = deduplicate_by_doc_id(docs)
    rules = _DedupRules(UNIT_BREAK_PATTERNS[unit], max(min_chars, 1), split_sentences)
    corpus = _PartitionedCorpus(docs, rank)
    span_schema = f"doc_id long, rank {corpus.texts.schema['rank'].dataType.simpleString()}, start long, end long"
    duplicates = _find_duplicate_spans(
        materialize_as_parquet(
            corpus.texts.mapInArrow(rules.hash_units, f"{span_schema}, digest binary")
        )
    )
    if min_run_chars > 0:
        duplicates = materialize_as_parquet(duplicates)
        passages = find_duplicate_passages(
            corpus.texts, corpus.texts_beside, duplicates, min_run_chars
        )
        duplicates = duplicates.union(passages.select("doc_id", *SPAN_FIELDS))

    temp_col = get_unused_column_name(docs, "cuts")
    clean_udf = F.arrow_udf(
        _clean_texts, from_arrow_type(CLEANED_TEXT_TYPE)
    ).asNondeterministic()
    cleaned = corpus.rows_beside(duplicates, temp_col).withColumn(
        temp_col, clean_udf("text", temp_col)
    )
    return cleaned.withColumns(
        {"text": F.col(temp_col)["text"], "removed": F.col(temp_col)["removed"]}
    ).drop(temp_col)


class _PartitionedCorpus:
    """Documents repartitioned by id, so that every join with their spans reuses a single shuffle."""

    def __init__(self, docs: DataFrame, rank: Column | str):
        self._key = get_unused_column_name(docs, "cut_id")
        self._ranked = (F.col("doc_id").cast("long"), rank, "text")
        join_key = F.coalesce(
            F.col("doc_id").cast("long"), F.xxhash64(F.lit("no id"), "text")
        )
        self._shuffled = docs.withColumn(self._key, join_key).repartition(self._key)
        self.texts = (
            docs.select(*self._ranked)
            .toDF("doc_id", "rank", "text")
            .dropna(subset=["doc_id", "text"])
        )

    def rows_beside(self, spans: DataFrame, spans_col: str) -> DataFrame:
        spans_by_doc = (
            spans.groupBy("doc_id")
            .agg(F.collect_list(F.struct(*spans.columns[1:])))
            .toDF(self._key, spans_col)
        )
        return self._shuffled.join(spans_by_doc.hint("merge"), self._key, "left").drop(
            self._key
        )

    def texts_beside(self, spans: DataFrame) -> DataFrame:
        spans_col = get_unused_column_name(self._shuffled, "spans")
        # Spark only reuses a shuffle across steps that read the same columns and rows, so read all of them here.
        other_cols_hash = F.xxhash64(
            F.to_json(F.struct("*").dropFields("text", spans_col))
        )
        joined = self.rows_beside(spans, spans_col)
        return joined.select(*self._ranked, spans_col, other_cols_hash).toDF(
            "doc_id", "rank", "text", "spans", "others"
        )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return all but the first span per digest, each with the first span's location. Skewed digests are split."""
    # Count on the digest column alone first, so that only the full rows of duplicated spans need ranking.
    duplicate_digests = (
        spans.groupBy("digest").count().where("count > 1").select("digest")
    )
    spans = materialize_as_parquet(
        spans.join(prepare_for_skew_join(duplicate_digests), "digest", "left_semi")
    )
    earliest = spans.groupBy("digest").agg(
        F.min(F.struct(F.isnull("rank"), "rank", "doc_id", "start")).alias("kept")
    )
    first_locations = earliest.select(
        "digest",
        F.col("kept.doc_id").alias("kept_in"),
        F.col("kept.start").alias("kept_start"),
    )
    return (
        spans.join(prepare_for_skew_join(first_locations), "digest")
        .where(IS_DUPLICATE_EXPR)
        .select("doc_id", *SPAN_FIELDS)
    )


@dataclass(frozen=True)
class _DedupRules:
    breaks: re.Pattern
    min_chars: int
    split_sentences: bool

    def hash_units(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            hashed_units = [
                (row_idx, *unit)
                for row_idx, text in enumerate(rows["text"].to_pylist())
                for unit in self._units(text)
            ]
            if hashed_units:
                row_idx, start, end, digest = map(
                    pa.array, zip(*hashed_units, strict=True)
                )
                doc_columns = {
                    name: rows[name].take(row_idx) for name in ("doc_id", "rank")
                }
                yield pa.record_batch(
                    doc_columns | {"start": start, "end": end, "digest": digest}
                )

    def _units(self, text: str) -> Iterator[tuple[int, int, bytes]]:
        for unit_span in _spans(self.breaks, text, 0, len(text)):
            sentence_spans = _spans(SENTENCE_BREAK_PATTERN, text, *unit_span)
            sentences = [
                " ".join(normalize_text(text[start:end]).split())
                for start, end in sentence_spans
            ]
            units = (
                dict(zip(sentence_spans, sentences, strict=True))
                if self.split_sentences
                else {}
            )
            for span, unit in (units | {unit_span: " ".join(sentences)}).items():
                if len(unit) >= self.min_chars:
                    yield *span, xxhash.xxh3_128_digest(unit.encode())


def _spans(
    delimiter: re.Pattern, text: str, start: int, end: int
) -> list[tuple[int, int]]:
    boundaries = [match.end() for match in delimiter.finditer(text, start, end)]
    return list(zip([start, *boundaries], [*boundaries, end], strict=True))


def _clean_texts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    chunks = (
        map(
            _remove_spans,
            texts[row_slice].to_pylist(),
            _merge_overlapping_removals(cuts[row_slice]).to_pylist(),
        )
        for row_slice in text_slices(texts)
    )
    return pa.concat_arrays([pa.array(chunk, CLEANED_TEXT_TYPE) for chunk in chunks])


def _merge_overlapping_removals(span_lists: pa.Array) -> pa.Array:
    """Sort each row's spans and merge overlapping ones, keeping the source location of the first span in each group."""
    row_ids = offsets_to_segment_ids(
        counts_to_offsets(pc.list_value_length(span_lists).fill_null(0).to_numpy())
    )
    start, end, kept_in, kept_start = (
        field.to_numpy() for field in span_lists.flatten().flatten()
    )
    order = np.lexsort([kept_start, kept_in, -end, start, row_ids])
    group_starts = overlap_offsets(row_ids[order], start[order], end[order])[:-1]
    first_idx = order[group_starts]
    fields = (
        start[first_idx],
        np.maximum.reduceat(end[order], group_starts),
        kept_in[first_idx],
        kept_start[first_idx],
    )
    offsets = np.searchsorted(row_ids[first_idx], np.arange(len(span_lists) + 1))
    return to_list_array(pa.StructArray.from_arrays(fields, SPAN_FIELDS), offsets)


def _remove_spans(text: str | None, cuts: list[dict] | None) -> dict:
    """Remove each span and its trailing whitespace, keeping the newline if other text remains on that line."""
    if not cuts:
        return {"text": text, "removed": []}
    pieces, position, is_mid_line = [], 0, False
    for span, next_start in zip(
        cuts, [*(span["start"] for span in cuts[1:]), len(text) + 1], strict=True
    ):
        if piece := text[position : span["start"]]:
            pieces.append(piece)
            is_mid_line = not piece.endswith("\n")
        last_word_end = span["start"] + len(text[span["start"] : span["end"]].rstrip())
        end = max(
            span["end"],
            TRAILING_WHITESPACE_PATTERN.match(text, last_word_end, next_start).end(),
        )
        keep_newline = is_mid_line and end < next_start and text[end - 1] == "\n"
        position = span["end"] = last_word_end if keep_newline else end
    return {"text": "".join([*pieces, text[position:]]), "removed": cuts}
