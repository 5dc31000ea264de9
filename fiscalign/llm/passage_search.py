"""Find every passage that duplicates an earlier one in the corpus, in three stages that each narrow the candidates.

1. Count anchors and keep only the text around those that occur more than once.
2. Split that text into runs and hash each run. Every occurrence of a run after the first is a duplicate.
3. Expand only the distinct runs into windows, to resolve passage boundaries at word level.

Spans are partitioned by anchor, so identical spans are co-located. Frequent anchors are salted to avoid skew, and the
first occurrences from each salt are then repartitioned by digest for a final comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.llm.arrays import (
    merge_overlapping_spans,
    mix64,
    overlap_offsets,
    offsets_to_segment_ids,
    run_offsets,
    text_slices,
)
from fiscalign.llm.frames import deterministic_uniform
from fiscalign.llm.passages import Spans, TextWindows

# Hot anchors are estimated from this fraction of the texts plus all long texts. This only affects partitioning.
SAMPLED_SHARE = 0.01
LONG_TEXT_BYTES = 2**18
MIN_COMMON_ANCHORS = 1000
CHARS_PER_SALT = 2**14
BYTES_AT_ONCE = 2**18
IS_DUPLICATE_EXPR = "doc_id != kept_in OR start != kept_start"


def find_duplicate_passages(
    texts: DataFrame,
    attach_spans: Callable[[DataFrame], DataFrame],
    removed_spans: DataFrame,
    n_chars: int,
) -> DataFrame:
    """Return spans covering all duplicate passages of at least ``n_chars`` characters outside ``removed_spans``.

    The returned spans may overlap. ``texts`` must have ``doc_id``, ``rank`` and ``text`` columns. ``attach_spans``
    takes a DataFrame of spans and returns the texts with those spans in a ``spans`` array column.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doc_schema = f"doc_id long, rank {texts.schema['rank'].dataType.simpleString()}"
    span_schema = f"{doc_schema}, route long, is_common boolean, start long, end long"
    linked_schema = f"{span_schema}, digest long, kept_in long, kept_start long"
    search = _PassageSearch(n_chars, np.empty(0, np.int64), n_partitions)

    is_sampled = (deterministic_uniform("doc_id") < SAMPLED_SHARE) | (
        F.octet_length("text") > LONG_TEXT_BYTES
    )
    sample = texts.where(is_sampled).withColumn(
        "spans", F.lit(None).cast("array<struct<start: long, end: long>>")
    )
    anchor_stats = (
        sample.mapInArrow(search.anchors, span_schema)
        .groupBy("route")
        .agg(F.count("*"), F.sum(F.expr("end - start")))
    )
    hot_anchors = (
        anchor_stats.toDF("anchor", "n", "chars")
        .where("n > 1")
        .orderBy(F.desc("chars"), "anchor")
    )
    search = replace(
        search,
        common=hot_anchors.limit(MIN_COMMON_ANCHORS + 4 * n_partitions)
        .toArrow()[0]
        .to_numpy(),
    )

    anchors = attach_spans(removed_spans.select("doc_id", "start", "end")).mapInArrow(
        search.anchors, span_schema
    )
    with_counts = anchors.withColumn(
        "n", F.count("*").over(Window.partitionBy("route"))
    )
    candidates = with_counts.where("is_common OR n > 1").select(
        "doc_id", "start", "end"
    )
    runs = _link_to_first_occurrence(
        attach_spans(candidates).mapInArrow(
            search.runs, f"{linked_schema}, text string"
        )
    )
    windows = _link_to_first_occurrence(
        runs.sortWithinPartitions("route", *_occurrence_order()).mapInArrow(
            search.windows, linked_schema
        )
    )
    remaining = windows.where(f"is_common OR {IS_DUPLICATE_EXPR}").mapInArrow(
        _merge_overlapping_duplicates, linked_schema
    )
    return _link_to_first_occurrence(
        remaining.withColumn(
            "route", F.expr(f"if({IS_DUPLICATE_EXPR}, doc_id, digest)")
        )
    ).where(IS_DUPLICATE_EXPR)


def _occurrence_order() -> list[Column]:
    return [F.asc_nulls_last("rank"), F.asc("doc_id"), F.asc("start")]


def _link_to_first_occurrence(spans: DataFrame) -> DataFrame:
    """Link each span to the first span with the same ``route`` and ``digest``, which may be itself.

    Spans already marked as duplicates keep their existing link.
    """
    window_spec = Window.partitionBy("route", "digest").orderBy(_occurrence_order())
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earliest = {
        "kept_in": F.first("doc_id").over(running_window),
        "kept_start": F.first("start").over(running_window),
    }
    link_cols = {
        name: F.when(F.expr(IS_DUPLICATE_EXPR), F.col(name)).otherwise(first)
        for name, first in earliest.items()
    }
    return spans.repartition("route").withColumns(link_cols)


@dataclass(frozen=True)
class _PassageSearch:
    n_chars: int
    common: np.ndarray
    n_salts: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches, "doc_id"):
            spans = TextWindows(
                rows["text"].fill_null("").to_pylist(),
                self.n_chars,
                _listed(rows["spans"]),
            ).by_anchor()
            yield pa.record_batch(self._routed(rows, spans, spans.hashes))

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches, "spans"):
            (row_idx, starts, ends), texts = (
                merge_overlapping_spans(*_listed(rows["spans"])),
                rows["text"].to_pylist(),
            )
            excerpts = [
                texts[i][start:end]
                for i, start, end in zip(row_idx, starts, ends, strict=True)
            ]
            runs, anchors = TextWindows(excerpts, self.n_chars).by_run()
            run_texts = pa.array(
                [
                    excerpts[i][start:end]
                    for i, start, end, _ in zip(*runs, strict=True)
                ],
                pa.string(),
            )
            sources = (
                rows.select(["doc_id", "rank"])
                .take(row_idx)
                .append_column("start", pa.array(starts))
            )
            yield self._traced(
                sources, runs, anchors, np.arange(len(anchors))
            ).append_column("text", run_texts)

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand distinct runs into windows, passing duplicate runs through.

        Runs with the same ``route`` start with the same anchor and arrive in occurrence order, so the windows they
        share can be deduplicated before the shuffle.
        """
        for batch in batches:
            is_duplicate = _is_duplicate(batch)
            yield batch.drop_columns("text").filter(is_duplicate)
            for runs in _parts([batch.filter(~is_duplicate)], "text"):
                windows, anchors = TextWindows(
                    runs["text"].to_pylist(), self.n_chars
                ).one_by_one()
                dedup_keys = windows.hashes + runs["route"].to_numpy()[windows.rows]
                _, first_idx, inverse = np.unique(
                    dedup_keys, return_index=True, return_inverse=True
                )
                yield from _merge_overlapping_duplicates(
                    [self._traced(runs, windows, anchors, first_idx[inverse])]
                )

    def _traced(
        self,
        sources: pa.RecordBatch,
        spans: Spans,
        anchors: np.ndarray,
        first_idx: np.ndarray,
    ) -> pa.RecordBatch:
        """Convert excerpt-relative ``spans`` to document offsets and link each to the span at its ``first_idx``.

        The ``start`` column of ``sources`` holds each excerpt's offset in its document.
        """
        shift = sources["start"].to_numpy()[spans.rows]
        span_cols = self._routed(
            sources,
            spans._replace(starts=spans.starts + shift, ends=spans.ends + shift),
            anchors,
        )
        link_cols = {
            "kept_in": span_cols["doc_id"].take(first_idx),
            "kept_start": span_cols["start"][first_idx],
        }
        return pa.record_batch(span_cols | {"digest": spans.hashes} | link_cols)

    def _routed(self, texts: pa.RecordBatch, spans: Spans, anchors: np.ndarray) -> dict:
        doc_cols = {name: texts[name].take(spans.rows) for name in ("doc_id", "rank")}
        is_common = pc.is_in(anchors, pa.array(self.common)).to_numpy(
            zero_copy_only=False
        )
        salts = (
            mix64(doc_cols["doc_id"].to_numpy().view(np.uint64)).view(np.int64)
            + spans.starts // CHARS_PER_SALT
        )
        partition_key = anchors + is_common * (salts % self.n_salts)
        return doc_cols | {
            "route": partition_key,
            "is_common": is_common,
            "start": spans.starts,
            "end": spans.ends,
        }


def _is_duplicate(spans: pa.RecordBatch) -> np.ndarray:
    return np.not_equal(spans["doc_id"], spans["kept_in"]) | np.not_equal(
        spans["start"], spans["kept_start"]
    )


def _merge_overlapping_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge overlapping duplicate spans by extending the first one to cover the rest."""
    for spans in batches:
        is_duplicate = _is_duplicate(spans)
        duplicates = spans.filter(is_duplicate).sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        doc_ids, starts, ends = (
            duplicates[name].to_numpy() for name in ("doc_id", "start", "end")
        )
        first_idx = overlap_offsets(
            offsets_to_segment_ids(run_offsets(doc_ids)), starts, ends
        )[:-1]
        merged_ends = pa.array(np.maximum.reduceat(ends, first_idx))
        yield duplicates.take(first_idx).set_column(
            spans.schema.get_field_index("end"), "end", merged_ends
        )
        yield spans.filter(~is_duplicate)


def _parts(
    batches: Iterable[pa.RecordBatch], required_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield small, non-empty batches of the rows where ``required_col`` is not null."""
    sub_batches = (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], BYTES_AT_ONCE)
    )
    return filter(
        len, (rows.filter(rows[required_col].is_valid()) for rows in sub_batches)
    )


def _listed(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of spans into arrays of row indices, starts and ends."""
    rows = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    return (
        rows,
        spans.flatten().field("start").to_numpy(),
        spans.flatten().field("end").to_numpy(),
    )
