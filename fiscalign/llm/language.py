"""Language identification using interpolated Kneser-Ney character models, with calibrated rejection.

Each n-gram is packed into one integer: up to four UTF-16 code units, with the last unit in the highest bits. A right
shift drops the leading units, and a mask drops the last one. Spark counts the n-grams across all training texts and
derives the lower-order counts.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fiscalign.llm.arrays import (
    lookup_sorted,
    mix64,
    counts_to_offsets,
    segment_sums,
    text_slices,
)
from fiscalign.llm.frames import (
    is_holdout,
    top_k_by_count,
    get_unused_column_name,
    make_text_udf,
)
from fiscalign.sources.scratch import materialize

log = logging.getLogger(__name__)

UNDETERMINED = "und"
NGRAM_ORDER = 4
CODE_UNIT_BITS = 16
UNITS_AT_ONCE = 2**22
# Below roughly this many characters, sampling noise affects a text's cross-entropy more than its content does.
MIN_RELIABLE_CHARS = 200
# Floor on the rejection threshold: fewer excess bits per character do not indicate another language, even when the
# corpus is very uniform.
MIN_EXCESS_ENTROPY = 0.25
MIN_CALIBRATION_DOCS = 10
TEMPERATURES = (1.0, 1.5, 2.0, 3.0, 5.0, 8.0, 15.0, 30.0)


def _normalize_char(character: str) -> int:
    if character.isspace() or character < " ":
        return ord(" ")
    return ord("0") if character.isdigit() else ord(character.lower()[0])


NORMALIZED_CODE_UNITS = np.array(
    [_normalize_char(chr(unit)) for unit in range(2**CODE_UNIT_BITS)], "<u2"
)


@dataclass(frozen=True)
class CharacterModel:
    """Per-language model: sorted hashes of n-grams with discounted probabilities and contexts with backoff weights."""

    ngrams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> CharacterModel:
        ngrams, contexts = (
            mix64(table[name].to_numpy().view(np.uint64))
            for name in ("ngram", "context")
        )
        sort_idx = np.argsort(ngrams)
        probs = table["share"].to_numpy()[sort_idx]
        contexts, context_idx = np.unique(contexts[sort_idx], return_inverse=True)
        return cls(
            ngrams[sort_idx],
            probs,
            contexts,
            1 - np.bincount(context_idx, probs).astype(np.float64),
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last code unit given the preceding units."""
        probs = np.full(len(ngrams), 2.0**-CODE_UNIT_BITS)
        for order in range(1, NGRAM_ORDER + 1):
            suffixes = ngrams >> np.uint64(CODE_UNIT_BITS * (NGRAM_ORDER - order))
            contexts = suffixes & np.uint64(2 ** (CODE_UNIT_BITS * (order - 1)) - 1)
            probs *= lookup_sorted(self.contexts, self.leftovers, mix64(contexts), 1)
            probs += lookup_sorted(self.ngrams, self.shares, mix64(suffixes), 0)
        return probs


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models and baseline cross-entropies, with the maximum allowed excess over the baseline."""

    languages: dict[str, CharacterModel]
    usual_entropy: dict[str, float]
    max_excess: float = math.inf
    temperature: float = 1.0

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language, its cross-entropy, and per-language log-likelihood gaps in bits."""
        bits = np.zeros((len(texts), max(len(self.languages), 1)))
        n_chars = np.zeros(len(texts), np.int64)
        for ngrams, offsets in _iter_ngrams(texts):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            n_chars += np.diff(offsets)
            for lang_idx, model in enumerate(self.languages.values()):
                bits[:, lang_idx] -= segment_sums(
                    np.log2(model.probabilities(unique_ngrams))[indices], offsets
                )
        has_letter = _has_letter(texts)
        is_unknown = ~has_letter.to_numpy(zero_copy_only=False) | (not self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        fields = {
            "lang_pred": labels.take(
                np.where(is_unknown, len(labels) - 1, bits.argmin(axis=1))
            ),
            "cross_entropy": pa.array(bits.min(axis=1) / n_chars, mask=is_unknown),
            "has_letter": has_letter,
            "n_chars": pa.array(n_chars),
            "gaps": pa.array(list(bits - bits.min(axis=1, keepdims=True))),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_language_model(
    docs: DataFrame,
    false_rejection_rate: float = 0.005,
    holdout_fraction: float = 0.1,
    max_ngrams: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on documents with non-null ``text`` and ``lang`` and at least one letter, without deduplicating.

    A trial model is fitted with ``holdout_fraction`` of the texts held out. Its holdout scores calibrate the confidence
    temperature and the rejection threshold, which at most ``false_rejection_rate`` of them exceed. With fewer than ten
    holdout texts, score-based rejection is disabled. The final model is fitted on all texts. Since every task loads it,
    it is pruned with a warning if its total size exceeds ``max_ngrams``. Pruning drops the rarest n-grams from the
    largest (language, order) groups, and their probability mass backs off to the next lower order.
    """
    labelled = (
        docs.select("text", "lang")
        .dropna()
        .withColumn("held_back", is_holdout(holdout_fraction))
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, held_back boolean, ngram long, n long"
    )
    counts = partial_counts.groupBy("lang", "held_back", "ngram").agg(
        F.sum("n").alias("n")
    )
    is_trial = F.explode(
        F.when(F.col("held_back"), F.lit([False])).otherwise(F.lit([False, True]))
    )
    probs = _compute_discounted_probs(counts.withColumn("trial", is_trial), max_ngrams)
    trial_model = LanguageModel(_collect_character_models(probs.where("trial")), {})
    calibrated_model = _calibrate(
        trial_model, labelled.where("held_back"), false_rejection_rate
    )
    return replace(
        calibrated_model, languages=_collect_character_models(probs.where("NOT trial"))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score``, ``cross_entropy`` in bits, and ``rejected`` per row.

    Scoring uses the full text and no other features. Ties go to the first language by name. A text is rejected if its
    cross-entropy is unusually high even under the best model. Null texts and texts without letters are labelled ``und``
    with score 0 and rejected. If the model has no languages, all other texts are also ``und`` but are not rejected.
    Duplicate rows get identical results; other columns are ignored.
    """
    scored = docs.select("doc_id", _score_text(model).alias("measure"))
    scores = F.col("measure")
    return scored.select(
        "doc_id",
        "measure.lang_pred",
        F.when(scores.cross_entropy.isNull(), 0.0)
        .otherwise(_confidence(scores, model.temperature))
        .alias("score"),
        "measure.cross_entropy",
        _is_rejected(scores, model).alias("rejected"),
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects. Preserves all columns and does not shuffle."""
    scores_col = get_unused_column_name(docs, "measure")
    return (
        docs.withColumn(scores_col, _score_text(model))
        .where(~_is_rejected(F.col(scores_col), model))
        .drop(scores_col)
    )


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams with per-text offsets.

    Texts are padded with spaces on both sides. One n-gram ends at each code unit, and one at the trailing space.
    """
    padded = [
        f"{' ' * (NGRAM_ORDER - 1)}{text or ''} ".encode("utf-16-le")
        for text in texts.to_pylist()
    ]
    units = np.frombuffer(b"".join(padded), "<u2")
    boundaries = counts_to_offsets([len(text) // 2 for text in padded])
    cross_text_idx = (boundaries[1:, None] - np.arange(NGRAM_ORDER - 1, 0, -1)).ravel()
    for start in range(0, len(units) - NGRAM_ORDER + 1, UNITS_AT_ONCE):
        normalized = NORMALIZED_CODE_UNITS[
            units[start : start + UNITS_AT_ONCE + NGRAM_ORDER - 1]
        ]
        windows = np.ndarray(
            len(normalized) - NGRAM_ORDER + 1,
            "<u8",
            normalized,
            strides=normalized.strides,
        )
        skip_idx = (
            cross_text_idx[
                (cross_text_idx >= start) & (cross_text_idx < start + len(windows))
            ]
            - start
        )
        offsets = np.clip(boundaries - start, 0, len(windows))
        yield np.delete(windows, skip_idx), offsets - np.searchsorted(skip_idx, offsets)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}").fill_null(False)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = (
            pa.table(batch)
            .drop_columns("text")
            .append_column("row", pa.array(np.arange(len(batch))))
        )
        groups = rows.filter(_has_letter(batch["text"])).group_by(
            ["lang", "held_back"], use_threads=False
        )
        for group in groups.aggregate([("row", "list")]).to_pylist():
            texts = batch["text"].take(group["row_list"])
            for chunk, _ in chain.from_iterable(
                _iter_ngrams(texts[span]) for span in text_slices(texts, UNITS_AT_ONCE)
            ):
                ngrams, counts = pc.value_counts(
                    pa.array(chunk.view(np.int64))
                ).flatten()
                labels = {
                    name: pa.repeat(group[name], len(counts))
                    for name in ("lang", "held_back")
                }
                yield pa.record_batch({**labels, "ngram": ngrams, "n": counts})


def _compute_discounted_probs(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Compute ``(n - discount) / context total``. For lower orders, ``n`` is the Kneser-Ney continuation count."""
    group_cols = ["trial", "lang", "order"]
    suffixes = [
        F.struct(
            F.lit(order).alias("order"),
            F.shiftrightunsigned("ngram", CODE_UNIT_BITS * (NGRAM_ORDER - order)).alias(
                "ngram"
            ),
            F.shiftrightunsigned(
                "ngram", CODE_UNIT_BITS * max(NGRAM_ORDER - order - 1, 0)
            ).alias("extended"),
        )
        for order in range(1, NGRAM_ORDER + 1)
    ]
    adjusted_count = F.when(F.col("order") == NGRAM_ORDER, F.sum("n")).otherwise(
        F.count_distinct("extended")
    )
    ngram_counts = materialize(
        counts.select("trial", "lang", "n", F.inline(F.array(*suffixes)))
        .groupBy(*group_cols, "ngram")
        .agg(adjusted_count.alias("n"))
        .withColumn(
            "context",
            F.expr(f"ngram & (shiftleft(1L, {CODE_UNIT_BITS} * (order - 1)) - 1)"),
        )
        .withColumn(
            "total", F.sum("n").over(Window.partitionBy(*group_cols, "context"))
        )
    )
    n1, n2 = (F.count_if(F.col("n") == frequency) + 1 for frequency in (1, 2))
    size_aggs = F.count("*").alias("need"), F.sum("n").alias("mass")
    stats = materialize(
        ngram_counts.groupBy(*group_cols).agg(
            (n1 / (n1 + 2 * n2)).alias("discount"), *size_aggs
        )
    )
    stats_rows = stats.collect()
    trial, final = (
        [row for row in stats_rows if row.trial == is_trial]
        for is_trial in (True, False)
    )
    quota = F.when(F.col("trial"), _compute_ngram_quota(trial, max_ngrams)).otherwise(
        _compute_ngram_quota(final, max_ngrams)
    )
    top_ngrams = top_k_by_count(ngram_counts, quota, group_cols)
    if sum(row.need for row in final) > max_ngrams:
        _log_pruning(final, top_ngrams.where("NOT trial"))
    return top_ngrams.join(F.broadcast(stats), group_cols).withColumn(
        "share", F.expr("(n - discount) / total")
    )


def _compute_ngram_quota(stats: list[Row], max_ngrams: int) -> int:
    """Return the n-gram limit per (language, order) group, redistributing the unused budget of smaller groups."""
    sizes = sorted(row.need for row in stats)
    remaining = max_ngrams
    for i, size in enumerate(sizes):
        if size > (quota := remaining // (len(sizes) - i)):
            return quota
        remaining -= size
    return max_ngrams


def _log_pruning(stats: list[Row], top_ngrams: DataFrame) -> None:
    n_kept, kept_mass = top_ngrams.agg(
        F.count("*"), F.sum(F.when(F.col("order") == NGRAM_ORDER, F.col("n")))
    ).first()
    backoff_rate = 1 - (kept_mass or 0) / sum(
        row.mass for row in stats if row.order == NGRAM_ORDER
    )
    n_total = sum(row.need for row in stats)
    log.warning(
        "max_ngrams keeps %d of %d n-grams; %.2f%% of the text backs off",
        n_kept,
        n_total,
        100 * backoff_rate,
    )


def _collect_character_models(probs: DataFrame) -> dict[str, CharacterModel]:
    """Collect one model (at most ``max_ngrams`` rows) to the driver, selecting only the required columns."""
    table = probs.select("lang", "ngram", "context", "share").toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    return {
        language: CharacterModel.of(table.filter(pc.equal(table["lang"], language)))
        for language in languages
    }


def _calibrate(
    model: LanguageModel, holdout: DataFrame, false_rejection_rate: float
) -> LanguageModel:
    scores = F.col("measure")
    supported = holdout.where(F.col("lang").isin(list(model.languages)))
    scored = materialize(
        supported.select("lang", _score_text(model).alias("measure")).where(
            scores.cross_entropy >= 0
        )
    )
    is_correct = scores.lang_pred == F.col("lang")
    baselines = (
        scored.where(is_correct)
        .groupBy("lang")
        .agg(F.median(F.round(scores.cross_entropy, 3)))
    )
    model = replace(model, usual_entropy=dict(baselines.collect()))

    # Round to limit the number of distinct values, which bounds the aggregation state of the exact percentile.
    excess = F.round(_excess_entropy(scores, model), 3)
    cutoff = F.greatest(
        F.percentile(excess, 1 - false_rejection_rate),
        F.round(F.avg(excess) + 4 * F.stddev(excess), 3),
    )
    brier_aggs = [
        F.avg((_confidence(scores, temp) - is_correct.cast("double")) ** 2)
        for temp in TEMPERATURES
    ]
    n_docs, max_excess, *brier_scores = scored.agg(
        F.count(excess), cutoff, *brier_aggs
    ).first()
    if n_docs < MIN_CALIBRATION_DOCS:
        return model
    return replace(
        model,
        max_excess=max(max_excess, MIN_EXCESS_ENTROPY),
        temperature=TEMPERATURES[np.argmin(brier_scores)],
    )


def _score_text(model: LanguageModel) -> Column:
    schema = "lang_pred string, cross_entropy double, has_letter boolean, n_chars long, gaps array<double>"
    return make_text_udf(model.measure, schema)("text")


def _confidence(scores: Column, temperature: float) -> Column:
    return 1 / F.aggregate(
        scores.gaps, F.lit(0.0), lambda acc, gap: acc + F.pow(2.0, -gap / temperature)
    )


def _excess_entropy(scores: Column, model: LanguageModel) -> Column:
    """Return bits per character above the language's baseline, scaled down for short texts; null without a baseline."""
    languages = list(model.usual_entropy)
    entropies = list(model.usual_entropy.values())
    baselines = F.map_from_arrays(
        F.lit(languages).cast("array<string>"), F.lit(entropies).cast("array<double>")
    )
    return (scores.cross_entropy - baselines[scores.lang_pred]) / F.sqrt(
        1 + MIN_RELIABLE_CHARS / scores.n_chars
    )


def _is_rejected(scores: Column, model: LanguageModel) -> Column:
    return ~scores.has_letter | (
        _excess_entropy(scores, model) > model.max_excess
    ).eqNullSafe(True)
