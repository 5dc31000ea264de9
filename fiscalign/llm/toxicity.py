"""Toxicity scores from a convolutional classifier, with a threshold calibrated for each language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.llm.arrays import sigmoid
from fiscalign.llm.convolution import TextCNN, hash_words
from fiscalign.llm.frames import is_holdout, make_text_udf, sample_training_rows
from fiscalign.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5
CANDIDATE_THRESHOLDS = np.arange(5, 96) / 100
MIN_EXAMPLES = 20
MAX_LOGIT = 30.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with its Platt scaling parameters and per-language decision thresholds."""

    network: TextCNN
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_toxicity_model(
    labelled_df: DataFrame,
    calibration_fraction: float = 0.2,
    max_docs_per_class: int = 4000,
    max_bytes_per_class: int = 12 * 2**20,
) -> ToxicityModel:
    """Fit a model on ``text``, ``lang`` and ``toxic``, ignoring rows with a null text or a label other than 0 or 1.

    The network is trained on a sample of distinct texts from each class, capped by document count and bytes.
    ``calibration_fraction`` of the texts are held out. The entire holdout set is scored to calibrate probabilities and
    to select the best F1 threshold for each language with at least 20 examples of each class. Ties go to the threshold
    closest to 0.5. Without training data, every text gets the same score, below 0.5.
    """
    valid_df = labelled_df.select("text", "lang", F.col("toxic").cast("int")).where(
        "text IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_df = materialize(valid_df)
    in_holdout = is_holdout(calibration_fraction)
    docs = []
    labels = []
    for label in (0, 1):
        class_df = valid_df.where(~in_holdout & (F.col("toxic") == label)).select(
            "text"
        )
        texts = sample_training_rows(class_df, max_docs_per_class, max_bytes_per_class)[
            "text"
        ].combine_chunks()
        docs += hash_words(texts)
        labels += [label] * len(texts)
    network = TextCNN.fit(docs, np.array(labels))

    # Clipping and rounding the logits limits the collected histogram to a few thousand rows per language.
    scored_df = valid_df.where(in_holdout).select(
        "lang", "toxic", _clipped_logit(network).alias("logit")
    )
    histogram = (
        scored_df.groupBy("lang", "toxic", F.round("logit", 1).alias("logit"))
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by(
        [(name, "ascending") for name in histogram.column_names]
    )
    slope, intercept = _fit_platt_scaling(*_histogram_to_arrays(histogram))
    thresholds = {}
    for language in histogram["lang"].drop_null().unique().to_pylist():
        logits, holdout_labels, counts = _histogram_to_arrays(
            histogram.filter(pc.field("lang") == language)
        )
        if np.bincount(holdout_labels, counts, 2).min() >= MIN_EXAMPLES:
            thresholds[language] = _find_best_f1_threshold(
                sigmoid(slope * logits + intercept), holdout_labels, counts
            )
    return ToxicityModel(network, slope, intercept, thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), the language's ``threshold`` and ``flagged`` (score >= threshold) per row.

    The score depends only on the full text; null texts are scored as empty strings. ``lang`` only selects the
    threshold, which defaults to 0.5 for null or uncalibrated languages. Duplicate rows get identical results. Other
    columns are ignored.
    """
    languages = list(model.thresholds)
    values = list(model.thresholds.values())
    thresholds = F.map_from_arrays(
        F.lit(languages).cast("array<string>"), F.lit(values).cast("array<double>")
    )
    scored_df = docs.select(
        "doc_id", "lang", _clipped_logit(model.network).alias("logit")
    ).select(
        "doc_id",
        (1 / (1 + F.exp(-model.slope * F.col("logit") - model.intercept))).alias(
            "score"
        ),
        F.coalesce(thresholds[F.col("lang")], F.lit(DEFAULT_THRESHOLD)).alias(
            "threshold"
        ),
    )
    return scored_df.withColumn("flagged", F.col("score") >= F.col("threshold"))


def _clipped_logit(network: TextCNN) -> Column:
    return F.greatest(
        F.least(make_text_udf(network.logits, "double")("text"), F.lit(MAX_LOGIT)),
        F.lit(-MAX_LOGIT),
    )


def _histogram_to_arrays(histogram: pa.Table) -> list[np.ndarray]:
    return [histogram[name].to_numpy() for name in ("logit", "toxic", "count")]


def _fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. With few examples, a prior keeps the slope near 1 and favours non-toxic."""
    features = np.column_stack([logits, np.ones(len(logits))])
    prior = np.array([1.0, -0.5])

    def loss(params: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ params))
            + ((params - prior) ** 2).sum() / 2
        )

    params, step = prior, np.inf
    while np.abs(step).max() > 1e-7:
        probabilities = sigmoid(features @ params)
        hessian = features.T * (
            counts * probabilities * (1 - probabilities)
        ) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (counts * (probabilities - labels)) + params - prior
        )
        while loss(params - step) > loss(params):
            step /= 2
        params = params - step
    return float(params[0]), float(params[1])


def _find_best_f1_threshold(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> float:
    candidates = CANDIDATE_THRESHOLDS[
        np.argsort(np.abs(CANDIDATE_THRESHOLDS - DEFAULT_THRESHOLD), kind="stable")
    ]
    predictions = scores >= candidates[:, None]
    f1 = (
        2 * (predictions @ (counts * labels)) / (predictions @ counts + counts @ labels)
    )
    return float(candidates[f1.argmax()])
