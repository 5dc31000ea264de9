import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fiscalign.llm import quality
from fiscalign.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from fiscalign.llm.queries import document_quality
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sample_folder


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        with_clashing_columns(read_sample_table(spark, "documents"))
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.9])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((50_000, 5)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    fitted = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.prior == pytest.approx(0.7, abs=0.02)
    assert fitted.accuracies() == pytest.approx(accuracies, abs=0.02)


def test_predictions_agree_with_unseen_labels(spark):
    scored = document_quality(spark, sample_folder()).join(
        read_sample_table(spark, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        scored.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.95 and keep_rate_by_label[0] < 0.25


def test_scores_edge_case_texts(spark, model):
    # The spam text is synthetic.
    mostly_spam = generate_text(1, 1000) + " BUY!! $$$" * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, mostly_spam),
        (None, generate_text(2)),
        (5, generate_text(2)),
        (5, generate_text(2)),
    ]
    scored = score_quality(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == 7 and len(set(scored)) == 6
    assert (
        scores[1]
        == scores[2]
        == scores[3]
        == 0
        <= scores[4]
        < 0.5
        < scores[5]
        == scores[None]
        <= 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_score_is_neutral_without_usable_training_data(spark, rows):
    untrained = fit_quality_model(documents(spark, rows))
    assert score_quality(
        documents(spark, [(1, generate_text(1))]), untrained
    ).collect() == [(1, 0.5, True)]
    assert score_quality(documents(spark, []), untrained).collect() == []


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, [(n, generate_text(n)) for n in range(200)])
    assert score_quality(docs, fit_quality_model(docs)).where("NOT keep").count() == 0


def test_posteriors_match_reference_expectation_maximisation():
    rng = np.random.default_rng(5)
    vote_probs = {True: [0.1, 0.3, 0.6], False: [0.6, 0.3, 0.1]}
    votes = [rng.choice(3, 4, p=vote_probs[n % 3 > 0]).tolist() for n in range(150)]
    posteriors = [0.1 if BAD in doc_votes else 0.9 for doc_votes in votes]
    for _ in range(200):
        joint = []
        for weights, pseudocounts in (
            ([1 - p for p in posteriors], [0.5, 0.3, 0.2]),
            (posteriors, [0.01, 0.49, 0.5]),
        ):
            vote_counts = [list(pseudocounts) for _ in range(4)]
            for doc_votes, weight in zip(votes, weights, strict=True):
                for counts, vote in zip(vote_counts, doc_votes, strict=True):
                    counts[vote] += weight
            prior = (sum(weights) + 1) / (len(votes) + 2)
            joint.append(
                [
                    prior
                    * math.prod(
                        c[v] / sum(c)
                        for c, v in zip(vote_counts, doc_votes, strict=True)
                    )
                    for doc_votes in votes
                ]
            )
        posteriors = [
            joint_good / (joint_bad + joint_good)
            for joint_bad, joint_good in zip(*joint, strict=True)
        ]
    fitted = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.posterior(np.array(votes)) == pytest.approx(posteriors, abs=1e-5)


def test_scores_match_reference_logistic_regression():
    texts = [
        generate_text(1, 20),
        generate_text(2, 30),
        "buy buy buy NOW!! buy buy buy NOW!!",
        "1 2 3 1 2 3 4",
    ]
    targets, features = [0.9, 0.8, 0.1, 0.3], []
    for words in map(str.split, texts):
        counts = Counter(
            int(bucket)
            for word in words
            for bucket in quality._buckets(pa.array([word])).ravel()
        )
        for n in range(1, len(words)):
            counts[quality.STUTTER] += words[n] == words[n - 1]
            counts[quality.ECHO] += any(
                words[m - 2 : m + 1] == words[n - 2 : n + 1] for m in range(2, n)
            )
        features.append(
            {"bias": 1}
            | {feature: count / len(words) for feature, count in counts.items()}
        )
    weights = defaultdict(float)
    squared_gradient_sums = defaultdict(lambda: 1e-6)

    def score(vector: dict) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(value * weights[feature] for feature, value in vector.items())
            )
        )

    for _ in range(quality.TRAINING_STEPS):
        errors = [
            (score(vector) - target) / len(texts)
            for vector, target in zip(features, targets, strict=True)
        ]
        for feature, weight in list(weights.items()):
            gradient = sum(
                error * vector.get(feature, 0)
                for error, vector in zip(errors, features, strict=True)
            )
            gradient += quality.REGULARIZATION_STRENGTH * weight
            squared_gradient_sums[feature] += gradient**2
            weights[feature] -= (
                quality.LEARNING_RATE
                * gradient
                / math.sqrt(squared_gradient_sums[feature])
            )
    fitted = QualityModel(
        None, *quality._fit_scorer(pa.array(texts), np.array(targets))
    )
    assert fitted.score(pa.array(texts)).to_pylist() == pytest.approx(
        list(map(score, features))
    )
