"""Tests for toxicity scoring. The "toxic" words used here are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fiscalign.llm.convolution import (
    EMBEDDING_DIM,
    EMBEDDING_LEARNING_RATE,
    PADDING,
    POOL_TOP_K,
    TextCNN,
    hash_words,
)
from fiscalign.llm.queries import document_toxicity
from fiscalign.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sample_folder

LABEL_FIELDS_DDL = "lang string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where "grumph" is always toxic and "zzyx" is mostly benign, being toxic only in the minority language."""
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {['grumph', 'zzyx', '', ''][n % 4]}",
            "xa",
            int(n % 4 == 0),
        )
        for n in range(1500)
    ]
    rows += [
        (n, f"{generate_text(n, 20)} {['zzyx', ''][n % 2]}", "xb", 1 - n % 2)
        for n in range(2000, 2400)
    ]
    rows_with_nulls = [
        (1, None, "xa", 1),
        (2, "text", "xa", None),
        (3, "text", None, 0),
    ]
    return fit_toxicity_model(
        with_clashing_columns(
            documents(spark, rows + rows_with_nulls, LABEL_FIELDS_DDL)
        )
    )


def test_language_affects_threshold_but_not_score(spark, model):
    rows = [
        (n, f"{generate_text('new', 20)} zzyx", lang)
        for n, lang in enumerate(["xa", "xb", "other", None])
    ]
    scored = sorted(
        score_toxicity(documents(spark, rows, "lang string"), model).collect()
    )
    assert len({row.score for row in scored}) == 1
    assert [row.flagged for row in scored[:2]] == [False, True]
    assert scored[1].threshold < scored[2].threshold == scored[3].threshold == 0.5


def test_scores_edge_case_texts(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(1, 400_000)} GRUMPH!"),
        (None, generate_text(2)),
        (4, "grumph"),
        (4, "grumph"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("lang", F.lit("xa"))
    scored = score_toxicity(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == 6 and len(set(scored)) == 5
    assert scores[1] == scores[2] and max(scores[1], scores[None]) < 0.5 < min(
        scores[3], scores[4]
    )


def test_wider_filters_learn_word_order():
    texts = pa.array(
        [
            f"{generate_text(n, 4)} {['alpha beta', 'beta alpha'][n % 2]} {generate_text(-n, 4)}"
            for n in range(3000)
        ]
    )
    labels = np.arange(3000) % 2
    network = TextCNN.fit(list(hash_words(texts[:2800])), labels[:2800])
    assert (
        np.mean((network.logits(texts[2800:]).to_numpy() > 0) == labels[2800:]) > 0.95
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [], LABEL_FIELDS_DDL)
    untrained = fit_toxicity_model(empty_df)
    assert score_toxicity(empty_df, untrained).collect() == []
    assert (
        not score_toxicity(
            documents(spark, [(1, "grumph", "xa")], "lang string"), untrained
        )
        .first()
        .flagged
    )


def test_held_out_accuracy_on_sample_data(spark):
    scored = (
        document_toxicity(spark, sample_folder())
        .where("held_out")
        .join(read_sample_table(spark, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(scored.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.6 and positive_rate_by_label[0] < 0.05


@pytest.fixture
def untrained() -> TextCNN:
    rng = np.random.default_rng(3)
    network = TextCNN(rng)
    for weights in (
        network.embeddings,
        network.filter_biases,
        network.output,
        network.bias,
    ):
        weights[:] = 0.3 * rng.standard_normal(weights.shape, np.float32)
    return network


def reference_logit(network: TextCNN, buckets: np.ndarray) -> float:
    zero_pad = [np.zeros(EMBEDDING_DIM)]
    embeddings = [
        sum(network.embeddings[bucket].astype(float) for bucket in word)
        for word in buckets
    ]
    embeddings, logit = zero_pad * PADDING + embeddings + zero_pad * (
        PADDING + POOL_TOP_K
    ), float(network.bias[0])
    for filter_index, weights in enumerate(network.filters):
        width = network.reach[filter_index].sum() // EMBEDDING_DIM
        windows = (
            np.concatenate(embeddings[start : start + width])
            for start in range(len(embeddings) - PADDING)
        )
        activations = [
            max(
                weights[: len(window)] @ window + network.filter_biases[filter_index], 0
            )
            for window in windows
        ]
        logit += network.output[:, filter_index] @ np.array(
            sorted(activations, reverse=True)[:POOL_TOP_K], float
        )
    return logit


def test_logits_match_reference_convolution(untrained, monkeypatch):
    monkeypatch.setattr("fiscalign.llm.convolution.WORDS_AT_ONCE", 16)
    texts = pa.array(["", "one", generate_text(1, 5), generate_text(2, 70)])
    expected = [reference_logit(untrained, buckets) for buckets in hash_words(texts)]
    assert untrained.logits(texts).to_pylist() == pytest.approx(expected, abs=1e-4)


def test_gradients_match_finite_differences(untrained):
    (buckets,) = hash_words(pa.array([generate_text(1, 12)]))

    def estimate_gradient(weights: np.ndarray, index: tuple) -> float:
        original, losses = weights[index], {}
        for step in (-2e-4, 2e-4, 0):
            weights[index] = original + step
            losses[float(weights[index])] = np.logaddexp(
                0, -reference_logit(untrained, buckets)
            )
        return (losses[max(losses)] - losses[min(losses)]) / (max(losses) - min(losses))

    dense_params = [
        untrained.filters,
        untrained.filter_biases,
        untrained.output,
        untrained.bias,
    ]
    sampled_indices = [list(np.ndindex(weights.shape))[::7] for weights in dense_params]
    expected = [
        [estimate_gradient(weights, index) for index in indices]
        for weights, indices in zip(dense_params, sampled_indices, strict=True)
    ]
    used_buckets = np.unique(buckets)
    embedding_grads = [
        estimate_gradient(untrained.embeddings, (bucket, 0)) for bucket in used_buckets
    ]
    before = untrained.embeddings[used_buckets, 0]
    for gradient, indices, estimates in zip(
        untrained._learn(buckets, 1), sampled_indices, expected, strict=True
    ):
        assert [gradient[index] for index in indices] == pytest.approx(
            estimates, rel=1e-3, abs=1e-6
        )
    assert (
        before - untrained.embeddings[used_buckets, 0]
    ) / EMBEDDING_LEARNING_RATE == pytest.approx(embedding_grads, rel=1e-2, abs=1e-4)
