"""Document quality scoring with weak supervision, requiring no labelled data.

Overlapping labelling functions vote on every document. Spark counts the vote patterns, and expectation-maximisation
estimates each function's reliability from their agreement. The posteriors serve as soft labels for a linear scorer over
hashed words and word shapes, which also scores texts on which the labelling functions abstain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.llm.arrays import (
    EncodedWords,
    to_list_array,
    hash_ngrams,
    hash_strings,
    offsets_to_segment_ids,
    segment_sums,
    sigmoid,
    text_slices,
)
from fiscalign.llm.frames import make_text_udf, sample_training_rows

BAD, ABSTAIN, GOOD = 0, 1, 2
MIN_WORDS = 8
MAX_LABELLING_FUNCTIONS = 12
NUM_BUCKETS = 2**18
# Two extra features follow the hash buckets: a consecutive duplicate word, and a word that ends a duplicate trigram.
STUTTER, ECHO = NUM_BUCKETS, NUM_BUCKETS + 1
TRAINING_STEPS = 150
LEARNING_RATE = 1.0
REGULARIZATION_STRENGTH = 1e-5
SENTENCE_END_PATTERN = r"""[^.!?][.!?。！？]["'”’»)]?\s*$"""


@dataclass(frozen=True)
class LabellingFunction:
    """Votes bad if ``measure`` is outside ``tolerated``, good if it is within ``typical``, and abstains otherwise."""

    measure: str
    tolerated: tuple[float, float]
    typical: tuple[float, float] = (inf, inf)

    def vote(self, values: np.ndarray) -> np.ndarray:
        is_tolerated, is_typical = (
            (low <= values) & (values <= high)
            for low, high in (self.tolerated, self.typical)
        )
        return np.select([~is_tolerated, is_typical], [BAD, GOOD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("word_length", tolerated=(3, 11)),
    LabellingFunction("letterless_words", tolerated=(0, 0.25)),
    LabellingFunction("words_with_symbols", tolerated=(0, 0.25)),
    LabellingFunction("shouted_words", tolerated=(0, 0.3)),
    LabellingFunction("stuttered_words", tolerated=(0, 0.2)),
    LabellingFunction("repeated_trigrams", tolerated=(0, 0.4)),
    LabellingFunction("fresh_prose_words", tolerated=(0.6, 1), typical=(0.8, 1)),
    LabellingFunction("function_words", tolerated=(0.08, 0.8), typical=(0.15, 0.7)),
    LabellingFunction("sentence_ends", tolerated=(0.01, 0.35), typical=(0.03, 0.2)),
    LabellingFunction("finished_lines", tolerated=(0.5, 1), typical=(0.9, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and the vote likelihoods ``chances[is_good, labeller, vote]``."""

    prior: float
    chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run expectation-maximisation over the distinct vote patterns until the posteriors converge."""
        one_hot_votes = np.eye(3)[votes]
        # Smoothing with one pseudo-document per class prevents label switching, and collapse if only one class occurs.
        pseudocounts = np.array([[0.5, 0.3, 0.2], [0.01, 0.49, 0.5]])[:, None, :]
        p_good = np.where((votes == BAD).any(axis=1), 0.1, 0.9)
        while True:
            weights = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.einsum("cp,plv->clv", weights, one_hot_votes) + pseudocounts
            )
            model = cls(
                (weights[1].sum() + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-7):
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes."""
        log_ratios = np.log(self.chances[1] / self.chances[0])[
            np.arange(votes.shape[1]), votes
        ]
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_ratios.sum(axis=1))

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        bad, good = self.chances * np.array([1 - self.prior, self.prior])[:, None, None]
        correct = bad[:, BAD] + good[:, GOOD]
        incorrect = bad[:, GOOD] + good[:, BAD]
        return correct / (correct + incorrect)


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear scorer trained on its posteriors."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts)
        weights = self.weights[_buckets(words.vocabulary)].sum(axis=0)[words.codes]
        weights += self.weights[STUTTER] * _flag_consecutive_duplicates(
            words
        ) + self.weights[ECHO] * _flag_duplicate_trigrams(words)
        return pa.array(
            np.where(words.counts > 0, sigmoid(words.mean(weights) + self.bias), 0)
        )


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_docs: int = 10_000,
    max_training_bytes: int = 12 * 2**20,
) -> QualityModel:
    """Fit a quality model using only the ``text`` column.

    The label model is fitted on all documents, and the scorer on a sample capped by ``max_training_docs`` and
    ``max_training_bytes``. Null texts and texts under eight words get no votes and are excluded from training. With no
    training data, every text with a word scores 0.5. The default labellers suit languages with space-separated words.
    """
    if len(labellers) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"at most {MAX_LABELLING_FUNCTIONS} labellers keep the patterns of votes few enough to collect"
        )
    texts = docs.select("text")
    patterns = texts.select(
        make_text_udf(partial(_apply_labelling_functions, labellers), "array<tinyint>")(
            "text"
        ).alias("votes")
    )
    patterns = (
        patterns.groupBy("votes")
        .count()
        .where(F.exists("votes", lambda vote: vote != ABSTAIN))
    )
    pattern_counts = patterns.orderBy("votes").toArrow()
    label_model = LabelModel.fit(
        _to_vote_matrix(pattern_counts["votes"], labellers),
        pattern_counts["count"].to_numpy(),
    )

    sample = sample_training_rows(texts, max_training_docs, max_training_bytes)[
        "text"
    ].combine_chunks()
    votes = pa.chunked_array(
        [
            _apply_labelling_functions(labellers, sample[chunk])
            for chunk in text_slices(sample)
        ],
        pa.list_(pa.int8()),
    )
    votes = _to_vote_matrix(votes, labellers)
    has_votes = (votes != ABSTAIN).any(axis=1)
    return QualityModel(
        label_model,
        *_fit_scorer(sample.filter(has_votes), label_model.posterior(votes[has_votes])),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row's full text, returning ``doc_id``, ``score`` (0 to 1) and ``keep`` (``score >= 0.5``).

    Null texts and texts with no words score 0. Duplicate rows get the same score. Other columns are ignored.
    """
    scored = docs.select(
        "doc_id", make_text_udf(model.score, "double")("text").alias("score")
    )
    return scored.withColumn("keep", F.col("score") >= 0.5)


def _apply_labelling_functions(
    labellers: Sequence[LabellingFunction], texts: pa.Array
) -> pa.Array:
    words = EncodedWords.of(texts)
    metrics = _compute_quality_metrics(texts, words)
    votes = np.column_stack(
        [labeller.vote(metrics[labeller.measure]) for labeller in labellers]
    ).astype(np.int8)
    votes[words.counts < MIN_WORDS] = ABSTAIN
    return to_list_array(votes.ravel(), np.arange(len(texts) + 1) * len(labellers))


def _to_vote_matrix(
    votes: pa.ChunkedArray, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    return pc.list_flatten(votes).to_numpy().reshape(-1, len(labellers))


def _compute_quality_metrics(
    texts: pa.Array, words: EncodedWords
) -> dict[str, np.ndarray]:
    """Compute the metrics used by labelling functions. All but ``word_length`` are fractions of words or lines."""

    def regex_mask(pattern: str, strings: pa.Array = words.vocabulary) -> np.ndarray:
        return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)

    is_duplicate_trigram = _flag_duplicate_trigrams(words)
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    n_terminated_lines = segment_sums(
        regex_mask(SENTENCE_END_PATTERN, lines.flatten()), lines.offsets.to_numpy()
    )
    n_non_blank_lines = segment_sums(
        regex_mask(r"\S", lines.flatten()), lines.offsets.to_numpy()
    )
    per_word = {
        "word_length": pc.utf8_length(words.vocabulary).to_numpy()[words.codes],
        "letterless_words": ~regex_mask(r"\pL")[words.codes],
        "words_with_symbols": regex_mask(r"[\pS#%&*@\\_{}]|[!?]{2}")[words.codes],
        "shouted_words": regex_mask(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$")[words.codes],
        "stuttered_words": _flag_consecutive_duplicates(words),
        "repeated_trigrams": is_duplicate_trigram,
        "fresh_prose_words": regex_mask(r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$")[
            words.codes
        ]
        & ~is_duplicate_trigram,
        "function_words": regex_mask(r"^\pL[\p{Ll}\p{Lo}]{0,2}\pP?$")[words.codes]
        & ~is_duplicate_trigram,
        "sentence_ends": regex_mask(SENTENCE_END_PATTERN)[words.codes],
    }
    per_text = {name: words.mean(values) for name, values in per_word.items()}
    return per_text | {
        "finished_lines": n_terminated_lines / np.maximum(n_non_blank_lines, 1)
    }


def _flag_consecutive_duplicates(words: EncodedWords) -> np.ndarray:
    return (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(offsets_to_segment_ids(words.offsets), prepend=-1) == 0
    )


def _flag_duplicate_trigrams(words: EncodedWords) -> np.ndarray:
    """Flag each word that ends a trigram already seen in the same text."""
    text_word_keys = offsets_to_segment_ids(words.offsets).astype(
        np.uint64
    ) << np.uint64(32) | words.codes.astype(np.uint64)
    # Trigram ids are assigned in order of first occurrence, so a duplicate never raises the running maximum.
    trigram_ids = (
        pa.array(hash_ngrams(text_word_keys, 3)).dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.zeros(len(text_word_keys), bool)
    is_duplicate[3:] = trigram_ids[1:] <= np.maximum.accumulate(trigram_ids)[:-1]
    return is_duplicate


def _buckets(vocabulary: pa.Array) -> np.ndarray:
    """Return two rows of hashed feature indices: the lowercased word and its shape (case, length, trailing symbols)."""
    symbol_patterns = pc.replace_substring_regex(vocabulary, r"[\pL\pM\pN]+", "a")
    length = pc.min_element_wise(pc.utf8_length(vocabulary), 12).cast(pa.string())
    case = pc.utf8_is_upper(vocabulary).cast(pa.string())
    shapes = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(symbol_patterns, -3), length, case, " "
    ).dictionary_encode()
    hashes = [
        hash_strings(pc.utf8_lower(vocabulary)),
        hash_strings(shapes.dictionary)[shapes.indices.to_numpy()],
    ]
    return (np.stack(hashes) % np.uint64(NUM_BUCKETS)).astype(np.intp)


def _compute_feature_frequencies(
    texts: pa.Array, row_offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix in COO format: (row, feature, fraction of the row's words with that feature)."""
    words = EncodedWords.of(texts)
    n_features = ECHO + 1
    base = offsets_to_segment_ids(words.offsets).astype(np.int64) * n_features
    hashed = (base + _buckets(words.vocabulary)[:, words.codes]).ravel()
    flat_idx = np.concatenate(
        [
            hashed,
            base[_flag_consecutive_duplicates(words)] + STUTTER,
            base[_flag_duplicate_trigrams(words)] + ECHO,
        ]
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    rows, features = np.divmod(flat_idx, n_features)
    return rows + row_offset, features, counts / words.counts[rows]


def _fit_scorer(texts: pa.Array, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels with AdaGrad. The bias is learned as the weight of a constant feature."""
    n_texts, bias_idx = len(texts), ECHO + 1
    coo_blocks = [
        _compute_feature_frequencies(texts[chunk], chunk.start)
        for chunk in text_slices(texts)
    ]
    coo_blocks.append(
        (np.arange(n_texts), np.full(n_texts, bias_idx), np.ones(n_texts))
    )
    rows, features, frequencies = map(np.concatenate, zip(*coo_blocks, strict=True))
    weights = np.zeros(bias_idx + 1)
    squared_grad_sum = np.full(bias_idx + 1, 1e-6)
    for _ in range(TRAINING_STEPS if n_texts else 0):
        errors = sigmoid(np.bincount(rows, frequencies * weights[features])) - targets
        gradient = (
            np.bincount(features, frequencies * errors[rows]) / n_texts
            + REGULARIZATION_STRENGTH * weights
        )
        squared_grad_sum += gradient**2
        weights -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights[:bias_idx], float(weights[bias_idx])
