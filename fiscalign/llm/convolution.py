"""A small convolutional text classifier: hashed embeddings, filters of several widths, k-max pooling, one logit."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fiscalign.llm.arrays import EncodedWords, hash_strings, sigmoid, text_slices

NUM_BUCKETS = 2**19
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
# Zero-pad both ends of a text so that its first and last words appear at every kernel position.
PADDING = max(KERNEL_WIDTHS) - 1
FILTERS_PER_WIDTH = 8
# Keep several activations per filter to distinguish one ambiguous word from repeated abuse.
POOL_TOP_K = 4
# A word's vector sums its own embedding and those of its prefixes of these lengths, which its inflections share.
PREFIX_LENGTHS = (3, 5, 7)
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’¡¿…"
WORDS_AT_ONCE = 2**14
EPOCHS = 3
MIN_STEPS = 2000
LEARNING_RATE = 0.05
EMBEDDING_LEARNING_RATE = 0.03


def hash_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array per text, with one row per word holding the hash buckets of the word and its prefixes."""
    for row_slice in text_slices(texts):
        words = EncodedWords.of(texts[row_slice])
        buckets = _buckets(words.vocabulary)
        yield from (
            buckets[words.codes[start:end]] for start, end in pairwise(words.offsets)
        )


class TextCNN:
    """Binary text classifier. Filters are stored at the maximum width; the ``reach`` mask zeroes unused weights."""

    def __init__(self, rng: np.random.Generator):
        widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
        self.reach = (
            np.arange(max(KERNEL_WIDTHS) * EMBEDDING_DIM)
            < widths[:, None] * EMBEDDING_DIM
        )
        self.embeddings = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
        self.filters = (rng.normal(0, 0.2, self.reach.shape) * self.reach).astype(
            np.float32
        )
        self.filter_biases = np.zeros(len(widths), np.float32)
        self.output = np.zeros((POOL_TOP_K, len(widths)), np.float32)
        self.bias = np.zeros(1, np.float32)

    @classmethod
    def fit(cls, docs: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> TextCNN:
        """Train on the output of ``hash_words``, one text per step, with AdaGrad on the dense layers."""
        rng = np.random.default_rng(seed)
        model = cls(rng)
        if not docs:
            return model
        # Max pooling only passes gradients to the selected words, so initialize one dimension with log-count ratios.
        model.embeddings[:, 0] = _compute_log_count_ratios(docs, labels)
        model.filters[:, 0] = np.abs(model.filters[:, 0])
        dense_params = [model.filters, model.filter_biases, model.output, model.bias]
        accumulators = [np.full_like(weights, 1e-2) for weights in dense_params]
        for _ in range(max(EPOCHS, MIN_STEPS // len(docs))):
            for doc_index in rng.permutation(len(docs)):
                gradients = model._learn(docs[doc_index], labels[doc_index])
                for weights, accumulator, gradient in zip(
                    dense_params, accumulators, gradients, strict=True
                ):
                    accumulator += gradient**2
                    weights -= LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def logits(self, texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts)
        vectors = self.embeddings[_buckets(words.vocabulary).T].sum(axis=0)
        pooled = [
            self._pool(vectors[words.codes[start:end]])[0]
            for start, end in pairwise(words.offsets)
        ]
        return pa.array(
            (np.array(pooled) * self.output).sum(axis=(1, 2), dtype=np.float64)
            + self.bias
        )

    def _pool(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each filter's top-k ReLU activations, their window positions, and all sliding windows of the text."""
        padded = np.zeros(
            (PADDING + len(vectors) + PADDING + POOL_TOP_K, EMBEDDING_DIM), np.float32
        )
        padded[PADDING : PADDING + len(vectors)] = vectors
        windows = np.ndarray(
            (len(padded) - PADDING, self.filters.shape[1]),
            np.float32,
            padded,
            strides=padded.strides,
        )
        maxima = []
        positions = []
        filter_indices = np.arange(len(self.filters))
        for start in range(0, len(windows), WORDS_AT_ONCE):
            feature_maps = (
                self.filters @ windows[start : start + WORDS_AT_ONCE].copy().T
            )
            for _ in range(POOL_TOP_K):
                max_positions = feature_maps.argmax(axis=1)
                maxima.append(feature_maps[filter_indices, max_positions])
                positions.append(start + max_positions)
                feature_maps[filter_indices, max_positions] = -np.inf
        top_k = (
            np.argsort(np.negative(maxima), axis=0, kind="stable")[:POOL_TOP_K],
            filter_indices,
        )
        return (
            np.maximum(np.array(maxima)[top_k] + self.filter_biases, 0),
            np.array(positions)[top_k],
            windows,
        )

    def _learn(self, buckets: np.ndarray, label: int) -> list[np.ndarray]:
        """Apply an SGD step to the embeddings in the pooled windows and return the dense layers' gradients."""
        pooled, positions, windows = self._pool(
            self.embeddings.take(buckets.T, axis=0).sum(axis=0)
        )
        error = sigmoid((pooled * self.output).sum() + self.bias) - np.float32(label)
        conv_grads = (error * self.output * (pooled > 0))[..., None]
        word_grads = (conv_grads * self.filters).reshape(-1, EMBEDDING_DIM)
        word_indices = (
            positions[..., None] + np.arange(max(KERNEL_WIDTHS))
        ).ravel() - PADDING
        in_bounds = (word_indices >= 0) & (word_indices < len(buckets))
        np.subtract.at(
            self.embeddings,
            buckets[word_indices[in_bounds]],
            EMBEDDING_LEARNING_RATE * word_grads[in_bounds, None],
        )
        return [
            (conv_grads * windows[positions]).sum(axis=0) * self.reach,
            conv_grads.sum(axis=(0, 2)),
            error * pooled,
            error,
        ]


def _buckets(vocabulary: pa.Array) -> np.ndarray:
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION)
    features = [
        feature.dictionary_encode()
        for feature in (
            words,
            *(pc.utf8_slice_codeunits(words, 0, n) for n in PREFIX_LENGTHS),
        )
    ]
    hashes = np.column_stack(
        [
            hash_strings(feature.dictionary)[feature.indices.to_numpy()]
            for feature in features
        ]
    )
    return (
        (hashes + np.arange(len(features), dtype=np.uint64)) % np.uint64(NUM_BUCKETS)
    ).astype(np.int32)


def _compute_log_count_ratios(docs: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute each bucket's positive-to-negative log-count ratio minus its standard error, clipped at zero."""
    counts = np.zeros((2, NUM_BUCKETS))
    for buckets, label in zip(docs, labels, strict=True):
        counts[label, buckets.ravel()] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freqs, positive_freqs = (counts + 2 * totals / totals.sum()) / totals
    return np.maximum(
        np.log(positive_freqs / negative_freqs) - 1 / np.sqrt(counts[1] + 0.5), 0
    )
