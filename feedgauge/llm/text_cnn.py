"""A small convolutional text classifier in NumPy (Kim, 2014).

Hashed words are embedded and convolved with filters of several widths. Each filter's activations
are max-pooled over the whole text and fed to a logistic output layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from feedgauge.llm.ragged import RaggedArray

_BATCH_SIZE = 32
_MIN_TRAINING_STEPS = 400
_DENSE_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.01
_PRIOR_PSEUDOCOUNT = 4.0
# Weights quantized to this step sum without rounding error, so scores do not depend on batching.
_QUANTIZATION_STEP = 1 / 256


@dataclass(frozen=True)
class TextCnnConfig:
    """Hyperparameters: embedding size, filter widths in words, filters per width and epochs."""

    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    epochs: int = 4


@dataclass
class TextCnn:
    """Text CNN with embeddings only for the hash ``buckets`` seen in training. Unknown words and
    padding use the last, all-zero embedding. ``kernel`` holds one matrix per window position.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    kernel: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.buckets)

    def rows(self, words: RaggedArray) -> RaggedArray:
        """Map words to embedding indices, padded so that no window extends into the next text."""
        indices = self._index.get_indexer(words.values).astype(np.int32)
        return RaggedArray(indices, words.offsets).padded(len(self.kernel), -1)

    def pool(
        self, embedded: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation and its position for each text and filter."""
        width = len(self.kernel)
        num_positions = len(embedded) - width + 1
        feature_maps = self.kernel[0] @ embedded[:num_positions].T
        for offset in range(1, width):
            feature_maps += (
                self.kernel[offset] @ embedded[offset : offset + num_positions].T
            )
        max_positions = np.array(
            [
                start
                + feature_maps[:, start : max(stop - width, start + 1)].argmax(axis=1)
                for start, stop in pairwise(offsets.tolist())
            ]
        )
        return (
            np.maximum(
                feature_maps[np.arange(len(feature_maps)), max_positions] + self.biases,
                0,
            ),
            max_positions,
        )

    def output(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (pooled.astype(float) @ self.weights + self.intercept) / 2
        )

    def scores(self, words: RaggedArray) -> np.ndarray:
        """Predict the probability of label 1 for each text, given its hashed words."""
        if not len(words):
            return np.zeros(0)
        token_ids = self.rows(words)
        return self.output(
            self.pool(
                self.embeddings.take(token_ids.values, axis=0), token_ids.offsets
            )[0]
        )


def train_text_cnn(
    words: RaggedArray, labels: np.ndarray, config: TextCnnConfig, seed: int = 0
) -> TextCnn:
    """Train by backpropagation, using Adam for the dense parameters and SGD for the embeddings.

    Each embedding is seeded with the word's log-count ratio, which steers max pooling towards the
    few discriminative words in a long text. The ratio is added to the first dimension and to one
    other chosen by hash, so that different words activate different filters. Training uses
    leave-one-out ratios to prevent a text's own rare words from leaking its label.
    """
    rng = np.random.default_rng(seed)
    buckets, ratios = _compute_log_count_ratios(words, labels)
    kernel_mask = np.arange(max(config.widths))[:, None] < np.repeat(
        config.widths, config.filters
    )
    model = _initialize_model(buckets, kernel_mask, config.dimensions, rng)
    hashed_dims = 1 + np.append(buckets, 0) % (config.dimensions - 1)
    dense_params = [model.kernel, model.biases, model.weights, model.intercept]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in dense_params] for _ in range(2)
    )
    num_steps = (
        max(_MIN_TRAINING_STEPS, config.epochs * len(labels) // _BATCH_SIZE)
        if len(labels)
        else 0
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        token_ids = model.rows(words.take(batch_indices))
        embedded = model.embeddings.take(token_ids.values, axis=0)
        leave_one_out_ratios = ratios[
            np.repeat(labels[batch_indices], token_ids.lengths), token_ids.values
        ]
        _add_log_count_ratios(
            embedded, leave_one_out_ratios, hashed_dims[token_ids.values]
        )
        pooled, max_positions = model.pool(embedded, token_ids.offsets)

        error = model.output(pooled) - labels[batch_indices]
        conv_grad = error[:, None] * model.weights * (pooled > 0)
        windows = max_positions + np.arange(len(kernel_mask))[:, None, None]
        kernel_grad = (
            np.einsum("tf,wtfd->wfd", conv_grad, embedded[windows])
            * kernel_mask[..., None]
        )
        embedding_grad = np.einsum("tf,wfd->wtfd", conv_grad, model.kernel).astype(
            np.float32
        )
        lr_decay = 1 - step / (num_steps + 1)
        np.add.at(
            model.embeddings,
            token_ids.values[windows],
            -lr_decay * _EMBEDDING_LEARNING_RATE * embedding_grad,
        )
        model.embeddings[-1] = 0
        gradients = [kernel_grad, conv_grad.sum(axis=0), error @ pooled, error.sum()]
        for param, gradient, first_moment, second_moment in zip(
            dense_params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            param -= (
                lr_decay * _DENSE_LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
            )
    _add_log_count_ratios(model.embeddings, ratios[2], hashed_dims)
    for param in (model.embeddings, *dense_params):
        param[...] = np.rint(param / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    return model


def _compute_log_count_ratios(
    words: RaggedArray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in multiple texts and their log-count ratios for label 1. The three
    rows leave out one label-0 text, one label-1 text and no text. The last column is for padding.
    """
    word_sets = words.as_sets()
    buckets, doc_freq = np.unique(word_sets.values, return_counts=True)
    buckets = buckets[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    positive_words = np.sort(
        word_sets.values[np.repeat(labels == 1, word_sets.lengths)]
    )
    pos_counts = np.searchsorted(positive_words, buckets, "right") - np.searchsorted(
        positive_words, buckets
    )
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    pos_counts, neg_counts = (
        pos_counts - np.c_[[0, 1, 0]],
        doc_freq - pos_counts - np.c_[[1, 0, 0]],
    )
    log_pos = np.log1p(np.maximum(pos_counts, 0) / (_PRIOR_PSEUDOCOUNT * positive_rate))
    log_neg = np.log1p(
        np.maximum(neg_counts, 0) / (_PRIOR_PSEUDOCOUNT * (1 - positive_rate))
    )
    ratios = np.maximum(log_pos - log_neg, 0).astype(np.float32)
    return buckets, np.pad(ratios, [(0, 0), (0, 1)])


def _add_log_count_ratios(
    embeddings: np.ndarray, ratios: np.ndarray, hashed_dims: np.ndarray
) -> None:
    embeddings[:, 0] += ratios
    embeddings[np.arange(len(hashed_dims)), hashed_dims] += ratios


def _initialize_model(
    buckets: np.ndarray,
    kernel_mask: np.ndarray,
    dimensions: int,
    rng: np.random.Generator,
) -> TextCnn:
    embeddings = rng.normal(0, 0.01, (len(buckets) + 1, dimensions)).astype(np.float32)
    embeddings[-1] = 0
    kernel = (
        rng.normal(0, 0.1, (*kernel_mask.shape, dimensions)) * kernel_mask[..., None]
    )
    num_filters = kernel_mask.shape[1]
    kernel[0, np.arange(num_filters), np.arange(num_filters) % dimensions] += 1
    biases = -rng.uniform(0, 1, num_filters)
    weights = np.full(num_filters, 1 / num_filters)
    intercept = np.array([-2.0])
    return TextCnn(
        buckets, embeddings, kernel.astype(np.float32), biases, weights, intercept
    )
