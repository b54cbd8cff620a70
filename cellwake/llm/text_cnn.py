"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cellwake.llm.training import Adam, TrainingSample, sample_balanced_batch, sigmoid
from cellwake.llm.words import iter_text_chunks, split_words

# A word's embedding is the sum of two rows indexed by its hash and one row per prefix length below (in bytes). Two
# words rarely collide on all rows, and an unseen inflection shares some rows with the forms seen in training.
_STEM_LENGTHS = (5, 7)
_WINDOWS_AT_ONCE = 8192
_BATCH = 32
_EMBEDDING_RATE = 0.5
# Minimum log-likelihood ratio for an embedding row to be initialized from its association with label 1.
_LEAST_SIGNIFICANCE = 6.0
# Rows that occur in at least this many texts are initialized with noise, so filters can distinguish common words.
_COMMON_FROM = 50
_NOISE = 0.03


class TextCnnConfig(NamedTuple):
    """Model hyperparameters. The default model takes 32 MiB, nearly all of it embeddings."""

    buckets: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 12
    steps: int = 400


class TextCnn(NamedTuple):
    """Model weights. Each filter is a row of one matrix, zero-padded to the maximum width. Embedding 0 is padding."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: list[bytes]) -> list[float]:
        """Return the probability of label 1 for each text, without truncating it."""
        pooled = np.array(
            [
                self._pool(rows)
                for rows in _get_embedding_indices(
                    texts, len(self.embeddings), self._widest()
                )
            ]
        )
        return sigmoid(self._logits(pooled)[1].astype(np.float64)).tolist()

    def _widest(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def _convolve(self, rows: np.ndarray):
        """Yield (index of the first window, filter activations) for each bounded-size chunk of windows."""
        max_width = self._widest()
        for start in range(0, rows.shape[1] - max_width + 1, _WINDOWS_AT_ONCE):
            vectors = self.embeddings.take(
                rows[:, start : start + _WINDOWS_AT_ONCE + max_width - 1], axis=0
            ).sum(axis=0)
            shape = len(vectors) - max_width + 1, self.filters.shape[1]
            yield start, self.filters @ np.ndarray(
                shape, vectors.dtype, vectors, strides=vectors.strides
            ).copy().T

    def _pool(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum.reduce(
            [activations.max(axis=1) for _, activations in self._convolve(rows)]
        )

    def _strongest_windows(self, rows: np.ndarray) -> np.ndarray:
        """Return the embedding indices of each filter's max-pooled window, with shape (hash, filter, word)."""
        maxima, positions = zip(
            *(
                (chunk.max(axis=1), start + chunk.argmax(axis=1))
                for start, chunk in self._convolve(rows)
            )
        )
        window_starts = np.array(positions)[
            np.argmax(maxima, axis=0), np.arange(len(self.filters))
        ]
        return rows[:, window_starts[:, None] + np.arange(self._widest())]

    def _logits(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, (hidden * self.output).sum(axis=1) + self.output_bias


def fit_text_cnn(
    sample: TrainingSample, config: TextCnnConfig = TextCnnConfig(), seed: int = 0
) -> TextCnn:
    """Train all layers by backpropagation. If either class is missing, the model always predicts the base rate."""
    rng = np.random.default_rng(seed)
    max_width = max(config.widths)
    widths = np.repeat(config.widths, config.filters_per_width)
    filter_mask = (
        np.arange(max_width * config.dimensions) < widths[:, None] * config.dimensions
    )
    model = TextCnn(
        embeddings=np.zeros((config.buckets, config.dimensions), np.float32),
        filters=(
            rng.normal(0, config.dimensions**-0.5, filter_mask.shape) * filter_mask
        ).astype(np.float32),
        filter_bias=np.zeros(len(filter_mask), np.float32),
        output=np.zeros(len(filter_mask), np.float32),
        output_bias=np.zeros(1, np.float32),
    )
    if sample.has_both_labels():
        encoded_texts = [
            rows
            for chunk in iter_text_chunks(sample.texts)
            for rows in _get_embedding_indices(chunk, config.buckets, max_width)
        ]
        _init_embeddings(model.embeddings, encoded_texts, sample.labels, rng)
        optimizer = Adam(list(model[1:]), rate=0.05, steps=config.steps)
        for _ in range(config.steps):
            batch_indices = sample_balanced_batch(sample.labels, _BATCH, rng)
            _train_step(
                model,
                optimizer,
                filter_mask,
                [encoded_texts[i] for i in batch_indices],
                sample.labels[batch_indices],
            )
    # Correct for the class prior: training batches are balanced, but the corpus is not.
    model.output_bias[:] += sample.log_odds
    return model


def _train_step(
    model: TextCnn,
    optimizer: Adam,
    filter_mask: np.ndarray,
    encoded_texts: list[np.ndarray],
    labels: np.ndarray,
) -> None:
    """Run one gradient descent step. Max pooling propagates gradients to one window per text and filter."""
    rows = np.array([model._strongest_windows(text) for text in encoded_texts])
    windows = (
        model.embeddings[rows]
        .sum(axis=1)
        .reshape(len(encoded_texts), *model.filters.shape)
    )
    hidden, logits = model._logits((windows * model.filters).sum(axis=2))

    logit_grads = ((sigmoid(logits) - labels) / len(encoded_texts)).astype(np.float32)
    pooled_grads = logit_grads[:, None] * model.output * (hidden > 0)
    embedding_grads = (pooled_grads[:, :, None] * model.filters).reshape(
        len(encoded_texts), 1, *rows.shape[2:], -1
    )
    np.subtract.at(model.embeddings, rows, _EMBEDDING_RATE * embedding_grads)
    model.embeddings[0] = 0
    filter_grads = (pooled_grads[:, :, None] * windows).sum(axis=0) * filter_mask
    optimizer.step(
        [
            filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(keepdims=True),
        ]
    )


def _init_embeddings(
    embeddings: np.ndarray,
    encoded_texts: list[np.ndarray],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Initialize rows significantly associated with label 1 to random vectors scaled by the squared association.

    With fully random initialization, max pooling would rarely select the few discriminative words in a long text, so
    they would receive no gradient.
    """
    counts = np.zeros((2, len(embeddings)), np.int32)
    for rows, label in zip(encoded_texts, labels):
        counts[label, rows.ravel()] += 1
    counts[:, 0] = 0
    common_rows = np.flatnonzero(counts.sum(axis=0) >= _COMMON_FROM)
    embeddings[common_rows] = rng.normal(
        0, _NOISE, (len(common_rows), embeddings.shape[1])
    )
    positive_rows = np.flatnonzero(counts[1])
    neg_counts, pos_counts = counts[:, positive_rows]
    base_rate = (pos_counts.sum() + 1) / (counts.sum() + 2)
    pos_rate = pos_counts / (pos_counts + neg_counts)
    log_likelihood_ratio = pos_counts * np.log(
        pos_rate / base_rate
    ) + neg_counts * np.log(np.maximum(1 - pos_rate, 1e-9) / (1 - base_rate))
    association = np.maximum(
        (pos_counts + base_rate) / (pos_counts + neg_counts + 1) - base_rate, 0
    ) / (1 - base_rate)
    is_significant = log_likelihood_ratio >= _LEAST_SIGNIFICANCE
    directions = rng.choice([-0.5, 0.5], (is_significant.sum(), embeddings.shape[1]))
    directions[:, 0] = 1
    embeddings[positive_rows[is_significant]] = (
        association[is_significant, None] ** 2 * directions
    )


def _get_embedding_indices(
    texts: list[bytes], buckets: int, max_width: int
) -> list[np.ndarray]:
    """Return each text's embedding indices with shape (hash, word), padded so that even an empty text has a window."""
    words = split_words(texts)
    word_hashes = words.hashes()
    hashes = [
        word_hashes,
        word_hashes >> np.uint64(32),
        *(words.stem_hashes(length) for length in _STEM_LENGTHS),
    ]
    offsets = words.bounds + max_width * np.arange(len(texts) + 1)
    rows = np.zeros((len(hashes), offsets[-1] + max_width), np.int32)
    positions = np.arange(len(word_hashes)) + max_width * (words.owners() + 1)
    for row, values in zip(rows, hashes):
        row[positions] = values.astype(np.uint32) % np.uint32(buckets - 1) + 1
    return [
        rows[:, start + 1 : end + max_width]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]
