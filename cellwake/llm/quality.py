"""Document quality scoring with a two-layer neural network over pooled random-indexing word vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellwake.execution import repartition_small_input
from cellwake.llm.random_indexing import pool_word_vectors, build_word_vectors
from cellwake.llm.tables import stash_columns, restore_columns
from cellwake.llm.training import (
    Adam,
    TrainingSample,
    SampleLimits,
    sample_balanced_batch,
    collect_training_sample,
    sigmoid,
)
from cellwake.llm.words import iter_text_chunks, apply_model_to_texts

_HIDDEN_UNITS = 48
_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_INPUT_NOISE_STD = 0.3
_CALIBRATION_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.25, 16, 97)


class QualityModel(NamedTuple):
    """Quality classifier parameters: word vectors, feature scaling, layer weights and calibration temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float

    def score(self, texts: list[bytes]) -> list[float]:
        """Return the calibrated probability that each text is high quality, scoring the full text."""
        logits = self._forward(
            self._standardized(pool_word_vectors(self.vectors, texts))
        )[1]
        return sigmoid(logits / self.temperature).tolist()

    def _standardized(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.deviation

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Use einsum instead of matmul so that a row's rounding doesn't depend on the other rows in the batch.
        activations = np.maximum(
            np.einsum("ij,jk->ik", inputs, self.hidden) + self.hidden_bias, 0
        )
        return activations, (activations * self.output).sum(axis=1) + self.output_bias


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on documents (doc_id, text) and labels (doc_id, label), where 1 means high quality.

    Word vectors are built from all documents, labelled or not. The network is trained on 80% of a sample bounded by
    ``limits``, and the temperature is calibrated on the remaining 20%. Null labels and ids are ignored. If either
    class is missing, every text scores the base rate, which is 0.5 if there are no labels at all.
    """
    return fit_network(
        build_word_vectors(documents),
        collect_training_sample(documents, labels, limits),
        seed,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a 0-1 ``score`` for the full ``text``. Null is scored as empty text, and duplicates get the same score."""
    score = apply_model_to_texts(
        documents.sparkSession, col("text"), model, QualityModel.score, "DOUBLE"
    )
    return repartition_small_input(documents).withColumn("score", score)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the documents that score at least ``threshold``, preserving the input schema."""
    return restore_columns(
        score_quality(stash_columns(documents, text="text"), model).filter(
            col("score") >= threshold
        ),
        documents,
    )


def fit_network(
    vectors: np.ndarray, sample: TrainingSample, seed: int = 0
) -> QualityModel:
    """Train and calibrate the two-layer network on top of the given word vectors."""
    rng = np.random.default_rng(seed)
    num_features = pool_word_vectors(vectors, [b""]).shape[1]
    model = QualityModel(
        vectors=vectors,
        mean=np.zeros(num_features),
        deviation=np.ones(num_features),
        hidden=rng.normal(0, 0.3 * num_features**-0.5, (num_features, _HIDDEN_UNITS)),
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output=np.zeros(_HIDDEN_UNITS),
        output_bias=np.zeros(1),
        temperature=1.0,
    )
    if not sample.has_both_labels():
        return model._replace(output_bias=np.array([sample.log_odds]))
    features = np.concatenate(
        [pool_word_vectors(vectors, chunk) for chunk in iter_text_chunks(sample.texts)]
    ).astype(np.float64)
    model = model._replace(
        mean=features.mean(axis=0), deviation=features.std(axis=0) + 1e-3
    )
    inputs = model._standardized(features)
    holdout_mask = np.zeros(len(features), bool)
    for label in (0, 1):
        holdout_mask[
            np.flatnonzero(sample.labels == label)[
                _CALIBRATION_INTERVAL - 1 :: _CALIBRATION_INTERVAL
            ]
        ] = True
    _train(model, inputs[~holdout_mask], sample.labels[~holdout_mask], rng)
    # Training batches are class-balanced but the corpus isn't, so correct the bias for the class prior.
    model.output_bias[:] += sample.log_odds
    holdout_logits = model._forward(inputs[holdout_mask])[1]
    return model._replace(
        temperature=fit_temperature(
            holdout_logits, sample.labels[holdout_mask], sample.log_odds
        )
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray, log_odds: float) -> float:
    """Return the temperature that minimizes held-out log loss, weighting classes by the prior ``log_odds`` of label 1.

    Returns 1 if either class is missing. Labels are smoothed with the rule of succession (Platt, 1999) to avoid
    overconfidence on a small, well-separated sample.
    """
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return 1.0
    smoothing = 1 / (class_counts[labels] + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = np.logaddexp(0, scaled_logits) - scaled_logits * np.where(
        labels == 1, 1 - smoothing, smoothing
    )
    class_weights = sigmoid(np.array([-log_odds, log_odds])) / class_counts
    return float(_TEMPERATURES[np.argmin(losses @ class_weights[labels])])


def _train(
    model: QualityModel,
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    params = [model.hidden, model.hidden_bias, model.output, model.output_bias]
    optimizer = Adam(params, rate=0.01, steps=_TRAINING_STEPS, decay=0.3)
    for _ in range(_TRAINING_STEPS):
        batch = sample_balanced_batch(labels, _BATCH_SIZE, rng)
        noisy_inputs = inputs[batch] + rng.normal(
            0, _INPUT_NOISE_STD, (len(batch), inputs.shape[1])
        )
        activations, logits = model._forward(noisy_inputs)
        logit_grads = (sigmoid(logits) - labels[batch]) / len(batch)
        hidden_grads = logit_grads[:, None] * model.output * (activations > 0)
        optimizer.step(
            [
                noisy_inputs.T @ hidden_grads,
                hidden_grads.sum(axis=0),
                logit_grads @ activations,
                logit_grads.sum(keepdims=True),
            ]
        )
