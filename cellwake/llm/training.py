"""Shared training utilities for the classifiers: bounded sampling of labelled texts, and an optimizer."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    length,
    lit,
    xxhash64,
)

from cellwake.execution import union_all
from cellwake.llm.tables import materialize_and_free_shuffle
from cellwake.operators.joins import lookup_join


class SampleLimits(NamedTuple):
    """Upper bounds on the size of a training sample. Each class gets half of each limit."""

    rows: int = 8000
    text_bytes: int = 20 << 20


class TrainingSample(NamedTuple):
    """Untruncated texts with their labels, and the log odds of label 1 across all labelled texts."""

    texts: list[bytes]
    labels: np.ndarray
    log_odds: float

    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one ``label`` per ``doc_id``. Values other than 0 and 1 are dropped; conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def collect_training_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> TrainingSample:
    """Collect the distinct labelled texts with the lowest hashes, selected by size and hash before any text is shuffled."""
    texts = documents.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    text_sizes = texts.select("doc_id", "text_hash", length("text").alias("size"))
    deduplicated = materialize_and_free_shuffle(
        lookup_join(text_sizes, clean_labels(labels), ["doc_id"], "inner")
        .groupBy("text_hash")
        .agg(
            F.max("size").alias("size"),
            F.round(avg("label")).cast("int").alias("label"),
        )
    )
    positive_count, negative_count = deduplicated.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()

    max_bytes_per_class = limits.text_bytes // 2
    eligible = deduplicated.filter(col("size") <= max_bytes_per_class)
    candidates = union_all(
        eligible.filter(f"label = {label}").orderBy("text_hash").limit(limits.rows // 2)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy("text_hash")
    )
    sampled_hashes = (
        candidates.withColumn("spent", cumulative_bytes)
        .filter(col("spent") <= max_bytes_per_class)
        .select("text_hash", "label")
    )
    sampled_texts = (
        texts.drop("doc_id")
        .join(broadcast(sampled_hashes), "text_hash")
        .dropDuplicates(["text_hash"])
    )
    arrow_table = sampled_texts.toArrow().sort_by("text_hash")
    return TrainingSample(
        arrow_table["text"].to_pylist(),
        arrow_table["label"].to_numpy(),
        math.log((positive_count + 1) / (negative_count + 1)),
    )


def sample_balanced_batch(
    labels: np.ndarray, batch_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample row indices with replacement, half from each class."""
    return np.concatenate(
        [
            rng.choice(np.flatnonzero(labels == label), batch_size // 2)
            for label in (0, 1)
        ]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """In-place Adam with decoupled weight decay. The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: list[np.ndarray], rate: float, steps: int, decay: float = 0.0
    ):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._done = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            update = (
                first_moment
                / (1 - 0.9**self._done)
                / (np.sqrt(second_moment / (1 - 0.99**self._done)) + 1e-8)
            )
            parameter -= learning_rate * (update + self._decay * parameter)
