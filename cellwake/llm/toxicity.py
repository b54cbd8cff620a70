"""Score documents for toxicity and filter them using per-language thresholds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from cellwake.execution import repartition_small_input
from cellwake.llm.tables import (
    stash_columns,
    restore_columns,
    materialize_and_free_shuffle,
)
from cellwake.llm.text_cnn import TextCnnConfig, TextCnn, fit_text_cnn
from cellwake.llm.training import SampleLimits, collect_training_sample, clean_labels
from cellwake.llm.words import apply_model_to_texts
from cellwake.operators.joins import lookup_join, prefilter_by_keys

_THRESHOLD_STEPS = 100
_MIN_EXAMPLES = 10


class ToxicityFilter(NamedTuple):
    """A trained network, a table of thresholds keyed by ``language``, and a default for all other languages."""

    network: TextCnn
    thresholds: DataFrame
    default_threshold: float


def fit_toxicity_filter(
    documents: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.7,
    limits: SampleLimits = SampleLimits(),
    shape: TextCnnConfig = TextCnnConfig(),
) -> ToxicityFilter:
    """Train a toxicity filter on documents (doc_id, text, lang) and labels (doc_id, label), where 1 means toxic.

    The network is trained on a sample bounded by ``limits``, with text as its only feature. Thresholds are calibrated
    on all labelled documents. Null labels and ids are ignored. If either class is missing, every text is scored at the
    base rate, which is 0.5 if there are no labels at all.
    """
    network = fit_text_cnn(collect_training_sample(documents, labels, limits), shape)
    valid_labels = clean_labels(labels)
    candidates = prefilter_by_keys(
        repartition_small_input(documents.select("doc_id", "lang", "text")),
        valid_labels,
        ["doc_id"],
    )
    scored = lookup_join(
        _add_scores(candidates, network).drop("text"), valid_labels, ["doc_id"], "inner"
    )
    return ToxicityFilter(
        network,
        materialize_and_free_shuffle(calibrate_thresholds(scored, default_threshold)),
        default_threshold,
    )


def calibrate_thresholds(scored: DataFrame, default_threshold: float) -> DataFrame:
    """Return the ``threshold``, in steps of 0.01, that maximizes F1 per ``language``, given (lang, score, label) rows.

    Ties are broken by distance to ``default_threshold``, then by the lower threshold. Languages with fewer than ten
    examples of either class are omitted. ``language`` wraps lang in a struct to make it a null-safe join key.
    """
    score_bucket = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    )
    histogram = scored.groupBy(
        struct("lang").alias("language"), score_bucket.alias("step")
    ).agg(F.sum("label").alias("toxic"), count("*").alias("examples"))
    is_rejected = (col("step") >= col("cut")).cast("int")
    threshold_metrics = (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("language", "cut")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("examples").alias("examples"),
            F.sum(is_rejected * col("toxic")).alias("caught"),
            F.sum(is_rejected * col("examples")).alias("rejected"),
        )
        .filter(expr("least(toxic, examples - toxic)") >= _MIN_EXAMPLES)
        .withColumn("threshold", col("cut") / _THRESHOLD_STEPS)
    )
    f1_window = Window.partitionBy("language").orderBy(
        expr("caught / (toxic + rejected)").desc(),
        F.abs(col("threshold") - default_threshold),
        "threshold",
    )
    ranked = threshold_metrics.withColumn("place", row_number().over(f1_window))
    return ranked.filter("place = 1").select("language", "threshold")


def score_toxicity(documents: DataFrame, model: ToxicityFilter) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full ``text``, the ``threshold`` for its ``lang``, and a ``rejected`` flag.

    A document is rejected if its score is at or above the threshold. Null text is scored as empty text, and duplicate
    rows get the same score.
    """
    scored = _add_scores(
        stash_columns(
            repartition_small_input(documents), text="text", language=struct("lang")
        ),
        model.network,
    )
    classified = (
        lookup_join(scored.drop("text"), model.thresholds, ["language"])
        .withColumn(
            "threshold", coalesce("threshold", lit(float(model.default_threshold)))
        )
        .withColumn("rejected", col("score") >= col("threshold"))
    )
    return restore_columns(classified, documents, "score", "threshold", "rejected")


def drop_toxic(documents: DataFrame, model: ToxicityFilter) -> DataFrame:
    """Filter out the documents that ``score_toxicity`` rejects, preserving the input schema."""
    return restore_columns(
        score_toxicity(
            stash_columns(documents, text="text", lang="lang"), model
        ).filter("NOT rejected"),
        documents,
    )


def _add_scores(df: DataFrame, network: TextCnn) -> DataFrame:
    return df.withColumn(
        "score",
        apply_model_to_texts(
            df.sparkSession, col("text"), network, TextCnn.score, "DOUBLE"
        ),
    )
