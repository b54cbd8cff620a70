"""Tests for the toxicity and quality classifiers. All insults and low-quality text here are synthetic."""

import math
import random
import zlib

import numpy as np
import pytest

from cellwake.llm import queries, random_indexing, text_cnn
from cellwake.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    fit_temperature,
    score_quality,
)
from cellwake.llm.text_cnn import TextCnnConfig, fit_text_cnn
from cellwake.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity_filter,
    score_toxicity,
)
from cellwake.llm.training import (
    TrainingSample,
    SampleLimits,
    collect_training_sample,
    sigmoid,
)
from tests.helpers import assert_rows, collect_multiset, dicts, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_checked_results,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, label INT"
INSULTS = ["grumblewort", "snarkfish", "blargle"]


def generate_toxic_text(seed, num_words):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def get_held_out_labels(rows, labels, label_column, fold, num_folds, threshold):
    """Validate the output columns of every row, then return the held-out documents' true and predicted labels."""
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % num_folds == fold
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    label_by_id = {
        row["doc_id"]: row[label_column]
        for row in labels
        if row[label_column] is not None
    }
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in label_by_id
    ]
    return np.array(
        [(label_by_id[row["doc_id"]], row["predicted"]) for row in held_out_rows]
    ).T


def test_training_sample_respects_limits_and_keeps_overall_log_odds(spark):
    docs = documents(
        spark, [*(f"{doc_id:09d}" for doc_id in range(100)), "x" * 999, "000000000"]
    )
    labels = [(doc_id, int(doc_id >= 80)) for doc_id in range(101)] * 2 + [
        (None, 1),
        (5, None),
        (101, 0),
        (999, 1),
    ]
    for limits, per_class in ((SampleLimits(10, 900), 5), (SampleLimits(50, 60), 3)):
        sample = collect_training_sample(
            docs, frame(spark, labels, LABELS_SCHEMA), limits
        )
        assert sorted(sample.labels) == [0] * per_class + [
            1
        ] * per_class and sample.log_odds == math.log(22 / 81)
        assert [int(text) >= 80 for text in sample.texts] == sample.labels.tolist()


def test_text_cnn_computes_convolution_with_max_pooling(monkeypatch):
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 7)
    model = fit_text_cnn(
        TrainingSample([], np.array([]), 0.0), TextCnnConfig(buckets=99)
    )
    rng = np.random.default_rng(0)
    for weights in (model.embeddings[1:], model.filter_bias, model.output):
        weights[:] = rng.normal(0, 0.2, weights.shape)
    texts = [b"", b"one", generate_text(1, 50).encode()]
    for indices, score in zip(
        text_cnn._get_embedding_indices(texts, 99, 3), model.score(texts)
    ):
        vectors = model.embeddings[indices].sum(axis=0)
        pooled = np.max(
            [
                model.filters @ vectors[i : i + 3].ravel()
                for i in range(len(vectors) - 2)
            ],
            axis=0,
        )
        assert score == pytest.approx(
            sigmoid(np.maximum(pooled + model.filter_bias, 0) @ model.output), abs=1e-5
        )
    assert sorted(set(np.count_nonzero(model.filters, axis=1))) == [8, 16, 24]


def test_wide_filters_learn_word_order():
    def make_text(seed):
        return f"{generate_text(seed, 4)} {'soggy biscuit' if seed % 2 else 'biscuit soggy'} {generate_text(f'{seed}.', 4)}".encode()

    model = fit_text_cnn(
        TrainingSample(
            [make_text(seed) for seed in range(2000)], np.arange(2000) % 2, 0.0
        )
    )
    scores = np.array(model.score([make_text(seed) for seed in range(2000, 2200)]))
    assert ((scores > 0.5) == np.arange(200) % 2).mean() > 0.95


def test_detects_toxicity_at_any_position_without_flagging_edge_cases(spark):
    training_docs = documents(
        spark,
        [
            generate_toxic_text(seed, 80) if seed % 4 == 0 else generate_text(seed, 80)
            for seed in range(300)
        ],
    )
    labels = frame(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    model = fit_toxicity_filter(with_colliding_columns(training_docs), labels)
    toxic_texts = [
        generate_toxic_text("new", 20).upper(),
        f"{EDGE_CASE_TEXTS[-1]} {' '.join(INSULTS)}",
    ]
    docs = with_colliding_columns(
        documents(
            spark,
            (EDGE_CASE_TEXTS + toxic_texts) * 2,
            doc_id=[None] * 18,
            lang=["xx", None] * 9,
        )
    )
    scored = collect_checked_results(score_toxicity(docs, model))
    assert len(scored) == 18 and all(
        row["rejected"] == (row["text"] in toxic_texts) for row in scored
    )
    assert len({(row["text"] or "", row["score"]) for row in scored}) == 8
    assert (
        len(
            collect_checked_results(
                drop_toxic(docs.selectExpr("*", "true AS rejected"), model).filter(
                    "rejected"
                )
            )
        )
        == 14
    )


def test_calibrates_threshold_per_language(spark):
    scores = {"low": (0.105, 0.305), "high": (0.855, 1.0), None: (0.0, 0.995)}
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 10 + [("rare", 0.2, 1)]
    thresholds = calibrate_thresholds(
        frame(spark, rows, "lang STRING, score DOUBLE, label INT"), 0.7
    )
    assert_rows(
        thresholds.select("language.lang", "threshold"),
        [("low", 0.3), ("high", 0.86), (None, 0.7)],
    )


def test_word_vectors_reflect_context_regardless_of_partitioning(spark):
    texts = [
        f"{generate_text(seed, 2)} {word} {generate_text(-seed, 2)}"
        for seed in range(1, 40)
        for word in ("cat", "dog")
    ]
    docs = documents(
        spark,
        [*texts, *(f"{generate_text(str(seed), 2)} tax" for seed in range(40)), None],
    )
    vectors = random_indexing.build_word_vectors(docs)
    assert np.array_equal(
        vectors, random_indexing.build_word_vectors(docs.repartition(3))
    )
    cat, dog, tax = random_indexing.pool_word_vectors(
        vectors, [b"cat", b"dog", b"tax"]
    )[:, : vectors.shape[1]]
    assert cat @ dog > 0.99 > 0.8 > cat @ tax


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels, 0.0) == pytest.approx(3, rel=0.1)


def test_drops_low_quality_text_and_scores_edge_cases(spark):
    def make_text(seed):
        return generate_text(seed, 20 + seed % 50).replace(
            " ", " ### " if seed % 4 == 0 else " "
        )

    docs = with_colliding_columns(
        documents(spark, [*map(make_text, range(400)), *EDGE_CASE_TEXTS * 2])
    )
    model = fit_quality_model(
        docs,
        frame(
            spark,
            [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)],
            LABELS_SCHEMA,
        ),
    )
    edge_cases = collect_checked_results(
        score_quality(docs.filter("doc_id >= 400"), model)
    )
    assert (
        all(0 <= row["score"] <= 1 for row in edge_cases)
        and len({(row["text"] or "", row["score"]) for row in edge_cases}) == 6
    )
    filtered_df = drop_low_quality(docs.filter("doc_id BETWEEN 300 AND 399"), model)
    assert_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in range(300, 400) if doc_id % 4],
    )


def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["a", "b", None])
    negative_labels = frame(spark, [(0, 0), (1, 0)], LABELS_SCHEMA)
    for fit, score in (
        (fit_toxicity_filter, score_toxicity),
        (fit_quality_model, score_quality),
    ):
        untrained = fit(empty_df, negative_labels.limit(0))
        assert score(empty_df, untrained).isEmpty() and collect_multiset(
            score(docs, untrained), "round(score, 6)"
        ) == {(0.5,): 3}
        assert collect_multiset(
            score(docs, fit(docs, negative_labels)), "round(score, 6)"
        ) == {(0.25,): 3}


def test_held_out_toxicity(spark, data_dir, table_rows):
    rows = dicts(queries.toxicity_scores(spark, data_dir))
    y_true, y_pred = get_held_out_labels(rows, table_rows("labels"), "toxic", 1, 3, 0.7)
    assert len(rows) == len(table_rows("documents"))
    assert y_pred[y_true == 1].mean() >= 0.7 and y_pred[y_true == 0].mean() <= 0.03


def test_held_out_quality(spark, data_dir, table_rows):
    rows = dicts(queries.quality_scores(spark, data_dir))
    y_true, y_pred = get_held_out_labels(
        rows, table_rows("labels"), "quality", 0, 5, 0.3
    )
    assert len(rows) == len(table_rows("documents"))
    assert y_pred[y_true == 1].mean() >= 0.98 and y_pred[y_true == 0].mean() <= 0.3
