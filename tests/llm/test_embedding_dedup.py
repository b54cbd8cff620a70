import math

import numpy as np
import pytest

from cellwake.llm import queries
from cellwake.llm.embedding_dedup import _assign_cells, embedding_components
from tests.helpers import assert_rows, frame
from tests.llm.corpus import (
    least_reachable,
    collect_checked_results,
    with_colliding_columns,
)

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors, threshold=0.95):
    """Return (ID, degree, component, keep flag) rows for vectors keyed by ID. Valid vectors must have equal length."""
    valid_ids = [
        key
        for key, vec in vectors.items()
        if vec and any(vec) and np.isfinite(np.array(vec, float)).all()
    ]
    unit_vectors = units(np.array([vectors[key] for key in valid_ids]))
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(valid_ids), dtype=bool
    )
    components = least_reachable(
        vectors,
        [(valid_ids[a], valid_ids[b]) for a, b in np.argwhere(np.triu(adjacency))],
    )
    degrees = dict(zip(valid_ids, adjacency.sum(axis=1).tolist()))
    return [
        (key, degrees.get(key, 0), components[key], components[key] == key)
        for key in vectors
    ]


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.997), (9, 0.9)])
def test_finds_all_edges_with_many_cells_and_skew(spark, dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    dense_cluster = rng.normal(size=dimensions) + rng.normal(0, 0.02, (200, dimensions))
    points = np.concatenate(
        [rng.normal(size=(500, dimensions)), dense_cluster]
    ).tolist()
    vectors = dict(
        zip(rng.permutation(900).tolist(), points + points[:100] + points[:1] * 100)
    )
    actual = embedding_components(
        frame(spark, vectors.items(), VECTORS_SCHEMA), threshold, cell_size=20
    )
    assert_rows(actual.drop("embedding"), brute_force_dedup(vectors, threshold))


def test_clustered_vectors_do_not_probe_other_cells():
    rng = np.random.default_rng(0)
    pivots = units(rng.normal(size=(30, 64)))
    _, probes = _assign_cells(
        units(np.repeat(pivots, 10, axis=0) + rng.normal(0, 0.03, (300, 64))),
        pivots,
        0.32,
    )
    assert not probes.any()


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e-300, 0.0]),
        (21, [1e300, 0.0]),
        (21, [1e300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(30, [1.0, 0.0, 0.0]), (31, [2.0, 0.0, 0.1]), (40, [1.0] * 5000)]
    actual = collect_checked_results(
        embedding_components(
            with_colliding_columns(frame(spark, rows, VECTORS_SCHEMA)), cell_size=2
        ).drop("embedding")
    )
    expected = [(key, 0, key, True) for key in [*range(12), None, 40]] + [
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
    ]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert sorted((tuple(row.values()) for row in actual), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input(spark):
    assert embedding_components(frame(spark, [], VECTORS_SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark, data_dir, table_rows):
    vectors = {row["vec_id"]: row["embedding"] for row in table_rows("embeddings")}
    assert_rows(queries.embedding_groups(spark, data_dir), brute_force_dedup(vectors))
