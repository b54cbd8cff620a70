"""Find near-duplicate embeddings with an exact similarity join, partitioned into Voronoi cells around sampled pivots.

On unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each vector is assigned to
the cell of its nearest pivot (its home cell) and replicated to the cells where the triangle inequality can't rule out
a neighbor. Each cell is then joined independently.

How much this prunes depends on the data. Clustered vectors are replicated to few cells. Uniformly distributed
high-dimensional vectors are replicated to most, so the cost approaches an all-pairs comparison, as for any exact method.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from cellwake.llm.components import connected_components, map_to_components
from cellwake.llm.forest import union_sets
from cellwake.llm.tables import (
    stash_columns,
    restore_columns,
    materialize_and_free_shuffle,
)
from cellwake.operators.joins import lookup_join

MAX_PIVOTS = 4096

_MAX_PIVOT_DIMENSIONS = 2048
_REPLICAS_PER_HOME_POINT = 8
_BATCH_ROWS = 256
# Widen distance bounds by this much so that floating-point error can't prune a required replica.
_DISTANCE_TOLERANCE = 1e-6


def embedding_components(
    vectors: DataFrame, threshold: float = 0.95, cell_size: int = 4096
) -> DataFrame:
    """Cluster rows (vec_id, embedding) by linking pairs whose double-precision cosine similarity is at least ``threshold``.

    Adds ``n_links`` (number of other rows linked directly), ``component_id`` (minimum vec_id in the connected component)
    and ``kept`` (whether that is the row's own vec_id). Identical vectors, including duplicate rows, are deduplicated
    before the join and weighted by their count. Regardless of cell skew, a task holds about ``cell_size`` home points
    and eight times as many replicas, and emits counts and a spanning forest instead of pairs.

    A row has no links if its vec_id is null, or if its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different lengths are never linked.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    df = stash_columns(
        vectors, vec_id=col("vec_id").cast("long"), embedding="embedding"
    )
    is_valid = expr(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = struct(
        *(xxhash64(lit(seed), "embedding").alias(f"half_{seed}") for seed in (1, 2))
    )
    df = df.withColumn("digest", when(is_valid, digest))
    distinct_df = materialize_and_free_shuffle(
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumn("point", monotonically_increasing_id())
    )

    edges_df = materialize_and_free_shuffle(
        _similarity_join_by_cell(distinct_df.drop("digest"), threshold, cell_size)
    )
    neighbor_counts_df = edges_df.groupBy("point").agg(
        F.sum("partners").alias("partners")
    )
    labeled_df = map_to_components(
        distinct_df.drop("embedding"), "node", connected_components(edges_df)
    ).join(neighbor_counts_df, "point", "left")
    joined_df = lookup_join(df, labeled_df, ["digest"]).withColumns(
        {
            "n_links": expr("coalesce(copies - 1, 0) + coalesce(partners, 0)"),
            "component_id": coalesce("node", "vec_id"),
            "kept": coalesce("node", "vec_id").eqNullSafe(col("vec_id")),
        }
    )
    return restore_columns(joined_df, vectors, "n_links", "component_id", "kept")


def _similarity_join_by_cell(
    points: DataFrame, threshold: float, cell_size: int
) -> DataFrame:
    """Return, per tile and linked ``point``, its neighbor count (``partners``) and a spanning forest edge (``a``, ``b``)."""
    spark = points.sparkSession
    pivots = _sample_pivots(points, min(MAX_PIVOTS, 1 + points.count() // cell_size))
    assigned_df = materialize_and_free_shuffle(
        points.withColumn("cells", _cells(spark, pivots, threshold, col("embedding")))
    )
    members_df = assigned_df.select(
        "*",
        size("embedding").alias("length"),
        posexplode("cells").alias("place", "cell"),
    )
    members_df = members_df.withColumn("at_home", col("place") == 0).drop(
        "cells", "place"
    )

    # Split each cell into a grid of tiles: blocks of home points (build side) by lanes of all its points (probe side).
    grid_sizes_df = members_df.groupBy("cell", "length").agg(
        ceil(count_if("at_home") / cell_size).alias("blocks"),
        ceil(F.count("*") / (cell_size * _REPLICAS_PER_HOME_POINT)).alias("lanes"),
    )
    block_sql = "pmod(xxhash64(point, 1), blocks)"
    lane_sql = "pmod(xxhash64(point, 2), lanes)"
    tiles = expr(
        f"""concat(
        transform(sequence(0, blocks - 1), block -> named_struct('block', block, 'lane', {lane_sql}, 'probes', true)),
        transform(IF(at_home, sequence(0, lanes - 1), array()),
                  lane -> named_struct('block', {block_sql}, 'lane', lane, 'probes', false)))"""
    )
    tiled_df = lookup_join(
        members_df,
        materialize_and_free_shuffle(grid_sizes_df.filter("blocks > 0")),
        ["cell", "length"],
        "inner",
    )
    tiled_df = tiled_df.select("*", inline(tiles)).drop("blocks", "lanes")
    tile_keys = ["cell", "length", "block", "lane"]
    return (
        tiled_df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *tile_keys
        )
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _join_tile(tile, threshold),
            "point BIGINT, partners BIGINT, a BIGINT, b BIGINT",
        )
    )


def _sample_pivots(points: DataFrame, count: int) -> np.ndarray:
    """Sample pivots from the vectors by hash, so that dense regions get more cells."""
    sample_df = (
        points.orderBy(xxhash64("node"))
        .limit(count)
        .select(F.slice("embedding", 1, _MAX_PIVOT_DIMENSIONS))
    )
    embeddings = sample_df.toArrow().column(0).combine_chunks()
    return _normalize_vectors(
        embeddings, max(embeddings.value_lengths().to_pylist(), default=1)
    )


def _cells(
    spark: SparkSession, pivots: np.ndarray, threshold: float, embedding: Column
) -> Column:
    """Return each vector's home cell, followed by the cells it is replicated to."""
    broadcast_pivots = spark.sparkContext.broadcast(pivots)
    radius = math.sqrt(2 - 2 * threshold) + _DISTANCE_TOLERANCE

    @arrow_udf("ARRAY<INT>")
    def assign_cells_udf(embeddings: pa.Array) -> pa.Array:
        pivot_vectors = broadcast_pivots.value
        assignments = []
        for start in range(0, len(embeddings), _BATCH_ROWS):
            home_cells, replica_mask = _assign_cells(
                _normalize_vectors(
                    embeddings.slice(start, _BATCH_ROWS), pivot_vectors.shape[1]
                ),
                pivot_vectors,
                radius,
            )
            assignments += [
                [home_cell, *np.flatnonzero(row).tolist()]
                for home_cell, row in zip(home_cells.tolist(), replica_mask)
            ]
        return pa.array(assignments, pa.list_(pa.int32()))

    return assign_cells_udf(embedding)


def _assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest pivot and a mask of the other cells it must be replicated to.

    A neighbor in the cell of pivot ``p`` is no farther from ``p`` than from the point's home pivot. By the triangle
    inequality, the point is then at most ``2 * radius`` farther from ``p`` than from its home pivot, and at most
    ``radius`` from the hyperplane bisecting the two pivots.
    """
    distances = _pairwise_distances(points, pivots)
    home_cells = distances.argmin(axis=1)
    home_distances = distances.min(axis=1, keepdims=True)
    near_pivot = distances - home_distances <= 2 * radius
    near_boundary = (
        distances**2 - home_distances**2
        <= 2 * radius * _pairwise_distances(pivots[home_cells], pivots)
        + _DISTANCE_TOLERANCE
    )
    # Replicate in only one direction per pair of cells. Choosing the direction by parity balances replicas across cells.
    cell_offsets = np.arange(len(pivots)) - home_cells[:, None]
    is_replica_target = (cell_offsets != 0) & (
        (cell_offsets > 0) == (cell_offsets % 2 == 1)
    )
    return home_cells, near_pivot & near_boundary & is_replica_target


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = _normalize_vectors(
        tile["embedding"].combine_chunks(), tile["length"][0].as_py()
    )
    point_ids, node_ids, copies, is_home, is_probe = (
        tile[name].to_numpy()
        for name in ("point", "node", "copies", "at_home", "probes")
    )
    build_rows = np.flatnonzero(~is_probe)
    probe_rows = np.flatnonzero(is_probe)
    build_matrix = np.ascontiguousarray(unit_vectors[build_rows].T)
    neighbor_counts = np.zeros(len(point_ids), np.int64)
    roots = np.arange(len(point_ids))
    for start in range(0, len(probe_rows) if len(build_rows) else 0, _BATCH_ROWS):
        batch = probe_rows[start : start + _BATCH_ROWS]
        row, column = np.divmod(
            np.flatnonzero(unit_vectors[batch] @ build_matrix >= threshold),
            len(build_rows),
        )
        left, right = batch[row], build_rows[column]
        # Home points are on both sides of the join, so each pair of them appears twice. Keep one ordering.
        is_canonical_pair = ~is_home[left] | (point_ids[left] < point_ids[right])
        left = left[is_canonical_pair]
        right = right[is_canonical_pair]
        np.add.at(neighbor_counts, left, copies[right])
        np.add.at(neighbor_counts, right, copies[left])
        roots = union_sets(roots, left, right)
    linked_rows = np.flatnonzero(neighbor_counts)
    return pa.table(
        {
            "point": point_ids[linked_rows],
            "partners": neighbor_counts[linked_rows],
            "a": node_ids[roots[linked_rows]],
            "b": node_ids[linked_rows],
        }
    )


def _normalize_vectors(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``width``, which never increases pairwise distances."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    lengths = embeddings.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    # Scale by the largest absolute value first so that the squares don't overflow or underflow.
    values /= np.repeat(
        np.maximum(np.maximum.reduceat(np.abs(values), offsets), math.ulp(0)), lengths
    )
    values /= np.repeat(
        np.sqrt(np.maximum(np.add.reduceat(values * values, offsets), 1)), lengths
    )
    if (lengths == width).all():
        return values.reshape(-1, width)
    resized = np.zeros((len(lengths), width))
    resized[np.arange(width) < lengths[:, None]] = values[
        np.arange(len(values)) - np.repeat(offsets, lengths) < width
    ]
    return resized


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left * left).sum(axis=1)[:, None]
        + (right * right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
