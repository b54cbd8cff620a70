"""Connected components of an edge list, using a distributed union-find built from joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from cellwake.llm.tables import materialize_and_free_shuffle
from cellwake.operators.joins import lookup_join

# Edges between duplicates mostly form stars around their minimum node, which collapse in one pass when nodes are ranked
# by value. A sorted chain would shrink by only one node per pass that way, so later passes rank nodes pseudo-randomly.
_VALUE_RANKED_PASSES = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the integer edges (``a``, ``b``) with its ``component``, the minimum reachable node.

    Each pass merges every node into the best-ranked node among itself and its neighbours, then contracts the edges.
    This removes a constant fraction of the nodes, so the number of passes is logarithmic, and converged components
    drop out. Duplicate edges count once; self-loops and edges with a null endpoint are ignored.
    """
    active_edges_df = materialize_and_free_shuffle(_deduplicate_edges(edges_df))
    parents_by_pass = []
    while not active_edges_df.isEmpty():
        parents_by_pass.append(
            materialize_and_free_shuffle(
                _select_parents(active_edges_df, len(parents_by_pass))
            )
        )
        active_edges_df = materialize_and_free_shuffle(
            _deduplicate_edges(contract_edges(active_edges_df, parents_by_pass[-1]))
        )
    if not parents_by_pass:
        return active_edges_df.toDF("node", "component")

    roots_df = parents_by_pass.pop()
    for parents_df in reversed(parents_by_pass):
        roots_df = map_to_components(parents_df, "component", roots_df)
    if len(parents_by_pass) < _VALUE_RANKED_PASSES:
        return roots_df
    roots_df = materialize_and_free_shuffle(roots_df)
    min_nodes_df = roots_df.groupBy("component").agg(F.min("node").alias("least"))
    return lookup_join(roots_df, min_nodes_df, ["component"], "inner").select(
        "node", col("least").alias("component")
    )


def map_to_components(
    df: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component. Nodes without a component are left unchanged."""
    joined_df = lookup_join(
        df,
        components_df.select(col("node").alias(column), col("component").alias("_to")),
        [column],
    )
    return joined_df.withColumn(column, coalesce("_to", column)).select(*df.columns)


def contract_edges(edges_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their components."""
    return map_to_components(
        map_to_components(edges_df, "a", components_df), "b", components_df
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_parents(edges_df: DataFrame, pass_index: int) -> DataFrame:
    candidates_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
    )
    rank = (
        col("choice")
        if pass_index < _VALUE_RANKED_PASSES
        else xxhash64("choice", lit(pass_index // _VALUE_RANKED_PASSES))
    )
    return candidates_df.groupBy("node").agg(min_by("choice", rank).alias("component"))
