"""Compaction based on each column family's version limits, TTL and keep-deleted setting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from cellwake.execution import materialize
from cellwake.operators.ordering import top_n_per_group
from cellwake.operators.visibility import get_cell_versions
from cellwake.schemas import CELL_COLUMNS, COLUMN_KEY, PUT, TABLE_KEY

UNLIMITED = 2147483647

_DEFAULT_FAMILY_POLICY = {
    "max_versions": 1,
    "min_versions": 0,
    "ttl_seconds": UNLIMITED,
    "keep_deleted": False,
}


def apply_retention(cells: DataFrame, families: DataFrame, now_ms: int) -> DataFrame:
    """Return the Puts retained by a compaction at ``now_ms`` (epoch milliseconds), with a ``hidden`` flag.

    Each column's visible versions are ranked newest first. A version is retained if its rank is within
    ``max_versions`` and it is either unexpired or within ``min_versions``. Hidden versions are not ranked and are
    retained only if ``keep_deleted`` is set.
    """
    policies = families.select(*TABLE_KEY, "family", *_DEFAULT_FAMILY_POLICY)
    within_ttl_sql = (
        f"(ttl_seconds = {UNLIMITED} OR ts >= {now_ms} - 1000L * ttl_seconds)"
    )
    candidates = materialize(
        get_cell_versions(cells)
        .join(policies, [*TABLE_KEY, "family"], "left")
        .fillna(_DEFAULT_FAMILY_POLICY)
        .withColumn(
            "allowed_rank",
            expr(
                f"if({within_ttl_sql}, max_versions, least(min_versions, max_versions))"
            ),
        )
        .filter("if(hidden, keep_deleted, allowed_rank > 0)")
        .withColumn("cell_type", lit(PUT))
        .select(*CELL_COLUMNS, "hidden", "allowed_rank")
    )
    # In families with no version limit, unexpired versions are retained regardless of rank.
    always_retained = expr(f"hidden OR allowed_rank = {UNLIMITED}")
    max_rank = (
        candidates.filter(~always_retained).agg(F.max("allowed_rank")).first()[0] or 1
    )
    ranked = top_n_per_group(
        candidates.filter("NOT hidden"), COLUMN_KEY, [desc("ts")], "rank", max_rank
    )
    within_limit = ranked.filter(
        ~always_retained & (col("rank") <= col("allowed_rank"))
    ).drop("rank")
    return (
        candidates.filter(always_retained)
        .unionByName(within_limit)
        .drop("allowed_rank")
    )


def union_delete_markers(retained_puts: DataFrame, cells: DataFrame) -> DataFrame:
    """Build the compacted table from the retained Puts and all distinct delete markers.

    The markers are kept so that they continue to mask hidden and late-arriving Puts.
    """
    return retained_puts.select(*CELL_COLUMNS).unionByName(
        cells.filter(col("cell_type") != PUT).select(*CELL_COLUMNS).distinct()
    )
