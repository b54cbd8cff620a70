"""Detecting and repairing drift between a replica and its source.

Both sides are resolved in a single aggregation and compared column by column, so a wide row is never collected into
one task. Only the timestamps and values of current cells are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from cellwake.operators.joins import find_hot_keys, lookup_join
from cellwake.operators.visibility import get_current_cells_by_side
from cellwake.operators.wide_tables import count_rows
from cellwake.schemas import CELL_COLUMNS, COLUMN_KEY, ROW, TABLE_KEY


def compare_columns(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each column's current cell on both sides and a ``remedy``: add, remove, replace, or null if they match."""
    current_cells = get_current_cells_by_side(
        source=source, replica=replica
    ).selectExpr(
        *COLUMN_KEY,
        *(
            f"{side}.{name} AS {side}_{name}"
            for side in ("source", "replica")
            for name in ("ts", "value")
        ),
    )
    action = """CASE WHEN replica_ts IS NULL THEN 'add'
                     WHEN source_ts IS NULL THEN 'remove'
                     WHEN source_ts <> replica_ts OR source_value <> replica_value THEN 'replace' END AS remedy"""
    return current_cells.selectExpr("*", action)


def find_drifted_columns(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the columns whose current cells differ between source and replica."""
    return compare_columns(source, replica).filter("remedy IS NOT NULL")


def compare_rows(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the ``status`` of each row that is live on either side: equal, different, source_only or replica_only."""
    status = """CASE WHEN count(replica_ts) = 0 THEN 'source_only'
                     WHEN count(source_ts) = 0 THEN 'replica_only'
                     WHEN count(remedy) = 0 THEN 'equal'
                     ELSE 'different' END AS status"""
    compared_columns = compare_columns(source, replica)
    return compared_columns.groupBy(*ROW).agg(
        expr(status), count("remedy").alias("differing_columns")
    )


def count_by_status(compared_rows: DataFrame) -> DataFrame:
    """Count the live rows on each side and the rows with each status, per table."""
    return compared_rows.groupBy(*TABLE_KEY).agg(
        expr("count_if(status <> 'replica_only') AS source_rows"),
        expr("count_if(status <> 'source_only') AS replica_rows"),
        expr("count_if(status = 'equal') AS equal_rows"),
        expr("count_if(status = 'different') AS different_rows"),
        expr("count_if(status = 'source_only') AS source_only"),
        expr("count_if(status = 'replica_only') AS replica_only"),
    )


def compare_row_counts(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each table's live row count on both sides and the difference, as a quick check that reads no values."""
    return (
        count_rows(source)
        .withColumnRenamed("row_count", "source_rows")
        .join(
            count_rows(replica).withColumnRenamed("row_count", "replica_rows"),
            TABLE_KEY,
            "full",
        )
        .fillna(0)
        .withColumn("difference", col("source_rows") - col("replica_rows"))
    )


def apply_repairs(source: DataFrame, replica: DataFrame, drift: DataFrame) -> DataFrame:
    """Return the replica with every drifted row replaced by the source's cells.

    Appending cells isn't enough: a newer Put or an extra delete marker on the replica would still take precedence.
    """
    drifted_keys = drift.select(*ROW).distinct()
    hot_keys = find_hot_keys(source.select(*ROW).unionByName(replica.select(*ROW)), ROW)
    unchanged = lookup_join(
        replica.select(*CELL_COLUMNS), drifted_keys, ROW, "left_anti", hot_keys
    )
    return unchanged.unionByName(
        lookup_join(
            source.select(*CELL_COLUMNS), drifted_keys, ROW, "left_semi", hot_keys
        )
    )
