"""Inserts, updates and deletes on typed tables with a primary key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from cellwake.functions.names import quoted


def validate_inserts(
    table: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    required: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Add the ``outcome`` of inserting each candidate into the table, in order of the unique column ``order_col``.

    The outcome is null_violation if a key or required column is null, otherwise duplicate_key if the table or an
    earlier valid candidate has the same key, otherwise inserted.
    """
    is_valid = expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in [*keys, *required])
    )
    key_names = [quoted(name) for name in keys]
    valid_keys = candidates.filter(is_valid).selectExpr(
        *key_names, f"{quoted(order_col)} AS _claim"
    )
    # Existing rows get a null ``_claim``, which rejects every candidate with the same key.
    # Accepted rows are joined back on ``order_col``, which is unique and so never skewed.
    accepted = (
        valid_keys.unionByName(table.select(*key_names), allowMissingColumns=True)
        .groupBy(*key_names)
        .agg(
            F.min("_claim").alias("_first"),
            expr("bool_and(_claim IS NOT NULL) AS _wins"),
        )
        .filter("_wins")
        .select(col("_first").alias(order_col), "_wins")
    )
    outcome = (
        when(~is_valid, "null_violation")
        .when(col("_wins"), "inserted")
        .otherwise("duplicate_key")
    )
    return (
        candidates.join(accepted, order_col, "left")
        .withColumn("outcome", outcome)
        .drop("_wins")
    )


def matches(condition: Column | str) -> Column:
    """Return whether a condition is true, treating null as false like a SQL WHERE clause."""
    return _to_column(condition).eqNullSafe(True)


def update_where(
    table: DataFrame, condition: Column | str, assignments: Mapping[str, Column | str]
) -> DataFrame:
    """Update matching rows. The condition and all assignments use the old values, and column types are preserved."""
    unknown_columns = [name for name in assignments if name not in table.columns]
    if unknown_columns:
        raise ValueError(f"the table has no column {', '.join(unknown_columns)}")
    return table.withColumns(
        {
            name: when(
                matches(condition), _to_column(value).cast(table.schema[name].dataType)
            ).otherwise(table[name])
            for name, value in assignments.items()
        }
    )


def delete_where(table: DataFrame, condition: Column | str) -> DataFrame:
    """Return the table without the rows that match the condition."""
    return table.filter(~matches(condition))


def _to_column(expression: Column | str) -> Column:
    return expr(expression) if isinstance(expression, str) else expression
