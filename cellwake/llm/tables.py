"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, from_json, lit
from pyspark.sql.types import ArrayType, StructType

from cellwake.execution import materialize
from cellwake.operators.joins import MAX_BROADCAST_BYTES

_ESTIMATED_ROW_BYTES = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stash_columns(df: DataFrame, /, **working_columns: Column | str) -> DataFrame:
    """Add ``working_columns`` and rename the input columns to internal names to avoid name collisions."""
    stashed_names = [f"_carried_{i}" for i in range(len(df.columns))]
    return df.select("*", *working_columns.values()).toDF(
        *stashed_names, *working_columns
    )


def restore_columns(
    stashed: DataFrame, original: DataFrame, *result_columns: str
) -> DataFrame:
    """Undo ``stash_columns``: restore the columns of ``original`` and keep the given ``result_columns``."""
    results_by_name = {name.lower(): name for name in result_columns}
    restored_columns = [
        results_by_name.pop(name.lower(), col(f"_carried_{i}").alias(name))
        for i, name in enumerate(original.columns)
    ]
    return stashed.select(*restored_columns, *results_by_name.values())


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete its upstream shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_or_shuffle(
    materialized_df: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit; otherwise return the DataFrame unchanged.

    The estimate assumes a few numeric columns plus ``extra_bytes`` per row.
    """
    estimated_bytes = (
        materialized_df.agg(F.sum(lit(extra_bytes) + _ESTIMATED_ROW_BYTES)).first()[0]
        or 0
    )
    return (
        broadcast(materialized_df)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def struct_array_literal(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs from a small set of configuration rows."""
    struct_type = StructType.fromDDL(schema)
    return from_json(
        lit(json.dumps([dict(zip(struct_type.names, row)) for row in rows])),
        ArrayType(struct_type),
    )
