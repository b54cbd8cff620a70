"""Joins between a large, possibly skewed DataFrame and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 << 20

_SALTED_KEYS = 32
_MAX_SPANS = 64


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent keys, estimated with a top-k sketch in one pass over the key columns."""
    return rows.agg(
        expr(f"approx_top_k(xxhash64({', '.join(keys)}), {_SALTED_KEYS}).item")
    ).first()[0]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salted: Sequence[int] = (),
) -> DataFrame:
    """Join with a lookup table, using a salt column so that skewed keys can be spread across tasks.

    Each key hash in ``salted``, from ``find_hot_keys``, gets one salt value per shuffle partition: rows are salted by
    input partition ID, and the lookup row is replicated for every salt. All other keys use their hash as the salt.
    That still matters: adaptive query execution splits a skewed key only if no aggregate before or after the join
    shares its partitioning, and the extra join key ensures that.
    """
    row_salt = lookup_salt = key_hash = expr(f"xxhash64({', '.join(keys)})")
    if salted:
        num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_hot = key_hash.isin(list(salted))
        row_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(key_hash)
        lookup_salt = explode(
            when(is_hot, expr(f"sequence(0L, {num_salts - 1})")).otherwise(
                array(key_hash)
            )
        )
    joined = rows.withColumn("_lane", row_salt).join(
        lookup.withColumn("_lane", lookup_salt), ["_lane", *keys], how
    )
    return joined.drop("_lane")


def join_with_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with an aggregate, broadcasting it if it is small enough.

    The aggregate is usually tiny, but the planner can't know that until it has already shuffled ``rows``.
    """
    broadcast_df = _broadcast_if_small(aggregate)
    return (
        lookup_join(rows, aggregate, keys, how)
        if broadcast_df is None
        else rows.join(broadcast_df, list(keys), how)
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose key is in ``keys_df``, without shuffling ``rows``.

    If there are too many key hashes to broadcast, all rows are returned and the caller's own join does the filtering.
    """
    hashes = _broadcast_if_small(
        keys_df.select(xxhash64(*keys).alias("_wanted")).distinct()
    )
    return (
        rows
        if hashes is None
        else rows.join(hashes, xxhash64(*keys) == col("_wanted"), "left_semi")
    )


def anti_join_history(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    clustered_by: str,
    width: int | None = None,
) -> DataFrame:
    """Return the rows whose key isn't in the stored history.

    Duplicates share the same ``clustered_by`` value, so only the ranges from ``build_range_predicate`` are scanned.
    The history is appended roughly in that order, which lets Parquet statistics skip the rest.
    """
    pruned_history = history.filter(build_range_predicate(rows, clustered_by, width))
    return lookup_join(rows, pruned_history.select(*keys), keys, "left_anti").select(
        *rows.columns
    )


def build_range_predicate(
    rows: DataFrame, column: str, width: int | None = None
) -> Column:
    """Build a pushdown predicate that covers all values of ``column`` in ``rows``.

    It matches each distinct value or, given a ``width``, the min/max range within each bucket of that width, so an
    outlier doesn't widen the scan to everything in between. Too many buckets fall back to a single overall range.
    """
    value = col(column)
    bounds = (F.min(column), F.max(column))
    bucket = value if width is None else expr(f"{column} DIV {width}")
    ranges = (
        rows.groupBy(bucket.alias("stretch"))
        .agg(*bounds)
        .drop("stretch")
        .limit(_MAX_SPANS + 1)
        .collect()
    )
    if len(ranges) > _MAX_SPANS:
        ranges = rows.agg(*bounds).collect()
    return reduce(
        or_, (value.between(lit(low), lit(high)) for low, high in ranges), lit(False)
    )


def _broadcast_if_small(rows: DataFrame) -> DataFrame | None:
    """Return the rows with a broadcast hint, or None if they exceed the limits. Size is measured on the executors."""
    limited = (
        rows.selectExpr("struct(*) AS row")
        .limit(MAX_BROADCAST_ROWS + 1)
        .withColumn("task", spark_partition_id())
    )
    window = Window.partitionBy("task")
    count_ok = count("*").over(window) <= MAX_BROADCAST_ROWS
    size_ok = F.sum(octet_length(to_json("row"))).over(window) <= MAX_BROADCAST_BYTES
    collected = (
        limited.select(
            when(count_ok & size_ok, col("row").cast(rows.schema.toNullable()))
        )
        .toArrow()
        .column(0)
    )
    if collected.null_count:
        return None
    table = pa.Table.from_arrays(collected.flatten(), rows.columns)
    return broadcast(rows.sparkSession.createDataFrame(table, rows.schema))
