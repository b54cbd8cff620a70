"""Approximate statistics for replication planning, computed from fixed-size sketches and samples per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)

from cellwake.execution import repartition_small_input
from cellwake.functions.text import utc_time
from cellwake.operators.changelog import deduplicate_entries
from cellwake.operators.joins import join_with_aggregate
from cellwake.operators.messages import decode_messages
from cellwake.schemas import ENTRY_KEY, ROW, TABLE_KEY, TOPIC_OFFSET_KEY

# 2^14 registers give a standard error of about 0.8 percent.
_HLL_LOG_REGISTERS = 14
# The error of a frequent-items sketch with m slots over n items is at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5
_PERCENTILE_ACCURACY = 10_000
_HASH_RANGE = 2**53


def changed_rows(entries: DataFrame) -> DataFrame:
    """Estimate the number of distinct changed rows in each table, per UTC day and overall (``span`` = 'all').

    The log is scanned once: the overall estimate is the union of the daily HLL sketches. Duplicates have no effect.
    """
    day = utc_time(col("write_time")).cast("date").alias("day")
    return (
        entries.select(*TABLE_KEY, day, explode("cells.row_key").alias("row_key"))
        .groupBy("day", *TABLE_KEY)
        .agg(hll_sketch_agg(xxhash64("row_key"), _HLL_LOG_REGISTERS).alias("sketch"))
        .selectExpr(*TABLE_KEY, "explode(array(string(day), 'all')) AS span", "sketch")
        .groupBy(*TABLE_KEY, "span")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("changed_rows"))
    )


def hot_rows(entries: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return all rows that account for at least ``min_share`` of their region's cells, and none below half that share.

    ``region_cells`` is exact; the error in ``row_cells`` is at most ``min_share * region_cells / 10``.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR * 10 / min_share)
    row_keys = deduplicate_entries(
        entries.selectExpr(*ENTRY_KEY, "cells.row_key AS row_keys")
    )
    return (
        row_keys.selectExpr("region_name", "explode(row_keys) AS row_key")
        .groupBy("region_name")
        .agg(
            count("*").alias("region_cells"),
            expr(
                f"approx_top_k(hex(row_key), {math.ceil(2 / min_share)}, {max_items_tracked}) AS frequent"
            ),
        )
        .selectExpr(
            "region_name", "region_cells", "inline(frequent) AS (row_hex, row_cells)"
        )
        .filter(col("row_cells") >= 0.75 * min_share * col("region_cells"))
        .selectExpr(
            "region_name", "unhex(row_hex) AS row_key", "region_cells", "row_cells"
        )
    )


def replication_lag(records: DataFrame) -> DataFrame:
    """Compute write-to-append lag (ms) of well-formed messages per topic: exact maximum and approximate percentiles."""
    lags = (
        decode_messages(
            repartition_small_input(records.filter("append_time IS NOT NULL"))
        )
        .filter("reason IS NULL")
        .selectExpr(*TOPIC_OFFSET_KEY, "try_subtract(append_time, write_time) AS lag")
        .distinct()
    )
    percentiles = percentile_approx("lag", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY)
    return lags.groupBy("topic").agg(
        count("*").alias("record_count"),
        F.max("lag").alias("max_lag"),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(["p50_lag", "p95_lag", "p99_lag"])
        ],
    )


def split_keys(cells: DataFrame, splits: int, sample_keys: int = 100_000) -> DataFrame:
    """Return ``splits`` row keys per table that partition its distinct keys into ranges of roughly equal size.

    Keys are sampled by hash, so keys with many cells are not oversampled, and only about ``sample_keys`` per table are
    shuffled and sorted. With the default, the probability that a split's rank error reaches one percent is below 1e-8.
    Tables smaller than the sample size are split exactly.
    """
    key_counts = cells.groupBy(*TABLE_KEY).agg(
        approx_count_distinct("row_key").alias("table_keys")
    )
    is_sampled = (
        pmod(xxhash64("row_key"), lit(_HASH_RANGE)) / _HASH_RANGE * col("table_keys")
        < sample_keys
    )
    sample = (
        join_with_aggregate(cells, key_counts, TABLE_KEY)
        .filter(is_sampled)
        .select(*ROW)
        .distinct()
    )
    table_window = Window.partitionBy(*TABLE_KEY)
    ranked = sample.withColumns(
        {
            "rank": row_number().over(table_window.orderBy("row_key")).cast("long"),
            "keys": count("*").over(table_window),
        }
    )
    # Split s is the key at zero-based rank floor(keys * s / num_ranges).
    num_ranges = splits + 1
    return (
        ranked.selectExpr(
            *ROW,
            f"greatest(((rank - 1) * {num_ranges} + keys - 1) div keys, 1) AS first_split",
            f"(rank * {num_ranges} - 1) div keys AS last_split",
        )
        .filter("first_split <= last_split")
        .selectExpr(
            *TABLE_KEY,
            "explode(sequence(int(first_split), int(last_split))) AS split_no",
            "row_key AS split_key",
        )
    )
