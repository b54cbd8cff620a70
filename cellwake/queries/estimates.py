"""Queries that estimate change volumes, split keys, replication lag and hot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.operators import estimates
from cellwake.queries.tables import read_table
from cellwake.schemas import TABLE_KEY


def approx_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed rows per table, daily and overall, for sizing incremental copies."""
    return estimates.changed_rows(read_table(spark, data_dir, "wal_entries"))


def approx_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ten split keys per table that partition its rows evenly, for a pre-split bulk load."""
    keys = estimates.split_keys(read_table(spark, data_dir, "source_cells"), splits=10)
    return keys.selectExpr(*TABLE_KEY, "split_no", "hex(split_key) AS split_hex")


def approx_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate replication lag percentiles for each topic."""
    return estimates.replication_lag(read_table(spark, data_dir, "topic_records"))


def approx_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows that receive at least 2% of their region's writes."""
    hot_rows = estimates.hot_rows(
        read_table(spark, data_dir, "wal_entries"), min_share=0.02
    )
    return hot_rows.selectExpr(
        "region_name", "hex(row_key) AS row_hex", "region_cells", "row_cells"
    )
