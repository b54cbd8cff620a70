"""Read and write tables that are pre-split at given row keys, stored as one folder of sorted files per key range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, spark_partition_id

from cellwake.schemas import CELL_COLUMNS, CELLS_SCHEMA
from cellwake.sources import files, outputs


def range_number(split_keys: Sequence[bytes]) -> Column:
    """Return the key range index of ``row_key``: the number of split keys at or below it, found by binary search."""
    sorted_keys = sorted(set(split_keys))
    if not sorted_keys:
        return lit(0)
    key_literals = ", ".join(f"X'{key.hex()}'" for key in sorted_keys)
    step_sizes = ", ".join(
        str(1 << bit) for bit in reversed(range(len(sorted_keys).bit_length()))
    )
    return expr(
        f"""aggregate(array({step_sizes}), 0, (passed, step) ->
                if(try_element_at(array({key_literals}), passed + step) <= row_key, passed + step, passed))"""
    )


def sort_by_key(cells: DataFrame, partition_column: str) -> DataFrame:
    """Sort cells for a partitioned write by partition column, row key, family, qualifier and descending timestamp.

    Range partitioning spreads a large output partition, or even a single hot row, across many tasks. The input
    partition ID is the tiebreaker, so cells that share a column and timestamp don't cause skew either.
    """
    sort_columns = _sort_columns(partition_column)
    repartitioned_df = cells.withColumn(
        "_input", spark_partition_id()
    ).repartitionByRange(*sort_columns, "_input")
    return repartitioned_df.drop("_input").sortWithinPartitions(*sort_columns)


def partition_by_key_range(
    cells: DataFrame, split_keys: Sequence[bytes], shuffle: bool = True
) -> DataFrame:
    """Add ``range_no`` to the cells of one table and sort them for a write partitioned by that column.

    Pass ``shuffle=False`` if the input partitions already hold non-overlapping row key ranges.
    """
    with_range_df = cells.select(
        *CELL_COLUMNS, range_number(split_keys).alias("range_no")
    )
    return (
        sort_by_key(with_range_df, "range_no")
        if shuffle
        else with_range_df.sortWithinPartitions(*_sort_columns("range_no"))
    )


def write_key_ranges(
    cells: DataFrame, folder: str, split_keys: Sequence[bytes], overwrite: bool = False
) -> int:
    """Write the cells of one table to ``range_no=N`` partitions and return the number of cells written."""
    if not overwrite and not files.is_empty(cells.sparkSession, folder):
        raise FileExistsError(f"{folder} already holds a table")
    observation = Observation()
    observed_df = partition_by_key_range(cells, split_keys).observe(
        observation, count("*").alias("cells")
    )
    outputs.get_overwrite_writer(observed_df, folder).partitionBy("range_no").parquet(
        folder
    )
    return observation.get["cells"]


def read_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cells of a pre-split table, including the ``range_no`` partition column."""
    return spark.read.schema(f"{CELLS_SCHEMA}, range_no INT").parquet(folder)


def describe_key_ranges(spark: SparkSession, folder: str, num_ranges: int) -> DataFrame:
    """Return the cell count, distinct row key count and min and max row key of each range, including empty ranges."""
    range_stats_df = (
        read_key_ranges(spark, folder)
        .groupBy("range_no", "row_key")
        .count()
        .groupBy("range_no")
        .agg(
            F.sum("count").alias("cell_count"),
            count("*").alias("row_keys"),
            F.min("row_key").alias("first_row_key"),
            F.max("row_key").alias("last_row_key"),
        )
    )
    return (
        spark.range(num_ranges)
        .selectExpr("int(id) AS range_no")
        .join(range_stats_df, "range_no", "left")
        .fillna(0)
    )


def _sort_columns(partition_column: str) -> list[Column | str]:
    return [partition_column, "row_key", "family", "qualifier", desc("ts")]
