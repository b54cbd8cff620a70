"""Row numbers, running totals and previous-value lookups that scale to groups of any size.

A window function sends each group to one task. These operators range-partition the rows instead, so a huge group is
spread over many tasks, and then propagate one summary row per partition and group across partitions. The partitions
are materialized, because range boundaries are sampled and would differ between two evaluations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from cellwake.execution import materialize
from cellwake.operators.joins import join_with_aggregate

# For rank limits up to this threshold, Spark keeps only each task's top rows before shuffling for a ranking window.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def add_row_number(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group."""
    return add_row_number_from_partitions(
        _sort_into_partitions(df, groups, order_by), output_col
    )


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based row number."""
    if limit <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        ranked = df.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*groups).orderBy(*order_by)),
        )
    else:
        ranked = add_row_number(df, groups, order_by, output_col)
    return ranked.filter(col(output_col) <= limit)


def add_row_number_from_partitions(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number per ``_group`` to a materialized DataFrame.

    Requires a sortable partition ID in ``_slice`` and an ``_index`` that is consecutive within each partition.
    """
    offsets = (
        df.groupBy("_group", "_slice")
        .agg(F.min("_index").alias("first"), count("*").alias("size"))
        .select(
            "_group",
            "_slice",
            (_partition_offset("size") - col("first") + 1).alias("_base"),
        )
    )
    numbered = join_with_aggregate(df, offsets, ["_group", "_slice"]).withColumn(
        output_col, col("_base") + col("_index")
    )
    return numbered.drop("_group", "_slice", "_index", "_base")


def add_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount_col: str,
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of ``amount_col``, excluding the current row, per group or by default over the whole table."""
    partitioned = _sort_into_partitions(df, groups, order_by)
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.sum(amount_col).alias("size"))
        .select("_group", "_slice", _partition_offset("size").alias("_base"))
    )
    local_total = coalesce(F.sum(amount_col).over(_preceding_rows_window()), lit(0))
    with_total = partitioned.join(offsets, ["_group", "_slice"]).withColumn(
        output_col, col("_base") + local_total
    )
    return with_total.drop("_group", "_slice", "_index", "_base")


def add_previous_value(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` among the preceding rows of each row's group, or null if there is none."""
    partitioned = _sort_into_partitions(df, groups, order_by)
    # Only a partition's last group can continue into later partitions, and only its first can start in earlier ones.
    boundaries = partitioned.groupBy("_slice").agg(
        F.min("_group").alias("head"),
        F.max(
            when(
                col(value_col).isNotNull(),
                struct("_index", "_group", col(value_col).alias("last")),
            )
        ).alias("tail"),
    )
    boundary_window = Window.partitionBy("_group").orderBy("_slice", "is_tail")
    head_and_tail = "stack(2, head, false, NULL, tail._group, true, tail.last) AS (_group, is_tail, last)"
    carryover = (
        boundaries.selectExpr("_slice", head_and_tail)
        .withColumn("_carried", last("last", ignorenulls=True).over(boundary_window))
        .filter("NOT is_tail")
        .select("_group", "_slice", "_carried")
    )
    local_last = last(value_col, ignorenulls=True).over(_preceding_rows_window())
    filled = partitioned.join(carryover, ["_group", "_slice"], "left").withColumn(
        output_col, coalesce(local_last, "_carried")
    )
    return filled.drop("_group", "_slice", "_index", "_carried")


def _sort_into_partitions(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*groups, *order_by).sortWithinPartitions(
        *groups, *order_by
    )
    return materialize(
        sorted_df.withColumns(
            {
                "_group": struct(*groups) if groups else lit(0),
                "_slice": spark_partition_id(),
                "_index": monotonically_increasing_id(),
            }
        )
    )


def _partition_offset(size_col: str) -> Column:
    return F.sum(size_col).over(Window.partitionBy("_group").orderBy("_slice")) - col(
        size_col
    )


def _preceding_rows_window() -> WindowSpec:
    return (
        Window.partitionBy("_group", "_slice")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
