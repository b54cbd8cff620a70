"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from cellwake.execution import materialize
from cellwake.operators import changelog, messages, reconcile, retention, visibility
from cellwake.queries.tables import MARCH_21_MILLIS, read_table
from cellwake.queries.wide_tables import count_rows
from tests.helpers import get_plan_metrics, get_final_plan


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and lowering the AQE skew threshold to 10 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.mark.usefixtures("as_if_large")
def test_delete_marker_joins_split_skewed_partitions(spark):
    # A third of the cells are duplicates of one cell, and another third are the columns of one wide row.
    cells = spark.range(90_000, numPartitions=8).selectExpr(
        "'n' AS namespace",
        "'t' AS table_name",
        "binary(CASE id % 3 WHEN 0 THEN 'copied' WHEN 1 THEN 'wide' ELSE string(id) END) AS row_key",
        "'cf' AS family",
        "if(id % 3 = 1, string(id), '') AS qualifier",
        "1L AS ts",
        "coalesce(map(2L, 'Delete', 5L, 'DeleteFamily', 8L, 'DeleteFamilyVersion')[id % 999], 'Put') AS cell_type",
        "unhex(sha2(string(id), 256)) AS value",
        "id AS seq",
        "0 AS pos",
    )
    plan = get_final_plan(visibility.get_current_cells(materialize(cells)))
    assert plan.count("SortMergeJoin(skew=true)") == plan.count("SortMergeJoin") == 2
    assert (
        plan.count("FileScan") == 2 and "partial_max" in plan and "Window" not in plan
    )


@pytest.mark.usefixtures("as_if_large")
def test_unaggregated_cells_are_shuffled_only_once(spark, data_dir):
    cells = read_table(spark, data_dir, "source_cells")
    shuffle_counts = get_plan_metrics(
        visibility.get_current_cells(cells), "Exchange", "shuffleRecordsWritten"
    )
    assert sum(num_rows > 0.9 * cells.count() for num_rows in shuffle_counts) == 1


@pytest.mark.usefixtures("as_if_large")
def test_row_comparisons_and_counts_add_no_extra_joins(spark, data_dir):
    source = read_table(spark, data_dir, "source_cells")
    replica = read_table(spark, data_dir, "replica_cells")
    plan = get_final_plan(reconcile.compare_rows(source, replica))
    assert (
        plan.count("LeftAnti"),
        plan.count("LeftOuter"),
        plan.count("FullOuter"),
    ) == (2, 1, 0)
    assert get_final_plan(visibility.get_live_rows(source)).count("SortMergeJoin") == 1


def test_retention_applies_window_group_limit_before_shuffle(spark, data_dir):
    cells = read_table(spark, data_dir, "source_cells")
    families = read_table(spark, data_dir, "column_families")
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(retention.apply_retention(cells, families, MARCH_21_MILLIS)),
    )


def test_count_rows_prunes_value_column(spark, data_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(count_rows(spark, data_dir))
    )
    assert scans and not any("value#" in columns for columns in scans)


def test_changelog_conversions_avoid_unnecessary_shuffles(spark, data_dir):
    assembled = changelog.assemble_entries(read_table(spark, data_dir, "wal_batches"))
    assert "Exchange" not in get_final_plan(messages.encode_messages(assembled))
    assert (
        get_final_plan(
            changelog.entries_to_changes(read_table(spark, data_dir, "wal_entries"))
        ).count("Exchange")
        == 1
    )


def test_filter_does_not_reparse_messages(spark, data_dir):
    plan = get_final_plan(
        messages.decode_messages(read_table(spark, data_dir, "topic_records")).filter(
            "reason IS NULL"
        )
    )
    assert plan.count("from_json") == 2 and "Python" not in plan
