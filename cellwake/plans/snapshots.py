"""Jobs that copy whole tables: snapshot, export, restore and rename.

Each step runs as a single Spark job regardless of the number of tables, copies cells unchanged without a shuffle, and
commits only after all cells are copied. Every step is idempotent.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length

from cellwake.functions.names import TableName, lookup_by_key, qualified_name
from cellwake.schemas import PUT, TABLE_KEY
from cellwake.sources.cell_store import CellSource, CellStore
from cellwake.sources.snapshots import (
    Snapshot,
    SnapshotRoot,
    snapshot_name,
    snapshot_name_column,
)


def create_snapshots(
    source: CellSource,
    root: SnapshotRoot,
    day: date,
    tables: Sequence[str] | None = None,
    condition: str = "true",
) -> list[str]:
    """Snapshot the given tables (all by default) and return the date-suffixed snapshot names.

    Versions and delete markers are not resolved: every stored cell that matches the SQL ``condition`` is copied.
    """
    selected_tables = source.tables() if tables is None else source.require(tables)
    names = {table: snapshot_name(table, day) for table in selected_tables}
    settings = source.settings()
    if len(set(names.values())) < len(names):
        raise ValueError("two of the tables would have the same snapshot name")
    snapshots = {
        name: Snapshot(table, settings.get(table, [])) for table, name in names.items()
    }
    root.save(
        snapshots,
        source.cells(selected_tables)
        .filter(condition)
        .select("*", snapshot_name_column(day)),
    )
    return list(snapshots)


def describe_snapshots(root: SnapshotRoot) -> DataFrame:
    """Return the cell, delete marker and row key counts, value bytes and latest timestamp per non-empty snapshot."""
    row_stats = (
        root.cells()
        .groupBy("snapshot_name", "row_key")
        .agg(
            count("*").alias("cell_count"),
            count_if(col("cell_type") != PUT).alias("marker_count"),
            F.sum(length("value")).alias("value_bytes"),
            F.max("ts").alias("ts"),
        )
    )
    return row_stats.groupBy("snapshot_name").agg(
        F.sum("cell_count").alias("cell_count"),
        F.sum("marker_count").alias("marker_count"),
        count("*").alias("row_keys"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max("ts").alias("newest_ts"),
    )


def export_snapshots(
    source: SnapshotRoot, target: SnapshotRoot, names: Sequence[str] | None = None
) -> list[str]:
    """Copy the given snapshots (all by default) and their data to another root, and return their names."""
    snapshots = source.describe(names)
    target.save(snapshots, source.cells(snapshots))
    return list(snapshots)


def restore_snapshots(
    root: SnapshotRoot, store: CellStore, targets: Mapping[str, str | None]
) -> None:
    """Create or replace a table from each snapshot. A target of ``None`` restores to the original table name."""
    snapshots = root.describe(targets)
    tables = {
        name: TableName.parse(target or snapshots[name].table)
        for name, target in targets.items()
    }
    _require_distinct_targets(tables.values())
    settings = {table: snapshots[name].families for name, table in tables.items()}
    renamed_tables = {
        name: table for name, table in tables.items() if table != snapshots[name].table
    }
    store.replace_tables(
        settings,
        _map_to_target_tables(
            root.cells(snapshots), col("snapshot_name"), renamed_tables
        ),
        settings,
    )


def rename_tables(store: CellStore, renames: Mapping[str, str]) -> None:
    """Move cells and column family settings to new table names, overwriting any existing tables with those names.

    Data files are immutable, so they are copied directly without a temporary snapshot. The old tables are dropped in
    the same commit that creates the new ones.
    """
    tables = dict(zip(store.require(renames), map(TableName.parse, renames.values())))
    _require_distinct_targets(tables.values())
    cells = _map_to_target_tables(
        store.cells(tables),
        qualified_name(),
        {old.qualified: new for old, new in tables.items()},
    )
    settings = store.settings()
    target_settings = {new: settings.get(old, []) for old, new in tables.items()}
    store.replace_tables([*tables, *tables.values()], cells, target_settings)


def _require_distinct_targets(targets: Collection[TableName]) -> None:
    if len(set(targets)) < len(targets):
        raise ValueError("two sources have the same target table")


def _map_to_target_tables(
    cells: DataFrame, key: Column, tables: Mapping[str, TableName]
) -> DataFrame:
    """Set each cell's table by looking up ``key`` in ``tables``. Unmatched cells keep their current table."""
    lookups = {
        column: {name: getattr(table, column) for name, table in tables.items()}
        for column in TABLE_KEY
    }
    return cells.withColumns(
        {
            column: coalesce(lookup_by_key(lookup, key), column)
            for column, lookup in lookups.items()
        }
    )
