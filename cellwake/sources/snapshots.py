"""Named snapshots of wide-column tables under a storage root."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from cellwake.execution import create_literal_df
from cellwake.functions.names import DEFAULT_NAMESPACE, TableName
from cellwake.schemas import CELL_COLUMNS, CELLS_SCHEMA
from cellwake.sources import files, outputs
from cellwake.sources.cell_store import FamilySettings
from cellwake.sources.stored_table import StoredTable


class Snapshot(NamedTuple):
    """Snapshot metadata: the source table and its column family settings at snapshot time."""

    table: TableName
    families: FamilySettings


def snapshot_name(table: TableName, snapshot_date: date) -> str:
    """Build a snapshot name such as ``shop-basket_250321``, or ``counters_250321`` in the default namespace."""
    prefix = "" if table.namespace == DEFAULT_NAMESPACE else f"{table.namespace}-"
    return f"{prefix}{table.table_name}_{snapshot_date:%y%m%d}"


def snapshot_name_column(snapshot_date: date) -> Column:
    """Return a column expression that computes ``snapshot_name`` for each row's table."""
    prefix = f"if(namespace = '{DEFAULT_NAMESPACE}', '', concat(namespace, '-'))"
    return expr(
        f"concat({prefix}, table_name, '_{snapshot_date:%y%m%d}') AS snapshot_name"
    )


class SnapshotRoot:
    """A snapshot store. Each snapshot is a full copy of a table's stored cells in partition ``snapshot_name=NAME``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._catalog = StoredTable(spark, root)

    def describe(self, names: Iterable[str] | None = None) -> dict[str, Snapshot]:
        """Return metadata for the given snapshots (default: all). Raises ``LookupError`` if any is missing."""
        catalog = self._catalog.properties.get("snapshots", {})
        names = sorted(catalog) if names is None else list(names)
        missing = [name for name in names if name not in catalog]
        if missing:
            raise LookupError(f"no snapshot {', '.join(missing)}")
        return {
            name: Snapshot(
                TableName.parse(catalog[name]["table"]), catalog[name]["families"]
            )
            for name in names
        }

    def cells(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the cells of the given snapshots (default: all), including a ``snapshot_name`` column."""
        folders = self._folders(self.describe(names))
        schema = f"{CELLS_SCHEMA}, snapshot_name STRING"
        if not folders:
            return create_literal_df(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._root)
            .parquet(*folders)
        )

    def save(self, snapshots: Mapping[str, Snapshot], cells: DataFrame) -> None:
        """Write snapshots in one job. Each overwrites any snapshot with the same name, even if the new one is empty.

        Spark swaps the partition folders only after all tasks succeed, so a failed job leaves existing snapshots intact.
        """
        existing_files = {
            folder: outputs.list_existing_output(self._spark, folder)
            for folder in self._folders(snapshots)
        }
        writer = cells.select(*CELL_COLUMNS, "snapshot_name").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._root, mode="overwrite", partitionBy="snapshot_name")
        for folder, file_names in existing_files.items():
            if files.list_names(self._spark, folder) == file_names:
                outputs.write(create_literal_df(self._spark, [], CELLS_SCHEMA), folder)
        self._catalog.alter(_build_properties({**self.describe(), **snapshots}))

    def drop(self, names: Iterable[str]) -> list[str]:
        """Remove snapshots from the catalog and return their folders, which can then be deleted."""
        dropped = self.describe(names)
        remaining = {
            name: snapshot
            for name, snapshot in self.describe().items()
            if name not in dropped
        }
        self._catalog.alter(_build_properties(remaining))
        return self._folders(dropped)

    def _folders(self, names: Iterable[str]) -> list[str]:
        requested_folders = {f"snapshot_name={name}" for name in names}
        existing_folders = files.list_names(self._spark, self._root)
        return [
            files.join(self._root, folder)
            for folder in existing_folders
            if unquote(folder) in requested_folders
        ]


def _build_properties(snapshots: Mapping[str, Snapshot]) -> dict:
    catalog = {
        name: {"table": table.qualified, "families": families}
        for name, (table, families) in snapshots.items()
    }
    return {"snapshots": catalog}
