"""Sources and storage for the cells and column family settings of wide-column tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cellwake.execution import collect_bounded, create_literal_df
from cellwake.functions.names import TableName, in_tables, qualified_name
from cellwake.operators.wide_tables import collect_table_names
from cellwake.schemas import CELL_COLUMNS, CELLS_SCHEMA, FAMILIES_SCHEMA, TABLE_KEY
from cellwake.sources.key_ranges import sort_by_key
from cellwake.sources.stored_table import MicroBatchId, StoredTable

FamilySettings = list[dict]

_SETTING_NAMES = [
    "family",
    "max_versions",
    "min_versions",
    "ttl_seconds",
    "keep_deleted",
    "replication_scope",
]


class CellSource(ABC):
    """Interface for listing and reading wide-column tables."""

    spark: SparkSession

    @abstractmethod
    def tables(self) -> list[TableName]:
        """Return the names of all existing tables."""

    @abstractmethod
    def settings(self) -> dict[TableName, FamilySettings]:
        """Return the column family settings by table, omitting tables without settings."""

    @abstractmethod
    def cells(self, tables: Iterable[str | TableName] | None = None) -> DataFrame:
        """Return the cells of the given tables (default: all). Raises ``LookupError`` if a table doesn't exist."""

    def require(self, tables: Iterable[str | TableName]) -> list[TableName]:
        """Parse and return the table names. Raises ``LookupError`` if a table doesn't exist."""
        table_names = [TableName.parse(table) for table in tables]
        missing_tables = sorted(set(table_names) - set(self.tables()))
        if missing_tables:
            raise LookupError(f"no table {', '.join(map(str, missing_tables))}")
        return table_names

    def families(self) -> DataFrame:
        """Return one row of settings per column family."""
        rows = [
            (*table, *(family[name] for name in _SETTING_NAMES))
            for table, families in self.settings().items()
            for family in families
        ]
        return create_literal_df(self.spark, rows, FAMILIES_SCHEMA)


class ExternalCells(CellSource):
    """Cell source backed by an arbitrary DataFrame, such as one read from an export or a connector.

    The table list comes from ``tables`` if given, otherwise from ``families``, and otherwise from ``cells``.
    """

    def __init__(
        self,
        cells: DataFrame,
        families: DataFrame | None = None,
        tables: Iterable[str] | None = None,
    ):
        self.spark = cells.sparkSession
        self._cells = cells
        self._settings = {} if families is None else _collect_family_settings(families)
        if tables is not None:
            self._tables = sorted(map(TableName.parse, tables))
        else:
            self._tables = sorted(
                collect_table_names(cells) if families is None else self._settings
            )

    def tables(self) -> list[TableName]:
        return self._tables

    def settings(self) -> dict[TableName, FamilySettings]:
        return self._settings

    def cells(self, tables: Iterable[str | TableName] | None = None) -> DataFrame:
        return self._cells.filter(
            in_tables(self._tables if tables is None else self.require(tables))
        )


class CellStore(CellSource):
    """Tables stored as Parquet under one root. Each change is atomic. A table exists if it has settings or cells.

    Storage is partitioned by table, so changing one table never rewrites another, and listing tables scans no cells.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._stored = StoredTable(spark, root, CELLS_SCHEMA, partition_by="table")

    def tables(self) -> list[TableName]:
        return sorted(
            {*self.settings(), *map(TableName.parse, self._stored.partitions())}
        )

    def settings(self) -> dict[TableName, FamilySettings]:
        return {
            TableName.parse(name): families
            for name, families in self._stored.properties.get("families", {}).items()
        }

    def cells(self, tables: Iterable[str | TableName] | None = None) -> DataFrame:
        """Return a snapshot of the cells. Later changes to the store are not visible in it."""
        return self._stored.read(
            None
            if tables is None
            else [table.qualified for table in self.require(tables)]
        )

    def folders(self, table: str | TableName) -> list[str]:
        """Return a table's data folders. The folder of a pre-split load has one subfolder per key range."""
        return self._stored.folders([TableName.parse(table).qualified])

    def define_tables(self, families: DataFrame) -> None:
        """Create tables, or replace the column families of existing ones, from a DataFrame of family settings."""
        self._stored.alter(
            _build_properties(self.settings() | _collect_family_settings(families))
        )

    def append(
        self, cells: DataFrame, batch_id: MicroBatchId | None = None, sort: bool = False
    ) -> None:
        """Append cells to their tables. Sorting costs a shuffle but lets key lookups skip most files."""
        self._stored.append(
            (
                sort_by_key(_with_table_partition(cells), "table")
                if sort
                else _with_table_partition(cells)
            ),
            batch_id,
        )

    def create_presplit(
        self, table: str | TableName, partitioned_df: DataFrame, replace: bool = False
    ) -> None:
        """Create a pre-split table from the output of ``partition_by_key_range``.

        If the table exists, ``replace`` overwrites its cells and keeps its settings; otherwise ``FileExistsError`` is
        raised.
        """
        table_name = TableName.parse(table)
        if table_name in self.tables() and not replace:
            raise FileExistsError(f"the table {table_name} exists already")
        cells_df = partitioned_df.withColumns(table_name.columns())
        properties = _build_properties({table_name: [], **self.settings()})
        self._stored.replace(
            cells_df,
            [table_name.qualified],
            None,
            properties,
            into=table_name.qualified,
            split_by="range_no",
        )

    def replace_tables(
        self,
        tables: Iterable[TableName],
        cells: DataFrame,
        settings: Mapping[TableName, FamilySettings] | None = None,
    ) -> None:
        """Overwrite the cells of the given tables, and also their family settings if ``settings`` is given."""
        tables = set(tables)
        properties = (
            None
            if settings is None
            else _build_properties({**self._settings_without(tables), **settings})
        )
        self._stored.replace(
            _with_table_partition(cells),
            [table.qualified for table in tables],
            properties=properties,
        )

    def drop_tables(
        self, tables: Iterable[str | TableName], keep_settings: bool = False
    ) -> None:
        """Drop tables, or only truncate them if ``keep_settings`` is set."""
        tables_to_drop = set(self.require(tables))
        properties = (
            {}
            if keep_settings
            else _build_properties(self._settings_without(tables_to_drop))
        )
        self._stored.alter(properties, [table.qualified for table in tables_to_drop])

    def _settings_without(
        self, tables: set[TableName]
    ) -> dict[TableName, FamilySettings]:
        return {
            table: families
            for table, families in self.settings().items()
            if table not in tables
        }


def _collect_family_settings(families: DataFrame) -> dict[TableName, FamilySettings]:
    settings = defaultdict(list)
    for row in collect_bounded(
        families.select(*TABLE_KEY, *_SETTING_NAMES), "column families"
    ):
        settings[TableName(row.namespace, row.table_name)].append(
            {name: row[name] for name in _SETTING_NAMES}
        )
    return dict(settings)


def _with_table_partition(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL_COLUMNS, qualified_name().alias("table"))


def _build_properties(settings: Mapping[TableName, FamilySettings]) -> dict:
    return {
        "families": {table.qualified: families for table, families in settings.items()}
    }
