"""Validation, mapping, transformation and auditing of row-level changes (CDC events) for keyed tables.

Each change has a ``seq`` that identifies and orders it, a source table, a ``ts``, a ``change_type``, the keys
``before_id`` and ``after_id`` (structs for composite keys) and the row images ``before_row`` and ``after_row``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    map_filter,
    struct,
    substring,
    substring_index,
    transform_keys,
    when,
)
from pyspark.sql.types import MapType

from cellwake.functions.names import (
    TableName,
    in_tables,
    lookup_by_key,
    lookup_by_table,
)
from cellwake.functions.text import utc_time
from cellwake.operators.routing import Scope
from cellwake.schemas import DELETE, INSERT, UPDATE, UPSERT

_INVALID_REASON_SQL = f"""CASE
    WHEN (change_type IN ('{INSERT}', '{UPSERT}', '{UPDATE}', '{DELETE}')) IS NOT TRUE THEN 'unknown_change_type'
    WHEN change_type IN ('{UPDATE}', '{DELETE}') AND before_id IS NULL THEN 'no_before_id'
    WHEN change_type <> '{DELETE}' AND after_id IS NULL THEN 'no_after_id'
    WHEN change_type <> '{DELETE}' AND after_row IS NULL THEN 'no_after_row' END"""

IS_KEY_CHANGE_SQL = f"(change_type = '{UPDATE}' AND before_id <> after_id)"


@dataclass(frozen=True)
class TableMapping:
    """Table exclusions, table renames and namespace renames. The first matching rule applies, in that order."""

    exclude: Sequence[str] = ()
    tables: Mapping[str, str] = field(default_factory=dict)
    namespaces: Mapping[str, str] = field(default_factory=dict)

    def target_of(self, table: TableName) -> TableName | None:
        """Return the target name for a source table, or ``None`` if it is excluded."""
        if table in map(TableName.parse, self.exclude):
            return None
        renames = {
            TableName.parse(old): TableName.parse(new)
            for old, new in self.tables.items()
        }
        return renames.get(
            table,
            TableName(
                self.namespaces.get(table.namespace, table.namespace), table.table_name
            ),
        )


@dataclass(frozen=True)
class AddedColumn:
    """A column computed from a Spark SQL expression for changes matching ``scope`` and ``actions`` (default: all)."""

    name: str
    data_type: str
    expression: str
    scope: Scope = Scope()
    actions: Sequence[str] | None = None

    def value(self) -> Column:
        condition = self.scope.condition()
        if self.actions is not None:
            condition &= col("change_type").isin(list(self.actions))
        return when(condition, expr(self.expression).cast(self.data_type))


@dataclass(frozen=True)
class OperationCodes:
    """The operation code written to the audit history for each change type."""

    insert: str = "I"
    update: str = "U"
    key_change: str = "UPK"
    delete: str = "D"

    def of(self, change_type: Column) -> Column:
        return lookup_by_key(
            {
                INSERT: self.insert,
                UPSERT: self.insert,
                UPDATE: self.update,
                DELETE: self.delete,
            },
            change_type,
        )


@dataclass(frozen=True)
class AuditColumns:
    """Names of the audit history's metadata columns. Columns without a name are omitted.

    The change time and load time can each be written as a timestamp, or as a date and an ``HH:mm:ss`` string, all in
    UTC.
    """

    operation: str | None = None
    identity: str | None = None
    changed_at: str | None = None
    change_date: str | None = None
    change_time: str | None = None
    loaded_at: str | None = None
    load_date: str | None = None
    load_time: str | None = None

    def __post_init__(self):
        names = [name.lower() for name in astuple(self) if name]
        if len(set(names)) < len(names):
            raise ValueError("two audit columns have the same name")

    def of_changes(self, codes: OperationCodes, loaded_at: datetime) -> list[Column]:
        """Return the configured audit columns as expressions over row changes. The identity column holds ``seq``."""
        operation = when(expr(IS_KEY_CHANGE_SQL), codes.key_change).otherwise(
            codes.of(col("change_type"))
        )
        values = [operation, col("seq")]
        for timestamp in (
            utc_time(col("ts")),
            lit(loaded_at.isoformat()).cast("timestamp_ntz"),
        ):
            time_of_day = substring(
                substring_index(timestamp.cast("string"), " ", -1), 1, len("HH:mm:ss")
            )
            values += [timestamp, timestamp.cast("date"), time_of_day]
        return [value.alias(name) for name, value in zip(astuple(self), values) if name]


DEFAULT_AUDIT_COLUMNS = AuditColumns(
    "op_code", "seq", changed_at="changed_at", loaded_at="loaded_at"
)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by ``seq``."""
    return changes.dropDuplicates(["seq"])


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that have a known change type and the keys and row image that type requires."""
    return changes.filter(f"({_INVALID_REASON_SQL}) IS NULL")


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, unmodified except for an added ``reason`` column."""
    return changes.withColumn("reason", expr(_INVALID_REASON_SQL)).filter(
        "reason IS NOT NULL"
    )


def map_tables(changes: DataFrame, mapping: TableMapping) -> DataFrame:
    """Exclude and rename tables, preserving the original name in ``source_namespace`` and ``source_table``.

    Rules match on the source name only, so renames don't chain.
    """
    targets = {
        source: TableName.parse(target) for source, target in mapping.tables.items()
    }
    namespace = lookup_by_table(
        {source: target.namespace for source, target in targets.items()}
    )
    table_name = lookup_by_table(
        {source: target.table_name for source, target in targets.items()}
    )
    return changes.filter(~in_tables(mapping.exclude)).withColumns(
        {
            "source_namespace": col("namespace"),
            "source_table": col("table_name"),
            "namespace": coalesce(
                namespace,
                lookup_by_key(mapping.namespaces, col("namespace")),
                "namespace",
            ),
            "table_name": coalesce(table_name, "table_name"),
        }
    )


def resolve_column_names(
    names: Sequence[str], column_map: Mapping[str, str | None]
) -> dict[str, str]:
    """Return a mapping from source to target column names. Columns mapped to ``None`` are dropped."""
    unknown_columns = [name for name in column_map if name not in names]
    if unknown_columns:
        raise ValueError(
            f"the column map names unknown columns: {', '.join(unknown_columns)}"
        )
    target_names = {
        name: column_map.get(name, name)
        for name in names
        if column_map.get(name, name) is not None
    }
    if len(set(target_names.values())) < len(target_names):
        raise ValueError("the column map gives two columns the same name")
    return target_names


def map_columns(changes: DataFrame, column_map: Mapping[str, str | None]) -> DataFrame:
    """Rename and drop columns in the before and after images.

    Images are structs or, for wide-column changes, maps keyed by column name.
    """

    def map_image(name: str) -> Column:
        image = col(name)
        data_type = changes.schema[name].dataType
        if isinstance(data_type, MapType):
            renames = {old: new for old, new in column_map.items() if new is not None}
            filtered_image = map_filter(
                image,
                lambda key, _: ~key.isin(
                    [old for old in column_map if old not in renames]
                ),
            )
            return transform_keys(
                filtered_image,
                lambda key, _: coalesce(lookup_by_key(renames, key), key),
            )
        fields = [
            image[old].alias(new)
            for old, new in resolve_column_names(data_type.names, column_map).items()
        ]
        return when(image.isNotNull(), struct(*fields))

    return changes.withColumns(
        {name: map_image(name) for name in ("before_row", "after_row")}
    )


def add_columns(changes: DataFrame, columns: Sequence[AddedColumn]) -> DataFrame:
    """Add computed columns. Each is null for changes that don't match its scope and actions."""
    conflicting_names = [
        column.name for column in columns if column.name in changes.columns
    ]
    if conflicting_names:
        raise ValueError(
            f"changes already have a column {', '.join(conflicting_names)}"
        )
    return (
        changes.withColumns({column.name: column.value() for column in columns})
        if columns
        else changes
    )


def build_audit_rows(
    changes: DataFrame,
    key_column: str,
    loaded_at: datetime,
    codes: OperationCodes = OperationCodes(),
    audit_columns: AuditColumns = DEFAULT_AUDIT_COLUMNS,
) -> DataFrame:
    """Build one audit row per distinct valid change, using the after image or, for deletes, the before image."""
    return deduplicate_changes(filter_valid_changes(changes)).select(
        *audit_columns.of_changes(codes, loaded_at),
        get_affected_column("id").alias(key_column),
        when(expr(IS_KEY_CHANGE_SQL), col("before_id")).alias(f"old_{key_column}"),
        inline(array(get_affected_column("row"))),
    )


def get_affected_column(suffix: str) -> Column:
    """Return ``before_<suffix>`` for deletes and ``after_<suffix>`` otherwise. ``suffix`` is ``id`` or ``row``."""
    return expr(f"if(change_type = '{DELETE}', before_{suffix}, after_{suffix})")
