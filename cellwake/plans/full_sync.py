"""Full table sync to a peer via snapshot, export and restore."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from cellwake.execution import create_literal_df
from cellwake.functions.names import TableName
from cellwake.operators.routing import Scope
from cellwake.operators.row_changes import TableMapping
from cellwake.operators.wide_tables import count_rows
from cellwake.plans.snapshots import (
    create_snapshots,
    export_snapshots,
    restore_snapshots,
)
from cellwake.schemas import CELL_COLUMNS, TABLE_KEY
from cellwake.sources import outputs
from cellwake.sources.cell_store import CellSource, CellStore
from cellwake.sources.snapshots import SnapshotRoot, snapshot_name

log = logging.getLogger(__name__)

ERROR_POLICIES = ("continue", "stop_table", "stop_run")
# Abbreviated policy names used by existing rule documents.
_ERROR_POLICY_ALIASES = {"stoptabld": "stop_table", "stopld": "stop_run"}

_IS_VALID_CELL_SQL = " AND ".join(f"{name} IS NOT NULL" for name in CELL_COLUMNS)
_ASSERT_VALID_CELL_SQL = f"if({_IS_VALID_CELL_SQL}, true, raise_error('broken cell'))"


def full_sync(
    source: CellSource,
    source_root: SnapshotRoot,
    target_root: SnapshotRoot,
    target: CellStore,
    day: date,
    scope: Scope = Scope(),
    mapping: TableMapping = TableMapping(),
    on_error: str = "stop_table",
    rejects: str | None = None,
) -> DataFrame:
    """Copy the tables in scope to a peer under their mapped names, overwriting any existing tables with those names.

    A table fails if it is missing, unreadable or has an invalid cell (one with a null field). With ``stop_table``, its
    target is left unchanged and the other tables are still copied. ``continue`` does the same, but writes invalid
    cells to ``rejects`` and copies the rest of their table. ``stop_run`` raises the error and restores nothing.

    Returns a report with each table's ``success``, any ``error``, and its restored live row count (-1 on failure).
    """
    on_error = _resolve_error_policy(on_error, rejects)
    existing_tables = source.tables()
    targets = {
        table: target_table
        for table in scope.select(existing_tables)
        if (target_table := mapping.target_of(table))
    }

    def copy_tables(tables: list[TableName]) -> None:
        condition = (
            _IS_VALID_CELL_SQL if on_error == "continue" else _ASSERT_VALID_CELL_SQL
        )
        names = create_snapshots(
            source, source_root, day, [table.qualified for table in tables], condition
        )
        export_snapshots(source_root, target_root, names)
        restore_snapshots(
            target_root,
            target,
            {name: targets[table].qualified for name, table in zip(names, tables)},
        )

    errors = {
        table: "no such table" for table in targets if table not in existing_tables
    }
    if on_error == "stop_run":
        copy_tables(list(targets))
    else:
        errors |= _copy_isolating_failures(
            copy_tables, [table for table in targets if table not in errors]
        )
    if on_error == "continue":
        source_cells = source.cells(table for table in targets if table not in errors)
        outputs.write_rejected(
            source_cells.filter(f"NOT ({_IS_VALID_CELL_SQL})"), rejects
        )
    return _build_sync_report(target, day, targets, errors)


def _resolve_error_policy(on_error: str, rejects: str | None) -> str:
    policy = _ERROR_POLICY_ALIASES.get(on_error, on_error)
    if policy not in ERROR_POLICIES:
        raise ValueError(
            f"on_error must be one of {', '.join(ERROR_POLICIES)}, not {on_error!r}"
        )
    if policy == "continue" and rejects is None:
        raise ValueError("on_error continue needs a rejects folder")
    return policy


def _copy_isolating_failures(
    copy_tables: Callable[[list[TableName]], None], tables: list[TableName]
) -> dict[TableName, str]:
    """Copy all tables in one batch. On failure, bisect the list to isolate the failing tables and return their errors."""
    if not tables:
        return {}
    try:
        copy_tables(tables)
        return {}
    except (PySparkException, Py4JJavaError) as error:
        if len(tables) == 1:
            log.exception("full sync of %s failed", tables[0])
            return {tables[0]: str(error).splitlines()[0]}
    mid = len(tables) // 2
    return _copy_isolating_failures(
        copy_tables, tables[:mid]
    ) | _copy_isolating_failures(copy_tables, tables[mid:])


def _build_sync_report(
    target: CellStore,
    day: date,
    targets: Mapping[TableName, TableName],
    errors: Mapping[TableName, str],
) -> DataFrame:
    name_columns = ["source_name", "snapshot_name", "target_name"]
    rows = [
        (str(src), snapshot_name(src, day), str(dst), *dst, errors.get(src))
        for src, dst in targets.items()
    ]
    report = create_literal_df(
        target.spark,
        rows,
        ", ".join(f"{name} STRING" for name in [*name_columns, *TABLE_KEY, "error"]),
    )
    restored_cells = target.cells(
        dst for src, dst in targets.items() if src not in errors
    )
    return report.join(count_rows(restored_cells), TABLE_KEY, "left").selectExpr(
        *name_columns,
        "error IS NULL AS success",
        "if(error IS NULL, coalesce(row_count, 0), -1) AS row_count",
        "error",
    )
