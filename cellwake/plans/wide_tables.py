"""Jobs that modify, compact, query and export wide-column tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellwake.execution import run_concurrently, materialize, scratch_scope
from cellwake.functions.names import TableName, in_tables
from cellwake.operators import retention, row_forms, wide_tables
from cellwake.operators.changelog import changes_to_cells, flatten_entries
from cellwake.operators.delimited import parse_requests
from cellwake.operators.messages import decode_upserts
from cellwake.operators.row_forms import TypedColumn
from cellwake.operators.visibility import get_current_cells
from cellwake.schemas import PUT, TABLE_KEY
from cellwake.sources import outputs
from cellwake.sources.cell_store import CellStore


def load_cells(
    store: CellStore, cells: DataFrame, families: DataFrame | None = None
) -> None:
    """Append cells to a store as sorted files, first defining their tables' column families if provided."""
    if families is not None:
        store.define_tables(families)
    store.append(cells, sort=True)


def drop_tables(
    store: CellStore, tables: Sequence[str], keep_settings: bool = False
) -> None:
    """Drop tables, or only truncate them if ``keep_settings`` is true."""
    store.drop_tables(tables, keep_settings)


def put_rows(
    store: CellStore,
    rows: DataFrame,
    table: str,
    key: str,
    families: Mapping[str, str],
    ts: int,
) -> None:
    """Write typed rows as text cells. ``families`` maps each column to be written to its column family."""
    store.append(row_forms.rows_to_cells(rows, table, key, families, ts))


def put_nested_rows(store: CellStore, rows: DataFrame, ts: int) -> None:
    """Write nested rows (family -> qualifier -> value), in the format produced by ``export_nested_rows``."""
    store.append(row_forms.nested_rows_to_cells(rows, ts))


def put_cells(store: CellStore, cells: DataFrame) -> DataFrame:
    """Append only the Put cells, and return every current cell labeled with how the write affected it."""
    existing_cells = store.cells()
    puts = cells.filter(col("cell_type") == PUT)
    store.append(puts)
    return wide_tables.classify_put_effects(existing_cells, puts)


def replay_log(store: CellStore, entries: DataFrame) -> None:
    """Replay a change log with its original timestamps.

    Ordering and duplicates don't affect the result, so the cells are appended without a shuffle.
    """
    store.append(flatten_entries(entries))


def convert_upserts(lines: DataFrame, output: str, rejects: str) -> DataFrame:
    """Convert JSON upserts to Put cells and write each with a reference to its source line."""
    with scratch_scope(lines.sparkSession):
        decoded = materialize(decode_upserts(lines))
        cells = changes_to_cells(
            decoded.filter("reason IS NULL").drop("line", "reason")
        )
        written_cells, _ = run_concurrently(
            lines.sparkSession,
            lambda: outputs.write(cells, output),
            lambda: outputs.write_rejected(
                decoded.filter("reason IS NOT NULL").select(*lines.columns, "reason"),
                rejects,
            ),
        )
    return written_cells


def delete_families(
    store: CellStore, requests: DataFrame, ts: int, rejects: str
) -> int:
    """Delete column families as of ``ts`` and return the number of rejected requests.

    Each request line specifies a table, row key and family.
    """
    parsed = parse_requests(requests, with_qualifier=False)
    return _append_delete_markers(
        store,
        wide_tables.build_family_delete_markers(parsed.filter("reason IS NULL"), ts),
        parsed,
        rejects,
    )


def delete_rows(store: CellStore, requests: DataFrame, ts: int, rejects: str) -> int:
    """Like ``delete_families``, but delete every column family of each requested row."""
    parsed = parse_requests(requests, with_qualifier=False)
    markers = wide_tables.build_row_delete_markers(
        store.cells(), parsed.filter("reason IS NULL"), ts
    )
    return _append_delete_markers(store, markers, parsed, rejects)


def look_up_cells(cells: DataFrame, requests: DataFrame, rejects: str) -> DataFrame:
    """Return the current cell for each request line, which specifies a table, row key, family and qualifier."""
    parsed = parse_requests(requests, with_qualifier=True)
    results, _ = run_concurrently(
        cells.sparkSession,
        lambda: wide_tables.get_cells(
            cells, parsed.filter("reason IS NULL").drop("reason")
        ),
        lambda: _quarantine_invalid_requests(parsed, rejects),
    )
    return results


def check_empty(
    cells: DataFrame, families: DataFrame, tables: Sequence[str] | None = None
) -> DataFrame:
    """Flag whether each of the given tables (all by default) has no live rows.

    Raises ``LookupError`` if a requested table has neither settings nor cells.
    """
    if tables is not None:
        cells = cells.filter(in_tables(tables))
        families = families.filter(in_tables(tables))
        existing_tables = wide_tables.collect_table_names(
            cells.select(*TABLE_KEY).unionByName(families.select(*TABLE_KEY))
        )
        missing_tables = [
            table for table in tables if TableName.parse(table) not in existing_tables
        ]
        if missing_tables:
            raise LookupError(f"no table {', '.join(missing_tables)}")
    return wide_tables.flag_empty_tables(cells, families)


def compact_tables(
    cells: DataFrame, families: DataFrame, now: int, target: CellStore
) -> DataFrame:
    """Apply each column family's retention policy and overwrite the tables in ``target``, which may be the source.

    Returns the retained versions. Compaction discards history: a later delete marker can't expose a version
    dropped here.
    """
    retained, tables = run_concurrently(
        cells.sparkSession,
        lambda: retention.apply_retention(cells, families, now),
        lambda: wide_tables.collect_table_names(cells),
    )
    target.replace_tables(tables, retention.union_delete_markers(retained, cells))
    return retained


def export_nested_rows(cells: DataFrame, output: str) -> DataFrame:
    """Export each live row as a nested map (family -> qualifier -> current value)."""
    return outputs.write(row_forms.cells_to_nested_rows(cells), output)


def export_typed_table(
    cells: DataFrame, table: str, columns: Sequence[TypedColumn], output: str
) -> DataFrame:
    """Export the live rows of one table, pivoted to the given typed columns."""
    typed_rows = row_forms.pivot_to_typed_rows(
        get_current_cells(cells.filter(in_tables([table]))), columns
    )
    return outputs.write(typed_rows.drop(*TABLE_KEY), output)


def _append_delete_markers(
    store: CellStore, markers: DataFrame, parsed: DataFrame, rejects: str
) -> int:
    return run_concurrently(
        store.spark,
        lambda: _quarantine_invalid_requests(parsed, rejects),
        lambda: store.append(markers),
    )[0]


def _quarantine_invalid_requests(parsed: DataFrame, rejects: str) -> int:
    return outputs.write_rejected(
        parsed.filter("reason IS NOT NULL").drop(
            *TABLE_KEY, "row_key", "family", "qualifier"
        ),
        rejects,
    )
