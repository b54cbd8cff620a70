"""Flat output projections and DuckDB SQL fragments shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellwake.operators.visibility import get_current_cells

COLUMN_VIEW = [
    "namespace",
    "table_name",
    "hex(row_key) AS row_hex",
    "family",
    "qualifier",
]
CELL_VIEW = [*COLUMN_VIEW, "ts", "hex(value) AS value_hex"]
LOGGED_CELL_VIEW = [
    "hex(row_key) AS row_hex",
    "family",
    "qualifier",
    "ts",
    "cell_type",
    "hex(value) AS value_hex",
]

CLUSTER_IDS_EXPR = "array_join(cluster_ids, ',') AS cluster_ids"
ENTRY_VIEW = [
    "namespace",
    "table_name",
    "region_name",
    "seq",
    "write_time",
    "replay",
    CLUSTER_IDS_EXPR,
]

CELLS_TEXT_EXPR = """array_join(transform(cells, cell -> concat_ws('/',
    hex(cell.row_key), cell.family, cell.qualifier, cell.ts, cell.cell_type, hex(cell.value))), ';') AS cells_text"""


def current_view(cells: DataFrame) -> DataFrame:
    """Return the current cell of every column, with binary fields hex-encoded."""
    return get_current_cells(cells).selectExpr(*CELL_VIEW)


CELL_COLUMNS_SQL = (
    "namespace, table_name, row_key, family, qualifier, ts, cell_type, value, seq, pos"
)

CELLS_TEXT_SQL = """array_to_string(list_transform(cells, lambda cell: concat_ws('/',
    hex(cell.row_key), cell.family, cell.qualifier, cell.ts, cell.cell_type, hex(cell.value))), ';') AS cells_text"""

DISTINCT_ENTRIES_SQL = "SELECT DISTINCT * FROM wal_entries"

FULL_NAME_SQL = "CASE WHEN namespace = 'default' THEN table_name ELSE namespace || ':' || table_name END"

SPLIT_FULL_NAME_SQL = """
    CASE WHEN contains(full_name, ':') THEN split_part(full_name, ':', 1) ELSE 'default' END AS namespace,
    full_name[instr(full_name, ':') + 1:] AS table_name"""

ASSEMBLED_ENTRIES_SQL = f"""
    SELECT * EXCLUDE (cells, last_cell), {SPLIT_FULL_NAME_SQL}, false AS replay,
           cells[last_cell - cell_count + 1:last_cell] AS cells
    FROM (SELECT *, (sum(cell_count) OVER (PARTITION BY batch_id ORDER BY header_no))::BIGINT AS last_cell
          FROM (SELECT batch_id, sender_id, cells, (generate_subscripts(headers, 1) - 1)::INT AS header_no,
                       unnest(headers, max_depth := 2)
                FROM wal_batches))"""


def flatten_cells_sql(entries_sql: str) -> str:
    """Build SQL that explodes WAL entries into one row per cell, keeping the entry columns."""
    return f"""SELECT * EXCLUDE (cells), (generate_subscripts(cells, 1) - 1)::INT AS pos, unnest(cells, max_depth := 2)
               FROM ({entries_sql})"""


def replicated_cells_sql(cells_sql: str) -> str:
    """Build SQL that filters cells to replicated column families."""
    return f"""SELECT * FROM ({cells_sql})
               SEMI JOIN (FROM column_families WHERE replication_scope = 1) USING (namespace, table_name, family)"""


def flagged_puts_sql(*cell_queries: str) -> str:
    """Build SQL that selects the Puts from the union of the queries, flagging those masked by a delete marker."""
    union_sql = " UNION ALL ".join(
        f"SELECT {CELL_COLUMNS_SQL} FROM ({query})" for query in cell_queries
    )
    return f"""
        WITH stored AS ({union_sql})
        SELECT put.*, EXISTS (
            FROM stored marker
            WHERE marker.namespace = put.namespace AND marker.table_name = put.table_name
              AND marker.row_key = put.row_key AND marker.family = put.family AND marker.cell_type <> 'Put'
              AND CASE marker.cell_type
                      WHEN 'Delete' THEN marker.qualifier = put.qualifier AND marker.ts = put.ts
                      WHEN 'DeleteColumn' THEN marker.qualifier = put.qualifier AND marker.ts >= put.ts
                      WHEN 'DeleteFamilyVersion' THEN marker.ts = put.ts
                      WHEN 'DeleteFamily' THEN marker.ts >= put.ts END) AS hidden
        FROM stored put WHERE put.cell_type = 'Put'"""


def current_cells_sql(*cell_queries: str) -> str:
    """Build SQL that selects the latest visible cell of each column from the union of the queries."""
    return f"""
        FROM ({flagged_puts_sql(*cell_queries)}) WHERE NOT hidden
        QUALIFY row_number() OVER (PARTITION BY namespace, table_name, row_key, family, qualifier
                                   ORDER BY ts DESC, seq DESC, pos DESC, value DESC) = 1"""


def current_view_sql(*cell_queries: str) -> str:
    return f"SELECT {', '.join(CELL_VIEW)} FROM ({current_cells_sql(*cell_queries)})"


def row_counts_sql(cells_sql: str) -> str:
    """Build SQL that counts live rows per table, omitting tables with none."""
    return f"""SELECT namespace, table_name, count(DISTINCT row_key) AS row_count
               FROM ({current_cells_sql(cells_sql)}) GROUP BY ALL"""
