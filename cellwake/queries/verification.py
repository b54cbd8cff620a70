"""Queries that compare the replica with the source and repair it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.execution import create_scratch_dir
from cellwake.operators import reconcile
from cellwake.plans import verification as jobs
from cellwake.queries import views
from cellwake.queries.tables import MARCH_17_MILLIS, read_table, create_cell_store
from cellwake.schemas import TABLE_KEY


def _compared_columns_sql(source_view: str, replica_view: str) -> str:
    """Build SQL that compares each column's current cell in the source and the replica."""
    return f"""
        SELECT namespace, table_name, row_hex, family, qualifier,
               CASE WHEN r.ts IS NULL THEN 'add' WHEN s.ts IS NULL THEN 'remove'
                    WHEN (s.ts, s.value_hex) <> (r.ts, r.value_hex) THEN 'replace' END AS remedy,
               s.ts AS source_ts, s.value_hex AS source_hex, r.ts AS replica_ts, r.value_hex AS replica_hex
        FROM ({source_view}) s FULL JOIN ({replica_view}) r USING (namespace, table_name, row_hex, family, qualifier)"""


def _compared_rows_sql(column_comparison_sql: str) -> str:
    return f"""
        SELECT namespace, table_name, row_hex,
               CASE WHEN bool_and(replica_ts IS NULL) THEN 'source_only'
                    WHEN bool_and(source_ts IS NULL) THEN 'replica_only'
                    WHEN bool_and(remedy IS NULL) THEN 'equal' ELSE 'different' END AS status,
               count(remedy) AS differing_columns
        FROM ({column_comparison_sql}) GROUP BY ALL"""


def status_totals_sql(source_view: str, replica_view: str) -> str:
    """Build SQL that counts each table's live rows in the source, in the replica and by comparison status."""
    return f"""
        SELECT namespace, table_name,
               count(*) FILTER (status <> 'replica_only') AS source_rows,
               count(*) FILTER (status <> 'source_only') AS replica_rows,
               count(*) FILTER (status = 'equal') AS equal_rows,
               count(*) FILTER (status = 'different') AS different_rows,
               count(*) FILTER (status = 'source_only') AS source_only,
               count(*) FILTER (status = 'replica_only') AS replica_only
        FROM ({_compared_rows_sql(_compared_columns_sql(source_view, replica_view))}) GROUP BY ALL"""


_COMPARED_COLUMNS_SQL = _compared_columns_sql(
    views.current_view_sql("FROM source_cells"),
    views.current_view_sql("FROM replica_cells"),
)


def verify_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row as equal, different, source-only or replica-only."""
    source = read_table(spark, data_dir, "source_cells")
    replica = read_table(spark, data_dir, "replica_cells")
    rows = jobs.verify_replication(source, replica, create_scratch_dir(spark)).rows
    return rows.selectExpr(
        *TABLE_KEY, "hex(row_key) AS row_hex", "status", "differing_columns"
    )


VERIFY_REPLICATION_SQL = _compared_rows_sql(_COMPARED_COLUMNS_SQL)


def verify_settled_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare replicated families before 17 March, per table, to find drift not explained by replication lag."""
    source = read_table(spark, data_dir, "source_cells")
    replica = read_table(spark, data_dir, "replica_cells")
    families = read_table(spark, data_dir, "column_families")
    return jobs.verify_replication(
        source,
        replica,
        create_scratch_dir(spark),
        families=families,
        before=MARCH_17_MILLIS,
    ).totals


VERIFY_SETTLED_WRITES_SQL = status_totals_sql(
    views.current_view_sql(
        views.replicated_cells_sql(f"FROM source_cells WHERE ts < {MARCH_17_MILLIS}")
    ),
    views.current_view_sql(
        views.replicated_cells_sql(f"FROM replica_cells WHERE ts < {MARCH_17_MILLIS}")
    ),
)


def compare_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's live row count between the source and the replica."""
    source = read_table(spark, data_dir, "source_cells")
    replica = read_table(spark, data_dir, "replica_cells")
    return reconcile.compare_row_counts(source, replica)


COMPARE_ROW_COUNTS_SQL = f"""
    SELECT namespace, table_name, coalesce(s.row_count, 0) AS source_rows, coalesce(r.row_count, 0) AS replica_rows,
           source_rows - replica_rows AS difference
    FROM (SELECT namespace, table_name FROM source_cells UNION SELECT namespace, table_name FROM replica_cells)
    LEFT JOIN ({views.row_counts_sql("FROM source_cells")}) s USING (namespace, table_name)
    LEFT JOIN ({views.row_counts_sql("FROM replica_cells")}) r USING (namespace, table_name)"""


def repair_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the replica and return the columns that had drifted from the source."""
    replica = create_cell_store(read_table(spark, data_dir, "replica_cells"))
    drift = jobs.repair_replica(
        read_table(spark, data_dir, "source_cells"), replica, create_scratch_dir(spark)
    )
    return drift.selectExpr(
        *views.COLUMN_VIEW,
        "remedy",
        "source_ts",
        "hex(source_value) AS source_hex",
        "replica_ts",
        "hex(replica_value) AS replica_hex",
    )


REPAIR_REPLICA_SQL = f"FROM ({_COMPARED_COLUMNS_SQL}) WHERE remedy IS NOT NULL"
