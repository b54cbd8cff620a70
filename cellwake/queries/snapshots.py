"""Queries that snapshot, export, restore, rename and fully synchronize tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellwake.execution import run_concurrently, create_scratch_dir
from cellwake.operators.routing import Scope
from cellwake.operators.row_changes import TableMapping
from cellwake.operators.wide_tables import describe_tables
from cellwake.plans import full_sync as sync_job
from cellwake.plans import snapshots as jobs
from cellwake.queries import views
from cellwake.queries.tables import read_table, create_cell_store
from cellwake.sources.cell_store import ExternalCells
from cellwake.sources.snapshots import SnapshotRoot

_SNAPSHOT_DATE = date(2025, 3, 21)

_SNAPSHOT_NAME_SQL = "CASE WHEN namespace = 'default' THEN '' ELSE namespace || '-' END || table_name || '_250321'"


def _create_snapshot_root(spark: SparkSession) -> SnapshotRoot:
    return SnapshotRoot(spark, create_scratch_dir(spark))


def _create_snapshots(
    cells: DataFrame, tables: list[str] | None = None
) -> SnapshotRoot:
    root = _create_snapshot_root(cells.sparkSession)
    jobs.create_snapshots(ExternalCells(cells, tables=tables), root, _SNAPSHOT_DATE)
    return root


def create_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot all source tables and return every cell in the snapshots."""
    cells = _create_snapshots(read_table(spark, data_dir, "source_cells")).cells()
    return cells.selectExpr(
        "snapshot_name",
        "hex(row_key) AS row_hex",
        "family",
        "qualifier",
        "ts",
        "cell_type",
        "hex(value) AS value_hex",
        "seq",
        "pos",
    )


CREATE_SNAPSHOT_SQL = f"""
    SELECT {_SNAPSHOT_NAME_SQL} AS snapshot_name, hex(row_key) AS row_hex, family, qualifier, ts, cell_type,
           hex(value) AS value_hex, seq, pos
    FROM source_cells"""


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source snapshots to a root containing stale replica snapshots, then summarize that root."""
    source, target = run_concurrently(
        spark,
        lambda: _create_snapshots(read_table(spark, data_dir, "source_cells")),
        lambda: _create_snapshots(read_table(spark, data_dir, "replica_cells")),
    )
    exported = jobs.export_snapshots(source, target)
    stats = jobs.describe_snapshots(target)
    return stats.select(
        "snapshot_name",
        col("snapshot_name").isin(exported).alias("exported"),
        *stats.columns[1:],
    )


EXPORT_SNAPSHOT_SQL = f"""
    SELECT {_SNAPSHOT_NAME_SQL} AS snapshot_name, exported, count(*) AS cell_count,
           count(*) FILTER (cell_type <> 'Put') AS marker_count, count(DISTINCT row_key) AS row_keys,
           sum(octet_length(value))::BIGINT AS value_bytes, max(ts) AS newest_ts
    FROM (SELECT *, true AS exported FROM source_cells
          UNION ALL SELECT *, false FROM replica_cells ANTI JOIN source_cells USING (namespace, table_name))
    GROUP BY ALL"""


def restore_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica's current cells after restoring the source's shop:basket, and counters as audit:counters."""
    root, store = run_concurrently(
        spark,
        lambda: _create_snapshots(
            read_table(spark, data_dir, "source_cells"), ["shop:basket", "counters"]
        ),
        lambda: create_cell_store(read_table(spark, data_dir, "replica_cells")),
    )
    jobs.restore_snapshots(
        root, store, {"shop-basket_250321": None, "counters_250321": "audit:counters"}
    )
    return views.current_view(store.cells())


RESTORE_SNAPSHOT_SQL = views.current_view_sql(
    "FROM replica_cells WHERE (namespace, table_name) <> ('shop', 'basket')",
    "FROM source_cells WHERE (namespace, table_name) = ('shop', 'basket')",
    """SELECT * REPLACE ('audit' AS namespace)
       FROM (FROM source_cells WHERE (namespace, table_name) = ('default', 'counters'))""",
)


def rename_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the tables after renaming shop:account to crm:account (overwriting it) and counters to stats:counters."""
    store = create_cell_store(read_table(spark, data_dir, "source_cells"))
    store.define_tables(read_table(spark, data_dir, "column_families"))
    jobs.rename_tables(
        store, {"shop:account": "crm:account", "counters": "stats:counters"}
    )
    return describe_tables(store.cells(), store.families())


def _rename_tables_sql(table: str) -> str:
    return f"""
        SELECT * REPLACE (CASE (namespace, table_name) WHEN ('shop', 'account') THEN 'crm'
                               WHEN ('default', 'counters') THEN 'stats' ELSE namespace END AS namespace)
        FROM (FROM {table} WHERE (namespace, table_name) <> ('crm', 'account'))"""


RENAME_TABLE_SQL = f"""
    SELECT namespace, table_name, coalesce(families, 0) AS family_count, coalesce(cells, 0) AS cell_count,
           coalesce(row_count, 0) AS row_count
    FROM (SELECT namespace, table_name, count(*) AS families FROM ({_rename_tables_sql("column_families")}) GROUP BY ALL)
    FULL JOIN (SELECT namespace, table_name, count(*) AS cells FROM ({_rename_tables_sql("source_cells")}) GROUP BY ALL)
        USING (namespace, table_name)
    LEFT JOIN ({views.row_counts_sql(_rename_tables_sql("source_cells"))}) USING (namespace, table_name)"""


def full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every listed table, plus one that doesn't exist, to the replica and return the sync report."""
    source = ExternalCells(
        read_table(spark, data_dir, "source_cells"),
        read_table(spark, data_dir, "column_families"),
    )
    report = sync_job.full_sync(
        source,
        _create_snapshot_root(spark),
        _create_snapshot_root(spark),
        create_cell_store(read_table(spark, data_dir, "replica_cells")),
        _SNAPSHOT_DATE,
        Scope(tables=[*(table.qualified for table in source.tables()), "shop:gone"]),
        TableMapping(namespaces={"fleet": "fleet_dr"}),
    )
    return report.drop("error")


FULL_SYNC_SQL = f"""
    SELECT {views.FULL_NAME_SQL} AS source_name, {_SNAPSHOT_NAME_SQL} AS snapshot_name,
           CASE WHEN namespace = 'fleet' THEN 'fleet_dr:' || table_name ELSE source_name END AS target_name,
           success, CASE WHEN success THEN coalesce(row_count, 0) ELSE -1 END AS row_count
    FROM (SELECT namespace, table_name, bool_or(listed) AS success
          FROM (SELECT namespace, table_name, true AS listed FROM column_families UNION SELECT 'shop', 'gone', false)
          GROUP BY ALL)
    LEFT JOIN ({views.row_counts_sql("FROM source_cells")}) USING (namespace, table_name)"""
