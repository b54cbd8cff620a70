"""Queries that assemble, filter, route, convert, serialize and aggregate the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from cellwake.execution import create_scratch_dir, repartition_small_input
from cellwake.operators import changelog
from cellwake.operators.routing import Routes, Scope
from cellwake.plans import changelog as jobs
from cellwake.plans.wide_tables import convert_upserts
from cellwake.queries import views
from cellwake.queries.tables import landed_lines, read_table
from cellwake.schemas import TABLE_KEY, TOPIC_OFFSET_KEY
from cellwake.sources import text

_LOG_CELLS_SQL = views.flatten_cells_sql(views.DISTINCT_ENTRIES_SQL)

MESSAGE_KEY_SQL = f"""to_json({{clusterIds: cluster_ids, encodedRegionName: region_name, sequenceId: seq,
                                tableName: {views.FULL_NAME_SQL}, writeTime: write_time}})::VARCHAR"""

MESSAGE_VALUE_SQL = """to_json({
    cells: list_transform(cells, lambda cell: {
        family: cell.family, qualifier: cell.qualifier, "row": try(decode(cell.row_key)), "timestamp": cell.ts,
        type: cell.cell_type, value: to_base64(cell.value)}),
    families: list_sort(list_distinct(list_transform(cells, lambda cell: cell.family))),
    replay: replay})::VARCHAR"""

HAS_BAD_ROW_KEY_SQL = (
    "len(list_filter(cells, lambda cell: try(decode(cell.row_key)) IS NULL)) > 0"
)

ENTRY_SIZES_SQL = """
    SELECT namespace, table_name, write_time, count(*) AS copies, len(cells) AS cell_count,
           len(list_filter(cells, lambda cell: cell.cell_type = 'Put')) AS put_count,
           coalesce(list_sum(list_transform(cells, lambda cell: octet_length(cell.row_key) + strlen(cell.family)
                                            + strlen(cell.qualifier) + octet_length(cell.value))), 0) AS cell_bytes
    FROM wal_entries GROUP BY region_name, seq, namespace, table_name, write_time, cells"""


def assemble_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assembled entry for each header in the WAL batches, with its number of missing cells."""
    return changelog.assemble_entries(
        read_table(spark, data_dir, "wal_batches")
    ).selectExpr(
        "batch_id",
        "header_no",
        *TABLE_KEY,
        "region_name",
        "seq",
        "write_time",
        views.CLUSTER_IDS_EXPR,
        "size(cells) AS cells_taken",
        "cell_count - size(cells) AS cells_missing",
        views.CELLS_TEXT_EXPR,
    )


ASSEMBLE_ENTRIES_SQL = f"""
    SELECT batch_id, header_no, namespace, table_name, region_name, seq, write_time,
           array_to_string(cluster_ids, ',') AS cluster_ids, len(cells)::INT AS cells_taken,
           (cell_count - len(cells))::INT AS cells_missing, {views.CELLS_TEXT_SQL}
    FROM ({views.ASSEMBLED_ENTRIES_SQL})"""


def flatten_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the entries and explode them into one row per cell, with its position in the entry."""
    entries = changelog.deduplicate_entries(read_table(spark, data_dir, "wal_entries"))
    return changelog.flatten_entries(entries).selectExpr(
        "region_name", "seq", "pos", *TABLE_KEY, "write_time", *views.LOGGED_CELL_VIEW
    )


FLATTEN_ENTRIES_SQL = f"""
    SELECT region_name, seq, pos, namespace, table_name, write_time, {", ".join(views.LOGGED_CELL_VIEW)}
    FROM ({_LOG_CELLS_SQL})"""


def filter_replication_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cells of each entry replicate to a table-scoped, a namespace-scoped and an unrestricted peer."""
    peers = {
        "by_table": Scope(tables=["shop:basket", "shop:account", "counters"]),
        "by_namespace": Scope(namespaces=["crm", "fleet", "default"]),
        "everything": Scope(),
    }
    entries = read_table(spark, data_dir, "wal_entries")
    families = read_table(spark, data_dir, "column_families")
    return jobs.filter_for_peers(
        entries, families, peers, create_scratch_dir(spark)
    ).selectExpr(
        "peer",
        "region_name",
        "seq",
        *TABLE_KEY,
        "array_join(CAST(kept_positions AS ARRAY<STRING>), ',') AS kept_positions",
        "dropped_cells",
    )


_COUNTED_CELLS_SQL = views.flatten_cells_sql(
    "SELECT DISTINCT *, len(cells) AS cell_count FROM wal_entries"
)

FILTER_REPLICATION_SCOPE_SQL = f"""
    WITH kept AS (
        SELECT region_name, seq, namespace, table_name, string_agg(pos, ',' ORDER BY pos) AS kept_positions,
               (max(cell_count) - count(*))::INT AS dropped_cells
        FROM ({views.replicated_cells_sql(_COUNTED_CELLS_SQL)})
        GROUP BY ALL)
    SELECT 'everything' AS peer, * FROM kept
    UNION ALL SELECT 'by_namespace', * FROM kept WHERE namespace IN ('crm', 'fleet', 'default')
    UNION ALL SELECT 'by_table', * FROM kept
              WHERE {views.FULL_NAME_SQL} IN ('shop:basket', 'shop:account', 'counters')"""


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the topic of each distinct entry using three table routes and three namespace routes."""
    routes = Routes(
        tables={
            "shop:basket": "baskets",
            "fleet:vehicle": "vehicles",
            "counters": "counters",
        },
        namespaces={"shop": "shop_all", "fleet": "fleet_all", "default": "misc"},
    )
    routed = jobs.route_log(
        read_table(spark, data_dir, "wal_entries"), routes, create_scratch_dir(spark)
    )
    return routed.select("region_name", "seq", *TABLE_KEY, "topic", "route_kind")


ROUTE_TOPICS_SQL = f"""
    SELECT DISTINCT region_name, seq, namespace, table_name, coalesce(by_table, by_namespace) AS topic,
           CASE WHEN by_table IS NOT NULL THEN 'table' WHEN by_namespace IS NOT NULL THEN 'namespace'
                ELSE 'none' END AS route_kind
    FROM (SELECT *, CASE {views.FULL_NAME_SQL} WHEN 'shop:basket' THEN 'baskets' WHEN 'fleet:vehicle' THEN 'vehicles'
                         WHEN 'counters' THEN 'counters' END AS by_table,
                    CASE namespace WHEN 'shop' THEN 'shop_all' WHEN 'fleet' THEN 'fleet_all'
                         WHEN 'default' THEN 'misc' END AS by_namespace
          FROM wal_entries)"""


def entries_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log's cells to row-level change events."""
    return changelog.entries_to_changes(
        read_table(spark, data_dir, "wal_entries")
    ).selectExpr(
        "region_name",
        "seq",
        "first_pos",
        *TABLE_KEY,
        "hex(row_key) AS row_hex",
        "ts",
        "change_type",
        """array_join(transform(map_entries(coalesce(after_row, before_row)),
                                column -> concat(column.key, '=', hex(column.value))), ';') AS columns_text""",
    )


ENTRIES_TO_CHANGES_SQL = f"""
    SELECT region_name, seq, min(first_pos) AS first_pos, namespace, table_name, hex(row_key) AS row_hex, ts,
           change_type, string_agg(name || '=' || hex(value), ';' ORDER BY name) AS columns_text
    FROM (SELECT region_name, seq, namespace, table_name, row_key, ts, family || '.' || qualifier AS name,
                 CASE cell_type WHEN 'Put' THEN 'INSERTONDUP' WHEN 'DeleteFamily' THEN 'DELETE' END AS change_type,
                 min(pos) AS first_pos, arg_max(value, pos) AS value
          FROM ({_LOG_CELLS_SQL}) GROUP BY ALL)
    GROUP BY ALL"""


def changes_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw JSON upserts to Put cells."""
    cells = convert_upserts(
        landed_lines(spark, data_dir, "upserts"),
        create_scratch_dir(spark),
        create_scratch_dir(spark),
    )
    return cells.selectExpr(
        "file_name",
        "line_no",
        "pos",
        *TABLE_KEY,
        "string(row_key) AS row_text",
        "family",
        "qualifier",
        "ts",
        "string(value) AS value_text",
    )


def encode_entries_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported JSON document for each distinct entry, or null if the entry was rejected."""
    output_dir = create_scratch_dir(spark)
    rejected = jobs.export_documents(
        read_table(spark, data_dir, "wal_entries"),
        output_dir,
        create_scratch_dir(spark),
    )
    exported = (
        text.read_lines(spark, output_dir)
        .withColumn(
            "document",
            from_json(
                "line", "key STRUCT<encodedRegionName STRING, sequenceId BIGINT>"
            ),
        )
        .select("document.key.*", "line")
        .selectExpr(
            "encodedRegionName AS region_name",
            "sequenceId AS seq",
            "line AS entry_json",
        )
    )
    return exported.unionByName(
        rejected.select("region_name", "seq"), allowMissingColumns=True
    )


ENCODE_ENTRIES_JSON_SQL = f"""
    SELECT region_name, seq, CASE WHEN NOT {HAS_BAD_ROW_KEY_SQL}
           THEN '{{"edit":' || {MESSAGE_VALUE_SQL} || ',"key":' || {MESSAGE_KEY_SQL} || '}}' END AS entry_json
    FROM ({views.DISTINCT_ENTRIES_SQL})"""


def decode_entries_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct topic record into a log entry, or flag it as malformed."""
    entries, malformed = jobs.decode_records(
        read_table(spark, data_dir, "topic_records"), create_scratch_dir(spark)
    )
    decoded = entries.selectExpr(
        *TOPIC_OFFSET_KEY,
        "true AS well_formed",
        *views.ENTRY_VIEW,
        views.CELLS_TEXT_EXPR,
    )
    return decoded.unionByName(
        malformed.selectExpr(*TOPIC_OFFSET_KEY, "false AS well_formed"),
        allowMissingColumns=True,
    )


def import_entry_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON line of an exported log into a log entry, or flag it as malformed."""
    lines = repartition_small_input(read_table(spark, data_dir, "entry_documents"))
    entries, malformed = jobs.import_documents(lines, create_scratch_dir(spark))
    parsed = entries.selectExpr(
        "file_name",
        "line_no",
        "true AS well_formed",
        *views.ENTRY_VIEW,
        views.CELLS_TEXT_EXPR,
    )
    return parsed.unionByName(
        malformed.selectExpr("file_name", "line_no", "false AS well_formed"), True
    )


def log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's entry, cell and byte counts per table."""
    return changelog.log_stats(read_table(spark, data_dir, "wal_entries"))


LOG_STATS_SQL = f"""
    SELECT namespace, table_name, sum(copies)::BIGINT AS deliveries, count(*) AS entry_count,
           sum(cell_count)::BIGINT AS cell_count, sum(put_count)::BIGINT AS put_count,
           sum(cell_count - put_count)::BIGINT AS marker_count, sum(cell_bytes)::BIGINT AS cell_bytes,
           min(write_time) AS first_write_time, max(write_time) AS last_write_time
    FROM ({ENTRY_SIZES_SQL}) GROUP BY ALL"""
