"""Queries that mutate, scan, count and compact wide-column tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cellwake.execution import create_scratch_dir
from cellwake.operators import wide_tables as operators
from cellwake.operators.changelog import flatten_entries
from cellwake.operators.row_forms import TypedColumn
from cellwake.operators.visibility import get_current_timestamps
from cellwake.plans import wide_tables as jobs
from cellwake.queries import views
from cellwake.queries.tables import (
    MARCH_17_MILLIS,
    MARCH_21_MILLIS,
    landed_lines,
    read_table,
    create_cell_store,
)
from cellwake.schemas import ROW, TABLE_KEY
from cellwake.sources.cell_store import CellStore

_SOURCE_SQL = "FROM source_cells"
_LOG_CELLS_SQL = views.flatten_cells_sql("FROM wal_entries")


def _requests_sql(folder: str, field_count: int) -> str:
    return f"""
        SELECT file_name, line_no, {views.SPLIT_FULL_NAME_SQL}, encode(fields[2]) AS row_key,
               fields[3] AS family, fields[4] AS qualifier
        FROM (SELECT *, string_split(line, chr(9)) AS fields, fields[1] AS full_name FROM landed_lines)
        WHERE folder = '{folder}' AND len(fields) = {field_count}"""


def _family_markers_sql(families_sql: str) -> str:
    return f"""SELECT namespace, table_name, row_key, family, '' AS qualifier, {MARCH_17_MILLIS} AS ts,
                      'DeleteFamily' AS cell_type, ''::BLOB AS value, 0 AS seq, 0 AS pos FROM ({families_sql})"""


def replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log onto the stored tables and return the current cells."""
    store = create_cell_store(read_table(spark, data_dir, "source_cells"))
    jobs.replay_log(store, read_table(spark, data_dir, "wal_entries"))
    return views.current_view(store.cells())


REPLAY_LOG_SQL = views.current_view_sql(_SOURCE_SQL, _LOG_CELLS_SQL)


def put_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log's Puts and return every current cell, labeled as added, replaced or kept."""
    store = create_cell_store(read_table(spark, data_dir, "source_cells"))
    upsert_results = jobs.put_cells(
        store, flatten_entries(read_table(spark, data_dir, "wal_entries"))
    )
    return upsert_results.selectExpr(*views.CELL_VIEW, "effect")


PUT_CELLS_SQL = f"""
    SELECT later.*, CASE WHEN earlier.ts IS NULL THEN 'added'
                         WHEN (earlier.ts, earlier.value_hex) = (later.ts, later.value_hex) THEN 'kept'
                         ELSE 'replaced' END AS effect
    FROM ({views.current_view_sql(_SOURCE_SQL, f"FROM ({_LOG_CELLS_SQL}) WHERE cell_type = 'Put'")}) later
    LEFT JOIN ({views.current_view_sql(_SOURCE_SQL)}) earlier
        USING (namespace, table_name, row_hex, family, qualifier)"""


def delete_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the column families on the purge list as of 17 March and return the current cells."""
    store = create_cell_store(read_table(spark, data_dir, "source_cells"))
    jobs.delete_families(
        store,
        landed_lines(spark, data_dir, "purges"),
        MARCH_17_MILLIS,
        create_scratch_dir(spark),
    )
    return views.current_view(store.cells())


DELETE_FAMILY_SQL = views.current_view_sql(
    _SOURCE_SQL, _family_markers_sql(_requests_sql("purges", 3))
)


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the rows on the purge list as of 17 March and summarize each remaining live row."""
    store = create_cell_store(read_table(spark, data_dir, "source_cells"))
    jobs.delete_rows(
        store,
        landed_lines(spark, data_dir, "purges"),
        MARCH_17_MILLIS,
        create_scratch_dir(spark),
    )
    return (
        get_current_timestamps(store.cells())
        .groupBy(*TABLE_KEY, F.hex("row_key").alias("row_hex"))
        .agg(
            count("*").alias("column_count"),
            F.min("ts").alias("oldest_ts"),
            F.max("ts").alias("newest_ts"),
        )
    )


_PURGED_ROWS_SQL = f"FROM source_cells SEMI JOIN ({_requests_sql('purges', 3)}) USING ({', '.join(ROW)})"

DELETE_ROWS_SQL = f"""
    SELECT namespace, table_name, row_hex, count(*) AS column_count, min(ts) AS oldest_ts, max(ts) AS newest_ts
    FROM ({views.current_view_sql(_SOURCE_SQL, _family_markers_sql(_PURGED_ROWS_SQL))}) GROUP BY ALL"""


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the goods rows to text cells in shop:goods, with ``contact`` in a separate column family."""
    goods = read_table(spark, data_dir, "goods")
    store = CellStore(spark, create_scratch_dir(spark))
    family_by_column = {
        name: "priv" if name == "contact" else "cf"
        for name in goods.columns
        if name != "goods_id"
    }
    jobs.put_rows(
        store, goods, "shop:goods", "goods_id", family_by_column, MARCH_21_MILLIS
    )
    return store.cells().selectExpr(
        "string(row_key) AS row_text",
        "family",
        "qualifier",
        "ts",
        "cell_type",
        "string(value) AS value_text",
    )


def scan_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every live row as a nested JSON object of current values, keyed by family and then qualifier."""
    rows = jobs.export_nested_rows(
        read_table(spark, data_dir, "source_cells"), create_scratch_dir(spark)
    )
    return rows.selectExpr(
        *TABLE_KEY,
        "hex(row_key) AS row_hex",
        "size(families) AS family_count",
        "aggregate(map_values(families), 0L, (total, columns) -> total + size(columns)) AS column_count",
        """to_json(transform_values(families, (family, columns) ->
                   transform_values(columns, (qualifier, value) -> hex(value)))) AS families_json""",
    )


SCAN_LATEST_SQL = f"""
    SELECT namespace, table_name, row_hex, count(*)::INT AS family_count, sum(column_count)::BIGINT AS column_count,
           '{{' || string_agg(to_json(family) || ':{{' || members || '}}', ',' ORDER BY family) || '}}' AS families_json
    FROM (SELECT namespace, table_name, row_hex, family, count(*) AS column_count,
                 string_agg(to_json(qualifier) || ':' || to_json(value_hex), ',' ORDER BY qualifier) AS members
          FROM ({views.current_view_sql(_SOURCE_SQL)}) GROUP BY ALL)
    GROUP BY ALL"""


def get_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cell, if any, for each lookup request."""
    cells = read_table(spark, data_dir, "source_cells")
    requests = landed_lines(spark, data_dir, "lookups")
    results = jobs.look_up_cells(cells, requests, create_scratch_dir(spark))
    return results.selectExpr(
        "file_name", "line_no", "found", "ts", "hex(value) AS value_hex"
    )


GET_CELLS_SQL = f"""
    SELECT file_name, line_no, ts IS NOT NULL AS found, ts, hex(value) AS value_hex
    FROM ({_requests_sql("lookups", 4)})
    LEFT JOIN ({views.current_cells_sql(_SOURCE_SQL)}) USING (namespace, table_name, row_key, family, qualifier)"""


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell versions retained by a compaction on 21 March."""
    cells = read_table(spark, data_dir, "source_cells")
    families = read_table(spark, data_dir, "column_families")
    retained = jobs.compact_tables(
        cells, families, MARCH_21_MILLIS, CellStore(spark, create_scratch_dir(spark))
    )
    return retained.selectExpr(*views.CELL_VIEW, "NOT hidden AS visible")


APPLY_RETENTION_SQL = f"""
    WITH versions AS (
        FROM ({views.flagged_puts_sql(_SOURCE_SQL)})
        QUALIFY row_number() OVER (PARTITION BY namespace, table_name, row_key, family, qualifier, ts
                                   ORDER BY seq DESC, pos DESC, value DESC) = 1),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY namespace, table_name, row_key, family, qualifier, hidden
                                     ORDER BY ts DESC) AS place,
               coalesce(ttl_seconds < 2147483647 AND ts < {MARCH_21_MILLIS} - 1000 * ttl_seconds::BIGINT, false) AS expired
        FROM versions LEFT JOIN column_families USING (namespace, table_name, family))
    SELECT {", ".join(views.CELL_VIEW)}, NOT hidden AS visible FROM ranked
    WHERE CASE WHEN hidden THEN keep_deleted
               ELSE place <= coalesce(max_versions, 1) AND (NOT expired OR place <= min_versions) END"""


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live rows in each table."""
    cells = read_table(spark, data_dir, "source_cells")
    families = read_table(spark, data_dir, "column_families")
    return operators.count_rows(cells, families)


COUNT_ROWS_SQL = f"""
    SELECT namespace, table_name, coalesce(row_count, 0) AS row_count
    FROM (SELECT namespace, table_name FROM column_families UNION SELECT namespace, table_name FROM source_cells)
    LEFT JOIN ({views.row_counts_sql(_SOURCE_SQL)}) USING (namespace, table_name)"""


def is_table_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table is empty, meaning it has no live rows."""
    cells = read_table(spark, data_dir, "source_cells")
    families = read_table(spark, data_dir, "column_families")
    return jobs.check_empty(cells, families)


IS_TABLE_EMPTY_SQL = (
    f"SELECT namespace, table_name, row_count = 0 AS is_empty FROM ({COUNT_ROWS_SQL})"
)


def scan_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vehicle readings as a typed table."""
    columns = [
        TypedColumn("vehicle_id", "int", "cf", "vehicleId"),
        TypedColumn("speed", "int", "cf", "speed"),
        TypedColumn("location", "string", "cf", "location"),
        TypedColumn("latitude", "double", "cf", "latitude"),
        TypedColumn("longitude", "double", "cf", "longitude"),
    ]
    cells = read_table(spark, data_dir, "source_cells")
    readings = jobs.export_typed_table(
        cells, "fleet:reading", columns, create_scratch_dir(spark)
    )
    return readings.selectExpr("hex(row_key) AS row_hex", "* EXCEPT (row_key)")


SCAN_TO_TYPED_TABLE_SQL = rf"""
    WITH readings AS (
        SELECT row_key, qualifier, try(decode(value)) AS text,
               family = 'cf' AND qualifier IN ('vehicleId', 'speed', 'location', 'latitude', 'longitude') AS wanted,
               wanted AND CASE
                   WHEN qualifier = 'location' THEN text IS NOT NULL
                   WHEN qualifier IN ('latitude', 'longitude') THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
                   ELSE regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INT) IS NOT NULL END AS good
        FROM ({views.current_cells_sql(_SOURCE_SQL)}) WHERE namespace = 'fleet' AND table_name = 'reading')
    SELECT hex(row_key) AS row_hex,
           (max(text) FILTER (good AND qualifier = 'vehicleId'))::INT AS vehicle_id,
           (max(text) FILTER (good AND qualifier = 'speed'))::INT AS speed,
           max(text) FILTER (good AND qualifier = 'location') AS location,
           (max(text) FILTER (good AND qualifier = 'latitude'))::DOUBLE AS latitude,
           (max(text) FILTER (good AND qualifier = 'longitude'))::DOUBLE AS longitude,
           (count(*) FILTER (wanted AND good IS NOT TRUE))::INT AS bad_values
    FROM readings GROUP BY row_key"""
