"""Queries that run streaming replication of wide-column tables until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.execution import run_concurrently, create_scratch_dir
from cellwake.operators.routing import Routes, Scope
from cellwake.operators.row_forms import TypedColumn
from cellwake.plans.verification import rehearse_replication
from cellwake.queries import changelog, verification, views
from cellwake.queries.tables import (
    create_scratch_table,
    read_table,
    create_cell_store,
    stream_table,
)
from cellwake.sources.cell_store import CellStore
from cellwake.sources.stored_table import StoredTable
from cellwake.sources.topics import TopicStore
from cellwake.streaming import replication, sinks
from cellwake.streaming.replication import ConsumerSettings
from cellwake.streaming.sinks import SinkSettings
from cellwake.streaming.throughput import track_throughput
from cellwake.streaming.typed_tables import TypedTableSettings, maintain_typed_table

_PUBLISHED_TABLES = (
    "shop:basket",
    "shop:account",
    "fleet:vehicle",
    "media:thumb",
    "counters",
)
_BOOTSTRAPPED_NAMESPACES = ("shop", "fleet", "media", "default")

_BASKET_COLUMNS = (
    TypedColumn("state", "string", "d", "state"),
    TypedColumn("total", "decimal(12,2)", "d", "total"),
    TypedColumn("line_count", "int", "d", "lines", big_endian=True),
    TypedColumn("coupon_code", "string", "d", "coupon.code"),
    TypedColumn("note", "string", "d", "note"),
)

_SHIPPED_CELLS_SQL = views.flatten_cells_sql(views.ASSEMBLED_ENTRIES_SQL)
_LOG_CELLS_SQL = views.flatten_cells_sql(views.DISTINCT_ENTRIES_SQL)


def replicate_batches_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate five tables to topics and return each entry's published message or rejection reason."""
    routes = Routes(
        {
            "shop:basket": "basket",
            "fleet:vehicle": "vehicle",
            "media:thumb": "thumb",
            "counters": "counters",
        }
    )
    sink = SinkSettings(
        "topics",
        create_scratch_dir(spark),
        routes,
        quarantine=create_scratch_dir(spark),
    )
    batches = stream_table(spark, data_dir, "wal_batches")
    families = read_table(spark, data_dir, "column_families")
    replication.replicate(
        batches,
        sink,
        create_scratch_dir(spark),
        Scope(tables=_PUBLISHED_TABLES),
        families,
    )

    records = TopicStore(spark, sink.target).records()
    rejected = StoredTable(spark, sink.quarantine).read()
    published = records.selectExpr(
        "origin.*",
        "'published' AS outcome",
        "topic",
        "string(record_key) key_json",
        "string(record_value) value_json",
    )
    return published.unionByName(
        rejected.selectExpr("origin.*", "reason AS outcome"), allowMissingColumns=True
    )


REPLICATE_BATCHES_TO_TOPICS_SQL = f"""
    WITH entries AS (
        SELECT batch_id, header_no, namespace, table_name, region_name, seq, write_time, cluster_ids, replay,
               list(struct_pack(row_key, family, qualifier, ts, cell_type, value) ORDER BY pos) AS cells
        FROM ({views.replicated_cells_sql(_SHIPPED_CELLS_SQL)}) WHERE {views.FULL_NAME_SQL} IN {_PUBLISHED_TABLES}
        GROUP BY ALL)
    SELECT batch_id, header_no,
           CASE WHEN table_name = 'account' THEN 'no_topic' WHEN {changelog.HAS_BAD_ROW_KEY_SQL} THEN 'bad_row_key'
                ELSE 'published' END AS outcome,
           CASE WHEN outcome = 'published' THEN table_name END AS topic,
           CASE WHEN outcome = 'published' THEN {changelog.MESSAGE_KEY_SQL} END AS key_json,
           CASE WHEN outcome = 'published' THEN {changelog.MESSAGE_VALUE_SQL} END AS value_json
    FROM entries"""


def replicate_batches_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the replicated column families of all WAL batches to the replica and return its current state."""
    sink = SinkSettings("table", create_scratch_dir(spark))
    replica = create_cell_store(
        read_table(spark, data_dir, "replica_cells"), sink.target
    )
    batches = stream_table(spark, data_dir, "wal_batches")
    families = read_table(spark, data_dir, "column_families")
    replication.replicate(batches, sink, create_scratch_dir(spark), families=families)
    return views.current_view(replica.cells())


REPLICATE_BATCHES_TO_TABLE_SQL = views.current_view_sql(
    "FROM replica_cells", views.replicated_cells_sql(_SHIPPED_CELLS_SQL)
)


def replicate_batches_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the printable line that the logging sink writes for each cell in the WAL batches."""
    sink = SinkSettings("log", create_scratch_dir(spark))
    replication.replicate(
        stream_table(spark, data_dir, "wal_batches"), sink, create_scratch_dir(spark)
    )
    return sinks.get_log_table(spark, sink.target).read()


def _escape_bytes_sql(column: str) -> str:
    return rf"""array_to_string(list_transform(regexp_extract_all(hex({column}), '..'), lambda byte:
        CASE WHEN byte BETWEEN '20' AND '7E' AND byte <> '5C' THEN chr(('0x' || byte)::INT)
             ELSE '\x' || byte END), '')"""


REPLICATE_BATCHES_TO_LOG_SQL = f"""
    SELECT batch_id, header_no, pos, sender_id, full_name, seq, {_escape_bytes_sql("row_key")} AS row_text, family,
           qualifier, ts, cell_type, {_escape_bytes_sql("value")} AS value_text
    FROM ({_SHIPPED_CELLS_SQL})"""


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log stream using a table route, a namespace route and a fallback route, and return the messages."""
    routes = Routes(
        tables={"shop:basket": "baskets"},
        namespaces={"fleet": "fleet_all"},
        database="db.{namespace}",
    )
    topics = TopicStore(spark, create_scratch_dir(spark))
    entries = stream_table(spark, data_dir, "wal_entries")
    replication.publish_log(
        entries, routes, topics, create_scratch_table(spark), create_scratch_dir(spark)
    )
    return topics.records().selectExpr(
        "origin.region_name",
        "origin.seq",
        "topic",
        "string(record_key) key_json",
        "string(record_value) value_json",
    )


STREAM_PUBLISH_SQL = f"""
    SELECT region_name, seq,
           CASE WHEN (namespace, table_name) = ('shop', 'basket') THEN 'baskets'
                WHEN namespace = 'fleet' THEN 'fleet_all' ELSE 'db.' || namespace END AS topic,
           {changelog.MESSAGE_KEY_SQL} AS key_json, {changelog.MESSAGE_VALUE_SQL} AS value_json
    FROM ({views.DISTINCT_ENTRIES_SQL}) WHERE NOT {changelog.HAS_BAD_ROW_KEY_SQL}"""


def consume_topics_to_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the well-formed messages of all topics to the replica and return its current state."""
    settings = ConsumerSettings(
        create_scratch_dir(spark), create_scratch_dir(spark), create_scratch_dir(spark)
    )
    replica = create_cell_store(
        read_table(spark, data_dir, "replica_cells"), settings.target
    )
    replication.consume_topics(stream_table(spark, data_dir, "topic_records"), settings)
    return views.current_view(replica.cells())


def bootstrap_then_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a replica of four namespaces from a snapshot, apply the overlapping log and return its state."""
    target = CellStore(spark, create_scratch_dir(spark))
    replication.bootstrap_then_tail(
        read_table(spark, data_dir, "source_cells"),
        stream_table(spark, data_dir, "wal_entries"),
        read_table(spark, data_dir, "column_families"),
        target,
        create_scratch_dir(spark),
        Scope(namespaces=_BOOTSTRAPPED_NAMESPACES),
    )
    return views.current_view(target.cells())


BOOTSTRAP_THEN_TAIL_SQL = f"""
    FROM ({views.current_view_sql("FROM source_cells", views.replicated_cells_sql(_LOG_CELLS_SQL))})
    WHERE namespace IN {_BOOTSTRAPPED_NAMESPACES}"""


def replicate_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log to the source, replicate it through topics, and compare source and replica per table."""
    source, replica = run_concurrently(
        spark,
        lambda: create_cell_store(read_table(spark, data_dir, "source_cells")),
        lambda: create_cell_store(read_table(spark, data_dir, "replica_cells")),
    )
    entries = read_table(spark, data_dir, "wal_entries")
    families = read_table(spark, data_dir, "column_families")
    return rehearse_replication(
        entries, families, source, replica, create_scratch_dir(spark)
    ).totals


_PUBLISHED_CELLS_SQL = f"""
    SELECT * REPLACE (row_number() OVER (entry ORDER BY pos) - 1 AS pos) FROM ({views.replicated_cells_sql(_LOG_CELLS_SQL)})
    WINDOW entry AS (PARTITION BY region_name, seq)
    QUALIFY bool_and(try(decode(row_key)) IS NOT NULL) OVER entry"""

REPLICATE_AND_VERIFY_SQL = verification.status_totals_sql(
    views.current_view_sql("FROM source_cells", _LOG_CELLS_SQL),
    views.current_view_sql("FROM replica_cells", _PUBLISHED_CELLS_SQL),
)


def stream_log_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the log stream into hourly entry, cell and byte counts per table."""
    return track_throughput(
        stream_table(spark, data_dir, "wal_entries"), create_scratch_dir(spark)
    )


STREAM_LOG_THROUGHPUT_SQL = f"""
    SELECT namespace, table_name, epoch_ms(date_trunc('hour', epoch_ms(write_time))) AS hour_start,
           count(*) AS entry_count, sum(cell_count)::BIGINT AS cell_count, sum(cell_bytes)::BIGINT AS cell_bytes
    FROM ({changelog.ENTRY_SIZES_SQL}) GROUP BY ALL"""


def stream_log_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baskets as a typed table, built by a full load followed by updates from the log stream."""
    cells = read_table(spark, data_dir, "source_cells")
    entries = stream_table(spark, data_dir, "wal_entries")
    settings = TypedTableSettings(
        "shop:basket", _BASKET_COLUMNS, create_scratch_dir(spark)
    )
    baskets = maintain_typed_table(cells, entries, settings)
    return baskets.selectExpr(
        "hex(row_key) AS row_hex",
        *(column.name for column in _BASKET_COLUMNS),
        "newest_ts",
    )


STREAM_LOG_TO_TYPED_TABLE_SQL = rf"""
    SELECT hex(row_key) AS row_hex, try(decode(state)) AS state,
           try_cast(regexp_extract(try(decode(total)), '^-?[0-9]{{1,10}}(\.[0-9]{{1,2}})?$') AS DECIMAL(12,2)) AS total,
           CASE WHEN octet_length(line_count) = 4 THEN line_count::BIT::INT END AS line_count,
           try(decode(coupon_code)) AS coupon_code, try(decode(note)) AS note, newest_ts
    FROM (SELECT row_key, max(ts) AS newest_ts,
                 {", ".join(f"max(value) FILTER (qualifier = '{c.qualifier}') AS {c.name}" for c in _BASKET_COLUMNS)}
          FROM ({views.current_cells_sql("FROM source_cells", _LOG_CELLS_SQL)})
          WHERE (namespace, table_name, family) = ('shop', 'basket', 'd') GROUP BY row_key)"""
