"""Explicit schemas and key columns. Readers in this library never infer a schema from data."""

TABLE_KEY = ["namespace", "table_name"]
ROW = [*TABLE_KEY, "row_key"]
ROW_FAMILY_KEY = [*ROW, "family"]
COLUMN_KEY = [*ROW_FAMILY_KEY, "qualifier"]
CELL_COLUMNS = [*COLUMN_KEY, "ts", "cell_type", "value", "seq", "pos"]

ENTRY_KEY = ["seq", "region_name"]
ENTRY_COLUMNS = [
    *TABLE_KEY,
    "region_name",
    "seq",
    "write_time",
    "cluster_ids",
    "replay",
    "cells",
]

TOPIC_PARTITION_KEY = ["topic", "partition_no"]
TOPIC_OFFSET_KEY = [*TOPIC_PARTITION_KEY, "offset_no"]

PACKAGE_KEY = ["extractor", "pointer", "package_no"]
RECORD_KEY = [*PACKAGE_KEY, "record_no"]

HOUR_MILLIS = 3_600_000

PUT = "Put"
DELETE_VERSION = "Delete"
DELETE_COLUMN = "DeleteColumn"
DELETE_FAMILY_VERSION = "DeleteFamilyVersion"
DELETE_FAMILY = "DeleteFamily"

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
UPSERT = "INSERTONDUP"

_CELL_FIELDS = "row_key BINARY, family STRING, qualifier STRING, ts BIGINT, cell_type STRING, value BINARY"
_ENTRY_KEY_FIELDS = (
    "region_name STRING, seq BIGINT, write_time BIGINT, cluster_ids ARRAY<STRING>"
)

CELLS_SCHEMA = (
    f"namespace STRING, table_name STRING, {_CELL_FIELDS}, seq BIGINT, pos INT"
)

FAMILIES_SCHEMA = (
    "namespace STRING, table_name STRING, family STRING, max_versions INT, min_versions INT, ttl_seconds INT, "
    "keep_deleted BOOLEAN, replication_scope INT"
)

ENTRIES_SCHEMA = f"namespace STRING, table_name STRING, {_ENTRY_KEY_FIELDS}, replay BOOLEAN, cells ARRAY<STRUCT<{_CELL_FIELDS}>>"

BATCHES_SCHEMA = (
    "batch_id BIGINT, sender_id STRING, "
    f"headers ARRAY<STRUCT<full_name STRING, {_ENTRY_KEY_FIELDS}, cell_count INT>>, "
    f"cells ARRAY<STRUCT<{_CELL_FIELDS}>>"
)

TOPIC_RECORDS_SCHEMA = "topic STRING, partition_no INT, offset_no BIGINT, append_time BIGINT, record_key BINARY, record_value BINARY"

ARCHIVED_ENTRY_SCHEMA = f"full_name STRING, {_ENTRY_KEY_FIELDS}, replay BOOLEAN, cells ARRAY<STRUCT<{_CELL_FIELDS}>>"

ARCHIVE_FILES_SCHEMA = "file_name STRING, file_bytes BINARY"

LAYOUT_FIELDS_SCHEMA = (
    "extractor STRING, field_no INT, field_name STRING, type_code STRING, is_key BOOLEAN, field_length INT, "
    "decimals INT, output_length INT"
)

FRAGMENTS_SCHEMA = "extractor STRING, extract_mode STRING, pointer STRING, package_no BIGINT, fragment_no BIGINT, payload BINARY"

LANDED_LINES_SCHEMA = "folder STRING, file_name STRING, line_no BIGINT, line STRING"


def row_changes_schema(key_type: str, value_fields: str) -> str:
    """Return the change feed schema for a table with the given key type and value columns."""
    return (
        "seq BIGINT, namespace STRING, table_name STRING, ts BIGINT, change_type STRING, "
        f"before_id {key_type}, after_id {key_type}, "
        f"before_row STRUCT<{value_fields}>, after_row STRUCT<{value_fields}>"
    )
