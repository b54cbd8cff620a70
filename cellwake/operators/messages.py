"""JSON encoding and decoding of log entries and upserts.

A message is a key and a value; a document is ``{"edit": value, "key": key}``. Fields are in alphabetical order::

    key    {"clusterIds": [text], "encodedRegionName": text, "sequenceId": n, "tableName": text, "writeTime": n}
    value  {"cells": [cell], "families": [text], "replay": boolean}
    cell   {"family": text, "qualifier": text, "row": text, "timestamp": n, "type": text, "value": base64}
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, to_json, transform, when

from cellwake.execution import evaluated_once
from cellwake.functions import strict_json
from cellwake.functions.frames import CELL_TYPE_CODES
from cellwake.functions.names import full_name, split_full_name
from cellwake.functions.strict_json import as_text
from cellwake.functions.text import from_base64, utf8_or_null
from cellwake.schemas import ENTRY_COLUMNS, TABLE_KEY, UPSERT

_KEY_SCHEMA = "STRUCT<clusterIds ARRAY<STRING>, encodedRegionName STRING, sequenceId LONG, tableName STRING, writeTime LONG>"
_CELL_SCHEMA = "STRUCT<family STRING, qualifier STRING, row STRING, timestamp BIGINT, type STRING, value STRING>"
_EDIT_SCHEMA = f"STRUCT<cells ARRAY<{_CELL_SCHEMA}>, replay BOOLEAN>"
_UPSERT_SCHEMA = "STRUCT<action STRING, columns ARRAY<STRUCT<name STRING, value STRING>>, table STRING, ts BIGINT>"

_ROW_KEYS_ARE_UTF8_SQL = "forall(cells, cell -> is_valid_utf8(string(cell.row_key)))"

_EDIT_FIELDS_SQL = """struct(
    transform(cells, cell -> struct(cell.family AS family, cell.qualifier AS qualifier, string(cell.row_key) AS row,
                                    cell.ts AS timestamp, cell.cell_type AS type, cell.value AS value)) AS cells,
    sort_array(array_distinct(cells.family)) AS families,
    replay)"""

_MALFORMED_REASON_SQL = """CASE
    WHEN _entry.full_name IS NULL OR _entry.region_name IS NULL OR _entry.seq IS NULL OR _entry.write_time IS NULL
         OR forall(_entry.cluster_ids, id -> id IS NOT NULL) IS NOT TRUE THEN 'malformed_key'
    WHEN _entry.replay IS NULL OR forall(_entry.cells, cell ->
             cell.row_key IS NOT NULL AND cell.family IS NOT NULL AND cell.qualifier IS NOT NULL
             AND cell.ts IS NOT NULL AND cell.cell_type IS NOT NULL AND cell.value IS NOT NULL) IS NOT TRUE
         THEN 'malformed_value' END"""


def encode_messages(entries: DataFrame) -> DataFrame:
    """Add ``record_key`` and ``record_value``. The value is null if a row key isn't UTF-8, which JSON requires."""
    value = when(is_encodable(), to_json(expr(_EDIT_FIELDS_SQL)))
    key = to_json(_build_key_struct())
    return entries.withColumns(
        {"record_key": key.cast("binary"), "record_value": value.cast("binary")}
    )


def encode_documents(entries: DataFrame) -> DataFrame:
    """Add ``entry_json``, the whole entry as one document, or null if a row key isn't UTF-8."""
    document = to_json(
        struct(expr(_EDIT_FIELDS_SQL).alias("edit"), _build_key_struct().alias("key"))
    )
    return entries.withColumn("entry_json", when(is_encodable(), document))


def is_encodable() -> Column:
    """Return whether all row keys of an entry are valid UTF-8."""
    return expr(_ROW_KEYS_ARE_UTF8_SQL)


def decode_messages(records: DataFrame) -> DataFrame:
    """Parse ``record_key`` and ``record_value`` into entry columns. Malformed records get nulls and a ``reason``."""
    key = strict_json.parse(utf8_or_null(col("record_key")), _KEY_SCHEMA)
    edit = strict_json.parse(utf8_or_null(col("record_value")), _EDIT_SCHEMA)
    return _decode_entry(
        records.withColumns({"_key": key, "_edit": edit}), records.columns
    )


def decode_documents(lines: DataFrame) -> DataFrame:
    """Parse the document in each ``line`` into entry columns. Malformed lines get nulls and a ``reason``."""
    parsed = lines.withColumn(
        "_document",
        strict_json.parse(
            col("line"), f"STRUCT<edit {_EDIT_SCHEMA}, key {_KEY_SCHEMA}>"
        ),
    )
    return _decode_entry(
        parsed.selectExpr("*", "_document.key AS _key", "_document.edit AS _edit"),
        lines.columns,
    )


def decode_upserts(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into upsert columns for ``changes_to_cells``. Invalid lines get a rejection ``reason``.

    A line is ``{"action": text, "columns": [{"name": text, "value": text or integer}], "table": text, "ts": n}``.
    Its row key is the value of the first column named ROW (case-insensitive).
    """

    def decode_column(field: Column) -> Column:
        value = strict_json.as_text_or_integer(field["value"])
        is_valid = field["value"].isNull() | value.isNotNull()
        return struct(
            when(is_valid, as_text(field["name"])).alias("key"), value.alias("value")
        )

    reason = f"""CASE WHEN forall(after_row, column -> column.key IS NOT NULL) IS NOT TRUE THEN 'malformed'
                      WHEN full_name IS NULL THEN 'no_table'
                      WHEN ts IS NULL THEN 'no_ts'
                      WHEN change_type IS DISTINCT FROM '{UPSERT}' THEN 'not_an_upsert'
                      WHEN row_key IS NULL THEN 'no_row_key' END AS reason"""
    decoded = (
        lines.withColumn("_upsert", strict_json.parse(col("line"), _UPSERT_SCHEMA))
        .select(
            *lines.columns,
            as_text(col("_upsert.table")).alias("full_name"),
            col("_upsert.ts").alias("ts"),
            as_text(col("_upsert.action")).alias("change_type"),
            transform("_upsert.columns", decode_column).alias("after_row"),
        )
        .selectExpr(
            "*",
            "binary(get(filter(after_row, column -> upper(column.key) = 'ROW'), 0).value) AS row_key",
        )
        .withColumns(split_full_name("full_name"))
        .selectExpr(
            *lines.columns,
            *TABLE_KEY,
            "row_key",
            "ts",
            "0L AS seq",
            "change_type",
            "after_row",
            reason,
        )
    )
    return evaluated_once(decoded)


def _build_key_struct() -> Column:
    return struct(
        col("cluster_ids").alias("clusterIds"),
        col("region_name").alias("encodedRegionName"),
        col("seq").alias("sequenceId"),
        full_name().alias("tableName"),
        col("write_time").alias("writeTime"),
    )


def _decode_cell(cell: Column) -> Column:
    cell_type = as_text(cell["type"])
    return struct(
        as_text(cell["row"]).cast("binary").alias("row_key"),
        as_text(cell["family"]).alias("family"),
        as_text(cell["qualifier"]).alias("qualifier"),
        cell["timestamp"].alias("ts"),
        when(cell_type.isin(*CELL_TYPE_CODES), cell_type).alias("cell_type"),
        from_base64(as_text(cell["value"])).alias("value"),
    )


def _decode_entry(parsed: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Convert ``_key`` and ``_edit`` to entry columns. Missing or mistyped fields become null and fail validation."""
    entry = struct(
        as_text(col("_key.tableName")).alias("full_name"),
        as_text(col("_key.encodedRegionName")).alias("region_name"),
        col("_key.sequenceId").alias("seq"),
        col("_key.writeTime").alias("write_time"),
        transform("_key.clusterIds", as_text).alias("cluster_ids"),
        col("_edit.replay").alias("replay"),
        transform("_edit.cells", _decode_cell).alias("cells"),
    )
    decoded = (
        parsed.select(*passthrough_cols, entry.alias("_entry"))
        .selectExpr("*", f"{_MALFORMED_REASON_SQL} AS reason")
        .selectExpr(
            *passthrough_cols,
            "reason",
            "inline_outer(if(reason IS NULL, array(_entry), NULL))",
        )
        .withColumns(split_full_name("full_name"))
        .select(*passthrough_cols, *ENTRY_COLUMNS, "reason")
    )
    return evaluated_once(decoded)
