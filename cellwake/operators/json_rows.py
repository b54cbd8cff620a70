"""Conversion between typed rows and JSON lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    map_entries,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cellwake.execution import evaluated_once
from cellwake.functions import strict_json
from cellwake.functions.names import quoted
from cellwake.functions.text import utc_time

NULL_MODES = ("omit", "keep", "default")

_SHAPE_SCHEMA_TEMPLATES = {
    "object": "{}",
    "array": "ARRAY<{}>",
    "map": "MAP<STRING, {}>",
}
_NULL_DEFAULTS = {StringType: "", NumericType: 0, BooleanType: False, ArrayType: []}
_UNQUOTED_TYPES = (NumericType, BooleanType)
_TIME_FORMAT_OPTIONS = ("dateFormat", "timestampFormat", "timestampNTZFormat")


def json_line(
    schema: StructType,
    fields: Mapping[str, str],
    null_mode: str,
    date_format: str | None,
) -> Column:
    """Serialize a row as a compact JSON object. ``fields`` maps the columns to export, in order, to their JSON keys.

    Null fields are omitted (``omit``), written as null (``keep``), or replaced with an empty string, 0, false or an
    empty array if their type has such a default (``default``).
    """
    if null_mode not in NULL_MODES:
        raise ValueError(
            f"null_mode must be one of {', '.join(NULL_MODES)}, not {null_mode!r}"
        )
    members = []
    for column, name in fields.items():
        value = col(quoted(column))
        data_type = schema[column].dataType
        for base_type, default in _NULL_DEFAULTS.items():
            if null_mode == "default" and isinstance(data_type, base_type):
                value = coalesce(value, lit(default).cast(data_type))
        members.append(value.alias(name))
    options = dict.fromkeys(_TIME_FORMAT_OPTIONS, date_format) if date_format else {}
    return to_json(
        struct(*members), {**options, "ignoreNullFields": null_mode == "omit"}
    )


def parse_members(lines: DataFrame, schema: str, shape: str) -> DataFrame:
    """Parse JSON lines into one row per object. Each line holds an ``object``, or an ``array`` or ``map`` of objects.

    Rows have a ``member_key`` (empty, the array index or the map key) and the columns of ``schema``. For duplicate map
    keys, the last entry is kept. Missing fields are null and unknown ones are ignored; TIMESTAMP_NTZ columns are read
    from epoch milliseconds. A line with the wrong shape or a type mismatch yields one row with a ``reason`` instead.
    """
    if shape not in _SHAPE_SCHEMA_TEMPLATES:
        raise ValueError(
            f"shape must be one of {', '.join(_SHAPE_SCHEMA_TEMPLATES)}, not {shape!r}"
        )
    fields = StructType.fromDDL(schema).fields
    member_type = f"STRUCT<{', '.join(f'{quoted(field.name)} {_json_type(field)}' for field in fields)}>"
    members_sql = {
        "object": "array(struct('' AS key, document AS value))",
        "array": "transform(document, (member, index) -> struct(string(index) AS key, member AS value))",
        "map": """transform(filter(labels, (label, n) -> get(labels, n + 1).key IS DISTINCT FROM label.key),
                            label -> entries[label.index])""",
    }

    def cast_member(member: Column) -> Column:
        raw = member["value"]
        is_valid = raw.isNotNull()
        for field in fields:
            is_valid &= raw[field.name].isNull() | _typed_value(raw, field).isNotNull()
        columns = [_typed_value(raw, field).alias(field.name) for field in fields]
        key = strict_json.as_text(member["key"]) if shape == "map" else member["key"]
        return when(is_valid, struct(key.alias("member_key"), *columns))

    parsed = lines.withColumn(
        "document",
        strict_json.parse(
            col("line"), _SHAPE_SCHEMA_TEMPLATES[shape].format(member_type)
        ),
    )
    if shape == "map":
        sorted_keys = "sort_array(transform(entries, (entry, index) -> struct(entry.key AS key, index AS index)))"
        parsed = parsed.withColumn("entries", map_entries("document")).withColumn(
            "labels", expr(sorted_keys)
        )
    return (
        parsed.select(
            *lines.columns,
            transform(expr(members_sql[shape]), cast_member).alias("members"),
        )
        .selectExpr(
            "*",
            "if(forall(members, member -> member IS NOT NULL), NULL, 'malformed') AS reason",
        )
        .transform(evaluated_once)
        .filter("reason IS NOT NULL OR size(members) > 0")
        .selectExpr(
            *lines.columns, "inline_outer(if(reason IS NULL, members, NULL))", "reason"
        )
    )


def _json_type(field: StructField) -> str:
    if isinstance(field.dataType, _UNQUOTED_TYPES):
        return field.dataType.simpleString()
    return "BIGINT" if isinstance(field.dataType, TimestampNTZType) else "STRING"


def _typed_value(member: Column, field: StructField) -> Column:
    value = member[field.name]
    if isinstance(field.dataType, StringType):
        return strict_json.as_text(value)
    if isinstance(field.dataType, TimestampNTZType):
        return utc_time(value)
    return (
        value
        if isinstance(field.dataType, _UNQUOTED_TYPES)
        else strict_json.as_type(value, field.dataType)
    )
