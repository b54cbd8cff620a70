"""Layout-driven decoding of fixed-width extracts from fetched fragments into typed rows, row changes and JSON.

A record is UTF-8 text that arrives split into fragments. Each field takes a fixed number of UTF-16 code units, is
trimmed of U+0000 to U+0020 and is null if blank. An invalid record gets the first ``fault`` code that applies:

============  =========================================================
fragments     some of its fragments are missing
encoding      it isn't valid UTF-8
short         it ends before its last field does
split         a surrogate pair spans the end of ``field_name``
value         the text of ``field_name`` is invalid for its type
mode          its change mode isn't C, U or D
keyless       a key field is blank (only where a key is required)
============  =========================================================
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cellwake.execution import evaluated_once
from cellwake.functions.names import TableName, lookup_by_key, quoted
from cellwake.functions.text import trim_sql
from cellwake.operators.layouts import CHANGE_MODE_FIELD, Field, Layout
from cellwake.operators.ordering import add_row_number
from cellwake.schemas import DELETE, INSERT, PACKAGE_KEY, RECORD_KEY, TABLE_KEY, UPDATE

# Only these type codes are serialized as JSON numbers. All other types are serialized as strings.
_JSON_NUMBER_CODES = ("INT4", "INT8", "DEC", "FLTP")

_CHANGE_TYPE_SQL = f"map('C', '{INSERT}', 'U', '{UPDATE}', 'D', '{DELETE}')[fields.{CHANGE_MODE_FIELD}]"


def reassemble(fragments: DataFrame, layouts: Iterable[Layout]) -> DataFrame:
    """Return one row per record with its ordered ``pieces`` (null where missing), ``payload`` and ``complete`` flag.

    Each fragment position has its own aggregate expression, so partial aggregation deduplicates before the shuffle.
    """
    sizes = {layout.extractor: layout.fragments_per_record for layout in layouts}
    slot_aggs = [
        f"max(if(fragment_no % size = {slot}, payload, NULL))"
        for slot in range(max(sizes.values(), default=1))
    ]
    return (
        fragments.filter(col("extractor").isin(list(sizes)))
        .withColumn("size", lookup_by_key(sizes, col("extractor")).cast("int"))
        .groupBy(
            expr("fragment_no div size AS record_no"), *reversed(PACKAGE_KEY), "size"
        )
        .agg(expr(f"slice(array({', '.join(slot_aggs)}), 1, size) AS pieces"))
        .selectExpr(
            *RECORD_KEY,
            "pieces",
            "size(array_compact(pieces)) AS fragment_count",
            "fragment_count = size(pieces) AS complete",
            "binary(array_join(CAST(pieces AS ARRAY<STRING>), '')) AS payload",
        )
    )


def split_into_fragments(records: DataFrame) -> DataFrame:
    """Explode records back into fragments, so incomplete records can be reassembled once the rest arrive."""
    return (
        records.selectExpr(
            *RECORD_KEY, "size(pieces) AS size", "posexplode(pieces) AS (slot, payload)"
        )
        .filter("payload IS NOT NULL")
        .selectExpr(*PACKAGE_KEY, "record_no * size + slot AS fragment_no", "payload")
    )


def without_layout(fragments: DataFrame, layouts: Iterable[Layout]) -> DataFrame:
    """Return the fragments that can't be reassembled because their extractor has no layout."""
    return fragments.filter(
        ~col("extractor").isin([layout.extractor for layout in layouts])
    )


def find_refetched_packages(fragments: DataFrame) -> DataFrame:
    """Return the packages that contain duplicate fragments."""
    return (
        fragments.groupBy(*PACKAGE_KEY, "fragment_no")
        .count()
        .filter("count > 1")
        .select(*PACKAGE_KEY)
        .distinct()
    )


def decode(
    fragments: DataFrame, layout: Layout, require_key: bool = False
) -> DataFrame:
    """Reassemble and decode the records of one extractor.

    Valid records have ``fields``, a struct of typed values. Invalid ones have ``fault``, ``field_name`` and ``pieces``.
    """
    record_checks = {
        "mode": f"(fields.{CHANGE_MODE_FIELD} IN ('C', 'U', 'D')) IS NOT TRUE"
    }
    if require_key:
        if not layout.key_fields:
            raise ValueError(f"the layout of {layout.extractor} has no key field")
        record_checks["keyless"] = " OR ".join(
            f"{_field_value_sql(field)} IS NULL" for field in layout.key_fields
        )
    field_checks = [
        field.broken_sql(f"texts[{i}]", _field_value_sql(field))
        for i, field in enumerate(layout.fields)
    ]
    return _parse_fields(
        reassemble(fragments, [layout]), layout.fields, field_checks, record_checks
    )


def to_json(fragments: DataFrame, layout: Layout) -> DataFrame:
    """Decode one extractor's records to ``json``, an object of all fields plus ``_record``, or set their ``fault``.

    Validation is looser than for typed rows: most types stay unvalidated strings, blank text becomes the empty string
    and the change mode isn't checked. A blank numeric field is invalid, though.
    """
    fields = json_fields(layout)
    field_checks = [
        f"{_field_value_sql(field)} IS NULL" if field.is_number else "false"
        for field in fields
    ]
    members = [
        f"coalesce({_field_value_sql(field)}, {field.placeholder_sql}) AS {quoted(field.name)}"
        for field in fields
    ]
    json_sql = f"to_json(struct(struct({', '.join(RECORD_KEY)}) AS _record, {', '.join(members)}))"
    parsed = _parse_fields(reassemble(fragments, [layout]), fields, field_checks, {})
    return parsed.withColumn("json", expr(f"if(fault IS NULL, {json_sql}, NULL)")).drop(
        "fields"
    )


def json_fields(layout: Layout) -> list[Field]:
    """Return the layout's fields with the types used for JSON output."""
    return [
        (
            field
            if field.type_code.upper() in _JSON_NUMBER_CODES
            else replace(field, type_code="CHAR")
        )
        for field in layout.fields
    ]


def typed_columns_sql(layout: Layout) -> list[str]:
    """Return SQL expressions for an extractor's table columns: all non-control fields, with lowercase names."""
    return [
        f"{_field_value_sql(field)} AS {quoted(field.column)}"
        for field in layout.data_fields
    ]


def to_changes(decoded: DataFrame, layout: Layout) -> DataFrame:
    """Replace ``fields`` with ``change_type``, ``key_names``, ``before_row`` and ``after_row``.

    Extracts don't include an updated row's previous values, so the before image of an update is a placeholder: it
    keeps the key and uses zero for other numbers, the empty string for text, and null for the rest.
    """
    image_sql = f"struct({', '.join(typed_columns_sql(layout))})"
    placeholders = [
        column if field.is_key else f"{field.placeholder_sql} AS {quoted(field.column)}"
        for field, column in zip(layout.data_fields, typed_columns_sql(layout))
    ]
    return (
        decoded.withColumns(
            {
                "change_type": expr(_CHANGE_TYPE_SQL),
                "key_names": lit([field.name for field in layout.key_fields]).cast(
                    "array<string>"
                ),
            }
        )
        .selectExpr(
            "*",
            f"""CASE change_type WHEN '{DELETE}' THEN {image_sql}
                                 WHEN '{UPDATE}' THEN struct({', '.join(placeholders)}) END AS before_row""",
            f"if(change_type <> '{DELETE}', {image_sql}, NULL) AS after_row",
        )
        .drop("fields")
    )


def to_row_changes(
    valid_records: DataFrame, layout: Layout, namespace: str, after_seq: int = 0
) -> DataFrame:
    """Convert valid records to standard row changes for rules, merges and audits, each with its source ``record``.

    The table is named after the extractor, and its key is a struct of the key fields. ``seq`` starts at
    ``after_seq + 1`` and follows extract order. Records have no change timestamp, so ``ts`` is null.
    """
    if not layout.key_fields:
        raise ValueError(f"the layout of {layout.extractor} has no key field")

    def project_sql(image: str, is_key: bool) -> str:
        fields = (
            f"{image}.{quoted(field.column)}"
            for field in layout.data_fields
            if field.is_key == is_key
        )
        return f"nvl2({image}, struct({', '.join(fields)}), NULL)"

    with_table_name = to_changes(valid_records, layout).withColumns(
        TableName(namespace, layout.extractor).columns()
    )
    changes = with_table_name.selectExpr(
        *TABLE_KEY,
        "bigint(NULL) AS ts",
        "change_type",
        "key_names",
        *(
            f"{project_sql(f'{side}_row', is_key=True)} AS {side}_id"
            for side in ("before", "after")
        ),
        *(
            f"{project_sql(f'{side}_row', is_key=False)} AS {side}_row"
            for side in ("before", "after")
        ),
        f"struct({', '.join(RECORD_KEY)}) AS record",
    )
    # Numbering last also materializes the row images, which would otherwise be inlined into every field a rule maps.
    numbered = add_row_number(
        changes, [], [f"record.{name}" for name in RECORD_KEY], "place"
    )
    return numbered.selectExpr(f"place + {after_seq} AS seq", *changes.columns)


def to_upserts(valid_records: DataFrame, layout: Layout) -> DataFrame:
    """Convert valid records to ``UpsertTable`` input, using each record's extract position as its version."""
    return valid_records.selectExpr(
        *typed_columns_sql(layout),
        "struct(pointer, package_no, record_no) AS _version",
        f"fields.{CHANGE_MODE_FIELD} = 'D' AS _deleted",
    )


def to_history(valid_records: DataFrame, layout: Layout) -> DataFrame:
    """Convert valid records to ``merge.find_conflicts`` input, using each record's extract position as ``seq``."""
    return valid_records.selectExpr(
        f"struct({', '.join(map(_field_value_sql, layout.key_fields))}) AS id",
        f"struct({', '.join(RECORD_KEY)}) AS seq",
        f"{_CHANGE_TYPE_SQL} AS action",
    )


def _parse_fields(
    records: DataFrame,
    fields: Sequence[Field],
    field_checks: list[str],
    checks: dict[str, str],
) -> DataFrame:
    """Extract, cast and validate the fields of each record.

    ``field_checks`` has one failure condition per field, and ``checks`` maps fault codes to record-level failure
    conditions. Both are SQL over the ``texts`` array and the ``fields`` struct.

    Every UTF-16 code unit takes two bytes, so each field is a fixed byte range. A field splits a character if its last
    code unit is a high surrogate. Per-field expressions run inside lambdas: as plain columns, codegen would put them
    in a single method too large for the JVM to compile.
    """
    ends = list(accumulate(2 * field.width for field in fields))
    spans = ", ".join(
        f"struct({end - 2 * field.width} AS skip, {end} AS last)"
        for field, end in zip(fields, ends)
    )
    is_split = "span.last > span.skip AND substring(units, span.last - 1, 1) IN (X'D8', X'D9', X'DA', X'DB')"
    text_sql = trim_sql(
        "decode(substring(units, span.skip + 1, span.last - span.skip), 'UTF-16BE')"
    )
    values = ", ".join(
        f"{field.value_sql(f'texts[{i}]')} AS {quoted(field.name)}"
        for i, field in enumerate(fields)
    )
    field_cases = " ".join(
        f"WHEN {condition} THEN {i}" for i, condition in enumerate(field_checks)
    )
    record_cases = " ".join(
        f"WHEN {condition} THEN '{fault}'" for fault, condition in checks.items()
    )
    parsed = (
        records.withColumn("names", lit([field.name for field in fields]))
        .selectExpr(
            "*", "encode(try_validate_utf8(string(payload)), 'UTF-16BE') AS units"
        )
        .selectExpr(
            "*",
            f"int(array_position(transform(array({spans}), span -> {is_split}), true)) - 1 AS cut_field",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN NOT complete THEN 'fragments' WHEN units IS NULL THEN 'encoding'
                     WHEN length(units) < {ends[-1]} THEN 'short' WHEN cut_field >= 0 THEN 'split' END AS unreadable""",
        )
        .selectExpr(
            "*",
            f"if(unreadable IS NULL, transform(array({spans}), span -> {text_sql}), NULL) AS texts",
        )
        .selectExpr(
            "*", f"transform(array(texts), texts -> struct({values}))[0] AS fields"
        )
        .selectExpr("*", f"CASE {field_cases} END AS broken_field")
        .selectExpr(
            "*",
            f"coalesce(unreadable, CASE WHEN broken_field >= 0 THEN 'value' {record_cases} END) AS fault",
        )
        .selectExpr(
            *RECORD_KEY,
            "fault",
            "get(names, CASE fault WHEN 'split' THEN cut_field WHEN 'value' THEN broken_field END) AS field_name",
            "if(fault IS NOT NULL, pieces, NULL) AS pieces",
            "if(fault IS NULL, fields, NULL) AS fields",
        )
    )
    return evaluated_once(parsed)


def _field_value_sql(field: Field) -> str:
    return f"fields.{quoted(field.name)}"
