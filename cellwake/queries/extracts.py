"""Queries that reassemble, validate, load, convert and stream the fixed-width extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from cellwake.execution import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    union_all,
)
from cellwake.functions.names import quoted
from cellwake.operators import fixed_width
from cellwake.operators.layouts import Field, Layout, read_layouts
from cellwake.plans import extracts as jobs
from cellwake.plans.extract_rules import ExtractRule, audit_extracts, replicate_extract
from cellwake.queries.tables import read_table, stream_table
from cellwake.schemas import PACKAGE_KEY, RECORD_KEY
from cellwake.streaming import extracts as streams

# For unpivoted results (one row per field): maps each value column to its SQL type and the field kinds it holds.
_DECODED_VALUE_COLUMNS = {
    "int_value": ("BIGINT", {"INT", "BIGINT"}),
    "decimal_value": ("DECIMAL(38,6)", {"DECIMAL"}),
    "float_value": ("DOUBLE", {"DOUBLE"}),
    "date_value": ("DATE", {"DATE"}),
    "bytes_hex": ("STRING", {"BINARY"}),
    "text_value": ("STRING", {"STRING", "TIME"}),
}
_JSON_VALUE_COLUMNS = {
    "text_value": ("STRING", {"STRING"}),
    "exact_value": ("DECIMAL(38,6)", {"INT", "BIGINT", "DECIMAL"}),
    "float_value": ("DOUBLE", {"DOUBLE"}),
}

_POSTING_RULE = """{
    "namespace": "erp",
    "tables": {"tables": {"erp:POSTING": "ledger:posting"}},
    "columns": {"AMOUNT": "net_amount", "TOKEN": null},
    "conflicts": {"on_insert": "choose_bigger", "compared_column": "booked_on"}
}"""
_AUDIT_RULE = """{
    "operation_codes": {"insert": "I", "update": "U", "delete": "D"},
    "audit": {"operation": "dml_code", "identity": "audit_id", "load_date": "load_day", "load_time": "load_clock"}
}"""


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[Layout]]:
    return read_table(spark, data_dir, "extract_fragments"), read_layouts(
        read_table(spark, data_dir, "extract_fields")
    )


def _get_layout(layouts: list[Layout], extractor: str) -> Layout:
    return {layout.extractor: layout for layout in layouts}[extractor]


def _format_field_sql(struct: str, field: Field) -> str:
    field_ref = f"{struct}.{quoted(field.name)}"
    return f"hex({field_ref})" if field.kind == "BINARY" else field_ref


def _flatten_fields(struct: str, layout: Layout, prefix: str = "") -> list[str]:
    return [
        f"{_format_field_sql(struct, field)} AS {quoted(prefix + field.column + ('_hex' if field.kind == 'BINARY' else ''))}"
        for field in layout.data_fields
    ]


def _unpivot_fields(
    records: DataFrame,
    fields: list[Field],
    value_columns: dict[str, tuple[str, set[str]]],
) -> DataFrame:
    def build_values_sql(field: Field) -> str:
        return ", ".join(
            f"CAST({_format_field_sql('fields', field) if field.kind in kinds else 'NULL'} AS {data_type}) AS {column}"
            for column, (data_type, kinds) in value_columns.items()
        )

    structs_sql = ", ".join(f"struct({build_values_sql(field)})" for field in fields)
    exploded = records.selectExpr(
        *RECORD_KEY, f"posexplode(array({structs_sql})) AS (place, value)"
    )
    field_names = lit([field.name for field in fields])
    return exploded.select(
        *RECORD_KEY, field_names[col("place")].alias("field_name"), "value.*"
    )


def reassemble_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble records from their fragments and return each record's length, MD5 and completeness flag."""
    records = jobs.reassemble_records(
        *_read_inputs(spark, data_dir),
        create_scratch_dir(spark),
        create_scratch_dir(spark),
    )
    return records.selectExpr(
        *RECORD_KEY,
        "fragment_count",
        "complete",
        "length(payload) AS byte_length",
        "md5(payload) AS record_md5",
    )


REASSEMBLE_FRAGMENTS_SQL = """
    SELECT extractor, pointer, package_no, record_no, fragment_count, fragment_count = size AS complete,
           octet_length(payload)::INT AS byte_length, md5(payload) AS record_md5
    FROM (SELECT extractor, pointer, package_no, fragment_no // size AS record_no, size,
                 count(*)::INT AS fragment_count, unhex(string_agg(hex(payload), '' ORDER BY fragment_no)) AS payload
          FROM (SELECT DISTINCT * FROM extract_fragments)
          JOIN (SELECT extractor, ceil(sum(output_length) / 250)::BIGINT AS size FROM extract_fields GROUP BY ALL)
              USING (extractor)
          GROUP BY ALL)"""


def decode_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid records and return one row per field with its typed value."""
    fragments, layouts = _read_inputs(spark, data_dir)
    stores = jobs.load_records(fragments, layouts, create_scratch_dir(spark))
    return union_all(
        _unpivot_fields(
            stores[layout.extractor].sound(), layout.fields, _DECODED_VALUE_COLUMNS
        )
        for layout in layouts
    )


def validate_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid record with its validation error and the field that caused it."""
    invalid_records = jobs.validate_records(
        *_read_inputs(spark, data_dir), create_scratch_dir(spark)
    ).faults
    return invalid_records.select(*RECORD_KEY, "fault", "field_name")


def load_full_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each extractor's latest full extract and return the postings."""
    fragments, layouts = _read_inputs(spark, data_dir)
    stores = jobs.load_full_extracts(fragments, layouts, create_scratch_dir(spark))
    layout = _get_layout(layouts, "POSTING")
    postings = jobs.read_typed_table(stores[layout.extractor], layout).alias("posting")
    return postings.selectExpr(
        "package_no", "record_no", *_flatten_fields("posting", layout)
    )


def reload_extract_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all packages, reload the refetched ones, and count the stored and rejected records per package."""
    fragments, layouts = _read_inputs(spark, data_dir)
    root_dir = create_scratch_dir(spark)
    refetched, _ = run_concurrently(
        spark,
        lambda: materialize(fixed_width.find_refetched_packages(fragments)),
        lambda: jobs.load_records(fragments, layouts, root_dir),
    )
    stores = jobs.reload_packages(fragments, layouts, root_dir, refetched)
    return (
        union_all(
            store.records().select(*PACKAGE_KEY, "fault") for store in stores.values()
        )
        .groupBy(*PACKAGE_KEY)
        .agg(
            count_if(isnull("fault")).alias("stored_records"),
            count("fault").alias("rejected_records"),
        )
        .join(refetched.withColumn("reloaded", lit(True)), PACKAGE_KEY, "left")
        .selectExpr(
            *PACKAGE_KEY,
            "reloaded IS TRUE AS reloaded",
            "stored_records",
            "rejected_records",
        )
    )


def extract_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records as JSON lines and return one row per exported field."""
    fragments, layouts = _read_inputs(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    jobs.export_json(fragments, layouts, output_dir, create_scratch_dir(spark))
    return union_all(
        _unpivot_fields(
            jobs.read_exported_json(spark, output_dir, layout),
            fixed_width.json_fields(layout),
            _JSON_VALUE_COLUMNS,
        )
        for layout in layouts
    )


def extract_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each extractor's records as change events and return the inserts, updates and deletes of postings."""
    fragments, layouts = _read_inputs(spark, data_dir)
    changes = jobs.load_changes(fragments, layouts, create_scratch_dir(spark))[
        "POSTING"
    ].sound()
    return changes.selectExpr(
        "pointer",
        "package_no",
        "record_no",
        "change_type",
        "array_join(key_names, ',') AS key_names",
        *_flatten_fields("before_row", _get_layout(layouts, "POSTING"), "before_"),
        *_flatten_fields("after_row", _get_layout(layouts, "POSTING"), "after_"),
    )


def merge_extract_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each extractor's deltas into its latest full extract and return the current postings."""
    fragments, layouts = _read_inputs(spark, data_dir)
    postings = jobs.merge_deltas(fragments, layouts, create_scratch_dir(spark))[
        "POSTING"
    ].rows()
    return postings.alias("posting").selectExpr(
        *_flatten_fields("posting", _get_layout(layouts, "POSTING"))
    )


def check_extract_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that conflict with their table's state when applied, a sign that earlier records are missing."""
    return jobs.check_deltas(*_read_inputs(spark, data_dir))


def stream_delta_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and key of every change delivered to a subscriber to all extractors."""
    _, layouts = _read_inputs(spark, data_dir)
    fragments = stream_table(spark, data_dir, "extract_fragments")
    stores = streams.follow_deltas(
        fragments, layouts, create_scratch_dir(spark), subscriber="warehouse"
    )

    def read_changes(layout: Layout) -> DataFrame:
        key_exprs = [
            f"coalesce(string(image.{quoted(field.column)}), '')"
            for field in layout.key_fields
        ]
        changes = (
            stores[layout.extractor]
            .sound()
            .withColumn("image", coalesce("after_row", "before_row"))
        )
        return changes.selectExpr(
            *RECORD_KEY,
            "change_type",
            f"concat_ws('|', array({', '.join(key_exprs)})) AS key_text",
        )

    return union_all(map(read_changes, layouts))


def stream_extract_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the articles table from its delta queue and return the current rows."""
    static_fragments, layouts = _read_inputs(spark, data_dir)
    fragment_stream = stream_table(spark, data_dir, "extract_fragments")
    articles = streams.maintain_table(
        static_fragments,
        fragment_stream,
        _get_layout(layouts, "ARTICLE"),
        create_scratch_dir(spark),
    )
    return articles.rows().select(
        "article_id",
        "title",
        "remark",
        "price",
        "stock",
        "unit_cost",
        "_version.pointer",
    )


def replicate_extract_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge postings on their composite key, applying a conflicting insert only if its booking date is later."""
    fragments, layouts = _read_inputs(spark, data_dir)
    layout = _get_layout(layouts, "POSTING")
    rule = ExtractRule.from_json(_POSTING_RULE)
    return replicate_extract(
        fragments, layout, rule, create_scratch_dir(spark), create_scratch_dir(spark)
    )


def audit_extract_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each extractor's deltas with a load date of 1 April and return the audit history of the articles."""
    fragments, layouts = _read_inputs(spark, data_dir)
    rule = ExtractRule.from_json(_AUDIT_RULE)
    loaded_at = datetime(2025, 4, 1)
    audit_tables = audit_extracts(
        fragments,
        layouts,
        rule,
        loaded_at,
        create_scratch_dir(spark),
        create_scratch_dir(spark),
    )
    return audit_tables["ARTICLE"].read()
