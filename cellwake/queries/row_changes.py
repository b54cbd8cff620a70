"""Queries that transform, audit and trace the change feed of the goods table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellwake.execution import create_scratch_dir
from cellwake.operators import key_history
from cellwake.operators.routing import Scope
from cellwake.operators.row_changes import (
    AddedColumn,
    TableMapping,
    deduplicate_changes,
)
from cellwake.plans import keyed_tables as jobs
from cellwake.plans.rules import Rule
from cellwake.queries.tables import create_scratch_table, read_table
from cellwake.schemas import DELETE, INSERT, TABLE_KEY, UPDATE

_KEY_COLUMN = "goods_id"

VALID_CHANGES_SQL = """
    SELECT DISTINCT *, change_type = 'UPDATE' AND before_id <> after_id AS moves FROM goods_changes
    WHERE change_type IN ('INSERT', 'INSERTONDUP') AND after_id IS NOT NULL AND after_row IS NOT NULL
       OR change_type = 'UPDATE' AND before_id IS NOT NULL AND after_id IS NOT NULL AND after_row IS NOT NULL
       OR change_type = 'DELETE' AND before_id IS NOT NULL"""


def map_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's source and target table after applying exclusions and table and namespace mappings."""
    mapping = TableMapping(
        exclude=["lab:trial"],
        tables={
            "north:goods_old": "north:goods",
            "south:seasonal": "hub:seasonal_goods",
        },
        namespaces={"north": "hub", "south": "north"},
    )
    changes = read_table(spark, data_dir, "goods_changes")
    mapped = jobs.transform_changes(
        changes, Rule(_KEY_COLUMN, tables=mapping), create_scratch_dir(spark)
    )
    return mapped.select("seq", "source_namespace", "source_table", *TABLE_KEY)


MAP_TABLES_SQL = """
    SELECT seq, source_namespace, source_table,
           CASE WHEN name = 'north:goods_old' THEN 'north' WHEN name = 'south:seasonal' THEN 'hub'
                WHEN source_namespace = 'north' THEN 'hub' WHEN source_namespace = 'south' THEN 'north'
                ELSE source_namespace END AS namespace,
           CASE name WHEN 'north:goods_old' THEN 'goods' WHEN 'south:seasonal' THEN 'seasonal_goods'
                ELSE source_table END AS table_name
    FROM (SELECT DISTINCT seq, namespace AS source_namespace, table_name AS source_table,
                 namespace || ':' || table_name AS name FROM goods_changes)
    WHERE name <> 'lab:trial'"""


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after images of each change, with two columns renamed and two dropped."""
    rule = Rule(
        _KEY_COLUMN,
        columns={
            "title": "label",
            "unit_cost": "cost",
            "contact": None,
            "listed_at": None,
        },
    )
    mapped = deduplicate_changes(
        rule.transform(read_table(spark, data_dir, "goods_changes"))
    )
    field_names = mapped.schema["after_row"].dataType.names
    return mapped.selectExpr(
        "seq",
        "change_type",
        "before_id",
        "after_id",
        "before_row IS NOT NULL AS has_before",
        "after_row IS NOT NULL AS has_after",
        *[
            f"{image}_row.{name} AS {image}_{name}"
            for image in ("before", "after")
            for name in field_names
        ],
    )


MAP_COLUMNS_SQL = """
    SELECT DISTINCT seq, change_type, before_id, after_id,
           before_row IS NOT NULL AS has_before, after_row IS NOT NULL AS has_after,
           before_row.title AS before_label, before_row.price AS before_price, before_row.stock AS before_stock,
           before_row.unit_cost AS before_cost, before_row.organic AS before_organic,
           after_row.title AS after_label, after_row.price AS after_price, after_row.stock AS after_stock,
           after_row.unit_cost AS after_cost, after_row.organic AS after_organic
    FROM goods_changes"""


def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each change's origin, the stock value of north:goods inserts and updates, and the date of south deletes."""
    north_goods = Scope(tables=["north:goods"])
    south = Scope(namespaces=["south"])
    added_columns = [
        AddedColumn("origin", "string", "concat(namespace, ':', table_name)"),
        AddedColumn(
            "stock_value",
            "double",
            "after_row.price * after_row.stock",
            north_goods,
            [INSERT, UPDATE],
        ),
        AddedColumn(
            "deleted_on",
            "date",
            "timestampadd(MILLISECOND, ts, TIMESTAMP_NTZ'1970-01-01')",
            south,
            [DELETE],
        ),
    ]
    changes = read_table(spark, data_dir, "goods_changes")
    enriched = jobs.transform_changes(
        changes,
        Rule(_KEY_COLUMN, added_columns=added_columns),
        create_scratch_dir(spark),
    )
    return enriched.select(
        "seq", *TABLE_KEY, "change_type", *[column.name for column in added_columns]
    )


ADD_COLUMNS_SQL = """
    SELECT DISTINCT seq, namespace, table_name, change_type, namespace || ':' || table_name AS origin,
           CASE WHEN origin = 'north:goods' AND change_type IN ('INSERT', 'UPDATE')
                THEN after_row.price * after_row.stock END AS stock_value,
           CASE WHEN namespace = 'south' AND change_type = 'DELETE' THEN epoch_ms(ts)::DATE END AS deleted_on
    FROM goods_changes"""


def track_dml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit history of the goods table after a load on 1 April."""
    audit_table = create_scratch_table(spark)
    changes = read_table(spark, data_dir, "goods_changes")
    jobs.track_changes(
        changes,
        _KEY_COLUMN,
        datetime(2025, 4, 1),
        audit_table,
        create_scratch_dir(spark),
    )
    history = audit_table.read()
    leading_columns = ["seq", "op_code", _KEY_COLUMN, f"old_{_KEY_COLUMN}"]
    return history.select(*leading_columns, *history.drop(*leading_columns).columns)


TRACK_DML_SQL = f"""
    SELECT seq, CASE WHEN moves THEN 'UPK' ELSE change_type[1] END AS op_code,
           CASE WHEN change_type = 'DELETE' THEN before_id ELSE after_id END AS goods_id,
           CASE WHEN moves THEN before_id END AS old_goods_id,
           epoch_ms(ts) AS changed_at, TIMESTAMP '2025-04-01' AS loaded_at,
           unnest(CASE WHEN change_type = 'DELETE' THEN before_row ELSE after_row END)
    FROM ({VALID_CHANGES_SQL})"""


def trace_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each primary key update in the goods table to the row's final ID."""
    return key_history.trace_key_changes(read_table(spark, data_dir, "goods_changes"))


TRACE_KEY_CHANGES_SQL = f"""
    WITH RECURSIVE departures AS (FROM ({VALID_CHANGES_SQL}) WHERE moves OR change_type = 'DELETE'),
    links AS (
        SELECT move.seq AS link_seq, next.seq AS next_seq, next.after_id AS next_id, NOT next.moves AS deletes
        FROM departures move JOIN departures next ON move.after_id = next.before_id AND move.seq < next.seq
        WHERE move.moves QUALIFY next.seq = min(next.seq) OVER (PARTITION BY move.seq)),
    paths AS (
        SELECT seq, before_id, after_id AS final_id, 1::BIGINT AS hops, false AS deleted, seq AS end_seq
        FROM departures WHERE moves
        UNION ALL
        SELECT seq, before_id, CASE WHEN deletes THEN final_id ELSE next_id END,
               hops + (NOT deletes)::INT, deletes, next_seq
        FROM paths JOIN links ON link_seq = end_seq)
    FROM paths QUALIFY end_seq = max(end_seq) OVER (PARTITION BY seq)"""
