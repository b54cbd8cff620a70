"""Reassemble log entries from shipped batches, flatten and aggregate them, and convert them to row changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by
from pyspark.sql.types import MapType

from cellwake.functions.names import split_full_name
from cellwake.schemas import (
    DELETE,
    DELETE_FAMILY,
    ENTRY_COLUMNS,
    ENTRY_KEY,
    PUT,
    TABLE_KEY,
    UPSERT,
)

_HEADER_BLOCK_SIZE = 128

_HEADERS_WITH_CELLS_SQL = """
    transform(headers, (header, n) -> struct(
        header,
        transform(array_repeat(0, int(greatest(least(header.cell_count, size(cells) - starts[n]), 0))),
                  (unused, pos) -> cells[int(starts[n]) + pos]) AS cells))"""

_CELL_BYTES_SQL = """
    aggregate(cells, 0L, (total, cell) -> total + octet_length(cell.row_key) + octet_length(cell.family)
                                                + octet_length(cell.qualifier) + octet_length(cell.value))"""


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by region and sequence number."""
    return entries.dropDuplicates(ENTRY_KEY)


def assemble_entries(batches: DataFrame) -> DataFrame:
    """Build one entry per header from up to ``cell_count`` consecutive cells of its batch, without a shuffle.

    A header's cell offset is the prefix sum of the preceding cell counts. It is computed first across blocks of headers
    and then within each block, because a running sum over one long array takes quadratic time.
    """
    blocks_sql = f"""transform(sequence(0, size(headers) - 1, {_HEADER_BLOCK_SIZE}), first -> transform(
        sequence(first, least(first + {_HEADER_BLOCK_SIZE}, size(headers)) - 1), n -> headers[n].cell_count))"""
    block_totals_sql = "transform(blocks, block -> aggregate(block, 0L, (total, cell_count) -> total + cell_count))"
    block_offsets_sql = _prefix_sums_sql(block_totals_sql, "0L")
    header_offsets_sql = _prefix_sums_sql("block", "start")
    return (
        batches.filter("size(headers) > 0")
        .selectExpr("*", f"{blocks_sql} AS blocks")
        .selectExpr(
            "*",
            f"flatten(zip_with(blocks, {block_offsets_sql}, (block, start) -> {header_offsets_sql})) AS starts",
        )
        .selectExpr(
            "batch_id",
            "sender_id",
            f"posexplode({_HEADERS_WITH_CELLS_SQL}) AS (header_no, entry)",
        )
        .selectExpr(
            "batch_id",
            "sender_id",
            "header_no",
            "entry.header.*",
            "false AS replay",
            "entry.cells",
        )
        .withColumns(split_full_name("full_name"))
        .select(
            "batch_id",
            "sender_id",
            "header_no",
            "full_name",
            "cell_count",
            *ENTRY_COLUMNS,
        )
    )


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per cell, with the entry's other columns and ``pos``, the cell's index in the entry.

    Scope-filtered entries have a ``kept_positions`` column; their cells retain their original, pre-filter index.
    """
    passthrough_columns = [
        name for name in entries.columns if name not in ("cells", "kept_positions")
    ]
    if "kept_positions" in entries.columns:
        explode_sql = "inline(arrays_zip(kept_positions, cells)) AS (pos, cell)"
    else:
        explode_sql = "posexplode(cells) AS (pos, cell)"
    return entries.selectExpr(*passthrough_columns, explode_sql).select(
        *passthrough_columns, "pos", "cell.*"
    )


def compute_entry_sizes(entries: DataFrame) -> DataFrame:
    """Compute cell counts and byte sizes per entry, which are much cheaper to shuffle than the cells themselves."""
    return entries.selectExpr(
        *ENTRY_KEY,
        *TABLE_KEY,
        "write_time",
        "size(cells) AS cell_count",
        f"size(filter(cells, cell -> cell.cell_type = '{PUT}')) AS put_count",
        f"{_CELL_BYTES_SQL} AS cell_bytes",
    )


def log_stats(entries: DataFrame) -> DataFrame:
    """Aggregate per table: deliveries including duplicates, and distinct entries with their cells, bytes and time range."""
    entry_sizes = compute_entry_sizes(entries)
    return (
        entry_sizes.groupBy(*entry_sizes.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("entry_count"),
            F.sum("cell_count").alias("cell_count"),
            F.sum("put_count").alias("put_count"),
            F.sum(col("cell_count") - col("put_count")).alias("marker_count"),
            F.sum("cell_bytes").alias("cell_bytes"),
            F.min("write_time").alias("first_write_time"),
            F.max("write_time").alias("last_write_time"),
        )
    )


def entries_to_changes(entries: DataFrame) -> DataFrame:
    """Convert entries to row changes whose before and after images map ``family.qualifier`` to a value.

    Cells of an entry with the same row key, change type and timestamp form one change, which keeps the last value of
    each column. Puts become upserts with an ``after_row``. Delete markers have a ``before_row``: family deletes become
    deletes, and other markers have a null change type. No group is larger than its entry, and all aggregations reuse
    the single shuffle on the entry key.
    """
    change_key = [*ENTRY_KEY, *TABLE_KEY, "row_key", "ts", "change_type"]
    return (
        flatten_entries(
            deduplicate_entries(entries.select(*ENTRY_KEY, *TABLE_KEY, "cells"))
        )
        .selectExpr(
            "*",
            f"CASE cell_type WHEN '{PUT}' THEN '{UPSERT}' WHEN '{DELETE_FAMILY}' THEN '{DELETE}' END AS change_type",
            "concat(family, '.', qualifier) AS name",
        )
        .groupBy(*change_key, "name")
        .agg(F.min("pos").alias("first_pos"), max_by("value", "pos").alias("value"))
        .groupBy(*change_key)
        .agg(
            F.min("first_pos").alias("first_pos"),
            expr(
                "map_from_entries(sort_array(collect_list(struct(name, value)))) AS image"
            ),
        )
        .selectExpr(
            *change_key,
            "first_pos",
            f"if(change_type = '{UPSERT}', NULL, image) AS before_row",
            f"if(change_type = '{UPSERT}', image, NULL) AS after_row",
        )
    )


def changes_to_cells(changes: DataFrame) -> DataFrame:
    """Convert upserts to Put cells. ``after_row`` is a map, or an array of (key, value) that may have duplicate keys.

    Keys are split into family and qualifier at the first dot. Keys without a dot, null values and other change types
    are skipped.
    """
    after_row_sql = (
        "map_entries(after_row)"
        if isinstance(changes.schema["after_row"].dataType, MapType)
        else "after_row"
    )
    passthrough_columns = [
        name
        for name in changes.columns
        if name not in ("change_type", "before_row", "after_row")
    ]
    return (
        changes.filter(col("change_type") == UPSERT)
        .selectExpr(
            *passthrough_columns, f"posexplode({after_row_sql}) AS (pos, column)"
        )
        .filter("contains(column.key, '.') AND column.value IS NOT NULL")
        .selectExpr(
            *passthrough_columns,
            "pos",
            "substring_index(column.key, '.', 1) AS family",
            "substring(column.key, instr(column.key, '.') + 1) AS qualifier",
            f"'{PUT}' AS cell_type",
            "binary(column.value) AS value",
        )
    )


def _prefix_sums_sql(array_sql: str, start_sql: str) -> str:
    """Build a SQL expression for the exclusive prefix sums of ``array_sql``, starting from ``start_sql``."""
    return f"""aggregate({array_sql}, array({start_sql}), (sums, number) -> array_append(sums, element_at(sums, -1) + number),
                         sums -> slice(sums, 1, size(sums) - 1))"""
