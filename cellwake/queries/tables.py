"""Schemas and readers for the tables in a data directory, and helpers that prepare them as job inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellwake import schemas
from cellwake.execution import create_scratch_dir
from cellwake.sources import files, text
from cellwake.sources.cell_store import CellStore
from cellwake.sources.stored_table import StoredTable

GOODS_VALUE_FIELDS = (
    "title STRING, price DOUBLE, stock BIGINT, unit_cost DECIMAL(15,2), organic BOOLEAN, contact STRING, "
    "listed_at TIMESTAMP_NTZ"
)

SCHEMAS = {
    "source_cells": schemas.CELLS_SCHEMA,
    "replica_cells": schemas.CELLS_SCHEMA,
    "column_families": schemas.FAMILIES_SCHEMA,
    "wal_entries": schemas.ENTRIES_SCHEMA,
    "wal_batches": schemas.BATCHES_SCHEMA,
    "wal_archives": schemas.ARCHIVE_FILES_SCHEMA,
    "topic_records": schemas.TOPIC_RECORDS_SCHEMA,
    "extract_fields": schemas.LAYOUT_FIELDS_SCHEMA,
    "extract_fragments": schemas.FRAGMENTS_SCHEMA,
    "landed_lines": schemas.LANDED_LINES_SCHEMA,
    "entry_documents": "file_name STRING, line_no BIGINT, line STRING",
    "goods": f"goods_id BIGINT, {GOODS_VALUE_FIELDS}",
    "goods_changes": schemas.row_changes_schema("BIGINT", GOODS_VALUE_FIELDS),
    "documents": "doc_id BIGINT, text STRING",
}

# Midnight UTC on three dates in March 2025, in epoch milliseconds. The stored cells were read on 21 March.
MARCH_17_MILLIS = 1742169600000
MARCH_21_MILLIS = 1742515200000
MARCH_26_MILLIS = 1742947200000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return files.stream_parquet(
        spark, files.join(data_dir, f"{name}.parquet"), SCHEMAS[name]
    )


def landed_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Return the ``file_name``, ``line_no`` and ``line`` of every line in a landing folder."""
    return (
        read_table(spark, data_dir, "landed_lines")
        .filter(col("folder") == folder)
        .drop("folder")
    )


def write_landing_folder(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write a landing folder's lines unchanged to text files in a scratch directory and return its path."""
    path = create_scratch_dir(spark)
    text.write_lines(landed_lines(spark, data_dir, folder), path)
    return path


def create_cell_store(cells: DataFrame, root: str | None = None) -> CellStore:
    """Create a cell store populated with the given cells."""
    store = CellStore(
        cells.sparkSession, root or create_scratch_dir(cells.sparkSession)
    )
    store.append(cells)
    return store


def create_scratch_table(spark: SparkSession) -> StoredTable:
    return StoredTable(spark, create_scratch_dir(spark))


def generate_table_name(prefix: str) -> str:
    """Generate a unique table name to avoid collisions in a shared database."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
