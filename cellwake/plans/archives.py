"""Jobs that archive a change log, read it back and recover tables from it."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from cellwake.execution import materialize
from cellwake.operators.changelog import deduplicate_entries, flatten_entries
from cellwake.schemas import CELL_COLUMNS, ENTRY_KEY
from cellwake.sources import archive, files, outputs
from cellwake.sources.cell_store import CellStore

_RUN_TIME_RANGE_PATTERN = r"^log_(-?\d+)_(-?\d+)_"


class ArchiveReadResult(NamedTuple):
    """The readable entries and the corrupt files of an archive."""

    entries: DataFrame
    damaged: DataFrame


def archive_log(entries: DataFrame, folder: str, max_file_bytes: int = 64 << 20) -> int:
    """Append entries that are not yet archived and return the number written.

    Existing files are immutable, so an interrupted run can be completed by rerunning it. File names encode the write
    time range of their run, and only files whose range overlaps the input are scanned for duplicates.
    """
    spark = entries.sparkSession
    files.make_folder(spark, folder)
    min_time, max_time = entries.agg(F.min("write_time"), F.max("write_time")).first()
    if min_time is None:
        return 0
    new_entries = deduplicate_entries(entries)
    if not files.is_empty(spark, folder):
        start, end = (
            regexp_extract("file_name", _RUN_TIME_RANGE_PATTERN, group).try_cast("long")
            for group in (1, 2)
        )
        candidate_files = archive.read_archive_files(spark, folder).filter(
            start.isNull() | ((start <= max_time) & (end >= min_time))
        )
        archived = archive.get_readable_entries(
            archive.scan_frames(candidate_files, with_cells=False)
        )
        new_entries = new_entries.join(archived, ENTRY_KEY, "left_anti")
    prefix = f"log_{min_time}_{max_time}_{uuid.uuid4().hex[:12]}"
    return archive.write_rolling_files(
        archive.to_frames(new_entries), folder, prefix, max_file_bytes
    )


def unpack_archive(
    spark: SparkSession, source: str | DataFrame, output: str
) -> ArchiveReadResult:
    """Decode an archive (a folder, or rows of file name and bytes) to Parquet. Corrupt files do not fail the job."""
    scanned = outputs.write(
        archive.scan_frames(_resolve_archive_files(spark, source)), output
    )
    return ArchiveReadResult(
        archive.get_readable_entries(scanned), archive.get_corrupt_files(scanned)
    )


def audit_archive(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Return the entry count, cell count, time range and corruption status of each archive file."""
    archive_files = (
        archive.with_empty_files(_resolve_archive_files(spark, source))
        if isinstance(source, str)
        else source
    )
    return archive.compute_file_stats(
        archive.scan_frames(archive_files, with_cells=False)
    )


def recover_tables(
    snapshot: DataFrame, source: str | DataFrame, moment: int, target: CellStore
) -> DataFrame:
    """Overwrite all of ``target`` with a snapshot's cells plus the archived entries written up to ``moment``.

    Returns the corrupt archive files, whose unreadable tails may have contained entries from before the recovery point.
    """
    scanned = materialize(
        archive.scan_frames(_resolve_archive_files(target.spark, source), until=moment)
    )
    log_cells = flatten_entries(archive.get_readable_entries(scanned))
    target.replace_tables(
        target.tables(),
        snapshot.select(*CELL_COLUMNS).unionByName(log_cells.select(*CELL_COLUMNS)),
    )
    return archive.get_corrupt_files(scanned)


def _resolve_archive_files(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return (
        archive.read_archive_files(spark, source) if isinstance(source, str) else source
    )
