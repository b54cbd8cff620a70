"""Queries that write, read, audit and recover from binary log archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellwake.execution import create_scratch_dir
from cellwake.operators.changelog import flatten_entries
from cellwake.plans import archives as jobs
from cellwake.queries import views
from cellwake.queries.tables import MARCH_26_MILLIS, read_table, stream_table
from cellwake.schemas import TABLE_KEY
from cellwake.sources import archive
from cellwake.sources.cell_store import CellStore
from cellwake.streaming.rolling_archive import RingBufferSettings, archive_to_ring


def _read_archived_frames(
    spark: SparkSession, archive_dir: str, with_md5: bool = False
) -> DataFrame:
    frames = archive.scan_frames(
        archive.read_archive_files(spark, archive_dir),
        with_cells=False,
        with_md5=with_md5,
    )
    return archive.get_readable_entries(frames)


def archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log and return the file name, length and MD5 of each distinct entry's frame."""
    archive_dir = create_scratch_dir(spark)
    jobs.archive_log(read_table(spark, data_dir, "wal_entries"), archive_dir)
    frames = _read_archived_frames(spark, archive_dir, with_md5=True)
    return frames.select("region_name", "seq", "file_name", "frame_bytes", "frame_md5")


def read_entry_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every readable cell in the archive files."""
    entries = jobs.unpack_archive(
        spark, read_table(spark, data_dir, "wal_archives"), create_scratch_dir(spark)
    ).entries
    return flatten_entries(entries).selectExpr(
        "file_name", "frame_no", "pos", *views.ENTRY_VIEW, *views.LOGGED_CELL_VIEW
    )


def archive_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents of each archive file and report whether it is corrupt."""
    return jobs.audit_archive(spark, read_table(spark, data_dir, "wal_archives"))


def recover_to_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the tables as of 26 March from the cell snapshot and the archived log."""
    target = CellStore(spark, create_scratch_dir(spark))
    snapshot = read_table(spark, data_dir, "source_cells")
    archive_files = read_table(spark, data_dir, "wal_archives")
    jobs.recover_tables(snapshot, archive_files, MARCH_26_MILLIS, target)
    return views.current_view(target.cells())


def stream_rolling_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a ring buffer of 512 files of 512 KiB each and return the retained entries.

    Every row also includes the count and write-time range of the older entries that were evicted.
    """
    archive_dir = create_scratch_dir(spark)
    settings = RingBufferSettings(file_count=512, file_bytes=512 << 10)
    eviction_stats = archive_to_ring(
        stream_table(spark, data_dir, "wal_entries"),
        archive_dir,
        create_scratch_dir(spark),
        settings,
    )
    eviction_columns = [
        lit(value).cast("long").alias(f"evicted_{name}")
        for name, value in eviction_stats._asdict().items()
    ]
    return _read_archived_frames(spark, archive_dir).select(
        "file_name",
        "frame_no",
        *TABLE_KEY,
        "region_name",
        "seq",
        "write_time",
        "cell_count",
        "frame_bytes",
        *eviction_columns,
    )
