"""Read and write change log archives: folders of binary files in the frame format defined by ``functions.frames``.

Spark has no writer for raw binary files, so tasks write them through Arrow's file systems. A file appears under its
final name only when it is complete, and a retried task produces the same files again.
"""

from __future__ import annotations

import hashlib
import math
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cellwake.execution import create_literal_df, repartition_small_input
from cellwake.functions import frames
from cellwake.functions.frames import read_frames, write_frame
from cellwake.functions.names import full_name, split_full_name
from cellwake.schemas import (
    ARCHIVE_FILES_SCHEMA,
    ARCHIVED_ENTRY_SCHEMA,
    ENTRY_COLUMNS,
    ENTRY_KEY,
)
from cellwake.sources import files

# Pickle the task code by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(frames)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG_SORT_COLUMNS = ["write_time", *ENTRY_KEY]

_SCAN_SCHEMA = (
    f"file_name STRING, frame_no BIGINT, frame_bytes INT, frame_md5 STRING, entry STRUCT<{ARCHIVED_ENTRY_SCHEMA}>, "
    "cell_count INT, unread_bytes BIGINT"
)
_FRAME_SCHEMA = "write_time BIGINT, seq BIGINT, region_name STRING, frame BINARY"
_WRITE_RESULT_SCHEMA = "file_name STRING, file_bytes BIGINT, new_entries BIGINT"
_BYTES_PER_ARROW_BATCH = 4 << 20
# Index of the write time in an entry tuple.
_WRITE_TIME_INDEX = 3


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``file_bytes`` of every non-empty file in a folder."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr(files.FILE_NAME, "content AS file_bytes")
    )


def with_empty_files(archive_files_df: DataFrame) -> DataFrame:
    """Add a zero-byte row for each input file so that empty files, which Spark skips, still appear in file stats."""
    placeholder_rows = [
        (unquote(uri.rpartition("/")[2]), b"") for uri in archive_files_df.inputFiles()
    ]
    return archive_files_df.unionByName(
        create_literal_df(
            archive_files_df.sparkSession, placeholder_rows, ARCHIVE_FILES_SCHEMA
        )
    )


def scan_frames(
    archive_files_df: DataFrame,
    with_cells: bool = True,
    with_md5: bool = False,
    until: float = math.inf,
) -> DataFrame:
    """Return one row per readable frame written at or before ``until``, plus an ``unread_bytes`` trailer row per file.

    Reading a file stops at its first corrupt frame. Cells are always validated, but only returned if ``with_cells`` is
    set. Pass the result to ``get_readable_entries`` or ``compute_file_stats``.
    """
    row_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                data, start = content.as_py(), 0
                for frame_no, (end, entry) in enumerate(read_frames(data)):
                    *header, cells = entry
                    if header[_WRITE_TIME_INDEX] <= until:
                        digest = (
                            hashlib.md5(data[start:end]).hexdigest()
                            if with_md5
                            else None
                        )
                        output_entry = entry if with_cells else (*header, None)
                        rows.append(
                            (
                                file_name,
                                frame_no,
                                end - start,
                                digest,
                                output_entry,
                                len(cells),
                                None,
                            )
                        )
                        buffered_bytes += end - start
                    start = end
                    if buffered_bytes > _BYTES_PER_ARROW_BATCH:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
                rows.append(
                    (file_name, None, None, None, None, None, len(data) - start)
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return repartition_small_input(
        archive_files_df.select("file_name", "file_bytes")
    ).mapInArrow(scan_partition, _SCAN_SCHEMA)


def get_readable_entries(scan_df: DataFrame) -> DataFrame:
    """Return the scanned entries with their file name and frame metadata (number, length and optional MD5)."""
    frame_columns = ["file_name", "frame_no", "frame_bytes", "frame_md5", "cell_count"]
    entries_df = scan_df.where("frame_no IS NOT NULL").select(*frame_columns, "entry.*")
    return entries_df.withColumns(split_full_name("full_name")).select(
        *frame_columns, *ENTRY_COLUMNS
    )


def get_corrupt_files(scan_df: DataFrame) -> DataFrame:
    """Return the scanned files that have trailing bytes after their last readable frame."""
    return scan_df.where("unread_bytes > 0").select("file_name", "unread_bytes")


def compute_file_stats(scan_df: DataFrame) -> DataFrame:
    """Compute the entry count, cell count, write time range and corruption status of each scanned file."""
    return scan_df.groupBy("file_name").agg(
        F.count("frame_no").alias("entry_count"),
        expr("coalesce(sum(cell_count), 0) AS cell_count"),
        F.min("entry.write_time").alias("first_write_time"),
        F.max("entry.write_time").alias("last_write_time"),
        F.max("unread_bytes").alias("unread_bytes"),
        (F.max("unread_bytes") > 0).alias("damaged"),
    )


def to_frames(entries_df: DataFrame) -> DataFrame:
    """Encode each entry as a binary ``frame`` column, returned alongside ``LOG_SORT_COLUMNS``."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *header_columns, cell_lists = batch["entry"].flatten()
            all_cells = zip(
                *(column.to_pylist() for column in cell_lists.flatten().flatten())
            )
            cells_per_entry = (
                list(islice(all_cells, count))
                for count in cell_lists.value_lengths().to_pylist()
            )
            encoded_frames = map(
                write_frame,
                zip(
                    *(column.to_pylist() for column in header_columns), cells_per_entry
                ),
            )
            yield batch.drop_columns("entry").append_column(
                "frame", pa.array(encoded_frames, pa.binary())
            )

    entry_struct = struct(*StructType.fromDDL(ARCHIVED_ENTRY_SCHEMA).names).alias(
        "entry"
    )
    return (
        entries_df.withColumn("full_name", full_name())
        .select(*LOG_SORT_COLUMNS, entry_struct)
        .mapInArrow(encode_partition, _FRAME_SCHEMA)
    )


def write_rolling_files(
    frames_df: DataFrame, folder: str, prefix: str, max_file_bytes: int
) -> int:
    """Write frames to new files in a folder, rolling over at ``max_file_bytes``, and return the number of frames.

    A file exceeds the limit only if it holds a single oversized frame. Each task writes its own sequence of files, so
    the input must be partitioned deterministically for retries to be safe.
    """
    output_uri = _prepare_output_folder(frames_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def assign_file_names() -> Iterator[tuple[str, bytes]]:
            partition_id = TaskContext.get().partitionId()
            file_index = 0
            file_size = 0
            for batch in batches:
                for frame in batch["frame"].to_pylist():
                    if file_size and file_size + len(frame) > max_file_bytes:
                        file_index, file_size = file_index + 1, 0
                    file_size += len(frame)
                    yield f"{prefix}_{partition_id:06d}_{file_index:05d}.dat", frame

        return _write_files(output_uri, assign_file_names(), {})

    results_df = (
        frames_df.sortWithinPartitions(*LOG_SORT_COLUMNS)
        .select("frame")
        .mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
    )
    return results_df.agg(F.sum("new_entries")).first()[0] or 0


def write_named_files(
    frames_df: DataFrame, folder: str, append_offsets: dict[str, int]
) -> DataFrame:
    """Write each frame to its ``file_name``, overwriting existing files, and return the file names and sizes.

    The write is lazy: it runs when the result is evaluated. A file in ``append_offsets`` keeps its existing bytes up to
    that offset, followed by the new frames.
    """
    output_uri = _prepare_output_folder(frames_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named_frames = (
            pair
            for batch in batches
            for pair in zip(batch["file_name"].to_pylist(), batch["frame"].to_pylist())
        )
        return _write_files(output_uri, named_frames, append_offsets)

    sorted_df = frames_df.repartition("file_name").sortWithinPartitions(
        "file_name", *LOG_SORT_COLUMNS
    )
    return sorted_df.select("file_name", "frame").mapInArrow(
        write_partition, _WRITE_RESULT_SCHEMA
    )


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its Arrow-compatible URI."""
    files.make_folder(spark, folder)
    return files.to_arrow_uri(files.qualified(spark, folder))


def _write_files(
    output_uri: str,
    named_frames: Iterable[tuple[str, bytes]],
    append_offsets: dict[str, int],
) -> Iterator[pa.RecordBatch]:
    fs, folder = arrow_fs.FileSystem.from_uri(output_uri)
    for file_name, file_frames in groupby(named_frames, key=itemgetter(0)):
        temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}.draft"
        entry_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            if append_offsets.get(file_name):
                with fs.open_input_file(f"{folder}/{file_name}") as existing_file:
                    stream.write(existing_file.read(append_offsets[file_name]))
            for _, frame in file_frames:
                stream.write(frame)
                entry_count += 1
            file_size = stream.tell()
        fs.move(temp_path, f"{folder}/{file_name}")
        yield pa.RecordBatch.from_pydict(
            {
                "file_name": [file_name],
                "file_bytes": [file_size],
                "new_entries": [entry_count],
            }
        )
