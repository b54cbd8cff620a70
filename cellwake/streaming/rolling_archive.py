"""Archive a streaming change log to a ring buffer of binary files, where the newest file overwrites the oldest."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    greatest,
    least,
    length,
    lit,
    when,
)

from cellwake.execution import materialize
from cellwake.operators.changelog import deduplicate_entries
from cellwake.operators.joins import anti_join_history
from cellwake.operators.ordering import add_running_total
from cellwake.schemas import ENTRY_KEY, HOUR_MILLIS
from cellwake.sources import archive, files
from cellwake.sources.stored_table import MicroBatchId, StoredTable
from cellwake.streaming import runner
from cellwake.streaming.runner import Schedule

log = logging.getLogger(__name__)

_SLOT_FILE_NAME_FORMAT = "ring-%05d.dat"


@dataclass(frozen=True)
class RingBufferSettings:
    """Keep at most ``file_count`` files. A file rolls over after the frame that reaches or exceeds ``file_bytes``."""

    file_count: int = 4
    file_bytes: int = 8 << 20

    def __post_init__(self):
        if self.file_count < 1 or self.file_bytes < 1:
            raise ValueError("a ring needs at least one file of at least one byte")


class EvictionStats(NamedTuple):
    """The number of entries evicted from the ring buffer and the range of their write times."""

    entries: int = 0
    first_write_time: int | None = None
    last_write_time: int | None = None


def archive_to_ring(
    entries: DataFrame,
    folder: str,
    state: str,
    ring: RingBufferSettings = RingBufferSettings(),
    schedule: Schedule = Schedule(),
) -> EvictionStats:
    """Append a stream of entries to the ring buffer in ``folder``, deduplicating against the current and previous cycle.

    The archive is an unbounded byte stream split into numbered files; file n is stored in slot n mod ``file_count``.
    A frame's location is determined by its byte offset, so tasks write in parallel, a small micro-batch appends to the
    open file, and a replayed one rewrites the same bytes. The checkpoint and an index are stored under ``state``.

    Returns cumulative eviction stats, which include the leading entries of any micro-batch larger than the whole buffer.
    """
    index = StoredTable(
        entries.sparkSession, files.join(state, "index"), partition_by="lap"
    )
    if index.properties.get("ring", asdict(ring)) != asdict(ring):
        raise ValueError(f"this archive was started as {index.properties['ring']}")
    files.make_folder(entries.sparkSession, folder)

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        if not index.holds(micro_batch_id):
            new_df = (
                anti_join_history(
                    batch_df, index.read(), ENTRY_KEY, "write_time", HOUR_MILLIS
                )
                if index.exists
                else batch_df
            )
            _append_batch(
                deduplicate_entries(new_df), folder, ring, index, micro_batch_id
            )

    runner.run(entries, process_batch, files.join(state, "position"), schedule)
    return EvictionStats(**index.properties.get("evicted", {}))


def _append_batch(
    entries: DataFrame,
    folder: str,
    ring: RingBufferSettings,
    index: StoredTable,
    micro_batch_id: MicroBatchId,
) -> None:
    position = index.properties.get("position", 0)
    open_bytes = index.properties.get("open_bytes", 0)
    # An oversized frame advances the position by only one file, which keeps file numbers contiguous.
    frames_df = materialize(
        archive.to_frames(entries).withColumn(
            "advance", least(length("frame"), lit(ring.file_bytes))
        )
    )
    offsets_df = add_running_total(
        frames_df.drop("frame"), archive.LOG_SORT_COLUMNS, "advance", "before"
    )
    assigned_df = materialize(
        offsets_df.selectExpr(
            "*", f"({position} + before) div {ring.file_bytes} AS file_no"
        )
    )
    position_delta, last_file = assigned_df.agg(
        F.sum("advance"), F.max("file_no")
    ).first()
    if position_delta is None:
        return

    def get_file_name(file_no: int) -> str:
        return _SLOT_FILE_NAME_FORMAT % (file_no % ring.file_count)

    open_file = position // ring.file_bytes
    oldest_file = last_file - ring.file_count + 1
    retained_df = assigned_df.filter(col("file_no") >= oldest_file).withColumn(
        "file_name",
        format_string(_SLOT_FILE_NAME_FORMAT, col("file_no") % ring.file_count),
    )
    append_offsets = (
        {get_file_name(open_file): open_bytes} if open_file >= oldest_file else {}
    )
    written_df = archive.write_named_files(
        frames_df.join(retained_df, archive.LOG_SORT_COLUMNS), folder, append_offsets
    )
    last_file_bytes = written_df.agg(
        F.max(when(col("file_name") == get_file_name(last_file), col("file_bytes")))
    ).first()[0]

    position += position_delta
    open_bytes = last_file_bytes if position // ring.file_bytes == last_file else 0
    new_index_df = assigned_df.select(*archive.LOG_SORT_COLUMNS, "file_no")
    progress = {
        "position": position,
        "open_bytes": open_bytes,
        "oldest_file": oldest_file,
    }
    index.replace(
        new_index_df.selectExpr("*", f"string(file_no div {ring.file_count}) AS lap"),
        [
            cycle
            for cycle in index.partitions()
            if int(cycle) < oldest_file // ring.file_count
        ],
        micro_batch_id,
        {
            "ring": asdict(ring),
            **progress,
            "evicted": _compute_eviction_stats(
                index, new_index_df, oldest_file
            )._asdict(),
        },
    )


def _compute_eviction_stats(
    index: StoredTable, new_index_df: DataFrame, oldest_file: int
) -> EvictionStats:
    """Return the cumulative eviction stats after evicting all files before ``oldest_file``."""
    prev_stats = EvictionStats(**index.properties.get("evicted", {}))
    prev_oldest_file = max(index.properties.get("oldest_file", 0), 0)
    if oldest_file <= prev_oldest_file:
        return prev_stats
    full_index_df = (
        new_index_df.unionByName(index.read()) if index.exists else new_index_df
    )
    totals_df = full_index_df.filter(
        col("file_no").between(prev_oldest_file, oldest_file - 1)
    ).agg(
        count("*") + prev_stats.entries,
        least(F.min("write_time"), lit(prev_stats.first_write_time)),
        greatest(F.max("write_time"), lit(prev_stats.last_write_time)),
    )
    stats = EvictionStats(*totals_df.first())
    log.warning("the ring is full: %s", stats)
    return stats
