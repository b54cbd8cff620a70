"""Streaming replication of wide-column tables.

Cells keep their source timestamps and delete markers are retained, so a replica converges even if changes are
duplicated or arrive out of order. These streams therefore need no state or watermark and never drop late data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellwake.operators.changelog import (
    assemble_entries,
    deduplicate_entries,
    flatten_entries,
)
from cellwake.operators.routing import Routes, Scope, filter_scope
from cellwake.plans.changelog import apply_records, publish_entries
from cellwake.sources import files
from cellwake.sources.cell_store import CellStore
from cellwake.sources.stored_table import MicroBatchId, StoredTable
from cellwake.sources.topics import Topics
from cellwake.streaming import runner
from cellwake.streaming.runner import BatchHandler, Schedule
from cellwake.streaming.sinks import SinkSettings, make_sink

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConsumerSettings:
    """The replica, quarantine and checkpoint paths, and the topics to consume (default: all)."""

    target: str
    quarantine: str
    checkpoint: str
    topics: Sequence[str] | None = None


def replicate(
    batches: DataFrame,
    sink: SinkSettings | BatchHandler,
    checkpoint: str,
    scope: Scope = Scope(),
    families: DataFrame | None = None,
    schedule: Schedule = Schedule(),
) -> None:
    """Assemble log entries from a stream of replication batches and write them to a sink.

    Entries are filtered to the tables in scope and, if ``families`` is given, to their replicated column families.
    """
    write_to_sink = (
        make_sink(batches.sparkSession, sink)
        if isinstance(sink, SinkSettings)
        else sink
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        entries = assemble_entries(batch_df)
        write_to_sink(
            (
                entries.filter(scope.condition())
                if families is None
                else filter_scope(entries, scope, families)
            ),
            micro_batch_id,
        )

    runner.run(batches, process_batch, checkpoint, schedule)


def publish_log(
    entries: DataFrame,
    routes: Routes,
    topics: Topics,
    quarantine: StoredTable,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> None:
    """Publish a stream of log entries as JSON messages, ordered by sequence number within each micro-batch.

    A duplicate entry in a later micro-batch is published again, which is safe because replica writes are idempotent.
    """

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        publish_entries(
            deduplicate_entries(batch_df),
            routes,
            topics,
            quarantine,
            delivery=micro_batch_id,
        )

    runner.run(entries, process_batch, checkpoint, schedule)


def consume_topics(
    records: DataFrame, settings: ConsumerSettings, schedule: Schedule = Schedule()
) -> int:
    """Apply a stream of topic records to a replica. Returns the number of distinct records processed in this run."""
    spark = records.sparkSession
    replica, quarantine = CellStore(spark, settings.target), StoredTable(
        spark, settings.quarantine
    )
    processed_count = 0

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        nonlocal processed_count
        # The deduplication shuffle also spreads a skewed topic partition across all tasks before parsing.
        processed_count += apply_records(
            batch_df.distinct(), replica, quarantine, micro_batch_id
        )
        log.info("%d records processed", processed_count)

    if settings.topics is not None:
        records = records.filter(col("topic").isin(list(settings.topics)))
    runner.run(records, process_batch, settings.checkpoint, schedule)
    return processed_count


def bootstrap_then_tail(
    cells: DataFrame,
    entries: DataFrame,
    families: DataFrame,
    target: CellStore,
    checkpoint: str,
    scope: Scope = Scope(),
    log_start: int | None = None,
    schedule: Schedule = Schedule(),
) -> None:
    """Bootstrap a replica without missing changes: save the log start position, copy the tables, then tail the log.

    ``log_start`` must be a write time no later than the ``cells`` snapshot; by default the whole log is read. Overlap
    between the log and the copy is safe. A restart reuses the original start position and skips a completed copy.
    """
    spark = target.spark
    start_file = files.join(checkpoint, "start.json")
    copy_marker_file = files.join(checkpoint, "copied.json")
    if not files.exists(spark, start_file):
        files.create_json(spark, start_file, {"log_start": log_start})
    log_start = files.read_json(spark, start_file)["log_start"]

    if not files.exists(spark, copy_marker_file):
        target.define_tables(families.filter(scope.condition()))
        target.replace_tables(
            scope.select(target.tables()), cells.filter(scope.condition())
        )
        files.create_json(
            spark,
            copy_marker_file,
            {"tables": [str(table) for table in scope.select(target.tables())]},
        )

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        target.append(
            flatten_entries(filter_scope(batch_df, scope, families)), micro_batch_id
        )

    tail_df = (
        entries if log_start is None else entries.filter(col("write_time") >= log_start)
    )
    runner.run(tail_df, process_batch, files.join(checkpoint, "tail"), schedule)
