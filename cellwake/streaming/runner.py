"""Process a stream's micro-batches in order, with retries.

Spark commits a micro-batch to the checkpoint and starts the next one only after the handler returns. A crash before
that commit replays the micro-batch, which stored tables detect and skip, so their writes are ordered and exactly-once.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellwake.execution import scratch_scope
from cellwake.sources.stored_table import MicroBatchId

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, MicroBatchId], object]

_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class Schedule:
    """Trigger and retry settings for a streaming query.

    With ``interval_seconds``, the query runs until stopped; without it, it processes the available data and terminates.
    Each micro-batch is attempted up to ``attempts`` times, with exponential backoff, before the query fails.
    """

    interval_seconds: float | None = None
    attempts: int = 3
    backoff_seconds: float = 1.0

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("attempts must be at least 1")


def start(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handler``, resuming from ``checkpoint``."""

    def process_batch_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        micro_batch_id = MicroBatchId(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        for attempt in range(1, schedule.attempts + 1):
            try:
                with scratch_scope(spark):
                    handler(batch_df, micro_batch_id)
                return
            except Exception:
                if attempt == schedule.attempts:
                    raise
                log.warning(
                    "attempt %d at %s failed", attempt, micro_batch_id, exc_info=True
                )
                time.sleep(schedule.backoff_seconds * 2 ** (attempt - 1))

    writer = stream.writeStream.foreachBatch(process_batch_with_retries).option(
        "checkpointLocation", checkpoint
    )
    if schedule.interval_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{schedule.interval_seconds} seconds").start()


def await_termination(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> None:
    """Start a streaming query and block until it terminates."""
    await_termination([start(stream, handler, checkpoint, schedule)])
