"""Hourly throughput aggregation for a streaming change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.execution import materialize
from cellwake.operators.changelog import compute_entry_sizes
from cellwake.operators.joins import anti_join_history
from cellwake.schemas import ENTRY_KEY, HOUR_MILLIS, TABLE_KEY
from cellwake.sources import files
from cellwake.sources.stored_table import MicroBatchId, StoredTable
from cellwake.streaming import runner
from cellwake.streaming.runner import Schedule

_TOTALS_SCHEMA = "namespace STRING, table_name STRING, hour_start BIGINT, entry_count BIGINT, cell_count BIGINT, cell_bytes BIGINT"


def track_throughput(
    entries: DataFrame, root: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Maintain entry, cell and byte counts per table and UTC hour in ``<root>/totals``, and return them.

    Each entry is counted once, however late a duplicate arrives. Deduplicating in streaming state would need unbounded
    state, so the keys of counted entries are stored in a table, and each micro-batch reads only the hours it affects.
    """
    spark = entries.sparkSession
    totals = StoredTable(spark, files.join(root, "totals"), _TOTALS_SCHEMA)
    counted_keys = StoredTable(spark, files.join(root, "counted"))

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        sizes = compute_entry_sizes(batch_df)
        if counted_keys.exists:
            sizes = anti_join_history(
                sizes, counted_keys.read(), ENTRY_KEY, "write_time", HOUR_MILLIS
            )
        new_entries = materialize(sizes.distinct())
        hour_start = f"write_time - pmod(write_time, {HOUR_MILLIS}) AS hour_start"
        increments = new_entries.selectExpr(
            *TABLE_KEY, hour_start, "1 AS entry_count", "cell_count", "cell_bytes"
        )
        sums = [
            F.sum(name).alias(name)
            for name in ("entry_count", "cell_count", "cell_bytes")
        ]
        updated_totals = (
            increments.unionByName(totals.read())
            .groupBy(*TABLE_KEY, "hour_start")
            .agg(*sums)
        )
        # Write the totals first: once an entry's key is recorded as counted, a retry would skip it.
        totals.replace(updated_totals, delivery=micro_batch_id)
        counted_keys.append(
            new_entries.select(*ENTRY_KEY, "write_time").sortWithinPartitions(
                "write_time"
            ),
            micro_batch_id,
        )

    runner.run(entries, process_batch, files.join(root, "position"), schedule)
    return totals.read()
