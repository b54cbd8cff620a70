"""Run a replication rule end to end: an initial full load followed by streaming changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif

from cellwake.execution import run_concurrently
from cellwake.functions.names import quoted
from cellwake.operators import merge, row_changes
from cellwake.plans.rules import Rule
from cellwake.sources import files
from cellwake.sources.stored_table import MicroBatchId, StoredTable
from cellwake.sources.upsert_table import UpsertTable
from cellwake.streaming import runner
from cellwake.streaming.runner import Schedule

_INITIAL_LOAD_VERSION = -(2**63)


def run_rule(
    table: DataFrame,
    changes: DataFrame,
    rule: Rule,
    root: str,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Load ``table`` into the target once, then upsert a stream of changes, keeping the highest ``seq`` per key.

    The ``target`` table, the ``quarantine`` of invalid changes and the ``position`` checkpoint are stored under
    ``root``. Returns the target rows, each with the sequence number of its latest change in ``last_seq``.
    """
    rule.require_last_change_wins()
    spark = table.sparkSession
    target = UpsertTable(spark, files.join(root, "target"), rule.key_names)
    quarantine = StoredTable(spark, files.join(root, "quarantine"))
    initial_df = rule.to_target_rows(table).withColumns(
        {"_version": lit(_INITIAL_LOAD_VERSION), "_deleted": lit(False)}
    )
    # Resolve the rule against the stream to fail fast on unknown columns and invalid expressions before any write.
    rule.to_target_changes(changes)
    if not target.exists:
        target.load(initial_df)

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        net_changes_df = merge.net_changes(
            rule.to_target_changes(batch_df), rule.key
        ).select(*map(quoted, initial_df.columns))
        run_concurrently(
            spark,
            lambda: target.upsert(net_changes_df, micro_batch_id),
            lambda: quarantine.append(
                row_changes.filter_invalid_changes(batch_df), micro_batch_id
            ),
        )

    runner.run(changes, process_batch, files.join(root, "position"), schedule)
    return (
        target.rows()
        .withColumn("last_seq", nullif("_version", lit(_INITIAL_LOAD_VERSION)))
        .drop("_version")
    )
