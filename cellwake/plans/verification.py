"""Jobs that verify a replica against its source and repair it."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellwake.execution import run_concurrently, materialize
from cellwake.functions.names import in_tables
from cellwake.operators import reconcile
from cellwake.operators.changelog import deduplicate_entries
from cellwake.operators.routing import (
    Routes,
    Scope,
    filter_scope,
    filter_replicated_cells,
)
from cellwake.operators.wide_tables import collect_table_names
from cellwake.plans.changelog import apply_records, publish_entries
from cellwake.plans.wide_tables import replay_log
from cellwake.sources import files, outputs
from cellwake.sources.cell_store import CellStore
from cellwake.sources.stored_table import StoredTable
from cellwake.sources.topics import TopicStore


class VerificationResult(NamedTuple):
    """The comparison status of every row, and the totals per table."""

    rows: DataFrame
    totals: DataFrame


class RepairError(RuntimeError):
    """Raised when a replica still differs from its source after a repair."""


def verify_replication(
    source: DataFrame,
    replica: DataFrame,
    output: str,
    tables: Sequence[str] | None = None,
    families: DataFrame | None = None,
    before: int | None = None,
) -> VerificationResult:
    """Compare source and replica cells for the given tables (all by default).

    Two options exclude expected differences. ``families`` limits the comparison to replicated column families.
    ``before`` limits it to cells and delete markers with an earlier ``ts``, so in-flight writes aren't reported as drift.

    Mismatched rows are written to ``mismatches`` under ``output``, and the totals to ``totals``.
    """

    def filter_comparable_cells(cells: DataFrame) -> DataFrame:
        cells = cells.filter(Scope(tables=tables).condition())
        if before is not None:
            cells = cells.filter(col("ts") < before)
        return cells if families is None else filter_replicated_cells(cells, families)

    rows = materialize(
        reconcile.compare_rows(
            filter_comparable_cells(source), filter_comparable_cells(replica)
        )
    )
    totals, _ = run_concurrently(
        rows.sparkSession,
        lambda: outputs.write(
            reconcile.count_by_status(rows), files.join(output, "totals")
        ),
        lambda: outputs.write(
            rows.filter("status <> 'equal'"), files.join(output, "mismatches")
        ),
    )
    return VerificationResult(rows, totals)


def repair_replica(source: DataFrame, replica: CellStore, report: str) -> DataFrame:
    """Repair a replica's drifted rows from the source and verify the result. Returns the columns that had drifted.

    Tables without drift are neither rewritten nor compared a second time.
    """
    drift = outputs.write(
        reconcile.find_drifted_columns(source, replica.cells()), report
    )
    drifted_tables = collect_table_names(drift)
    if drifted_tables:
        table_filter = in_tables(drifted_tables)
        replica.replace_tables(
            drifted_tables,
            reconcile.apply_repairs(
                source.filter(table_filter), replica.cells().filter(table_filter), drift
            ),
        )
        remaining_count = reconcile.find_drifted_columns(
            source.filter(table_filter), replica.cells().filter(table_filter)
        ).count()
        if remaining_count:
            raise RepairError(
                f"{remaining_count} columns still differ; was the source changed during the repair?"
            )
    return drift


def rehearse_replication(
    entries: DataFrame,
    families: DataFrame,
    source: CellStore,
    replica: CellStore,
    output: str,
) -> VerificationResult:
    """Run replication end to end: replay a log into the source, send it through topics to the replica, and compare.

    The topics, both quarantine tables and the verification results are stored under ``output``.
    """
    spark = source.spark

    def replicate_via_topics() -> None:
        topics = TopicStore(spark, files.join(output, "topics"))
        replicated = deduplicate_entries(filter_scope(entries, Scope(), families))
        publish_quarantine = StoredTable(spark, files.join(output, "unpublished"))
        publish_entries(
            replicated,
            Routes(database="{namespace}.{table}"),
            topics,
            publish_quarantine,
        )
        apply_records(
            topics.records(),
            replica,
            StoredTable(spark, files.join(output, "malformed")),
        )

    run_concurrently(spark, replicate_via_topics, lambda: replay_log(source, entries))
    return verify_replication(
        source.cells(), replica.cells(), files.join(output, "verification")
    )
