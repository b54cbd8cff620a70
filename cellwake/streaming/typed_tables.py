"""Replicate a wide-column table into a typed table.

A delete marker can expose an older version, so a typed row can't be updated from a log entry alone. The source cells
are stored alongside the typed table, and each micro-batch recomputes only the rows it affects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cellwake.execution import materialize
from cellwake.functions.names import in_tables
from cellwake.operators.changelog import flatten_entries
from cellwake.operators.joins import join_with_aggregate, build_range_predicate
from cellwake.operators.row_forms import TypedColumn, pivot_to_typed_rows
from cellwake.operators.visibility import get_current_cells
from cellwake.schemas import CELL_COLUMNS, TABLE_KEY
from cellwake.sources import files
from cellwake.sources.cell_store import CellStore
from cellwake.sources.stored_table import MicroBatchId
from cellwake.sources.upsert_table import UpsertTable
from cellwake.streaming import runner
from cellwake.streaming.runner import Schedule

_FULL_LOAD_BATCH_ID = MicroBatchId("full load", 0)


@dataclass(frozen=True)
class TypedTableSettings:
    """The source wide-column ``table``, the typed ``columns`` to derive from it, and the ``target`` directory."""

    table: str
    columns: Sequence[TypedColumn]
    target: str

    def __post_init__(self):
        if not self.columns:
            raise ValueError("a typed table needs at least one column")

    def condition(self) -> Column:
        """Return a predicate matching the source table's cells in the column families that the typed columns use."""
        return in_tables([self.table]) & col("family").isin(
            sorted({column.family for column in self.columns})
        )


def maintain_typed_table(
    cells: DataFrame,
    entries: DataFrame,
    settings: TypedTableSettings,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Run a one-time full load of a typed table from ``cells``, then apply upserts and deletes from the entry stream.

    Returns ``row_key``, the typed columns, and ``newest_ts``, the latest timestamp among the row's current cells in
    those columns' families.
    """
    spark = cells.sparkSession
    store = CellStore(spark, files.join(settings.target, "cells"))
    table = UpsertTable(spark, files.join(settings.target, "rows"), ["row_key"])

    def build_typed_rows(stored_cells: DataFrame) -> DataFrame:
        return pivot_to_typed_rows(
            get_current_cells(stored_cells), settings.columns, newest_as="newest_ts"
        ).drop(*TABLE_KEY, "bad_values")

    def with_upsert_metadata(df: DataFrame, version: int) -> DataFrame:
        return df.selectExpr(
            "*", f"{version}L AS _version", "newest_ts IS NULL AS _deleted"
        )

    if not table.exists:
        store.append(cells.filter(settings.condition()), _FULL_LOAD_BATCH_ID, sort=True)
        table.load(with_upsert_metadata(build_typed_rows(store.cells()), -1))

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        new_cells = materialize(
            flatten_entries(batch_df).filter(settings.condition()).select(*CELL_COLUMNS)
        )
        store.append(new_cells, micro_batch_id)
        affected_keys = new_cells.select("row_key").distinct()
        cells_in_range = store.cells().filter(
            build_range_predicate(new_cells, "row_key")
        )
        history = join_with_aggregate(
            cells_in_range, affected_keys, ["row_key"], "left_semi"
        )
        table.upsert(
            with_upsert_metadata(
                affected_keys.join(build_typed_rows(history), "row_key", "left"),
                micro_batch_id.batch_id,
            ),
            micro_batch_id,
        )

    runner.run(
        entries.filter(in_tables([settings.table])),
        process_batch,
        files.join(settings.target, "position"),
        schedule,
    )
    return table.rows().drop("_version")
