"""Streaming ingestion from the delta queues of fixed-width extracts.

A record's fragments may be late, duplicated or split across micro-batches. Incomplete records are buffered in a
``RecordStore`` and decoded again when more fragments arrive; a record stored in a final state is never re-emitted.
This state is kept in tables rather than the streaming state store, so executor memory and watermarks don't limit it.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from cellwake.execution import materialize
from cellwake.operators import fixed_width
from cellwake.operators.layouts import Layout
from cellwake.plans.extracts import (
    is_after_pointer,
    get_upsert_table,
    get_latest_full_pointers,
)
from cellwake.schemas import PACKAGE_KEY
from cellwake.sources import files
from cellwake.sources.record_store import RecordStore, get_extractor_folder
from cellwake.sources.stored_table import MicroBatchId, StoredTable
from cellwake.sources.upsert_table import UpsertTable
from cellwake.streaming import runner
from cellwake.streaming.runner import Schedule


def follow_deltas(
    fragments: DataFrame,
    layouts: Sequence[Layout],
    root: str,
    subscriber: str,
    reset: bool = False,
    schedule: Schedule = Schedule(),
) -> dict[str, RecordStore]:
    """Decode a fragment stream and store each delta record exactly once, as a row change, for one subscriber.

    Each subscriber and extractor pair has its own checkpoint. ``reset`` restarts the subscriber from scratch in new folders.
    """
    spark = fragments.sparkSession
    folder = get_subscriber_folder(spark, root, subscriber, reset)
    stores = {
        layout.extractor: RecordStore(spark, folder, layout.extractor)
        for layout in layouts
    }

    def start_query(layout: Layout) -> StreamingQuery:
        store = stores[layout.extractor]

        def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
            store.receive(
                fixed_width.to_changes(
                    _decode_new_records(batch_df, layout, store), layout
                ),
                micro_batch_id,
            )

        return runner.start(
            _filter_delta_fragments(fragments, layout),
            process_batch,
            _get_checkpoint_path(folder, layout),
            schedule,
        )

    runner.await_termination([start_query(layout) for layout in layouts])
    return stores


def get_subscriber_folder(
    spark: SparkSession, root: str, subscriber: str, reset: bool = False
) -> str:
    """Return the folder holding a subscriber's changes and checkpoints since its last reset."""
    subscriber_root = files.join(root, quote(subscriber, safe=""))
    state_table = StoredTable(spark, subscriber_root)
    reset_count = state_table.properties.get("resets", 0) + reset
    if reset:
        state_table.alter({"resets": reset_count})
    return files.join(subscriber_root, f"start-{reset_count}")


def maintain_table(
    landed: DataFrame,
    fragments: DataFrame,
    layout: Layout,
    root: str,
    schedule: Schedule = Schedule(),
) -> UpsertTable:
    """Initialize an extractor's table from the latest full extraction in ``landed``, then upsert a stream of later deltas.

    A restart reuses the existing table and its original full extraction pointer.
    """
    spark = fragments.sparkSession
    table = get_upsert_table(spark, root, layout)
    store = RecordStore(spark, root, layout.extractor)
    if not table.exists:
        pointer = get_latest_full_pointers(landed, [layout]).get(layout.extractor)
        store.load(
            fixed_width.decode(
                landed.filter(col("pointer") == lit(pointer)), layout, require_key=True
            )
        )
        table.load(
            fixed_width.to_upserts(store.sound(), layout), {"full_pointer": pointer}
        )

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        # Upsert into the table first: once a record is in the store, a retry would skip it as already processed.
        records = materialize(
            _decode_new_records(batch_df, layout, store, require_key=True)
        )
        table.upsert(
            fixed_width.to_upserts(records.filter("fault IS NULL"), layout),
            micro_batch_id,
        )
        store.receive(records, micro_batch_id)

    deltas = _filter_delta_fragments(fragments, layout).filter(
        is_after_pointer(table.properties["full_pointer"])
    )
    runner.run(deltas, process_batch, _get_checkpoint_path(root, layout), schedule)
    return table


def _filter_delta_fragments(fragments: DataFrame, layout: Layout) -> DataFrame:
    deltas = fragments.filter(
        (col("extract_mode") == "D") & (col("extractor") == layout.extractor)
    )
    return deltas.select(*PACKAGE_KEY, "fragment_no", "payload")


def _get_checkpoint_path(root: str, layout: Layout) -> str:
    return files.join(get_extractor_folder(root, layout.extractor), "position")


def _decode_new_records(
    batch_df: DataFrame, layout: Layout, store: RecordStore, require_key: bool = False
) -> DataFrame:
    if store.exists:
        numbered_df = batch_df.withColumn(
            "record_no", expr(f"fragment_no div {layout.fragments_per_record}")
        )
        pending_df = materialize(store.unsettled(numbered_df))
        batch_df = pending_df.drop("record_no").unionByName(
            fixed_width.split_into_fragments(store.earlier_pieces(pending_df))
        )
    return fixed_width.decode(batch_df, layout, require_key)
