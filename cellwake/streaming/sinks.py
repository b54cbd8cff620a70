"""Sinks for streaming replication. A sink is any function that takes a micro-batch of entries and its MicroBatchId."""

from __future__ import annotations

import pkgutil
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellwake.functions.text import printable
from cellwake.operators.changelog import flatten_entries
from cellwake.operators.routing import Routes
from cellwake.plans.changelog import publish_entries
from cellwake.sources.cell_store import CellStore
from cellwake.sources.stored_table import MicroBatchId, StoredTable
from cellwake.sources.topics import open_topics
from cellwake.streaming.runner import BatchHandler


@dataclass(frozen=True)
class SinkSettings:
    """``kind`` is table, topics, log, or ``module:function`` for a function of (spark, settings) that makes a sink.

    ``routes`` and ``quarantine`` are for topics only.
    """

    kind: str
    target: str
    routes: Routes = Routes()
    quarantine: str | None = None


def make_sink(spark: SparkSession, settings: SinkSettings) -> BatchHandler:
    factories = {"table": table_sink, "topics": topic_sink, "log": log_sink}
    if settings.kind not in factories and ":" not in settings.kind:
        raise ValueError(
            f"a sink's kind is {', '.join(factories)} or module:function, not {settings.kind!r}"
        )
    return (factories.get(settings.kind) or pkgutil.resolve_name(settings.kind))(
        spark, settings
    )


def table_sink(spark: SparkSession, settings: SinkSettings) -> BatchHandler:
    """Return a sink that appends every cell, including delete markers, to a cell store."""
    store = CellStore(spark, settings.target)
    return lambda entries, micro_batch_id: store.append(
        flatten_entries(entries), micro_batch_id
    )


def topic_sink(spark: SparkSession, settings: SinkSettings) -> BatchHandler:
    """Return a sink that publishes one JSON message per entry, in the order the entries were sent."""
    if settings.quarantine is None:
        raise ValueError("a topics sink needs a quarantine")
    topics = open_topics(spark, settings.target)
    quarantine = StoredTable(spark, settings.quarantine)

    def process_batch(entries: DataFrame, micro_batch_id: MicroBatchId) -> None:
        publish_entries(
            entries,
            settings.routes,
            topics,
            quarantine,
            ["batch_id", "header_no"],
            micro_batch_id,
        )

    return process_batch


def log_sink(spark: SparkSession, settings: SinkSettings) -> BatchHandler:
    """Return a sink that writes each cell as a JSON line, with its row key and value in printable form."""
    log_table = get_log_table(spark, settings.target)

    def process_batch(entries: DataFrame, micro_batch_id: MicroBatchId) -> None:
        cells = flatten_entries(entries).withColumns(
            {
                "row_text": printable(col("row_key")),
                "value_text": printable(col("value")),
            }
        )
        metadata_columns = [
            "batch_id",
            "header_no",
            "pos",
            "sender_id",
            "full_name",
            "seq",
        ]
        cell_columns = [
            "row_text",
            "family",
            "qualifier",
            "ts",
            "cell_type",
            "value_text",
        ]
        log_table.append(cells.select(*metadata_columns, *cell_columns), micro_batch_id)

    return process_batch


def get_log_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the JSON table that ``log_sink`` writes to."""
    return StoredTable(spark, path, file_format="json")
