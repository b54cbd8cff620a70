"""Batch jobs that filter, route, serialize, publish and consume a change log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from cellwake.execution import run_concurrently, materialize, scratch_scope, union_all
from cellwake.operators import messages, routing, topic_records
from cellwake.operators.changelog import deduplicate_entries, flatten_entries
from cellwake.operators.routing import Routes, Scope
from cellwake.schemas import (
    ENTRY_COLUMNS,
    ENTRY_KEY,
    TOPIC_PARTITION_KEY,
    TOPIC_OFFSET_KEY,
)
from cellwake.sources import outputs, text
from cellwake.sources.cell_store import CellStore
from cellwake.sources.outputs import SplitResult
from cellwake.sources.stored_table import MicroBatchId, StoredTable
from cellwake.sources.topics import Topics

_MESSAGE_COLUMNS = ["topic", "record_key", "record_value", "origin"]


def filter_for_peers(
    entries: DataFrame, families: DataFrame, peers: Mapping[str, Scope], output: str
) -> DataFrame:
    """Write each peer's subscribed entries under ``peer=NAME``. The log is read and shuffled once for all peers."""
    subscribers = array_compact(
        array(*[when(scope.condition(), peer) for peer, scope in peers.items()])
    )
    replicated = deduplicate_entries(
        routing.filter_scope(entries.filter(size(subscribers) > 0), Scope(), families)
    )
    return outputs.write(
        replicated.withColumn("peer", explode(subscribers)), output, split_by="peer"
    )


def route_log(entries: DataFrame, routes: Routes, rejects: str) -> DataFrame:
    """Return the deduplicated entries with their topics, and write those without a topic to ``rejects``."""
    routed = routing.route_topics(entries, routes)
    outputs.write_rejected(
        deduplicate_entries(routed.filter("topic IS NULL").select(*ENTRY_COLUMNS)),
        rejects,
    )
    return deduplicate_entries(routed)


def export_documents(entries: DataFrame, output: str, rejects: str) -> DataFrame:
    """Write the deduplicated entries as JSON lines. Returns the entries rejected for a non-UTF-8 row key."""
    is_encodable = messages.is_encodable()
    documents = messages.encode_documents(
        deduplicate_entries(entries.filter(is_encodable))
    )
    rejected, _ = run_concurrently(
        entries.sparkSession,
        lambda: outputs.write(
            deduplicate_entries(entries.filter(~is_encodable)), rejects
        ),
        lambda: text.write_lines(
            documents.withColumnRenamed("entry_json", "line"), output
        ),
    )
    return rejected


def import_documents(lines: DataFrame, output: str) -> SplitResult:
    """Parse one entry per JSON line and write it with its source position. Malformed lines are written separately."""
    accepted_columns = [*lines.drop("line").columns, *ENTRY_COLUMNS]
    return outputs.write_split(
        messages.decode_documents(lines), output, accepted_columns, lines.columns
    )


def decode_records(records: DataFrame, output: str) -> SplitResult:
    """Deduplicate topic records and write their entries. Malformed records are written separately as raw bytes."""
    decoded = messages.decode_messages(topic_records.deduplicate_records(records))
    return outputs.write_split(
        decoded, output, [*TOPIC_OFFSET_KEY, *ENTRY_COLUMNS], records.columns
    )


def publish_entries(
    entries: DataFrame,
    routes: Routes,
    topics: Topics,
    quarantine: StoredTable,
    origin_columns: Sequence[str] = tuple(ENTRY_KEY),
    delivery: MicroBatchId | None = None,
) -> None:
    """Publish one JSON message per entry, ordered by ``origin_columns``, which must uniquely identify an entry.

    Entries with no topic or a non-UTF-8 row key are quarantined with a ``reason``. The entries are read and encoded
    only once.
    """
    reason = when(isnull("topic"), "no_topic").when(
        ~messages.is_encodable(), "bad_row_key"
    )
    routed = routing.route_topics(entries, routes).withColumns(
        {"reason": reason, "origin": struct(*origin_columns)}
    )
    raw = when(isnotnull("reason"), struct(*ENTRY_COLUMNS)).alias("raw")
    with scratch_scope(entries.sparkSession):
        encoded = materialize(
            messages.encode_messages(routed).select(*_MESSAGE_COLUMNS, "reason", raw)
        )
        rejected = encoded.filter("reason IS NOT NULL").select(
            "origin", "raw.*", "reason"
        )
        run_concurrently(
            entries.sparkSession,
            lambda: topics.publish(
                encoded.filter("reason IS NULL").select(*_MESSAGE_COLUMNS), delivery
            ),
            lambda: quarantine.append(rejected, delivery),
        )


def apply_records(
    records: DataFrame,
    replica: CellStore,
    quarantine: StoredTable,
    delivery: MicroBatchId | None = None,
) -> int:
    """Append the cells of JSON messages to a replica, quarantine malformed records and return the processed count."""
    raw = when(isnotnull("reason"), struct(*records.columns)).alias("raw")
    observation = Observation()
    with scratch_scope(records.sparkSession):
        parsed = messages.decode_messages(records).select(*ENTRY_COLUMNS, "reason", raw)
        decoded = materialize(parsed.observe(observation, count("*").alias("records")))
        run_concurrently(
            records.sparkSession,
            lambda: replica.append(
                flatten_entries(
                    decoded.filter("reason IS NULL").select(*ENTRY_COLUMNS)
                ),
                delivery,
            ),
            lambda: quarantine.append(
                decoded.filter("reason IS NOT NULL").select("raw.*", "reason"), delivery
            ),
        )
    return observation.get["records"]


def mirror_topics(records: DataFrame, target: Topics, prefix: str = "") -> None:
    """Deduplicate records and republish them unchanged to ``prefix`` + topic name, in source offset order."""
    mirrored = topic_records.deduplicate_records(records).withColumn(
        "origin", struct("offset_no", *TOPIC_PARTITION_KEY)
    )
    with scratch_scope(records.sparkSession):
        target.publish(
            materialize(
                mirrored.withColumn("topic", concat(lit(prefix), "topic")).select(
                    *_MESSAGE_COLUMNS
                )
            )
        )


def poll_topics(
    records: DataFrame,
    topics: Sequence[str],
    sink: StoredTable,
    positions: StoredTable,
    start: DataFrame | None = None,
) -> None:
    """Append a consumer's new records to ``sink``, then commit its next offset per partition to ``positions``.

    If ``start`` is given, only its partitions are read, from its offsets. Otherwise the consumer resumes from the
    committed offsets and reads new partitions from the beginning. Delivery is at-least-once: a failure between the
    append and the commit causes records to be redelivered.
    """
    columns = records.columns
    committed_offsets = [positions.read()] if positions.exists else []
    if start is None and committed_offsets:
        records = records.join(
            committed_offsets[0], TOPIC_PARTITION_KEY, "left"
        ).filter("(offset_no < next_offset) IS NOT TRUE")
    polled = topic_records.read_topics(records.drop("next_offset"), topics, start)
    sink.append(polled.select(*columns))
    end_offsets = topic_records.get_end_offsets(polled)
    positions.replace(
        union_all(
            [
                end_offsets,
                *[
                    df.join(end_offsets, TOPIC_PARTITION_KEY, "left_anti")
                    for df in committed_offsets
                ],
            ]
        )
    )
