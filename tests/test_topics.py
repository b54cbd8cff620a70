"""Tests for topic delivery guarantees, including publisher and consumer failures."""

import pytest

from cellwake.operators.routing import Routes
from cellwake.plans.changelog import poll_topics, publish_entries
from cellwake.queries.tables import create_scratch_table
from cellwake.schemas import ENTRIES_SCHEMA
from cellwake.sources import files
from cellwake.sources.stored_table import StoredTable
from cellwake.sources.topics import TopicStore, to_kafka
from cellwake.streaming import runner
from tests.helpers import (
    StreamInputDir,
    assert_rows,
    cell,
    dicts,
    entry,
    fail_once,
    frame,
)


def make_messages_df(spark, *values):
    rows = [("t", b"key", value, origin) for origin, value in enumerate(values)]
    return frame(
        spark, rows, "topic STRING, record_key BINARY, record_value BINARY, origin INT"
    )


def streamed(topics, checkpoint):
    records = []
    runner.run(
        topics.stream(), lambda batch_df, _: records.extend(dicts(batch_df)), checkpoint
    )
    return sorted((record["offset_no"], record["record_value"]) for record in records)


def test_uncommitted_records_are_not_read(spark, folder, monkeypatch):
    topics = TopicStore(spark, folder("topics"))
    fail_once(monkeypatch, StoredTable, "_commit")
    with pytest.raises(OSError, match="injected"):
        topics.publish(make_messages_df(spark, b"aborted"))
    topics.publish(make_messages_df(spark, b"committed"))
    assert streamed(topics, folder("position")) == [(0, b"committed")]


def test_records_are_read_when_publisher_fails_after_commit(spark, folder, monkeypatch):
    fail_once(monkeypatch, files, "ensure_moved")
    with pytest.raises(OSError, match="injected"):
        TopicStore(spark, folder("topics")).publish(
            make_messages_df(spark, b"committed")
        )
    assert streamed(TopicStore(spark, folder("topics")), folder("position")) == [
        (0, b"committed")
    ]


def test_offsets_are_committed_only_after_sink_write(spark, folder, monkeypatch):
    topics = TopicStore(spark, folder("topics"))
    sink = create_scratch_table(spark)
    offsets_table = create_scratch_table(spark)
    topics.publish(make_messages_df(spark, b"a", b"b"))
    fail_once(monkeypatch, StoredTable, "append")
    with pytest.raises(OSError, match="injected"):
        poll_topics(topics.records(), ["t"], sink, offsets_table)
    poll_topics(topics.records(), ["t"], sink, offsets_table)
    assert_rows(sink.read().select("record_value"), [(b"a",), (b"b",)])


def test_publish_entries_reads_micro_batch_once(spark, folder):
    input_dir = StreamInputDir(spark, folder("inbox"), ENTRIES_SCHEMA)
    topics = TopicStore(spark, folder("topics"))
    input_dir.land([entry(seq, [cell(row=bytes([seq * 30]))]) for seq in range(7)])

    def publish_batch(batch_df, delivery):
        publish_entries(
            batch_df,
            Routes(database="all"),
            topics,
            StoredTable(spark, folder("bad")),
            delivery=delivery,
        )

    query = runner.start(input_dir.stream(), publish_batch, folder("position"))
    runner.await_termination([query])
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 7
    assert topics.records().count() == 5


@pytest.mark.usefixtures("many_partitions")
def test_single_task_writes_kafka_partition_in_order(spark):
    values = [bytes([i]) for i in range(30)]
    kafka_rows = dicts(
        to_kafka(make_messages_df(spark, *values).repartition(5), 4).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert [row["value"] for row in kafka_rows] == values and len(
        {(row["task"], row["partition"]) for row in kafka_rows}
    ) == 1
