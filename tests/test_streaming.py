"""Test streaming jobs across multiple micro-batches, injected failures and restarts."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cellwake.operators.routing import Routes, Scope
from cellwake.operators.row_forms import TypedColumn
from cellwake.operators.visibility import get_current_cells
from cellwake.schemas import (
    BATCHES_SCHEMA,
    CELLS_SCHEMA,
    ENTRIES_SCHEMA,
    FAMILIES_SCHEMA,
    TOPIC_RECORDS_SCHEMA,
)
from cellwake.sources.cell_store import CellStore
from cellwake.sources.stored_table import StoredTable
from cellwake.sources.topics import TopicStore
from cellwake.sources.upsert_table import UpsertTable
from cellwake.streaming import replication, sinks
from cellwake.streaming.replication import ConsumerSettings
from cellwake.streaming.rolling_archive import RingBufferSettings, archive_to_ring
from cellwake.streaming.rules import run_rule
from cellwake.streaming.runner import Schedule
from cellwake.streaming.sinks import SinkSettings
from cellwake.streaming.throughput import track_throughput
from cellwake.streaming.typed_tables import TypedTableSettings, maintain_typed_table
from tests.helpers import (
    StreamInputDir,
    assert_rows,
    build_batch,
    cell,
    entry,
    fail_once,
    family,
    frame,
)
from tests.models import frames

NO_RETRY = Schedule(attempts=1)


def crash_then_resume(run_stream):
    with pytest.raises(StreamingQueryException, match="injected failure"):
        run_stream()
    return run_stream()


def test_failed_batch_is_retried_before_later_batches(spark, folder):
    source = StreamInputDir(spark, folder("inbox"), BATCHES_SCHEMA)
    calls = []
    for batch_id in range(3):
        source.land([build_batch(batch_id, [entry(batch_id, [cell()])])])

    def flaky_sink(entries_df, micro_batch_id):
        calls.append(entries_df.first().batch_id)
        if calls[-1] == 1 and calls.count(1) <= 3:
            raise OSError("injected failure")

    schedule = Schedule(attempts=2, backoff_seconds=0)
    crash_then_resume(
        lambda: replication.replicate(
            source.stream(), flaky_sink, folder("position"), schedule=schedule
        )
    )
    assert calls == [0, 1, 1, 1, 1, 2]


def test_sink_is_resolved_from_settings(spark, folder):
    source = StreamInputDir(spark, folder("inbox"), BATCHES_SCHEMA)
    source.land(
        [
            build_batch(
                1, [entry(1, [cell(value=b"\\\0")]), entry(2, [cell()], table="other")]
            )
        ]
    )
    custom_sink = SinkSettings("cellwake.streaming.sinks:log_sink", folder("log"))
    replication.replicate(
        source.stream(), custom_sink, folder("position"), Scope(namespaces=["shop"])
    )
    assert_rows(
        sinks.get_log_table(spark, folder("log"))
        .read()
        .select("sender_id", "value_text"),
        [(None, r"\x5C\x00")],
    )
    with pytest.raises(ValueError, match="module:function"):
        sinks.make_sink(spark, SinkSettings("carrier pigeon", folder("log")))


def test_tombstone_masks_late_puts_after_restart(spark, folder, monkeypatch):
    source = StreamInputDir(spark, folder("inbox"), BATCHES_SCHEMA)
    sink = SinkSettings("table", folder("replica"))
    source.land([build_batch(1, [entry(2, [cell("", 20, kind="DeleteFamily")])])])
    source.land([build_batch(2, [entry(1, [cell("late", 15), cell("new", 21)])])])
    fail_once(monkeypatch, CellStore, "append", after=True)
    crash_then_resume(
        lambda: replication.replicate(
            source.stream(), sink, folder("position"), schedule=NO_RETRY
        )
    )
    stored_df = CellStore(spark, sink.target).cells()
    assert stored_df.count() == 3
    assert_rows(get_current_cells(stored_df).select("qualifier"), [("new",)])


def test_entries_are_replicated_through_topics_exactly_once(spark, folder, monkeypatch):
    source = StreamInputDir(spark, folder("inbox"), BATCHES_SCHEMA)
    source.land(
        [
            build_batch(
                1,
                [
                    entry(1, [cell(ts=1)]),
                    entry(2, [cell(row=b"\xff")]),
                    entry(3, [cell()], table="unrouted"),
                ],
            )
        ]
    )
    source.land([build_batch(2, [entry(4, [cell(ts=4)])])])
    sink = SinkSettings(
        "topics",
        folder("topics"),
        Routes(namespaces={"shop": "shop"}),
        folder("unpublished"),
    )
    fail_once(monkeypatch, TopicStore, "publish")
    crash_then_resume(
        lambda: replication.replicate(
            source.stream(), sink, folder("position"), schedule=NO_RETRY
        )
    )
    assert_rows(
        StoredTable(spark, sink.quarantine).read().select("seq", "reason"),
        [(2, "bad_row_key"), (3, "no_topic")],
    )

    consumer = ConsumerSettings(
        folder("replica"), folder("malformed"), folder("consumer"), topics=["shop"]
    )
    assert (
        replication.consume_topics(TopicStore(spark, sink.target).stream(), consumer)
        == 2
    )
    assert (
        replication.consume_topics(TopicStore(spark, sink.target).stream(), consumer)
        == 0
    )
    assert_rows(
        CellStore(spark, consumer.target).cells().select("seq", "ts"), [(1, 1), (4, 4)]
    )


def test_consumer_quarantines_malformed_records_exactly_once(
    spark, folder, monkeypatch
):
    source = StreamInputDir(spark, folder("inbox"), TOPIC_RECORDS_SCHEMA)
    source.land(
        [
            ("shop", 3, 7, None, None, b"not a message"),
            ("unsubscribed", 0, 0, None, None, None),
        ]
    )
    consumer = ConsumerSettings(
        folder("replica"), folder("malformed"), folder("consumer"), topics=["shop"]
    )
    fail_once(monkeypatch, CellStore, "append")
    assert (
        crash_then_resume(
            lambda: replication.consume_topics(source.stream(), consumer, NO_RETRY)
        )
        == 1
    )
    assert_rows(
        StoredTable(spark, consumer.quarantine).read(),
        [("shop", 3, 7, None, None, b"not a message", "malformed_key")],
    )


def test_restart_preserves_bootstrap_snapshot_and_log_start(spark, folder):
    source = StreamInputDir(spark, folder("inbox"), ENTRIES_SCHEMA)
    target = CellStore(spark, folder("replica"))

    def run(cells, log_start):
        input_dfs = (
            frame(spark, cells, CELLS_SCHEMA),
            source.stream(),
            frame(spark, [family()], FAMILIES_SCHEMA),
        )
        replication.bootstrap_then_tail(
            *input_dfs,
            target,
            folder("position"),
            Scope(namespaces=["shop"]),
            log_start,
        )

    run([cell("copied"), cell(table="elsewhere")], log_start=100)
    source.land(
        [
            entry(1, [cell("before")], write_time=99),
            entry(2, [cell("tailed"), cell(family="x")], write_time=100),
        ]
    )
    run([cell("second copy")], log_start=500)
    assert_rows(target.cells().select("qualifier"), [("copied",), ("tailed",)])


@pytest.mark.parametrize("failing_table", ["totals", "counted"])
def test_throughput_deduplicates_late_entries(
    spark, folder, monkeypatch, failing_table
):
    source = StreamInputDir(spark, folder("inbox"), ENTRIES_SCHEMA)
    duplicate = entry(1, [cell("é")], write_time=-1)
    source.land([duplicate, duplicate, entry(2, [], write_time=10**9)])
    source.land([duplicate, entry(1, [cell()], region="region-2", write_time=-5)])
    fail_once(
        monkeypatch,
        StoredTable,
        "replace",
        after=True,
        when=lambda table: table.path.endswith(failing_table),
    )
    totals_df = crash_then_resume(
        lambda: track_throughput(source.stream(), folder("root"), NO_RETRY)
    )
    assert_rows(
        totals_df.drop("namespace", "table_name"),
        [(-3_600_000, 2, 2, 11), (997_200_000, 1, 0, 0)],
    )


def test_ring_buffer_appends_to_active_file_and_overwrites_oldest(
    spark, folder, monkeypatch
):
    entries = [entry(seq, [cell()]) for seq in range(40)]
    source = StreamInputDir(spark, folder("inbox"), ENTRIES_SCHEMA)
    settings = RingBufferSettings(3, 4 * len(frames.encode(entries[0])))

    def run():
        archive_to_ring(
            source.stream(), folder("ring"), folder("state"), settings, NO_RETRY
        )
        decoded = [
            frames.decode(path.read_bytes())
            for path in sorted(Path(folder("ring")).iterdir())
        ]
        assert not any(unread_bytes for _, unread_bytes in decoded)
        return [
            [record["seq"] for record in file_entries] for file_entries, _ in decoded
        ]

    source.land(entries[:6])
    assert run() == [[0, 1, 2, 3], [4, 5]]

    source.land(entries[3:14])
    fail_once(monkeypatch, StoredTable, "replace")
    assert crash_then_resume(run) == [[12, 13], [4, 5, 6, 7], [8, 9, 10, 11]]

    source.land(entries[12:14])
    source.land([*entries[14:33], entry(33, [cell(value=bytes(5000))]), entries[34]])
    assert run() == [[34], [28, 29, 30, 31], [32, 33]]
    with pytest.raises(ValueError, match="started as"):
        archive_to_ring(
            source.stream(), folder("ring"), folder("state"), RingBufferSettings()
        )


def test_ring_buffer_reports_all_evicted_entries(spark, folder):
    entries = [entry(seq, [cell()], write_time=1000 + seq) for seq in range(60)]
    source = StreamInputDir(spark, folder("inbox"), ENTRIES_SCHEMA)
    settings = RingBufferSettings(2, 4 * len(frames.encode(entries[0])))
    for batch, eviction_stats in (
        (entries[:50], (44, 1000, 1043)),
        (entries[50:], (52, 1000, 1051)),
    ):
        source.land(batch)
        assert (
            archive_to_ring(source.stream(), folder("ring"), folder("state"), settings)
            == eviction_stats
        )
        retained_seqs = [
            record["seq"]
            for path in Path(folder("ring")).iterdir()
            for record in frames.decode(path.read_bytes())[0]
        ]
        assert sorted(retained_seqs) == list(
            range(eviction_stats[0], batch[-1]["seq"] + 1)
        )


def test_typed_table_applies_puts_and_tombstones_across_restart(
    spark, folder, monkeypatch
):
    columns = [
        TypedColumn("total", "decimal(4,2)", "cf", "a"),
        TypedColumn("lines", "int", "cf", "b", big_endian=True),
    ]
    source = StreamInputDir(spark, folder("inbox"), ENTRIES_SCHEMA)
    settings = TypedTableSettings("shop:fruit", columns, folder("typed"))
    initial_cells = [
        cell(value=b"1.5"),
        cell(ts=11, value=b"2"),
        cell(row=b"gone"),
        cell(row=b"rounded", value=b"1.555"),
    ]

    def run(cells):
        return maintain_typed_table(
            frame(spark, cells, CELLS_SCHEMA), source.stream(), settings, NO_RETRY
        )

    source.land(
        [
            entry(
                1,
                [cell("b", 12, b"\xff\xff\xff\xfe"), cell("b", 5, b"\1", row=b"short")],
            )
        ]
    )
    assert_rows(
        run(initial_cells).filter("total IS NOT NULL"), [(b"r", Decimal(2), -2, 12)]
    )
    tombstones = [cell(ts=11, kind="Delete"), cell(row=b"gone", kind="DeleteFamily")]
    source.land([entry(2, [*tombstones, cell(family="unmapped", ts=99)])])
    fail_once(monkeypatch, UpsertTable, "upsert")
    assert_rows(
        crash_then_resume(lambda: run([])),
        [
            (b"r", Decimal("1.5"), -2, 12),
            (b"rounded", None, None, 10),
            (b"short", None, None, 5),
        ],
    )
