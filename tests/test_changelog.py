import json
import random
from datetime import UTC, datetime

import pytest

from cellwake.operators import changelog, estimates, messages, routing, row_changes
from cellwake.operators.routing import Routes, Scope
from cellwake.plans import changelog as jobs
from cellwake.queries.tables import create_scratch_table
from cellwake.schemas import (
    BATCHES_SCHEMA,
    CELLS_SCHEMA,
    ENTRIES_SCHEMA,
    ENTRY_COLUMNS,
    FAMILIES_SCHEMA,
    TOPIC_RECORDS_SCHEMA,
)
from cellwake.sources.stored_table import MicroBatchId, StoredTable
from cellwake.sources.topics import TopicStore, from_kafka
from tests.helpers import (
    CLUSTER_ID,
    assert_rows,
    collect_multiset,
    build_batch,
    cell,
    dicts,
    entry,
    family,
    frame,
    lines,
)

PEAR_ENTRY = entry(
    42,
    [
        cell("name", value="🍐".encode(), row=b"107"),
        cell("price", value=b"\0\0\0\x73", row=b"107"),
    ],
)

PEAR_KEY = (
    f'{{"clusterIds":["{CLUSTER_ID}"],"encodedRegionName":"region-1","sequenceId":42,"tableName":"shop:fruit",'
    '"writeTime":1000}'
)
PEAR_VALUE = (
    '{"cells":[{"family":"cf","qualifier":"name","row":"107","timestamp":10,"type":"Put","value":"8J+NkA=="},'
    '{"family":"cf","qualifier":"price","row":"107","timestamp":10,"type":"Put","value":"AAAAcw=="}],'
    '"families":["cf"],"replay":false}'
)


def test_assemble_entries_assigns_cells_to_headers_in_order(spark):
    rng = random.Random(1)
    entries = [
        entry(seq, [cell(ts=seq, value=bytes([n])) for n in range(rng.randrange(4))])
        for seq in range(700)
    ]
    assembled = changelog.assemble_entries(
        frame(spark, [build_batch(1, entries), build_batch(2, [])], BATCHES_SCHEMA)
    )
    assert dicts(assembled.select(*ENTRY_COLUMNS)) == entries


def test_assemble_entries_handles_mismatched_cell_counts(spark):
    entries = [entry(seq, [cell(ts=seq), cell(ts=seq)]) for seq in range(3)]
    missing_cells = build_batch(1, entries)
    extra_cells = build_batch(2, entries)
    max_counts = build_batch(3, entries)
    del missing_cells["cells"][3:], extra_cells["headers"][1:]
    for header in max_counts["headers"]:
        header["cell_count"] = 2**31 - 1
    assembled = changelog.assemble_entries(
        frame(spark, [missing_cells, extra_cells, max_counts], BATCHES_SCHEMA)
    )
    assert_rows(
        assembled.selectExpr("batch_id", "header_no", "size(cells)"),
        [(1, 0, 2), (1, 1, 1), (1, 2, 0), (2, 0, 2), (3, 0, 6), (3, 1, 0), (3, 2, 0)],
    )


def test_filter_scope_keeps_replicated_families_and_cell_positions(spark):
    mixed_cells = [
        cell(family="local"),
        cell(),
        cell(family="unlisted"),
        cell(kind="DeleteFamily"),
    ]
    entries = [
        entry(1, mixed_cells),
        entry(2, mixed_cells[:1]),
        entry(3, []),
        entry(4, mixed_cells, table="crm:fruit"),
    ]
    families = frame(
        spark,
        [family(), family("local", scope=0), family(table="crm:fruit")],
        FAMILIES_SCHEMA,
    )

    def get_positions_in_scope(scope):
        filtered = routing.filter_scope(
            frame(spark, entries, ENTRIES_SCHEMA), scope, families
        )
        return sorted(
            collect_multiset(changelog.flatten_entries(filtered), "seq", "pos")
        )

    assert get_positions_in_scope(Scope(tables=["shop:fruit"])) == [(1, 1), (1, 3)]
    assert get_positions_in_scope(Scope(namespaces=["crm"])) == [(4, 1), (4, 3)]
    assert get_positions_in_scope(Scope(tables=[])) == []


def test_routes_fall_back_from_table_to_namespace_to_database(spark):
    entries = frame(
        spark,
        [entry(1, [], table) for table in ("shop:fruit", "shop:nuts", "fruit")],
        ENTRIES_SCHEMA,
    )
    routes = Routes({"shop:fruit": "fruit"}, {"shop": "shop"}, "db.{namespace}.{table}")
    assert_rows(
        routing.route_topics(entries, routes).select("topic", "route_kind"),
        [("fruit", "table"), ("shop", "namespace"), ("db.default.fruit", "database")],
    )
    assert collect_multiset(
        routing.route_topics(entries, Routes()), "topic", "route_kind"
    ) == {(None, "none"): 3}


def test_cells_are_grouped_into_changes_and_converted_back(spark):
    cells = [
        cell("b", value=b"old"),
        cell(row=b"other", kind="DeleteFamily"),
        cell("a.1"),
        cell("b", value=b"new"),
    ]
    changes = changelog.entries_to_changes(
        frame(spark, [entry(1, cells + [cell(kind="Delete")])] * 2, ENTRIES_SCHEMA)
    )
    assert_rows(
        changes.select("first_pos", "change_type"),
        [(0, "INSERTONDUP"), (1, "DELETE"), (4, None)],
    )
    puts = changelog.changes_to_cells(changes).select(
        "row_key", "family", "qualifier", "ts", "value"
    )
    assert_rows(puts, [(b"r", "cf", "a.1", 10, b"x"), (b"r", "cf", "b", 10, b"new")])

    mapped = row_changes.map_columns(changes, {"cf.b": "new.c", "cf.a.1": None})
    assert_rows(
        changelog.changes_to_cells(mapped).select("family", "qualifier"), [("new", "c")]
    )


def test_encoded_messages_match_wire_format(spark):
    encoded = messages.encode_messages(frame(spark, [PEAR_ENTRY], ENTRIES_SCHEMA))
    assert_rows(
        encoded.select("record_key", "record_value"),
        [(PEAR_KEY.encode(), PEAR_VALUE.encode())],
    )


def test_malformed_messages_are_quarantined_with_raw_bytes(spark, folder):
    # The corrupt messages are synthetic test data.
    key_edits = [
        ('"region-1"', "1"),
        (":42", ':"42"'),
        (":42", ":42.0"),
        (f'"{CLUSTER_ID}"', "null"),
        ("writeTime", "x"),
        ("}", ""),
    ]
    value_edits = [
        ("Put", "put"),
        ("==", ""),
        ('"107"', "107"),
        ("false", "0"),
        ('"cells":[', '"cells":[null,'),
        ("cells", "c"),
    ]
    bad_records = [
        (PEAR_KEY.replace(*edit).encode(), PEAR_VALUE.encode(), "malformed_key")
        for edit in key_edits
    ]
    bad_records += [
        (PEAR_KEY.encode(), PEAR_VALUE.replace(*edit).encode(), "malformed_value")
        for edit in value_edits
    ]
    bad_records += [
        (None, None, "malformed_key"),
        (
            PEAR_KEY.encode(),
            PEAR_VALUE.encode().replace(b"107", b"\xff"),
            "malformed_value",
        ),
    ]
    indented_value = json.dumps(
        {**json.loads(PEAR_VALUE), "families": 7, "other": None}, indent=2
    ).encode()
    pairs = [
        (PEAR_KEY.encode(), indented_value),
        *[record[:2] for record in bad_records],
    ]
    records = frame(
        spark,
        [("t", 0, offset, None, *pair) for offset, pair in enumerate(pairs)],
        TOPIC_RECORDS_SCHEMA,
    )
    entries, malformed = jobs.decode_records(records, folder("out"))
    assert dicts(entries.select(*ENTRY_COLUMNS)) == [PEAR_ENTRY]
    assert_rows(malformed.select("record_key", "record_value", "reason"), bad_records)


def test_invalid_upserts_are_rejected_with_a_reason(spark):
    columns = [
        {"name": "cf.n", "value": 10**20},
        {"name": "row", "value": 7},
        {"name": "ROW", "value": "later"},
    ]
    valid_upsert = {
        "action": "INSERTONDUP",
        "columns": columns,
        "table": "fruit",
        "ts": 5,
    }
    variants = {
        None: {},
        "no_table": {"table": 3},
        "no_ts": {"ts": None},
        "not_an_upsert": {"action": "DELETE"},
        "no_row_key": {"columns": [{"name": "Row", "value": None}, *columns]},
        "malformed": {"columns": [{"name": "cf.x", "value": 1.0}, *columns]},
    }
    decoded = messages.decode_upserts(
        lines(
            spark, [json.dumps(valid_upsert | variant) for variant in variants.values()]
        )
    )
    assert [row["reason"] for row in dicts(decoded)] == list(variants)
    cells = changelog.changes_to_cells(decoded.filter("reason IS NULL"))
    assert_rows(
        cells.select("row_key", "qualifier", "value"), [(b"7", "n", b"1" + b"0" * 20)]
    )


@pytest.mark.usefixtures("many_partitions")
def test_offsets_are_contiguous_and_consumers_resume(spark, folder):
    topics = TopicStore(spark, folder("topics"), partitions=2)
    consumer_offsets = StoredTable(spark, folder("consumer"))

    def publish(origins, batch_id):
        rows = [("t", b"hot", b"v", origin) for origin in origins] + [
            ("other", None, None, origins[0])
        ]
        schema = "topic STRING, record_key BINARY, record_value BINARY, origin INT"
        topics.publish(frame(spark, rows, schema), MicroBatchId("stream", batch_id))

    def poll():
        received = create_scratch_table(spark)
        jobs.poll_topics(topics.records(), ["t"], received, consumer_offsets)
        return received.read().select("offset_no", "origin")

    publish(range(40), 0)
    assert_rows(poll(), zip(range(40), range(40)))
    publish(range(40), 0)
    publish(range(40, 50), 1)
    assert_rows(poll(), zip(range(40, 50), range(40, 50)))
    assert poll().isEmpty()
    assert_rows(consumer_offsets.read().select("topic", "next_offset"), [("t", 50)])


def test_from_kafka_converts_rows_to_topic_records(spark):
    row = (b"k", b"v", "t", 3, 7, datetime(2025, 3, 21, tzinfo=UTC))
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    assert_rows(
        from_kafka(frame(spark, [row], schema)),
        [("t", 3, 7, 1742515200000, b"k", b"v")],
    )


def test_sampled_split_keys_stay_within_tolerance_despite_a_hot_row(spark):
    row_keys = spark.range(450_000).selectExpr(
        "binary(lpad(string(if(id < 300000, id, 7)), 6, '0')) AS row_key"
    )
    cells = frame(spark, [], CELLS_SCHEMA).unionByName(
        row_keys.selectExpr("*", "'n' namespace", "'t' table_name"), True
    )
    splits = collect_multiset(
        estimates.split_keys(cells, splits=10), "split_no", "int(string(split_key))"
    )
    assert sorted(split_no for split_no, _ in splits) == list(range(1, 11))
    assert all(abs(key - 300_000 * split_no / 11) <= 3000 for split_no, key in splits)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    row_key_expr = "CASE WHEN id % 50 = 0 THEN 'hot' WHEN id % 125 = 1 THEN 'warm' ELSE string(id) END"
    entries = spark.range(200_000).selectExpr(
        "'n' namespace",
        "'t' table_name",
        "'r' region_name",
        "id seq",
        "0L write_time",
        f"array(struct(binary({row_key_expr}) row_key)) cells",
    )
    ((_, row_key, region_cells, row_cells),) = collect_multiset(
        estimates.hot_rows(entries)
    )
    assert (row_key, region_cells) == (b"hot", 200_000) and abs(row_cells - 4000) <= 400
    assert all(
        abs(estimate - 194_402) <= 0.05 * 194_402
        for (estimate,) in collect_multiset(
            estimates.changed_rows(entries), "changed_rows"
        )
    )
