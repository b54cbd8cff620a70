import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cellwake.operators import fixed_width
from cellwake.operators.layouts import Field, Layout
from cellwake.plans import extracts as jobs
from cellwake.schemas import FRAGMENTS_SCHEMA
from cellwake.sources.record_store import RecordStore
from cellwake.streaming import extracts as streams
from cellwake.streaming.runner import Schedule
from tests.helpers import (
    StreamInputDir,
    assert_rows,
    dicts,
    fail_once,
    frame,
    read_output_lines,
)

CONTROL_FIELDS = [
    Field("ODQ_CHANGEMODE", "CHAR", 1),
    Field("ODQ_ENTITYCNTR", "DEC", 20, length=19),
]

FRUIT = Layout(
    "FRUIT",
    [
        Field("ID", "INT4", 11, is_key=True),
        Field("NAME", "CHAR", 10),
        Field("PRICE", "FLTP", 24),
        Field("/X/NOTE", "CHAR", 230),
        *CONTROL_FIELDS,
    ],
)


def record(layout, *texts):
    padded = (
        text + " " * (field.width - len(text.encode("utf-16-le")) // 2)
        for field, text in zip(layout.fields, texts)
    )
    return "".join(padded).encode()


def fruit(key, mode="C", name="🍉", price="  6.0000000000000000E+02"):
    # The note field makes a multi-byte character span the fragment boundary.
    return record(FRUIT, str(key), name, price, "€" * 100, mode, "1")


def fragments(payloads, layout=FRUIT, pointer="p1", package=0, mode="D"):
    num_fragments = layout.fragments_per_record
    return [
        (
            layout.extractor,
            mode,
            pointer,
            package,
            record_no * num_fragments + fragment_idx,
            payload[250 * fragment_idx :][
                : 250 if fragment_idx < num_fragments - 1 else None
            ],
        )
        for record_no, payload in enumerate(payloads)
        for fragment_idx in range(num_fragments)
    ]


@pytest.mark.parametrize(("width", "expected"), [(250, 1), (251, 2), (600, 3)])
def test_fragments_per_record(width, expected):
    assert (
        Layout(
            "X", [Field("A", "CHAR", width - 21), *CONTROL_FIELDS]
        ).fragments_per_record
        == expected
    )


def test_decode_parses_and_validates_each_field_type(spark):
    invalid = object()
    cases_by_type = {
        "int2": {
            "1-": -1,
            "+07": 7,
            "2147483648-": -(2**31),
            "2147483648": invalid,
            "-5-": invalid,
            "-": invalid,
            "1.0": invalid,
        },
        "INT8": {
            "9876543210987-": -9876543210987,
            "\t\x00 ": None,
            "1 2": invalid,
            "١": invalid,
        },
        "CURR": {
            "987.43-": Decimal("-987.43"),
            "9.": Decimal(9),
            ".500": Decimal("0.5"),
            "1.005": invalid,
            "1000": invalid,
            ".": invalid,
            "1e1": invalid,
        },
        "FLTP": {
            "-2.7182800E+00": -2.71828,
            ".5": 0.5,
            "1.5-": invalid,
            "NaN": invalid,
            "1d": invalid,
        },
        "DATS": {
            "20240229": date(2024, 2, 29),
            "20250229": None,
            "00000000": None,
            "00000101": None,
            "abcdefgh": None,
            "250301": invalid,
        },
        "TIMS": {"000403": "00:04:03", "0930": invalid, "12:345": invalid},
        "RAW": {" C0é ": "C0é".encode()},
        "NUMC": {"007": "007", "\x1f a  b\xa0\n": "a  b\xa0", "￾﻿": "￾﻿"},
    }
    layout = Layout(
        "TYPES",
        [
            *(Field(code, code, 16, length=5, decimals=2) for code in cases_by_type),
            *CONTROL_FIELDS,
        ],
    )
    cases = [
        (code, text, expected)
        for code, type_cases in cases_by_type.items()
        for text, expected in type_cases.items()
    ]
    payloads = [
        record(
            layout, *(text if name == code else "" for name in cases_by_type), "C", "1"
        )
        for code, text, _ in cases
    ]
    decoded = fixed_width.decode(
        frame(spark, fragments(payloads, layout), FRAGMENTS_SCHEMA), layout
    ).orderBy("record_no")
    for (code, text, expected), row in zip(cases, dicts(decoded), strict=True):
        if expected is invalid:
            assert (row["fault"], row["field_name"]) == ("value", code), text
        else:
            assert row["fields"][code] == expected, text


def test_decode_reports_errors_in_precedence_order(spark):
    # The corrupt payloads are synthetic test data.
    payloads = [
        b"\xff" + fruit(0),
        fruit(1)[:300] + b"\xff",
        fruit("x")[:-1],
        fruit("x", name="123456789🍉"),
        fruit(4, mode="?", price="much"),
        fruit(5, mode="c"),
        fruit(""),
        fruit(7) + bytes(28),
    ]
    fragments_df = frame(spark, fragments(payloads)[1:] * 2, FRAGMENTS_SCHEMA)
    decoded = fixed_width.decode(fragments_df, FRUIT, require_key=True).orderBy(
        "record_no"
    )
    assert [(row["fault"], row["field_name"]) for row in dicts(decoded)] == [
        ("fragments", None),
        ("encoding", None),
        ("short", None),
        ("split", "NAME"),
        ("value", "PRICE"),
        ("mode", None),
        ("keyless", None),
        (None, None),
    ]


def test_change_modes_produce_before_and_after_images(spark, folder):
    fragments_df = frame(
        spark, fragments([fruit(101, mode) for mode in "CUD"]), FRAGMENTS_SCHEMA
    )
    changes = (
        jobs.load_changes(fragments_df, [FRUIT], folder("root"))["FRUIT"]
        .sound()
        .orderBy("record_no")
    )
    row = {"id": 101, "name": "🍉", "price": 600.0, "/x/note": "€" * 100}
    placeholder = {"id": 101, "name": "", "price": 0.0, "/x/note": ""}
    assert [
        (
            change["change_type"],
            change["key_names"],
            change["before_row"],
            change["after_row"],
        )
        for change in dicts(changes)
    ] == [
        ("INSERT", ["ID"], None, row),
        ("UPDATE", ["ID"], placeholder, row),
        ("DELETE", ["ID"], row, None),
    ]


def test_export_json_keeps_blank_text_and_rejects_blank_numbers(spark, folder):
    deltas = fragments([fruit("1-", mode="?", name=""), fruit(2, price="")])
    fragments_df = frame(
        spark, deltas + fragments([fruit(3)], pointer="p0", mode="F"), FRAGMENTS_SCHEMA
    )
    jobs.export_json(fragments_df, [FRUIT], folder("json"), folder("rejects"), mode="D")
    assert [json.loads(line) for line in read_output_lines(folder("json"))] == [
        {
            "_record": {
                "extractor": "FRUIT",
                "pointer": "p1",
                "package_no": 0,
                "record_no": 0,
            },
            "ID": -1,
            "NAME": "",
            "PRICE": 600.0,
            "/X/NOTE": "€" * 100,
            "ODQ_CHANGEMODE": "?",
            "ODQ_ENTITYCNTR": 1,
        }
    ]
    assert_rows(
        spark.read.parquet(folder("rejects")).select(
            "record_no", "fault", "field_name"
        ),
        [(1, "value", "PRICE")],
    )


def test_reload_overwrites_rows_and_rejects_of_selected_packages_only(spark, folder):
    first = fragments([fruit(1), fruit("x"), fruit(3)], package=0) + fragments(
        [fruit(4)], package=1
    )
    second = fragments([fruit(11), fruit(12)], package=0) + fragments(
        [fruit(14)], package=1
    )
    jobs.load_records(frame(spark, first, FRAGMENTS_SCHEMA), [FRUIT], folder("root"))
    packages = frame(
        spark,
        [("FRUIT", "p1", 0)],
        "extractor STRING, pointer STRING, package_no BIGINT",
    )
    store = jobs.reload_packages(
        frame(spark, second, FRAGMENTS_SCHEMA), [FRUIT], folder("root"), packages
    )["FRUIT"]
    assert_rows(store.sound().select("fields.ID"), [(11,), (12,), (4,)])
    assert store.quarantine().isEmpty()


def test_full_load_overwrites_with_latest_or_specified_extraction(spark, folder):
    def load_ids(fragment_rows, pointer=None):
        stores = jobs.load_full_extracts(
            frame(spark, fragment_rows, FRAGMENTS_SCHEMA),
            [FRUIT],
            folder("root"),
            pointer,
        )
        return [row["ID"] for row in dicts(stores["FRUIT"].sound().select("fields.ID"))]

    old, new = (fragments([fruit(key)], pointer=f"p{key}", mode="F") for key in (1, 2))
    delta = fragments([fruit(3)], pointer="p3")
    assert load_ids(old + new + delta) == [2]
    assert load_ids(old + new + delta, pointer="p1") == [1]
    assert load_ids(delta) == []


def test_deltas_merge_without_a_full_extraction(spark, folder):
    deltas = fragments(
        [fruit(1), fruit("01", "D"), fruit(2, "U", name="new"), fruit("")]
    )
    table = jobs.merge_deltas(
        frame(spark, deltas, FRAGMENTS_SCHEMA), [FRUIT], folder("root")
    )["FRUIT"]
    assert_rows(table.rows().select("id", "name"), [(2, "new")])
    assert_rows(
        RecordStore(spark, folder("root"), "FRUIT").quarantine().select("fault"),
        [("keyless",)],
    )


def test_subscribers_get_records_exactly_once_despite_late_and_duplicate_fragments(
    spark, folder, monkeypatch
):
    input_dir = StreamInputDir(spark, folder("inbox"), FRAGMENTS_SCHEMA)
    fragment_rows = fragments([fruit(0), fruit(1), fruit("x")])

    def run_stream(**options):
        store = streams.follow_deltas(
            input_dir.stream(), [FRUIT], folder("root"), "a/b", **options
        )["FRUIT"]
        return store.records().select("record_no", "after_row.id", "fault")

    input_dir.land(fragment_rows[:3])
    assert_rows(run_stream(), [(0, 0, None), (1, None, "fragments")])

    input_dir.land(fragment_rows[:1] + fragment_rows[3:])
    input_dir.land(fragment_rows)
    fail_once(monkeypatch, RecordStore, "receive", after=True)
    with pytest.raises(StreamingQueryException):
        run_stream(schedule=Schedule(attempts=1))
    expected = [(0, 0, None), (1, 1, None), (2, None, "value")]
    assert_rows(run_stream(), expected)

    folder_before_reset = streams.get_subscriber_folder(spark, folder("root"), "a/b")
    assert_rows(run_stream(reset=True), expected)
    assert (
        streams.get_subscriber_folder(spark, folder("root"), "a/b")
        != folder_before_reset
    )


def test_late_package_does_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, folder, monkeypatch
):
    full_extract = frame(
        spark,
        fragments([fruit(1), fruit(2), fruit(3)], pointer="p1", mode="F"),
        FRAGMENTS_SCHEMA,
    )
    input_dir = StreamInputDir(spark, folder("inbox"), FRAGMENTS_SCHEMA)

    def run_stream():
        return streams.maintain_table(
            full_extract,
            input_dir.stream(),
            FRUIT,
            folder("root"),
            Schedule(attempts=1),
        )

    input_dir.land(
        fragments([fruit(1, "D"), fruit(2, "U", name="newest")], pointer="p3")
    )
    fail_once(monkeypatch, RecordStore, "receive")
    with pytest.raises(StreamingQueryException):
        run_stream()
    late = fragments([fruit(key, "U", name="late") for key in (1, 2, 4)], pointer="p2")
    input_dir.land(late + fragments([fruit(5)], pointer="p0"))
    assert_rows(
        run_stream().rows().select("id", "name"),
        [(2, "newest"), (3, "🍉"), (4, "late")],
    )


def test_incomplete_record_is_reprocessed_only_when_more_fragments_arrive(
    spark, folder
):
    input_dir, (head, tail) = StreamInputDir(
        spark, folder("inbox"), FRAGMENTS_SCHEMA
    ), fragments([fruit(1)])

    def run_stream(*batches):
        for batch in batches:
            input_dir.land(batch)
        return streams.follow_deltas(
            input_dir.stream(), [FRUIT], folder("root"), "reader"
        )["FRUIT"]

    assert_rows(
        run_stream([head], fragments([fruit(2)], package=1))
        .quarantine()
        .select("package_no"),
        [(0,)],
    )
    assert len(list(Path(folder("root")).rglob("state=incomplete"))) == 1
    assert_rows(run_stream([tail]).records().select("after_row.id"), [(1,), (2,)])
