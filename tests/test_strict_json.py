"""Test that parsing accepts valid JSON of any size and rejects anything else. The malformed inputs are synthetic."""

import base64
import hashlib
import json
from datetime import date

import pytest

from cellwake.operators import messages
from cellwake.operators.json_rows import parse_members
from cellwake.operators.routing import Routes
from cellwake.plans.changelog import apply_records, publish_entries
from cellwake.queries.tables import create_scratch_table
from cellwake.schemas import ENTRIES_SCHEMA
from cellwake.sources.cell_store import CellStore
from cellwake.sources.topics import TopicStore
from tests.helpers import assert_rows, cell, dicts, entry, frame, lines

JSON_SUFFIXES = [
    '],"x":[',
    '],"closed":true} junk',
    '],"documents":[{"id":2}',
    ',"end":null}}',
    ',"end":null}} junk',
    ',"x":null',
    ',"document":{}',
    '},"x":{"y":1',
    '},"value":{"document":{}',
    ',"\\u0065nd":null}}',
    "}}",
    ' "',
    " {}",
]
UPSERT_DOCUMENT = {
    "action": "INSERTONDUP",
    "columns": [{"name": "ROW", "value": "r"}],
    "table": "t",
    "ts": 1,
}


def accepted(decoded_df):
    return [row["reason"] is None for row in dicts(decoded_df.select("reason"))]


@pytest.mark.parametrize(
    ("shape", "line"),
    [("object", '{"id":1}'), ("array", '[{"id":1}]'), ("map", '{"a":{}}')],
)
def test_parse_members_rejects_trailing_content(spark, shape, line):
    parsed_df = parse_members(
        lines(spark, [line + suffix for suffix in [" \t", *JSON_SUFFIXES]]),
        "id INT",
        shape,
    )
    assert accepted(parsed_df) == [True] + [False] * len(JSON_SUFFIXES)


def test_upsert_and_message_decoders_reject_trailing_content(spark):
    upserts_df = lines(
        spark, [json.dumps(UPSERT_DOCUMENT) + suffix for suffix in ["", *JSON_SUFFIXES]]
    )
    assert accepted(messages.decode_upserts(upserts_df)) == [True] + [False] * len(
        JSON_SUFFIXES
    )

    (valid_record,) = dicts(
        messages.encode_messages(frame(spark, [entry(1, [cell()])], ENTRIES_SCHEMA))
    )
    key = valid_record["record_key"]
    value = valid_record["record_value"]
    suffixes = [suffix.encode() for suffix in JSON_SUFFIXES]
    records = [
        (key, value),
        *[(key + suffix, value) for suffix in suffixes],
        *[(key, value + suffix) for suffix in suffixes],
    ]
    decoded_df = messages.decode_messages(
        frame(spark, records, "record_key BINARY, record_value BINARY")
    )
    assert accepted(decoded_df) == [True] + [False] * 2 * len(JSON_SUFFIXES)


def test_strings_round_trip_unchanged(spark):
    texts = [
        "",
        "~",
        '"~',
        "\\",
        '\\"',
        "12",
        "null",
        '{"a":"b"}',
        "\u2028🍐",
        '"' * 40_000,
    ]
    parsed_df = parse_members(
        lines(spark, [json.dumps({text: {"name": text}}) for text in texts]),
        "name STRING",
        "map",
    )
    assert_rows(
        parsed_df.select("member_key", "name"), [(text, text) for text in texts]
    )


def test_deep_nesting_and_long_numbers_are_rejected_only_on_type_mismatch(spark):
    nested_array = "[" * 50_000 + "]" * 50_000
    long_number = "9" * 2000
    documents = [
        f'{{"{name}":{value}}}'
        for name in ("other", "name", "id")
        for value in (nested_array, long_number)
    ]
    unterminated = '{"name":"' + '\\"' * 200_000
    parsed_df = parse_members(
        lines(spark, [*documents, unterminated]), "id BIGINT, name STRING", "object"
    )
    assert accepted(parsed_df) == [True, True] + [False] * 5
    upsert = json.dumps(UPSERT_DOCUMENT).replace('"r"', long_number)
    assert_rows(
        messages.decode_upserts(lines(spark, [upsert])).select("row_key"),
        [(long_number.encode(),)],
    )


def test_parse_members_supports_date_binary_and_array_types(spark):
    valid_doc = {
        "day": "2025-03-21",
        "data": base64.b64encode(b"\xff").decode(),
        "tags": ["~a", '"'],
    }
    documents = map(
        json.dumps, [valid_doc, valid_doc | {"day": "soon"}, valid_doc | {"tags": 3}]
    )
    parsed_rows = dicts(
        parse_members(
            lines(spark, documents),
            "day DATE, data BINARY, tags ARRAY<STRING>",
            "object",
        )
    )
    assert [parsed_rows[0][name] for name in valid_doc] == [
        date(2025, 3, 21),
        b"\xff",
        ["~a", '"'],
    ]
    assert [row["reason"] for row in parsed_rows] == [None, "malformed", "malformed"]


def test_20_mb_value_round_trips_through_topics(spark, folder):
    cells_template = "transform(cells, c -> struct(c.row_key, c.family, c.qualifier, c.ts, c.cell_type, {} AS value)) AS cells"
    entries_df = frame(spark, [entry(1, [cell()])], ENTRIES_SCHEMA).repartition(1)
    entries_df = entries_df.selectExpr(
        "* EXCEPT (cells)",
        cells_template.format("binary(repeat(string(c.value), 20000000))"),
    )
    topics = TopicStore(spark, folder("topics"))
    replica = CellStore(spark, folder("replica"))
    publish_entries(
        entries_df, Routes(database="all"), topics, create_scratch_table(spark)
    )
    apply_records(topics.records(), replica, create_scratch_table(spark))
    assert_rows(
        replica.cells().selectExpr("md5(value)"),
        [(hashlib.md5(b"x" * 20_000_000).hexdigest(),)],
    )
