import base64
import random
import struct
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cellwake.functions import names, strict_json, text
from cellwake.functions.names import TableName
from tests.helpers import assert_rows, dicts, frame
from tests.models.cells import to_cell_text


def apply_column_function(spark, function, values, data_type):
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in dicts(df.select(function(col("value")).alias("result")))
    ]


def test_table_names_split_at_first_colon_in_python_and_spark(spark):
    expected = {
        "t": ("default", "t"),
        "a:b": ("a", "b"),
        "a:b:c": ("a", "b:c"),
        ":t": ("", "t"),
        "": ("default", ""),
    }
    assert {name: TableName.parse(name) for name in expected} == expected
    split_df = frame(spark, [(name,) for name in expected], "name STRING").withColumns(
        names.split_full_name("name")
    )
    assert_rows(
        split_df.select("*", names.full_name()),
        [(name, *parts, name) for name, parts in expected.items()],
    )


def test_printable_escapes_backslash_and_non_printable_bytes(spark):
    data = bytes(range(256))
    expected = "".join(
        chr(byte) if 32 <= byte < 127 and byte != 92 else f"\\x{byte:02X}"
        for byte in data
    )
    assert apply_column_function(
        spark, text.printable, [data, b"", b"a+b %41", b"%41\n"], "BINARY"
    ) == [expected, "", "a+b %41", "%41\\x0A"]


def test_base64_encodes_without_line_breaks_and_decodes_strictly(spark):
    assert apply_column_function(spark, text.to_base64, [b"\xfb" * 200], "BINARY") == [
        base64.b64encode(b"\xfb" * 200).decode()
    ]
    inputs = ["", "QQ==", "QUI=", "QQ", "QQ==\n", "Q===", "QQ=A", "-_-_", "QU I"]
    assert apply_column_function(spark, text.from_base64, inputs, "STRING") == [
        b"",
        b"A",
        b"AB",
        *[None] * 6,
    ]


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = random.Random(5)
    values = [
        0.0,
        800.0,
        1.5e7,
        1e7,
        9999999.5,
        0.001,
        0.0009,
        2e23,
        1e23,
        -2.82879384806159e17,
        0.1 + 0.2,
    ]
    values += [
        float(f"{rng.randrange(10**6)}e{rng.randrange(-30, 30)}") for _ in range(3000)
    ]
    assert apply_column_function(spark, text.shortest_double, values, "DOUBLE") == [
        to_cell_text(value) for value in values
    ]

    random_doubles = [
        struct.unpack("d", struct.pack("Q", rng.randrange(2**53, 2**62)))[0]
        for _ in range(3000)
    ]
    for value, formatted in zip(
        random_doubles,
        apply_column_function(spark, text.shortest_double, random_doubles, "DOUBLE"),
    ):
        assert float(formatted) == value and len(formatted) == len(to_cell_text(value))


def test_epoch_conversion_ignores_session_time_zone(spark):
    expected = [
        datetime(1969, 12, 31, 23, 59, 59, 999000),
        datetime(2025, 3, 9, 2, 30),
        None,
        None,
    ]
    assert (
        apply_column_function(
            spark, text.utc_time, [-1, 1741487400000, 2**62, None], "BIGINT"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("documents", "expected"),
    [
        (['{"n":1}', ' { "x" : [ ] ,\n"n" : 1 } ', '{"n":2,"n":1}'], {"n": 1}),
        (
            [
                '{"n":1}x',
                '{"n":1}}',
                '{"n":1}]}',
                '{"n":1},{"n":1}',
                '{"n":1}{"n":1}',
                '{"n":1',
                '{"n":1,}',
            ],
            None,
        ),
        (
            [
                "",
                "null",
                "7",
                '[{"n":1}]',
                "{'n':1}",
                '{"n":"1"}',
                '{"n":1.0}',
                '{"n":01}',
                '{"n":1,"x":NaN}',
                None,
            ],
            None,
        ),
    ],
)
def test_strict_json_requires_single_document_matching_schema(
    spark, documents, expected
):
    parsed = apply_column_function(
        spark,
        lambda value: strict_json.parse(value, "STRUCT<n INT>"),
        documents,
        "STRING",
    )
    assert parsed == [expected] * len(documents)
