from datetime import datetime

import pytest

from cellwake.operators import json_rows, sealing
from cellwake.plans import columns as jobs
from tests.helpers import (
    assert_rows,
    collect_multiset,
    get_final_plan,
    frame,
    lines,
    read_output_lines,
)

# Dummy passphrases, used only in these tests.
PASSPHRASE = "made-up-phrase"
OTHER_PASSPHRASE = "another-made-up-phrase"

MEMBER_SCHEMA = "id INT, name STRING, born TIMESTAMP_NTZ"


def test_export_json_null_modes(spark, folder):
    df = frame(
        spark,
        [('"é"\x1f', None, None, None, None)],
        "a STRING, b STRING, n INT, ok BOOLEAN, at TIMESTAMP_NTZ",
    )
    jobs.export_json(
        df,
        {"at": "at", "ok": "ok", "n": "n", "b": "b", "a": "x.y"},
        folder("out"),
        json_rows.NULL_MODES,
    )
    expected_suffix = r'"x.y":"\"é\"\u001F"}'
    assert read_output_lines(folder("out/null_mode=omit")) == ["{" + expected_suffix]
    assert read_output_lines(folder("out/null_mode=keep")) == [
        '{"at":null,"ok":null,"n":null,"b":null,' + expected_suffix
    ]
    assert read_output_lines(folder("out/null_mode=default")) == [
        '{"at":null,"ok":false,"n":0,"b":"",' + expected_suffix
    ]


@pytest.mark.parametrize(
    ("shape", "good", "members", "bad"),
    [
        (
            "object",
            ['{"ID":1,"name":null,"born":-1000}'],
            [("", None, None, datetime(1969, 12, 31, 23, 59, 59))],
            [
                '{"id":2147483648}',
                '{"name":5}',
                '{"born":"1"}',
                '{"born":9223372036854775807}',
                "[{}]",
                "null",
                "",
            ],
        ),
        (
            "array",
            ["[]", '[{},{"name":""}]'],
            [("0", None, None, None), ("1", None, "", None)],
            ["{}", "[null]", "[{},1]"],
        ),
        (
            "map",
            ["{}", '{"a":{"id":1},"":{"id":2},"a":{"id":3}}'],
            [("", 2, None, None), ("a", 3, None, None)],
            ["[]", '{"a":null}', '{"a":{},"b":{"id":true}}', '{"id":1}'],
        ),
    ],
)
def test_import_json_shapes(spark, folder, shape, good, members, bad):
    accepted, rejected = jobs.import_json(
        lines(spark, good + bad), MEMBER_SCHEMA, shape, folder("out")
    )
    assert_rows(accepted.drop("file_name", "line_no"), members)
    assert_rows(rejected.select("line"), [(line,) for line in bad])


@pytest.mark.parametrize("scheme", sealing.SCHEMES)
def test_encrypted_columns_decrypt_only_with_correct_passphrase(spark, folder, scheme):
    rows = list(enumerate(["", "same", "same", "x" * 32, "x" * 65, " 🍐\n" * 99, None]))
    encrypted = jobs.encrypt_table(
        frame(spark, rows, "id INT, plain STRING"),
        {"plain": scheme},
        PASSPHRASE,
        folder("sealed"),
    )
    assert len(collect_multiset(encrypted, "plain")) == len(rows)

    decrypted, failed = jobs.decrypt_table(
        encrypted, {"plain": scheme}, PASSPHRASE, folder("opened")
    )
    assert_rows(decrypted, rows)
    assert failed.isEmpty()

    decrypted, failed = jobs.decrypt_table(
        encrypted, {"plain": scheme}, OTHER_PASSPHRASE, folder("opened")
    )
    assert_rows(decrypted, rows[-1:])
    assert collect_multiset(failed.drop("reason")) == collect_multiset(
        encrypted.filter("plain IS NOT NULL")
    )


def test_passphrase_is_not_exposed_in_query_plan(spark):
    plan = get_final_plan(
        sealing.encrypt_columns(spark.range(2), {"id": "md5"}, PASSPHRASE)
    )
    assert "aesEncrypt" in plan or "aes_encrypt" in plan
    assert PASSPHRASE not in plan and PASSPHRASE.encode().hex().upper() not in plan
