from datetime import date, datetime

import pytest

from cellwake.plans.extract_rules import ExtractRule, audit_extracts, replicate_extract
from cellwake.schemas import FRAGMENTS_SCHEMA
from cellwake.sources.stored_table import StoredTable
from tests.helpers import assert_rows, frame
from tests.test_extracts import FRUIT, fragments, fruit


def test_rule_sets_target_table_column_mapping_and_conflict_policy(spark, folder):
    rule = ExtractRule.from_json(
        """{"tables": {"namespaces": {"extract": "shop"}}, "conflicts": {"on_insert": "error"},
            "columns": {"ID": "fruit_id", "name": "label", "PRICE": null, "/X/NOTE": null}}"""
    )
    payloads = [
        fruit(1, name="first"),
        fruit(1, name="again"),
        fruit(2),
        fruit(2, "D"),
        fruit(""),
        fruit(3, "?"),
    ]
    fragments_df = frame(spark, fragments(payloads)[::-1], FRAGMENTS_SCHEMA)
    for _ in range(2):
        table = replicate_extract(
            fragments_df, FRUIT, rule, folder("root"), folder("bad")
        )
    assert table.columns == ["fruit_id", "label", "pointer", "package_no", "record_no"]
    assert_rows(
        StoredTable(spark, folder("root/shop/FRUIT")).read(), [(1, "first", "p1", 0, 0)]
    )
    assert_rows(
        spark.read.parquet(folder("bad/records")).select("record_no", "fault"),
        [(4, "keyless"), (5, "mode")],
    )
    assert_rows(
        spark.read.parquet(folder("bad/conflicts")).select("record_no", "conflict"),
        [(1, "insert_present")],
    )


@pytest.mark.parametrize(
    "document",
    [
        '{"columns": {"ID": null}}',
        '{"columns": {"COLOUR": "c"}}',
        '{"tables": {"exclude": ["extract:FRUIT"]}}',
    ],
)
def test_invalid_rule_raises_value_error(spark, folder, document):
    with pytest.raises(ValueError):
        replicate_extract(
            frame(spark, [], FRAGMENTS_SCHEMA),
            FRUIT,
            ExtractRule.from_json(document),
            folder("a"),
            folder("b"),
        )


def test_audit_deduplicates_records_and_applies_rule_mappings(spark, folder):
    rule = ExtractRule.from_json(
        """{"columns": {"PRICE": null, "/X/NOTE": null}, "operation_codes": {"delete": "gone"},
            "audit": {"operation": "op", "identity": "no", "load_date": "day"}}"""
    )
    first = fragments([fruit(1), fruit("", "D", "last")], package=1)
    late = fragments([fruit(1, "U")], package=0)
    for day, fragment_rows in (
        (1, first + fragments([fruit(9)], pointer="p0", mode="F")),
        (2, late + first),
    ):
        loaded_at = datetime(2025, 4, day)
        fragments_df = frame(spark, fragment_rows, FRAGMENTS_SCHEMA)
        audits = audit_extracts(
            fragments_df, [FRUIT], rule, loaded_at, folder("root"), folder("bad")
        )
    assert_rows(
        audits["FRUIT"].read(),
        [
            ("p1", 1, 0, "I", 1, date(2025, 4, 1), 1, "🍉"),
            ("p1", 1, 1, "gone", 2, date(2025, 4, 1), None, "last"),
            ("p1", 0, 0, "U", 3, date(2025, 4, 2), 1, "🍉"),
        ],
    )
