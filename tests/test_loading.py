from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cellwake.operators import telemetry
from cellwake.queries.tables import generate_table_name
from cellwake.schemas import CELLS_SCHEMA, FAMILIES_SCHEMA
from cellwake.sources import key_ranges
from cellwake.sources.database import Database, DatabaseTable, get_session_database
from tests.helpers import (
    PRICES_SCHEMA,
    assert_rows,
    cell,
    dicts,
    family,
    frame,
    write_text,
)

MERGED_PRICES_SCHEMA = f"{PRICES_SCHEMA}, _deleted BOOLEAN"


def count_sorted_files(folder):
    """Assert that each Parquet file under `folder` is sorted by key and return the number of non-empty files."""
    keys_per_file = [
        [
            (row["row_key"], row["family"], row["qualifier"], -row["ts"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        for path in Path(folder).rglob("*.parquet")
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    return sum(map(bool, keys_per_file))


@pytest.fixture
def database(spark):
    return Database(get_session_database(spark).url, batch_size=3)


@pytest.mark.usefixtures("many_partitions")
def test_key_ranges_are_disjoint_sorted_and_not_overwritten_by_default(spark, folder):
    row_keys = [b"", b"a", b"b", b"b\0", b"\x7f", b"\x80", b"\xff"]
    cells = frame(
        spark,
        [
            cell(qualifier, ts, row=key)
            for ts in (1, 3, 2)
            for key in row_keys
            for qualifier in "ba"
        ],
        CELLS_SCHEMA,
    )
    splits = [b"\x80", b"b", b"c", b"d"]
    assert key_ranges.write_key_ranges(cells, folder("table"), splits) == 42
    assert count_sorted_files(folder("table")) > 5
    assert_rows(
        key_ranges.describe_key_ranges(spark, folder("table"), 5),
        [
            (0, 12, 2, b"", b"a"),
            (1, 12, 2, b"b", b"b\0"),
            (2, 0, 0, None, None),
            (3, 6, 1, b"\x7f", b"\x7f"),
            (4, 12, 2, b"\x80", b"\xff"),
        ],
    )
    with pytest.raises(FileExistsError):
        key_ranges.write_key_ranges(cells, folder("table"), splits)
    assert (
        key_ranges.write_key_ranges(
            cells.filter("ts = 9"), folder("table"), [], overwrite=True
        )
        == 0
    )
    assert key_ranges.read_key_ranges(spark, folder("table")).isEmpty()


@pytest.mark.parametrize(
    ("tasks", "rows_per_task", "splits"), [(12, 33, 2), (1, 1, 1), (2, 3, 999_999)]
)
def test_generated_events_have_unique_sorted_keys(spark, tasks, rows_per_task, splits):
    events = telemetry.generate_events(spark, tasks, rows_per_task, splits, 1, "org", 0)
    keys = [event["row_key"] for event in dicts(events)]
    assert keys == sorted(set(keys)) and len(keys) == tasks * rows_per_task


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    table = DatabaseTable(spark, database, generate_table_name("t"))
    df = frame(spark, [(1, "a", 1.0)] * 4, PRICES_SCHEMA)
    table.create(df.schema)
    original_write = DatabaseTable._write

    def write_first_task_twice(self, batch_df, *args):
        original_write(self, batch_df.filter("load_row <= 3"), *args)
        original_write(self, batch_df, *args)

    monkeypatch.setattr(DatabaseTable, "_write", write_first_task_twice)
    table.insert(df)
    assert table.count() == 4
