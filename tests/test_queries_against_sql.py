"""Test that each query with DuckDB reference SQL returns the same columns and rows as that SQL."""

import importlib
import pkgutil

import duckdb
import pytest

import cellwake.queries
from cellwake.queries.tables import SCHEMAS
from tests.helpers import assert_rows


def find_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        cellwake.queries.__path__, "cellwake.queries."
    ):
        members = vars(importlib.import_module(module_info.name))
        for name, query in members.items():
            if (
                callable(query)
                and not name.startswith("_")
                and f"{name.upper()}_SQL" in members
            ):
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, database, query, sql):
    result_df = query(spark, data_dir)
    expected = database.sql(sql)
    assert result_df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows
    assert_rows(result_df, expected_rows)
