"""Table name helpers for Python values and column expressions.

A table's full name is ``namespace:table``, or just ``table`` in the default namespace. Names are split on the first
colon.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at

DEFAULT_NAMESPACE = "default"


class TableName(NamedTuple):
    namespace: str
    table_name: str

    @classmethod
    def parse(cls, name: str | TableName) -> TableName:
        if isinstance(name, TableName):
            return name
        namespace, separator, table_name = name.partition(":")
        return cls(namespace, table_name) if separator else cls(DEFAULT_NAMESPACE, name)

    @property
    def qualified(self) -> str:
        """The namespace-qualified name, even for the default namespace."""
        return f"{self.namespace}:{self.table_name}"

    def __str__(self) -> str:
        return (
            self.table_name if self.namespace == DEFAULT_NAMESPACE else self.qualified
        )

    def columns(self) -> dict[str, Column]:
        """Return literal ``namespace`` and ``table_name`` columns for use with ``withColumns``."""
        return {"namespace": lit(self.namespace), "table_name": lit(self.table_name)}


def qualified_name() -> Column:
    """Return ``namespace:table_name`` for each row."""
    return expr("concat(namespace, ':', table_name)")


def full_name() -> Column:
    """Return each row's full table name, omitting the default namespace."""
    return expr(
        f"if(namespace = '{DEFAULT_NAMESPACE}', table_name, concat(namespace, ':', table_name))"
    )


def split_full_name(column: str) -> dict[str, Column]:
    """Split a column of full names into ``namespace`` and ``table_name`` columns for use with ``withColumns``."""
    colon_pos = f"instr({column}, ':')"
    return {
        "namespace": expr(
            f"if({colon_pos} = 0, '{DEFAULT_NAMESPACE}', substring_index({column}, ':', 1))"
        ),
        "table_name": expr(f"substring({column}, {colon_pos} + 1)"),
    }


def in_tables(tables: Iterable[str | TableName]) -> Column:
    """Build a predicate that matches rows of the given tables and can be pushed down to Parquet scans."""
    tables_by_namespace = defaultdict(list)
    for table in map(TableName.parse, tables):
        tables_by_namespace[table.namespace].append(table.table_name)
    condition = lit(False)
    for namespace, table_names in tables_by_namespace.items():
        condition |= (col("namespace") == namespace) & col("table_name").isin(
            table_names
        )
    return condition


def lookup_by_key(mapping: Mapping[str, str | int], key: Column) -> Column:
    """Look up ``key`` in a mapping from the settings, returning null if it is missing."""
    if not mapping:
        return lit(None).cast("string")
    return try_element_at(
        create_map(*[lit(part) for pair in mapping.items() for part in pair]), key
    )


def lookup_by_table(mapping: Mapping[str | TableName, str]) -> Column:
    """Look up each row's table in a mapping keyed by table name, returning null if it is missing."""
    return lookup_by_key(
        {TableName.parse(name).qualified: value for name, value in mapping.items()},
        qualified_name(),
    )


def quoted(name: str) -> str:
    """Backtick-quote a column or field name for Spark SQL, so it can contain dots, spaces or slashes."""
    return "`" + name.replace("`", "``") + "`"
