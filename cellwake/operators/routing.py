"""Replication scope filtering and topic routing for log entries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    replace,
    size,
    when,
)

from cellwake.functions.names import (
    TableName,
    in_tables,
    lookup_by_key,
    lookup_by_table,
)
from cellwake.operators.joins import lookup_join
from cellwake.schemas import TABLE_KEY

_IS_REPLICATED_SQL = "replication_scope = 1"


@dataclass(frozen=True)
class Scope:
    """A filter on tables and namespaces. Matches all tables if neither is specified."""

    tables: Sequence[str] | None = None
    namespaces: Sequence[str] | None = None

    @property
    def is_everything(self) -> bool:
        return self.tables is None and self.namespaces is None

    def condition(self) -> Column:
        """Return a predicate that is true for rows whose table is in scope."""
        if self.is_everything:
            return lit(True)
        return in_tables(self.tables or []) | col("namespace").isin(
            list(self.namespaces or [])
        )

    def select(self, existing_tables: Iterable[TableName]) -> list[TableName]:
        """Return the tables in scope. Listed tables are included even if they don't exist, so they can be reported."""
        matching = {
            table
            for table in existing_tables
            if self.is_everything or table.namespace in (self.namespaces or [])
        }
        return sorted(matching | set(map(TableName.parse, self.tables or [])))


@dataclass(frozen=True)
class Routes:
    """Topic routing rules, in order of precedence: table, namespace, then the database-wide default.

    The database topic may contain ``{namespace}`` and ``{table}`` placeholders to give each table its own topic.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    namespaces: Mapping[str, str] = field(default_factory=dict)
    database: str | None = None


def filter_scope(entries: DataFrame, scope: Scope, families: DataFrame) -> DataFrame:
    """Filter entries to those in scope, keeping only the cells of families with ``replication_scope`` 1.

    Entries with no remaining cells are dropped. Adds ``kept_positions`` (the original indexes of the remaining cells)
    and ``dropped_cells`` (the number of cells removed).
    """
    replicated_families = (
        families.filter(_IS_REPLICATED_SQL)
        .groupBy(*TABLE_KEY)
        .agg(collect_set("family").alias("replicated"))
    )
    positions_sql = "array_compact(transform(cells, (cell, pos) -> if(array_contains(replicated, cell.family), pos, NULL)))"
    return (
        lookup_join(
            entries.filter(scope.condition()), replicated_families, TABLE_KEY, "inner"
        )
        .filter("arrays_overlap(cells.family, replicated)")
        .withColumn("kept_positions", expr(positions_sql))
        .withColumn("dropped_cells", size("cells") - size("kept_positions"))
        .withColumn("cells", expr("transform(kept_positions, pos -> cells[pos])"))
        .drop("replicated")
    )


def filter_replicated_cells(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Return the cells of families with ``replication_scope`` 1."""
    join_keys = [*TABLE_KEY, "family"]
    return lookup_join(
        cells,
        families.filter(_IS_REPLICATED_SQL).select(*join_keys),
        join_keys,
        "left_semi",
    )


def route_topics(entries: DataFrame, routes: Routes) -> DataFrame:
    """Add each entry's ``topic`` and ``route_kind``: table, namespace, database, or none (with a null topic)."""
    database_topic = lit(routes.database).cast("string")
    for placeholder, column in (
        ("{namespace}", "namespace"),
        ("{table}", "table_name"),
    ):
        database_topic = replace(database_topic, lit(placeholder), column)
    topics = {
        "table": lookup_by_table(routes.tables),
        "namespace": lookup_by_key(routes.namespaces, col("namespace")),
        "database": database_topic,
    }
    route_kinds = [when(topic.isNotNull(), kind) for kind, topic in topics.items()]
    return entries.withColumns(
        {
            "topic": coalesce(*topics.values()),
            "route_kind": coalesce(*route_kinds, lit("none")),
        }
    )
