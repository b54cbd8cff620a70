"""Resolve cell versions and delete markers to determine which cells are visible to a reader.

A delete marker (tombstone) masks Puts in the same row and family, regardless of arrival order:

====================  ==================  ======================
Marker                Qualifiers          Timestamps
====================  ==================  ======================
Delete                same                same
DeleteColumn          same                same or earlier
DeleteFamilyVersion   all                 same
DeleteFamily          all                 same or earlier
====================  ==================  ======================

A single row may hold a large share of all cells, so this module avoids windows partitioned by row. Cells are shuffled
without pre-aggregation at most once, to join them with the markers at the same timestamp. Versions are then reduced to
one per column, with partial aggregation before the shuffle. All joins are equi-joins, so adaptive query execution can
broadcast them or split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from cellwake.execution import evaluated_once, union_all
from cellwake.operators.joins import find_hot_keys, lookup_join
from cellwake.schemas import (
    CELL_COLUMNS,
    COLUMN_KEY,
    DELETE_COLUMN,
    DELETE_FAMILY,
    DELETE_FAMILY_VERSION,
    DELETE_VERSION,
    PUT,
    ROW,
    ROW_FAMILY_KEY,
)

# Salt the cell-to-marker join with this many qualifier hash buckets, so a wide row is spread across tasks.
_QUALIFIER_BUCKETS = 16


class _ReadView(NamedTuple):
    """SQL fragments that define a view: a Put filter, a DeleteColumn/DeleteFamily filter and the Put ranking order."""

    puts: str = "true"
    markers: str = "true"
    rank: str = "ts, seq, pos, value"


def get_current_cells(cells: DataFrame) -> DataFrame:
    """Return the visible Put with the greatest (ts, seq, pos, value) for each column."""
    return _resolve_current_cells(cells, {"newest": _ReadView()}).select(
        *COLUMN_KEY, "newest.*"
    )


def get_current_and_earlier_cells(cells: DataFrame, is_earlier_sql: str) -> DataFrame:
    """Return current cells with ``earlier``: the current cell among the Puts matching ``is_earlier_sql``, or null."""
    return _resolve_current_cells(
        cells, {"newest": _ReadView(), "earlier": _ReadView(is_earlier_sql)}
    ).select(*COLUMN_KEY, "newest.*", "earlier")


def get_current_cells_by_side(**sides: DataFrame) -> DataFrame:
    """Return each column that is live on any side, with one struct per side holding that side's current cell.

    All sides are resolved in a single aggregation.
    """
    cells = union_all(
        df.selectExpr(*CELL_COLUMNS, f"{index} AS side")
        for index, df in enumerate(sides.values())
    )
    views = {
        name: _ReadView(f"side = {index}", f"side = {index}")
        for index, name in enumerate(sides)
    }
    return _resolve_current_cells(cells, views, owner=["side"])


def get_current_timestamps(cells: DataFrame) -> DataFrame:
    """Return the ``ts`` of each column's current cell. Much cheaper than ``get_current_cells``, as no value is read."""
    return _resolve_current_cells(cells, {"newest": _ReadView(rank="ts")}).select(
        *COLUMN_KEY, "newest.ts"
    )


def get_live_families(cells: DataFrame) -> DataFrame:
    """Return each row and family that has a current cell. Reads no values and applies DeleteFamily without a join."""
    column_timestamps = (
        _drop_deleted_versions(cells, _get_latest_delete_markers(cells))
        .groupBy(*COLUMN_KEY)
        .agg(
            *(
                expr(f"{_max_timestamp_sql(cell_type)} AS {cell_type}_ts")
                for cell_type in (PUT, DELETE_COLUMN, DELETE_FAMILY)
            )
        )
    )
    family_timestamps = column_timestamps.groupBy(*ROW_FAMILY_KEY).agg(
        expr(f"max(if({PUT}_ts <= {DELETE_COLUMN}_ts, NULL, {PUT}_ts)) AS ts"),
        F.max(f"{DELETE_FAMILY}_ts").alias("hidden_through"),
    )
    return family_timestamps.filter(
        "coalesce(ts > hidden_through, ts IS NOT NULL)"
    ).select(*ROW_FAMILY_KEY)


def get_live_rows(cells: DataFrame) -> DataFrame:
    """Return the keys of rows that have at least one current cell."""
    return get_live_families(cells).select(*ROW).distinct()


def get_cell_versions(cells: DataFrame) -> DataFrame:
    """Deduplicate Puts by column and ``ts``, keeping the greatest (seq, pos, value), and add a ``hidden`` flag."""
    markers = _get_latest_delete_markers(cells)
    versions = (
        cells.groupBy("ts", *COLUMN_KEY)
        .agg(
            expr(
                f"max(if(cell_type = '{PUT}', struct(seq, pos, value), NULL)) AS version"
            ),
            expr(f"bool_or(cell_type = '{DELETE_VERSION}') AS deleted"),
        )
        .filter("version IS NOT NULL")
    )
    family_version_deletes = markers.filter(
        f"cell_type = '{DELETE_FAMILY_VERSION}'"
    ).selectExpr(*ROW_FAMILY_KEY, "ts", "true AS swept")
    # Combine DeleteColumn and DeleteFamily markers into one cutoff per column first, so that join carries no values.
    column_deletes = cells.groupBy(*COLUMN_KEY).agg(
        expr(f"{_max_timestamp_sql(DELETE_COLUMN)} AS column_ts")
    )
    family_deletes = markers.filter(f"cell_type = '{DELETE_FAMILY}'").selectExpr(
        *ROW_FAMILY_KEY, "ts AS family_ts"
    )
    delete_cutoffs = lookup_join(
        column_deletes, family_deletes, ROW_FAMILY_KEY
    ).selectExpr(*COLUMN_KEY, "greatest(column_ts, family_ts) horizon")
    with_deletes = lookup_join(
        lookup_join(versions, family_version_deletes, [*ROW_FAMILY_KEY, "ts"]),
        delete_cutoffs.filter("horizon IS NOT NULL"),
        COLUMN_KEY,
        salted=find_hot_keys(cells, COLUMN_KEY),
    )
    return with_deletes.selectExpr(
        *COLUMN_KEY,
        "ts",
        "version.*",
        "(deleted OR swept OR ts <= horizon) IS TRUE AS hidden",
    )


def _resolve_current_cells(
    cells: DataFrame, views: Mapping[str, _ReadView], owner: Sequence[str] = ()
) -> DataFrame:
    """Return the columns that are live in at least one view, with each view's current cell as a struct.

    Delete and DeleteFamilyVersion markers can expose older versions, so they are applied before the latest Put is
    selected. DeleteColumn and DeleteFamily markers mask the whole column if they mask its latest Put, so they are
    applied afterwards, on far fewer rows.
    """
    markers = _get_latest_delete_markers(cells, owner)
    column_aggs = []
    family_aggs = []
    current_exprs = []
    for name, view in views.items():
        column_aggs.append(
            f"max(if(cell_type = '{PUT}' AND ({view.puts}), struct({view.rank}), NULL)) AS {name}"
        )
        column_aggs.append(
            f"{_max_timestamp_sql(DELETE_COLUMN, view.markers)} AS {name}_column_ts"
        )
        family_aggs.append(
            f"{_max_timestamp_sql(DELETE_FAMILY, view.markers)} AS {name}_family_ts"
        )
        current_exprs.append(
            f"if({name}.ts <= greatest({name}_column_ts, {name}_family_ts), NULL, {name}) AS {name}"
        )

    candidates = _drop_deleted_versions(
        cells.filter(f"cell_type IN ('{PUT}', '{DELETE_COLUMN}')"), markers, owner
    )
    # max(struct) forces a sort-based aggregation. A leading hash resolves most comparisons without reading the keys.
    latest_per_column = candidates.groupBy(xxhash64(*COLUMN_KEY), *COLUMN_KEY).agg(
        *map(expr, column_aggs)
    )
    family_deletes = (
        markers.filter(f"cell_type = '{DELETE_FAMILY}'")
        .groupBy(*ROW_FAMILY_KEY)
        .agg(*map(expr, family_aggs))
    )
    resolved = lookup_join(
        latest_per_column, family_deletes, ROW_FAMILY_KEY
    ).selectExpr(*COLUMN_KEY, *current_exprs)
    return resolved.filter(" OR ".join(f"{name} IS NOT NULL" for name in views))


def _max_timestamp_sql(cell_type: str, condition: str = "true") -> str:
    return f"max(if(cell_type = '{cell_type}' AND ({condition}), ts, NULL))"


def _get_latest_delete_markers(
    cells: DataFrame, owner: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct Delete and DeleteFamilyVersion markers and the latest DeleteFamily per row and family.

    The markers come from a single scan that all downstream joins reuse.
    """
    markers = cells.filter(
        f"cell_type IN ('{DELETE_VERSION}', '{DELETE_FAMILY_VERSION}', '{DELETE_FAMILY}')"
    )
    qualifier = expr(
        f"if(cell_type = '{DELETE_VERSION}', qualifier, NULL) AS qualifier"
    )
    version_ts = expr(f"if(cell_type = '{DELETE_FAMILY}', NULL, ts) AS moment")
    latest_markers = markers.groupBy(
        "cell_type", *owner, *ROW_FAMILY_KEY, qualifier, version_ts
    ).agg(F.max("ts").alias("ts"))
    return evaluated_once(latest_markers.drop("moment"))


def _drop_deleted_versions(
    cells: DataFrame, markers: DataFrame, owner: Sequence[str] = ()
) -> DataFrame:
    """Drop the Puts masked by a Delete or DeleteFamilyVersion marker, using one anti join for both marker types."""
    join_keys = ["ts", *owner, *ROW_FAMILY_KEY]
    bucket_sql = f"pmod(hash(qualifier), {_QUALIFIER_BUCKETS})"
    version_markers = markers.filter(f"cell_type <> '{DELETE_FAMILY}'").selectExpr(
        *(f"{name} AS marker_{name}" for name in [*join_keys, "qualifier"]),
        f"explode(if(qualifier IS NULL, sequence(0, {_QUALIFIER_BUCKETS - 1}), array({bucket_sql}))) AS marker_lane",
    )
    join_conditions = [
        *(f"{name} = marker_{name}" for name in join_keys),
        f"{bucket_sql} = marker_lane",
        f"cell_type = '{PUT}' AND (marker_qualifier IS NULL OR marker_qualifier = qualifier)",
    ]
    return cells.join(version_markers, expr(" AND ".join(join_conditions)), "left_anti")
