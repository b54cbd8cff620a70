"""Write, delete, read and count operations on wide-column tables.

A table is a DataFrame of cells. Writes and deletes are append-only; ``visibility`` resolves them to the current state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from cellwake.execution import collect_bounded, union_all
from cellwake.functions.names import TableName
from cellwake.operators.joins import (
    find_hot_keys,
    lookup_join,
    prefilter_by_keys,
    join_with_aggregate,
)
from cellwake.operators.visibility import (
    get_current_and_earlier_cells,
    get_current_cells,
    get_live_families,
    get_live_rows,
)
from cellwake.schemas import (
    CELL_COLUMNS,
    COLUMN_KEY,
    DELETE_FAMILY,
    ROW,
    ROW_FAMILY_KEY,
    TABLE_KEY,
)


def to_cells(column_values: DataFrame, cell_type: str, ts: int | Column) -> DataFrame:
    """Convert column keys and values to cells. ``seq`` and ``pos`` are 0 because the cells have no source log entry."""
    cell_metadata = {
        "ts": lit(ts).cast("long"),
        "cell_type": lit(cell_type),
        "seq": expr("0L"),
        "pos": lit(0),
    }
    return column_values.withColumns(cell_metadata).select(*CELL_COLUMNS)


def build_family_delete_markers(families: DataFrame, ts: int) -> DataFrame:
    """Build one DeleteFamily marker per distinct row and family, masking its Puts at or before ``ts``."""
    targets = families.select(*ROW_FAMILY_KEY).distinct()
    return to_cells(
        targets.withColumns({"qualifier": lit(""), "value": lit(b"")}),
        DELETE_FAMILY,
        ts,
    )


def build_row_delete_markers(cells: DataFrame, rows: DataFrame, ts: int) -> DataFrame:
    """Build the markers that delete the given rows as of ``ts``, one for each family in which a row has cells."""
    families = prefilter_by_keys(cells, rows, ROW).select(*ROW_FAMILY_KEY).distinct()
    return build_family_delete_markers(
        families.join(rows.select(*ROW).distinct(), ROW), ts
    )


def get_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each requested column, adding its current ``ts`` and ``value`` and a ``found`` flag."""
    candidates = join_with_aggregate(
        cells, requests.select(*ROW_FAMILY_KEY).distinct(), ROW_FAMILY_KEY, "left_semi"
    )
    current_cells = get_current_cells(candidates).select(*COLUMN_KEY, "ts", "value")
    results = lookup_join(
        requests, current_cells, COLUMN_KEY, salted=find_hot_keys(requests, COLUMN_KEY)
    )
    return results.withColumn("found", col("ts").isNotNull())


def classify_put_effects(stored_cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the current cells after applying ``puts``, each with an ``effect``: added, replaced or kept."""
    combined = stored_cells.selectExpr(*CELL_COLUMNS, "true AS stored").unionByName(
        puts.selectExpr(*CELL_COLUMNS, "false AS stored")
    )
    effect_sql = """CASE WHEN earlier IS NULL THEN 'added'
                     WHEN ts = earlier.ts AND value = earlier.value THEN 'kept'
                     ELSE 'replaced' END AS effect"""
    return get_current_and_earlier_cells(combined, "stored").selectExpr(
        *COLUMN_KEY, "ts", "value", effect_sql
    )


def collect_table_names(df: DataFrame) -> list[TableName]:
    """Collect the distinct table names in ``df`` to the driver."""
    return [
        TableName(*row)
        for row in collect_bounded(df.select(*TABLE_KEY).distinct(), "tables")
    ]


def count_rows(cells: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Return ``row_count``, the number of live rows, for each table that has cells or appears in ``listed``."""
    live_flags = (
        get_live_rows(cells)
        .selectExpr(*TABLE_KEY, "1 AS live")
        .unionByName(_zero_live_row_counts(cells, listed))
    )
    return live_flags.groupBy(*TABLE_KEY).agg(F.sum("live").alias("row_count"))


def flag_empty_tables(cells: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Return ``is_empty`` (true if no cell is visible) for each table that has cells or appears in ``listed``."""
    live_flags = (
        get_live_families(cells)
        .selectExpr(*TABLE_KEY, "1 AS live")
        .unionByName(_zero_live_row_counts(cells, listed))
    )
    return live_flags.groupBy(*TABLE_KEY).agg((F.max("live") == 0).alias("is_empty"))


def describe_tables(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Count the configured families, stored cells and live rows of each table that has family settings or cells."""
    metric_sources = {
        "family_count": families,
        "cell_count": cells,
        "row_count": get_live_rows(cells),
    }
    tagged_rows = union_all(
        df.select(*TABLE_KEY, lit(name).alias("counts_in"))
        for name, df in metric_sources.items()
    )
    return tagged_rows.groupBy(*TABLE_KEY).agg(
        *[count_if(col("counts_in") == name).alias(name) for name in metric_sources]
    )


def _zero_live_row_counts(cells: DataFrame, listed: DataFrame | None) -> DataFrame:
    tables = (
        cells.select(*TABLE_KEY)
        if listed is None
        else cells.select(*TABLE_KEY).unionByName(listed.select(*TABLE_KEY))
    )
    return tables.withColumn("live", lit(0))
