"""Conversions between cells, nested rows and typed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    expr,
    inline,
    length,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from cellwake.functions.names import TableName, quoted
from cellwake.functions.text import cell_bytes, cast_if_matches, utf8_or_null
from cellwake.operators.visibility import get_current_cells
from cellwake.operators.wide_tables import to_cells
from cellwake.schemas import PUT, ROW, ROW_FAMILY_KEY

# Patterns that a cell value must match to be parsed as these types. Other types accept whatever Spark can cast.
_CELL_VALUE_PATTERNS = {
    "int": r"^-?[0-9]+\z",
    "bigint": r"^-?[0-9]+\z",
    "double": r"^-?[0-9]+(\.[0-9]+)?\z",
}
_INTEGER_BYTES = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}


@dataclass(frozen=True)
class TypedColumn:
    """A typed column and its source family and qualifier. Values are decoded as text or as ``big_endian`` integers."""

    name: str
    data_type: str
    family: str
    qualifier: str
    big_endian: bool = False

    def __post_init__(self):
        if self.big_endian and self.data_type.lower() not in _INTEGER_BYTES:
            raise ValueError(f"only integers can be big-endian, not {self.data_type}")

    def read(self, value: Column) -> Column:
        """Decode a cell's bytes as this column's type, or return null if malformed. Decimals are never rounded."""
        if self.big_endian:
            padding_bits = 64 - 8 * _INTEGER_BYTES[self.data_type.lower()]
            bits = when(
                8 * length(value) + padding_bits == 64,
                conv(F.hex(value), 16, -10).cast("long"),
            )
            return shiftright(shiftleft(bits, padding_bits), padding_bits).cast(
                self.data_type
            )
        text = utf8_or_null(value)
        pattern = _CELL_VALUE_PATTERNS.get(self.data_type.lower())
        if not pattern and isinstance(
            spark_type := DataType.fromDDL(self.data_type), DecimalType
        ):
            fraction_pattern = (
                rf"(\.[0-9]{{1,{spark_type.scale}}})?" if spark_type.scale else ""
            )
            pattern = rf"^-?[0-9]{{1,{max(spark_type.precision - spark_type.scale, 1)}}}{fraction_pattern}\z"
        return (
            cast_if_matches(text, pattern, self.data_type)
            if pattern
            else text.try_cast(self.data_type)
        )


def rows_to_cells(
    rows: DataFrame,
    table: str,
    key_column: str,
    family_by_column: Mapping[str, str],
    ts: int,
) -> DataFrame:
    """Unpivot rows into one Put per non-null value, encoded as text.

    ``family_by_column`` maps each column to store to its column family.
    """

    def encode_column(name: str) -> Column:
        return cell_bytes(col(quoted(name)), rows.schema[name].dataType)

    cell_structs = [
        struct(
            lit(family).alias("family"),
            lit(name).alias("qualifier"),
            encode_column(name).alias("value"),
        )
        for name, family in family_by_column.items()
    ]
    unpivoted = rows.select(
        encode_column(key_column).alias("row_key"), inline(array(*cell_structs))
    ).filter("value IS NOT NULL")
    return to_cells(unpivoted.withColumns(TableName.parse(table).columns()), PUT, ts)


def nested_rows_to_cells(rows: DataFrame, ts: int) -> DataFrame:
    """Flatten nested rows into one Put per non-null value.

    The input has the schema returned by ``cells_to_nested_rows``, with string or binary keys and values.
    """
    flattened = (
        rows.selectExpr(*ROW, "explode(families) AS (family, columns)")
        .selectExpr(*ROW_FAMILY_KEY, "explode(columns) AS (qualifier, value)")
        .filter("value IS NOT NULL")
        .withColumns(
            {
                "row_key": col("row_key").cast("binary"),
                "value": col("value").cast("binary"),
            }
        )
    )
    return to_cells(flattened, PUT, ts)


def cells_to_nested_rows(cells: DataFrame) -> DataFrame:
    """Return each live row with ``families``, a map from family to qualifier to current value, sorted by name.

    Versions are resolved first, so the aggregation collects only the values that appear in the output row.
    """
    return (
        get_current_cells(cells)
        .repartition(*ROW)
        .groupBy(*ROW_FAMILY_KEY)
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(qualifier, value)))) AS columns"
            )
        )
        .groupBy(*ROW)
        .agg(expr("collect_list(struct(family, columns)) AS families"))
        .selectExpr(
            *ROW,
            """map_from_entries(array_sort(families, (a, b) ->
                   CASE WHEN a.family < b.family THEN -1 WHEN a.family > b.family THEN 1 ELSE 0 END)) AS families""",
        )
    )


def pivot_to_typed_rows(
    current_cells: DataFrame,
    columns: Sequence[TypedColumn],
    passthrough_columns: Sequence[str] = (),
    newest_as: str | None = None,
) -> DataFrame:
    """Pivot current cells into typed rows. Values that fail to parse become null and are counted in ``bad_values``.

    ``passthrough_columns`` lists extra columns to keep, which must be constant across a row's cells. If given,
    ``newest_as`` names an output column for the maximum ``ts`` of the row's cells.
    """
    agg_exprs = [F.max("ts").alias(newest_as)] if newest_as else []
    typed_exprs = {}
    for index, column in enumerate(columns):
        matches_column = (col("family") == column.family) & (
            col("qualifier") == column.qualifier
        )
        agg_exprs.append(
            F.max(when(matches_column, col("value"))).alias(f"_raw{index}")
        )
        typed_exprs[column.name] = column.read(col(f"_raw{index}"))
    bad_value_flags = [
        f"int(_raw{index} IS NOT NULL AND {quoted(name)} IS NULL)"
        for index, name in enumerate(typed_exprs)
    ]
    pivoted = (
        current_cells.groupBy(*ROW, *passthrough_columns)
        .agg(*agg_exprs)
        .withColumns(typed_exprs)
    )
    output_columns = [*typed_exprs, newest_as] if newest_as else typed_exprs
    return pivoted.selectExpr(
        *ROW,
        *passthrough_columns,
        *map(quoted, output_columns),
        f"{' + '.join(bad_value_flags)} AS bad_values",
    )
