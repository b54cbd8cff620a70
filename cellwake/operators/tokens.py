"""Tokenization and token counts. Partial aggregation before the shuffle keeps frequent tokens from causing skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    count,
    expr,
    lit,
    octet_length,
    replace,
    split,
    transform,
    when,
)

from cellwake.functions.text import split_literal


def split_on_separator(line: Column, separator: str) -> Column:
    """Split a line on a literal separator, dropping trailing empty tokens. An empty line yields one empty token."""
    tokens = split_literal(line, separator)
    last_non_empty_pos = array_max(
        transform(
            tokens, lambda token, index: when(token != "", index + 1).otherwise(0)
        )
    )
    return when(
        line.endswith(separator), F.slice(tokens, 1, last_non_empty_pos)
    ).otherwise(tokens)


def split_on_whitespace(text: Column) -> Column:
    """Split text on space, tab, line feed, carriage return and form feed, dropping empty tokens."""
    normalized = text
    for character in "\t\n\r\f":
        normalized = replace(normalized, lit(character), lit(" "))
    return array_remove(split(normalized, " "), "")


def length_bucket(token: Column, threshold_bytes: int) -> Column:
    """Return 0 for a token of at most ``threshold_bytes`` UTF-8 bytes, otherwise 1."""
    return (octet_length(token) > threshold_bytes).cast("int")


def aggregate_tokens(lines: DataFrame, separator: str | None) -> DataFrame:
    """Count the ``occurrences`` of each ``token`` in the ``line`` column. Splits on whitespace if no separator is set.

    An extra row with a null token holds the line count and total ``line_bytes``. These totals are computed as part of
    the data because a counter incremented before a shuffle would double-count when a lost stage is recomputed.
    """
    line = col("line")
    tokens = (
        split_on_whitespace(line)
        if separator is None
        else split_on_separator(line, separator)
    )
    return (
        lines.select(octet_length(line).alias("size"), tokens.alias("tokens"))
        .selectExpr("size", "explode(array_append(tokens, NULL)) AS token")
        .groupBy("token")
        .agg(
            count("*").alias("occurrences"),
            expr("sum(if(token IS NULL, size, NULL)) AS line_bytes"),
        )
    )


def select_token_counts(aggregated: DataFrame) -> DataFrame:
    """Select the tokens and their occurrences from the output of ``aggregate_tokens``, excluding the totals row."""
    return aggregated.filter("token IS NOT NULL").select("token", "occurrences")


def counters() -> list[Column]:
    """Return aggregates over ``aggregate_tokens`` output: lines, bytes and tokens read, and distinct tokens written."""
    return [
        expr("coalesce(sum(if(token IS NULL, occurrences, 0)), 0) AS lines_read"),
        expr("coalesce(sum(line_bytes), 0) AS bytes_read"),
        expr("coalesce(sum(if(token IS NULL, 0, occurrences)), 0) AS tokens_read"),
        expr("count(token) AS tokens_written"),
    ]
