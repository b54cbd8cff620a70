"""Jobs that read and write text files. Each job overwrites its previous output."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from cellwake.execution import run_concurrently, materialize, repartition_small_input
from cellwake.operators import tokens
from cellwake.operators.delimited import parse_pairs
from cellwake.sources import outputs, text

log = logging.getLogger(__name__)


class TokenCountResult(NamedTuple):
    """Token counts, and a single row of counters for the lines, bytes and tokens that the job read and wrote."""

    counts: DataFrame
    counters: DataFrame


def word_count(
    spark: SparkSession,
    folder: str,
    output: str,
    separator: str | None = ", ",
    short_bytes: int | None = None,
) -> TokenCountResult:
    """Count the tokens of all files in a folder; see ``count_tokens``."""
    return count_tokens(text.read_lines(spark, folder), output, separator, short_bytes)


def count_tokens(
    lines: DataFrame,
    output: str,
    separator: str | None = None,
    short_bytes: int | None = None,
) -> TokenCountResult:
    """Write tab-separated token counts, sorted by token in byte order. The input is read once.

    If ``short_bytes`` is set, the output has two partitions: ``bucket_no=0`` for tokens up to that many bytes and
    ``bucket_no=1`` for the rest. Each is written in parallel and globally sorted across its files.
    """
    observation = Observation()
    aggregated = materialize(
        tokens.aggregate_tokens(repartition_small_input(lines), separator).observe(
            observation, *tokens.counters()
        )
    )
    log.info("token count for %s: %s", output, observation.get)
    counts = tokens.select_token_counts(aggregated)
    if short_bytes is None:
        text.write_records(counts.orderBy("token"), output, "\t")
    else:
        counts = counts.withColumn(
            "bucket_no", tokens.length_bucket(col("token"), short_bytes)
        )
        text.write_records(
            counts.orderBy("bucket_no", "token"), output, "\t", split_by="bucket_no"
        )
    return TokenCountResult(counts, aggregated.agg(*tokens.counters()))


def sort_distinct(spark: SparkSession, folder: str, output: str, rejects: str) -> int:
    """Write a folder's distinct ``word, number`` pairs, globally sorted. Returns the number of rejected lines."""
    parsed = parse_pairs(text.read_lines(spark, folder))
    pairs = (
        parsed.filter("reason IS NULL")
        .select("word", "num")
        .distinct()
        .orderBy("word", "num")
    )
    rejected_count, _ = run_concurrently(
        spark,
        lambda: outputs.write_rejected(
            parsed.filter("reason IS NOT NULL").select("file_name", "line", "reason"),
            rejects,
        ),
        lambda: text.write_records(pairs, output, ", "),
    )
    return rejected_count
