"""Queries that count and sort text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from cellwake.execution import create_scratch_dir
from cellwake.operators.delimited import parse_pairs
from cellwake.operators.tokens import length_bucket
from cellwake.plans import text_jobs as jobs
from cellwake.queries.tables import write_landing_folder, read_table
from cellwake.sources import text

_SHORT_TOKEN_MAX_BYTES = 5

_WORDS_SQL = """
    SELECT unnest(string_split(regexp_replace(line, '(, )+$', ''), ', ')) AS token
    FROM landed_lines WHERE folder = 'words' AND NOT regexp_full_match(line, '(, )+')"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in the ``words`` landing folder."""
    return jobs.word_count(
        spark, write_landing_folder(spark, data_dir, "words"), create_scratch_dir(spark)
    ).counts


WORD_COUNT_SQL = (
    f"SELECT token, count(*) AS occurrences FROM ({_WORDS_SQL}) GROUP BY token"
)


def word_count_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens into two sorted partitions: one for tokens of up to five bytes and one for longer tokens."""
    output_dir = create_scratch_dir(spark)
    jobs.word_count(
        spark,
        write_landing_folder(spark, data_dir, "words"),
        output_dir,
        short_bytes=_SHORT_TOKEN_MAX_BYTES,
    )
    return (
        text.read_numbered_lines(spark, output_dir, across_files=True)
        .withColumn("count", substring_index("line", "\t", -1))
        .selectExpr(
            "left(line, length(line) - length(count) - 1) AS token",
            "bigint(count) AS occurrences",
            "line_no",
        )
        .withColumn("bucket_no", length_bucket(col("token"), _SHORT_TOKEN_MAX_BYTES))
        .selectExpr("token", "occurrences", "bucket_no", "line_no AS ordinal")
    )


WORD_COUNT_PARTITIONED_SQL = f"""
    SELECT *, (strlen(token) > 5)::INT AS bucket_no,
           row_number() OVER (PARTITION BY bucket_no ORDER BY token) AS ordinal
    FROM ({WORD_COUNT_SQL})"""


def word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each whitespace-delimited token in the documents."""
    lines = read_table(spark, data_dir, "documents").selectExpr("text AS line")
    return jobs.count_tokens(lines, create_scratch_dir(spark)).counts


WORD_COUNT_WHITESPACE_SQL = r"""
    SELECT token, count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM documents) GROUP BY token"""


def job_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count job's counters: lines, bytes and tokens read, and tokens written."""
    result = jobs.word_count(
        spark, write_landing_folder(spark, data_dir, "words"), create_scratch_dir(spark)
    )
    return result.counters.unpivot([], None, "counter", "total")


JOB_COUNTERS_SQL = f"""
    SELECT 'lines_read' AS counter, count(*) AS total FROM landed_lines WHERE folder = 'words'
    UNION ALL SELECT 'bytes_read', coalesce(sum(strlen(line)), 0)::BIGINT FROM landed_lines WHERE folder = 'words'
    UNION ALL SELECT 'tokens_read', count(*) FROM ({_WORDS_SQL})
    UNION ALL SELECT 'tokens_written', count(DISTINCT token) FROM ({_WORDS_SQL})"""


def sort_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and sort the (word, number) pairs in the landing folder, returning each with its output position."""
    output_dir = create_scratch_dir(spark)
    jobs.sort_distinct(
        spark,
        write_landing_folder(spark, data_dir, "pairs"),
        output_dir,
        create_scratch_dir(spark),
    )
    output_lines = text.read_numbered_lines(spark, output_dir, across_files=True)
    return parse_pairs(output_lines).selectExpr("word", "num", "line_no AS ordinal")


SORT_DISTINCT_SQL = """
    SELECT *, row_number() OVER (ORDER BY word, num) AS ordinal
    FROM (SELECT DISTINCT fields[1] AS word, try_cast(fields[2] AS INT) AS num
          FROM (SELECT string_split(line, ', ') AS fields FROM landed_lines WHERE folder = 'pairs')
          WHERE regexp_full_match(fields[2], '[+-]?[0-9]+') AND num IS NOT NULL)"""
