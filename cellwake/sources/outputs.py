"""Write the output of a job run to a plain Parquet folder."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count, when

from cellwake.functions.names import quoted
from cellwake.sources import files

# Matches what Spark writes to an output folder: part files, partition folders, and marker, staging and checksum files.
_JOB_OUTPUT_PATTERN = re.compile(
    r"part-\d+-.*|\w+=.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


class SplitResult(NamedTuple):
    """The accepted and rejected rows of a validated input, read back from the output folder."""

    accepted: DataFrame
    rejected: DataFrame


def list_existing_output(spark: SparkSession, folder: str) -> list[str]:
    """List a folder that is about to be overwritten. Raises ``FileExistsError`` if it holds anything but job output."""
    names = files.list_names(spark, folder)
    unexpected_names = [
        name for name in names if not _JOB_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} holds {unexpected_names[0]}, which is not the output of a job"
        )
    return names


def get_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites previous output. Raises if the folder holds other files or the job's input."""
    spark = df.sparkSession
    if list_existing_output(spark, folder):
        output_prefix = urlsplit(files.qualified(spark, folder)).path + "/"
        if any(
            unquote(urlsplit(input_file).path).startswith(output_prefix)
            for input_file in df.inputFiles()
        ):
            raise ValueError(
                f"{folder} holds the input of the job that is to write there"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write(df: DataFrame, folder: str, split_by: str | None = None) -> DataFrame:
    """Overwrite previous output with ``df``, partitioned by ``split_by`` if given, and read the result back."""
    get_overwrite_writer(df, folder).parquet(folder, partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_rejected(rejected_df: DataFrame, folder: str) -> int:
    """Overwrite previous output with the rejected rows and return the row count."""
    observation = Observation()
    get_overwrite_writer(
        rejected_df.observe(observation, count("*").alias("rows")), folder
    ).parquet(folder)
    return observation.get["rows"]


def write_split(
    validated_df: DataFrame,
    folder: str,
    accepted_columns: Sequence[str],
    rejected_columns: Sequence[str],
) -> SplitResult:
    """Write rows with a null ``reason`` to ``verdict=accepted`` and the rest to ``verdict=rejected``.

    Both partitions are written in a single pass, so validation runs once and nothing is cached. Each partition stores
    only the columns listed for it; the others are null.
    """
    is_valid = col("reason").isNull()
    output_df = validated_df.select(
        *[quoted(name) for name in accepted_columns if name in rejected_columns],
        *[
            when(is_valid, col(quoted(name))).alias(name)
            for name in accepted_columns
            if name not in rejected_columns
        ],
        *[
            when(~is_valid, col(quoted(name))).alias(name)
            for name in rejected_columns
            if name not in accepted_columns
        ],
        "reason",
        when(is_valid, "accepted").otherwise("rejected").alias("verdict"),
    )
    written_df = write(output_df, folder, split_by="verdict")
    return SplitResult(
        written_df.filter("verdict = 'accepted'").select(
            *map(quoted, accepted_columns)
        ),
        written_df.filter("verdict = 'rejected'").select(
            *map(quoted, rejected_columns), "reason"
        ),
    )
