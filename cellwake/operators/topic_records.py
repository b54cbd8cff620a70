"""Partitioning, offset assignment and offset-based reads for topic records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, pmod, when, xxhash64

from cellwake.operators.joins import join_with_aggregate
from cellwake.operators.ordering import add_row_number
from cellwake.schemas import TOPIC_PARTITION_KEY

OFFSETS_SCHEMA = "topic STRING, partition_no INT, next_offset BIGINT"


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by topic, partition and offset."""
    return records.dropDuplicates(["offset_no", *TOPIC_PARTITION_KEY])


def partition_number(num_partitions: int) -> Column:
    """Return a message's partition by hashing its key. Messages with a null key are spread evenly by ``origin``."""
    partition_hash = when(isnull("record_key"), xxhash64("origin")).otherwise(
        xxhash64("record_key")
    )
    return pmod(partition_hash, lit(num_partitions)).cast("int")


def assign_offsets(
    messages: DataFrame, num_partitions: int, end_offsets: DataFrame
) -> DataFrame:
    """Return each message's ``origin``, ``topic``, ``partition_no`` and ``offset_no``, continuing from ``end_offsets``.

    Offsets are contiguous and ordered by the unique ``origin``. Numbering is distributed across tasks even for a
    partition with a hot key, and message keys and values are left out of the sort.
    """
    with_partition = messages.select(
        "origin", "topic", partition_number(num_partitions).alias("partition_no")
    )
    return (
        add_row_number(with_partition, TOPIC_PARTITION_KEY, ["origin"], "place")
        .join(end_offsets, TOPIC_PARTITION_KEY, "left")
        .withColumn("offset_no", expr("coalesce(next_offset, 0) + place - 1"))
        .drop("place", "next_offset")
    )


def get_end_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's end offset: the offset of its last record plus one."""
    return records.groupBy(*TOPIC_PARTITION_KEY).agg(
        (F.max("offset_no") + 1).alias("next_offset")
    )


def get_offsets_for_time(records: DataFrame, timestamp_ms: int) -> DataFrame:
    """Return each partition's earliest offset appended at or after ``timestamp_ms`` (epoch milliseconds), if any."""
    recent_records = records.filter(col("append_time") >= timestamp_ms)
    return recent_records.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.min("offset_no").alias("next_offset")
    )


def read_topics(
    records: DataFrame, topics: Sequence[str], start_offsets: DataFrame | None = None
) -> DataFrame:
    """Return the deduplicated records of the given topics.

    If ``start_offsets`` is given, only the partitions it lists are read, each from its start offset.
    """
    subscribed = records.filter(col("topic").isin(list(topics)))
    if start_offsets is not None:
        subscribed = join_with_aggregate(
            subscribed, start_offsets, TOPIC_PARTITION_KEY
        ).filter("offset_no >= next_offset")
    return deduplicate_records(subscribed.drop("next_offset"))
