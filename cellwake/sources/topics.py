"""Topic backends for publishing and consuming keyed messages: a Parquet folder or Kafka brokers.

Each message has a ``topic``, a ``record_key``, a ``record_value`` and an ``origin``: a unique, sortable value that
identifies its source and determines the publish order.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellwake.execution import collect_bounded, scratch_scope, create_literal_df
from cellwake.operators.topic_records import (
    OFFSETS_SCHEMA,
    assign_offsets,
    get_end_offsets,
    partition_number,
)
from cellwake.schemas import TOPIC_OFFSET_KEY, TOPIC_RECORDS_SCHEMA
from cellwake.sources import files
from cellwake.sources.stored_table import MicroBatchId, StoredTable

KAFKA_PREFIX = "kafka://"


class Topics(Protocol):
    def publish(
        self, messages: DataFrame, micro_batch_id: MicroBatchId | None = None
    ) -> None:
        """Publish messages, raising on failure. The input may be evaluated repeatedly, so materialize it if expensive."""

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Return a streaming DataFrame of records from the given topics (default: all)."""


def open_topics(spark: SparkSession, location: str, partitions: int = 8) -> Topics:
    """Return the Kafka backend for a ``kafka://host:port`` location, or the Parquet backend for a folder path."""
    if location.startswith(KAFKA_PREFIX):
        return KafkaTopics(
            spark,
            {"kafka.bootstrap.servers": location.removeprefix(KAFKA_PREFIX)},
            partitions,
        )
    return TopicStore(spark, location, partitions)


class TopicStore:
    """Parquet-backed topics with ``partitions`` partitions each. Publishing is atomic and idempotent per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, partitions: int = 8):
        self._spark = spark
        self._partitions = partitions
        self._stored = StoredTable(
            spark, root, TOPIC_RECORDS_SCHEMA, partition_by="of_topic", followed=True
        )

    def publish(
        self, messages: DataFrame, micro_batch_id: MicroBatchId | None = None
    ) -> None:
        if self._stored.holds(micro_batch_id):
            return
        end_offsets = self._stored.properties.get("ends", [])
        with scratch_scope(self._spark):
            offsets = assign_offsets(
                messages,
                self._partitions,
                create_literal_df(self._spark, end_offsets, OFFSETS_SCHEMA),
            )
            records = messages.select("origin", "record_key", "record_value").join(
                offsets, "origin"
            )
            new_end_offsets = collect_bounded(
                get_end_offsets(offsets), "topic partitions"
            )
            merged_offsets = {
                (topic, partition): offset
                for topic, partition, offset in [*end_offsets, *new_end_offsets]
            }
            output_df = records.withColumns(
                {"append_time": lit(time.time_ns() // 10**6), "of_topic": col("topic")}
            )
            self._stored.append(
                output_df.select(
                    *TOPIC_OFFSET_KEY,
                    "append_time",
                    "record_key",
                    "record_value",
                    "origin",
                    "of_topic",
                ),
                micro_batch_id,
                {
                    "ends": [
                        [*topic_partition, offset]
                        for topic_partition, offset in merged_offsets.items()
                    ]
                },
            )

    def records(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Return the records published so far."""
        return self._stored.read(topics)

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream only committed records, so topic, partition and offset form a unique key."""
        records = files.stream_parquet(
            self._spark, self._stored.folder_pattern(), TOPIC_RECORDS_SCHEMA
        )
        return (
            records
            if topics is None
            else records.filter(col("topic").isin(list(topics)))
        )


class KafkaTopics:
    """Kafka topics with ``partitions`` partitions each, accessed through the spark-sql-kafka package.

    Delivery is at-least-once. Brokers order records by arrival, so each partition is written by a single task.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], partitions: int = 8
    ):
        self._spark = spark
        self._options = dict(options)
        self._partitions = partitions

    def publish(
        self, messages: DataFrame, micro_batch_id: MicroBatchId | None = None
    ) -> None:
        to_kafka(messages, self._partitions).write.format("kafka").options(
            **self._options
        ).save()

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        subscription = (
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        options = {"startingOffsets": "earliest", **subscription, **self._options}
        return from_kafka(
            self._spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka(messages: DataFrame, partitions: int) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, repartitioned by topic partition and sorted by ``origin``."""
    partitioned_df = messages.withColumn("partition", partition_number(partitions))
    sorted_df = partitioned_df.repartition("topic", "partition").sortWithinPartitions(
        "origin"
    )
    return sorted_df.selectExpr(
        "topic", "partition", "record_key AS key", "record_value AS value"
    )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return df.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS offset_no",
        "unix_millis(timestamp) AS append_time",
        "key AS record_key",
        "value AS record_value",
    )
