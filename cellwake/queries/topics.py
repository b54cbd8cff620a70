"""Queries that publish to and consume from topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellwake.execution import map_concurrently, create_scratch_dir, union_all
from cellwake.functions.text import utf8_or_null
from cellwake.operators.topic_records import get_offsets_for_time
from cellwake.plans import changelog as jobs
from cellwake.queries.tables import MARCH_26_MILLIS, create_scratch_table, read_table
from cellwake.schemas import TOPIC_OFFSET_KEY
from cellwake.sources.topics import TopicStore

_SUBSCRIBED_TOPICS = ("basket", "account", "vehicle", "counters")


def topic_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror each topic to an eight-partition topic and return every record's target topic, partition and offset."""
    target = TopicStore(spark, create_scratch_dir(spark), partitions=8)
    jobs.mirror_topics(
        read_table(spark, data_dir, "topic_records"), target, prefix="mirror_"
    )
    return target.records().selectExpr(
        *[f"origin.{name}" for name in TOPIC_OFFSET_KEY],
        "topic AS target_topic",
        "partition_no AS target_partition",
        "offset_no AS target_offset",
        "md5(record_key) AS key_md5",
        "md5(record_value) AS value_md5",
    )


def topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records read by two consumers, one from the earliest offsets and one from the 26 March offsets."""
    records = read_table(spark, data_dir, "topic_records")
    starting_offsets = {
        "earliest": None,
        "saved": get_offsets_for_time(records, MARCH_26_MILLIS),
    }

    def poll(consumer: str) -> DataFrame:
        sink = create_scratch_table(spark)
        jobs.poll_topics(
            records,
            _SUBSCRIBED_TOPICS,
            sink,
            create_scratch_table(spark),
            starting_offsets[consumer],
        )
        return sink.read().select(
            lit(consumer).alias("consumer"),
            *TOPIC_OFFSET_KEY,
            utf8_or_null(col("record_key")).alias("key_text"),
            utf8_or_null(col("record_value")).alias("value_text"),
        )

    return union_all(map_concurrently(spark, poll, starting_offsets))


TOPIC_READ_SQL = f"""
    WITH subscribed AS (
        SELECT DISTINCT topic, partition_no, offset_no, try(decode(record_key)) AS key_text,
               try(decode(record_value)) AS value_text,
               min(offset_no) FILTER (append_time >= {MARCH_26_MILLIS}) OVER (PARTITION BY topic, partition_no) AS saved
        FROM topic_records WHERE topic IN {_SUBSCRIBED_TOPICS})
    SELECT 'earliest' AS consumer, * EXCLUDE (saved) FROM subscribed
    UNION ALL SELECT 'saved', * EXCLUDE (saved) FROM subscribed WHERE offset_no >= saved"""
