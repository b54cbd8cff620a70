"""Build training shards from raw documents: drop toxic, duplicate and contaminated ones, mix sources, then shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.llm import queries
from cellwake.llm.decontamination import decontaminate
from cellwake.llm.mixing import apply_mix
from cellwake.llm.simhash import drop_near_duplicates
from cellwake.llm.tables import materialize_and_free_shuffle
from cellwake.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above their language's toxicity threshold, fitted on labelled data in ``sf_dir``."""
    training_docs = queries.read_table(spark, sf_dir, "documents")
    labels = queries.read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, queries.train_toxicity_filter(training_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontaminate(
        docs,
        queries.read_table(spark, sf_dir, "benchmark"),
        "documents",
        queries.BENCHMARK_WINDOW,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of the word count."""
    return apply_mix(docs, queries.build_mixing_plan(docs))


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row, including upsampled copies."""
    return queries.shard_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
