"""Example queries that run each operator on a full table from a data directory and return flat columns.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from cellwake.execution import create_literal_df
from cellwake.llm.decontamination import find_contamination
from cellwake.llm.embedding_dedup import embedding_components
from cellwake.llm.licenses import scan_licenses
from cellwake.llm.line_dedup import dedup_lines
from cellwake.llm.mixing import plan_mix
from cellwake.llm.quality import fit_quality_model, score_quality
from cellwake.llm.sharding import assign_shards
from cellwake.llm.simhash import simhash_components
from cellwake.llm.toxicity import ToxicityFilter, fit_toxicity_filter, score_toxicity
from cellwake.llm.url_filter import classify_urls
from cellwake.sources import files

BENCHMARK_WINDOW = 10
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
MIN_COSINE_SIMILARITY = 0.95

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the labels of the ``held_out`` fold (one of three) from training.

    ``predicted`` uses a global threshold; ``rejected`` uses the per-language ``threshold``.
    """
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents,
        train_toxicity_filter(documents, read_table(spark, data_dir, "labels")),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_in_fold(1, of=3).alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling 5, 2, 1 and a cap of three epochs each."""
    plan = build_mixing_plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    components = simhash_components(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts in the same shard."""
    sharded = shard_documents(read_table(spark, data_dir, "documents"))
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed, and the number of lines removed."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", size("removed_lines").alias("n_removed"), "text"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.95, its component, and whether dedup keeps it."""
    components = embedding_components(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE_SIMILARITY
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, excluding the labels of the ``held_out`` fold (one of five) from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(documents, fit_quality_model(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, comma-separated, and the containment score of the best match."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        array_max("matches.containment").alias("containment"),
    )


def train_toxicity_filter(documents: DataFrame, labels: DataFrame) -> ToxicityFilter:
    """Train a toxicity filter on two thirds of the ``toxic`` labels."""
    train_labels = labels.filter(~_is_in_fold(1, of=3)).select(
        "doc_id", col("toxic").alias("label")
    )
    return fit_toxicity_filter(documents, train_labels, TOXICITY_THRESHOLD)


def build_mixing_plan(documents: DataFrame) -> DataFrame:
    """Plan a source mix with a word budget equal to the corpus word count."""
    return plan_mix(documents, SOURCE_WEIGHTS, budget_share=1.0, max_epochs=MAX_EPOCHS)


def shard_documents(documents: DataFrame) -> DataFrame:
    """Add each document's shard, slot, stored size and checksum.

    ``law`` names the metric that shards are balanced by. Adding a shard repacks a byte-balanced layout from scratch,
    so ``grown_shard`` can't be predicted and is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    with_metadata = documents.withColumns(
        {
            "size": length(content).cast("long") + RECORD_OVERHEAD_BYTES,
            "text_crc32": crc32(content),
            "law": lit("bytes"),
            "grown_shard": lit(None).cast("int"),
        }
    )
    return assign_shards(with_metadata, col("size"), col("text"), shards=NUM_SHARDS)


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
