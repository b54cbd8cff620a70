"""Near-duplicate document detection with SimHash and a meet-in-the-middle search.

Two fingerprints are within Hamming distance ``r`` if and only if their Hamming balls of radius ``r / 2`` share a
variant. Each fingerprint is therefore expanded to its ball, and fingerprints with a common variant are linked.

A ball of radius 2 has 2,081 variants, too many to shuffle individually, so variants are bucketed by XOR-folding their
bits. Flipping one bit of a variant flips one bit of its bucket id, so a ball spans only a few dozen buckets. One row
is shuffled per fingerprint and bucket, and the receiving task expands it into that bucket's variants.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from cellwake.execution import repartition_small_input
from cellwake.llm.components import connected_components, map_to_components
from cellwake.llm.forest import union_sets
from cellwake.llm.tables import (
    stash_columns,
    restore_columns,
    materialize_and_free_shuffle,
)
from cellwake.llm.words import apply_model_to_texts
from cellwake.operators.joins import lookup_join

MAX_HAMMING_DISTANCE = 6

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_VARIANTS_PER_BUCKET = 1 << 20


def add_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Duplicate shingles count once per occurrence. A text
    with fewer than ``shingle_words`` words is a single shingle. Null or blank text has a fingerprint of zero.
    """
    fingerprint = apply_model_to_texts(
        documents.sparkSession,
        col("text"),
        _SimHasher(shingle_words),
        _SimHasher.apply,
        "BIGINT",
    )
    return documents.withColumn("fingerprint", fingerprint)


def simhash_components(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum doc_id in its component).

    Fingerprints within Hamming distance ``max_distance`` are linked, with no special case for zero and no false
    negatives. Fingerprints are deduplicated before the search, but duplicate rows are preserved in the output. A row
    with a null doc_id gets its fingerprint's component, or null if no row with a doc_id has that fingerprint.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum doc_id in each of the ``simhash_components``, preserving the input schema.

    Duplicate rows are reduced to one. Rows that have no component because doc_id is null are deduplicated by text.
    """
    representatives = _assign_components(documents, shingle_words, max_distance).filter(
        "doc_id <=> component_id"
    )
    # An inner join on plain key columns leaves the texts partitioned as the window requires, avoiding another shuffle.
    join_keys = ["text_hash", "name"]
    doc_key = coalesce(col("doc_id").cast("string"), lit(""))
    keyed = stash_columns(documents, text_hash=xxhash64("text"), name=doc_key)
    matched = keyed.join(
        representatives.select("text_hash", doc_key.alias("name")).distinct(), join_keys
    )
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(lit(0)))
    return restore_columns(
        matched.withColumn("repeat_no", row_number).filter("repeat_no = 1"), documents
    )


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all ``node`` values whose fingerprints are within ``max_distance`` bits.

    The ``fingerprint`` column must be unique. The bucket count scales with the input, targeting about a million
    variants per bucket. Every bit contributes to the bucket id, so a large cluster of near-duplicates is spread over
    many buckets. Each bucket emits a spanning forest of its collisions instead of all colliding pairs.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    bit_flips = [
        bits
        for num_flips in range(-(-max_distance // 2) + 1)
        for bits in combinations(range(64), num_flips)
    ]
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_bits = math.ceil(
        math.log2(
            max(
                fingerprints.count() * len(bit_flips) / _VARIANTS_PER_BUCKET,
                4 * num_partitions,
            )
        )
    )

    masks_by_delta = defaultdict(list)
    for bits in bit_flips:
        masks_by_delta[reduce(xor, (1 << bit % bucket_bits for bit in bits), 0)].append(
            sum(1 << bit for bit in bits)
        )
    mask_groups = [np.array(group, np.uint64) for group in masks_by_delta.values()]

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        values, nodes, delta_indices = (
            bucket[name].to_numpy() for name in ("fingerprint", "node", "step_no")
        )
        roots = union_sets(
            np.arange(len(nodes)),
            *_find_colliding_pairs(
                values.view(np.uint64), delta_indices, mask_groups, max_distance
            ),
        )
        is_non_root = roots != np.arange(len(nodes))
        return pa.table({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})

    bucket_deltas = expr(f"array({', '.join(f'{delta}L' for delta in masks_by_delta)})")
    bucketed = fingerprints.select(
        "*", posexplode(bucket_deltas).alias("step_no", "step")
    ).select(
        "fingerprint",
        "node",
        "step_no",
        _xor_fold(col("fingerprint"), bucket_bits)
        .bitwiseXOR(col("step"))
        .alias("bucket"),
    )
    # The rows are small but expensive to process, so set the partition count to stop AQE from coalescing by size.
    return (
        bucketed.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_edges, "a BIGINT, b BIGINT")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    hashed = add_fingerprints(
        repartition_small_input(documents.select("doc_id", "text")), shingle_words
    )
    hashed = materialize_and_free_shuffle(
        hashed.select("doc_id", "fingerprint", xxhash64("text").alias("text_hash"))
    )
    with_doc_id = hashed.filter("doc_id IS NOT NULL")
    fingerprints = materialize_and_free_shuffle(
        with_doc_id.groupBy("fingerprint").agg(
            F.min("doc_id").cast("long").alias("node")
        )
    )
    components = map_to_components(
        fingerprints,
        "node",
        connected_components(link_similar_fingerprints(fingerprints, max_distance)),
    )
    return lookup_join(
        hashed, components.withColumnRenamed("node", "component_id"), ["fingerprint"]
    )


def _xor_fold(value: Column, width: int) -> Column:
    slices = (shiftrightunsigned(value, shift) for shift in range(0, 64, width))
    return reduce(lambda left, right: left.bitwiseXOR(right), slices).bitwiseAND(
        (1 << width) - 1
    )


def _find_colliding_pairs(
    fingerprints: np.ndarray,
    delta_indices: np.ndarray,
    mask_groups: list[np.ndarray],
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return verified index pairs of rows that share a variant, pairing each row with the one nearest the variant."""
    row_groups = [
        (np.flatnonzero(delta_indices == i), mask_groups[i])
        for i in np.unique(delta_indices)
    ]
    variants = np.concatenate(
        [(fingerprints[rows, None] ^ masks).ravel() for rows, masks in row_groups]
    )
    source_rows = np.concatenate(
        [np.repeat(rows.astype(np.int32), len(masks)) for rows, masks in row_groups]
    )

    order = np.argsort(variants)
    variants = variants[order]
    equals_next = variants[1:] == variants[:-1]
    is_shared = np.append(equals_next, False) | np.append(False, equals_next)
    variants = variants[is_shared]
    source_rows = source_rows[order[is_shared]]

    source_rows = source_rows[
        np.lexsort((np.bitwise_count(variants ^ fingerprints[source_rows]), variants))
    ]
    nearest_rows = source_rows[np.searchsorted(variants, variants)]
    left, right = np.divmod(
        np.unique(nearest_rows.astype(np.int64) * len(fingerprints) + source_rows),
        len(fingerprints),
    )
    within_distance = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return left[within_distance], right[within_distance]


class _SimHasher(NamedTuple):
    shingle_words: int

    def apply(self, texts: list[bytes]) -> list[int]:
        return [self._fingerprint(text.lower().split()) for text in texts]

    def _fingerprint(self, words: list[bytes]) -> int:
        if not words:
            return 0
        shingle_length = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_length))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
        num_shingles = len(words) - shingle_length + 1
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
            batch = np.fromiter(
                hashes, ">u8", min(_SHINGLE_BATCH_SIZE, num_shingles - start)
            )
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )
