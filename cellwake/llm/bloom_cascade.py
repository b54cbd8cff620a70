"""A Bloom filter cascade for exact set membership tests over a known universe of keys (Larisch et al., 2017).

The first level holds the member keys. Each subsequent level holds the false positives of the previous one, alternating
between non-members and members until none remain. A key is a member if it passes an odd number of consecutive levels.
Keys are 128-bit hashes, stored in the integer columns ``high`` and ``low``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, bit_or

from cellwake.llm.tables import materialize_and_free_shuffle
from cellwake.llm.words import mix64

# A level's bit array and the salts of its hash functions.
BloomLevel = tuple[np.ndarray, range]

_LATER_LEVEL_FPP = 1 / 16
_MAX_PROBES = 64


class CascadeTooLargeError(Exception):
    """Raised when the Bloom filters would exceed the memory limit."""


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int
) -> list[BloomLevel]:
    """Build the cascade on the executors, collecting only the bit arrays. Both inputs may contain duplicate keys."""
    spark = members_df.sparkSession
    included_df = materialize_and_free_shuffle(
        members_df.select("high", "low").distinct()
    )
    excluded_df = universe_df.select("high", "low")
    levels = []
    while num_keys := included_df.count():
        # Allowing about one false positive per member in the first level keeps the cascade close to its minimum size.
        fpp = (
            _LATER_LEVEL_FPP
            if levels
            else min(0.5, num_keys / max(1, excluded_df.count()))
        )
        num_words = math.ceil(-num_keys * math.log(fpp) / math.log(2) ** 2 / 64)
        if 8 * num_words + sum(bits.nbytes for bits, _ in levels) > max_bytes:
            raise CascadeTooLargeError(f"the filters need more than {max_bytes} bytes")
        first_salt = len(levels) * _MAX_PROBES
        salts = range(first_salt, first_salt + round(-math.log2(fpp)))
        levels.append((_build_bit_array(included_df, num_words, salts), salts))

        might_contain = cascade_contains(
            spark, levels[-1:], array("high"), array("low")
        )[0]
        false_positives_df = excluded_df.filter(might_contain).distinct()
        if len(levels) == 1:
            false_positives_df = false_positives_df.join(
                included_df, ["high", "low"], "left_anti"
            )
        included_df, excluded_df = (
            materialize_and_free_shuffle(false_positives_df),
            included_df,
        )
    return levels


def cascade_contains(
    spark: SparkSession, levels: list[BloomLevel], highs: Column, lows: Column
) -> Column:
    """Return an array of membership flags, given arrays of the high and low halves of keys from the universe."""
    broadcast_levels = spark.sparkContext.broadcast(levels)

    @arrow_udf("ARRAY<BOOLEAN>")
    def check_membership(high_lists: pa.Array, low_lists: pa.Array) -> pa.Array:
        high = _to_uint64(high_lists.flatten())
        low = _to_uint64(low_lists.flatten())
        candidates = np.arange(len(high))
        is_member = np.zeros(len(high), bool)
        for bits, salts in broadcast_levels.value:
            for salt in salts:
                word_index, mask = _get_bit_positions(
                    high[candidates], low[candidates], salt, len(bits)
                )
                candidates = candidates[(bits[word_index] & mask) != 0]
            is_member[candidates] ^= True
        offsets = high_lists.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            (offsets - offsets[0]).astype(np.int32), is_member
        )

    return check_membership.asNondeterministic()(highs, lows)


def _build_bit_array(keys_df: DataFrame, num_words: int, salts: range) -> np.ndarray:
    def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for salt in salts:
                word_index, mask = _get_bit_positions(
                    _to_uint64(batch["high"]), _to_uint64(batch["low"]), salt, num_words
                )
                yield pa.record_batch({"word": word_index, "mask": mask.view(np.int64)})

    masks_df = (
        keys_df.mapInArrow(hash_keys, "word BIGINT, mask BIGINT")
        .groupBy("word")
        .agg(bit_or("mask").alias("mask"))
    )
    arrow_table = masks_df.toArrow()
    bits = np.zeros(num_words, np.uint64)
    bits[arrow_table["word"].to_numpy()] = _to_uint64(arrow_table["mask"])
    return bits


def _get_bit_positions(
    high: np.ndarray, low: np.ndarray, salt: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(high + mix64(low + np.uint64(salt)))
    return ((hashes >> np.uint64(6)) % np.uint64(num_words)).view(np.int64), np.uint64(
        1
    ) << (hashes & np.uint64(63))


def _to_uint64(values: pa.Array) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
