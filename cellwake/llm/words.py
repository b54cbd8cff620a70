"""Vectorized tokenization and word hashing for batches of texts within a Spark task."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Model = TypeVar("Model", bound=tuple)

# Lookup tables that map each UTF-8 byte to a class: 0 for separators, 1 for word characters and 2 for punctuation.
WORDS_ONLY = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    byte_class or 2 * (byte > 32) for byte, byte_class in enumerate(WORDS_ONLY)
)

# Texts are processed in chunks of about this size so that intermediate arrays fit in the CPU cache.
_CHUNK_BYTES = 256 << 10

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, stored as byte ranges into ``data``.

    Text ``i`` starts at byte offset ``origins[i]`` and contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_offsets = np.cumsum(block_counts) - block_counts
        block_indices = np.arange(block_counts.sum()) - np.repeat(
            block_offsets, block_counts
        )
        blocks = self._pieces(
            np.repeat(self.starts, block_counts) + 8 * block_indices,
            np.repeat(self.ends, block_counts),
        )
        return np.add.reduceat(
            mix64(blocks + block_indices.view(np.uint64) * GOLDEN_RATIO_64),
            block_offsets,
        )

    def stem_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``length`` bytes (at most 8) of each word."""
        return mix64(
            self._pieces(self.starts, np.minimum(self.ends, self.starts + length))
            + np.uint64(length)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def _pieces(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] << (8 * np.maximum(starts + 8 - ends, 0)).view(
            np.uint64
        )


def split_words(
    texts: list[bytes], class_table: bytes = WORDS_ONLY, lower: bool = True
) -> TokenizedTexts:
    """Tokenize texts into runs of bytes of the same class. If ``lower`` is set, lowercase ASCII letters first."""
    data = b" ".join([b"", *texts, b" " * 8])
    data = data.lower() if lower else data
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_indices = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[start_indices]
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return TokenizedTexts(
        data,
        starts,
        boundaries[start_indices + 1],
        text_offsets,
        np.searchsorted(starts, text_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def iter_text_chunks(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """Yield texts in order, in chunks of about ``_CHUNK_BYTES``. Texts are never split, and nulls become empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or b"")
        size += len(chunk[-1]) + 1
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def apply_model_to_texts(
    spark: SparkSession,
    text: Column,
    model: Model,
    predict_fn: Callable[[Model, list[bytes]], Iterable],
    result_type: str,
) -> Column:
    """Broadcast ``model``, a named tuple, and call ``predict_fn(model, texts)`` per chunk for one result per text."""
    # Compress the model: executors store broadcasts on disk uncompressed, and hashed weight tables are mostly zeros.
    broadcast_model = spark.sparkContext.broadcast(
        zlib.compress(pickle.dumps(tuple(model), protocol=5), level=1)
    )
    model_class, model_cache = type(model), []
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def predict_udf(texts: pa.Array) -> pa.Array:
        if not model_cache:
            model_cache.append(
                model_class(*pickle.loads(zlib.decompress(broadcast_model.value)))
            )
        chunks = iter_text_chunks(text.as_py() for text in texts)
        return pa.array(
            [
                result
                for chunk in chunks
                for result in predict_fn(model_cache[0], chunk)
            ],
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call into every filter on its result.
    return predict_udf.asNondeterministic()(text.cast("binary"))
