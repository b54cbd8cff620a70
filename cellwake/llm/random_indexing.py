"""Word vectors built by random indexing (Kanerva et al., 2000) in a single pass over the corpus.

Every word has a fixed, sparse index vector with one +1 and one -1 at positions derived from its hash. Its word vector
is the sum of the index vectors of its context words. Words are hashed into a fixed number of buckets, so the table
size is independent of the corpus. Case is preserved and punctuation runs count as words, since both signal quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellwake.execution import repartition_small_input
from cellwake.llm.words import (
    WORDS_AND_PUNCTUATION,
    TokenizedTexts,
    iter_text_chunks,
    split_words,
)

_BUCKETS_PER_BLOCK = 64


def build_word_vectors(
    documents: DataFrame,
    num_buckets: int = 1 << 15,
    dimensions: int = 64,
    window_size: int = 2,
) -> np.ndarray:
    """Build a unit vector per hash bucket from ``text``, using ``window_size`` context words on each side.

    Unused buckets are zero. Each task computes partial sums, which are merged block by block on the executors.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_buckets, dimensions), np.int32)
        for chunk in iter_text_chunks(
            text.as_py() for batch in batches for text in batch["text"]
        ):
            _accumulate_contexts(sums, _tokenize(chunk), window_size)
        block_starts = range(0, num_buckets, _BUCKETS_PER_BLOCK)
        yield _serialize_blocks(
            {start: sums[start : start + _BUCKETS_PER_BLOCK] for start in block_starts}
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, block in _deserialize_blocks(batch, np.int32, dimensions):
                totals[start] = totals.get(start, 0) + block.astype(np.int64)
        yield _serialize_blocks(totals)

    schema = "start INT, sums BINARY"
    texts = repartition_small_input(documents.select(col("text").cast("binary")))
    vectors = np.zeros((num_buckets, dimensions), np.float32)
    block_totals = (
        texts.mapInArrow(compute_partial_sums, schema)
        .repartition("start")
        .mapInArrow(merge_partial_sums, schema)
    )
    for start, block in _deserialize_blocks(
        block_totals.toArrow(), np.int64, dimensions
    ):
        vectors[start : start + len(block)] = block / np.maximum(
            np.linalg.norm(block, axis=1, keepdims=True), 1
        )
    return vectors


def pool_word_vectors(vectors: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text: the mean vector of all its words, followed by that of its distinct words.

    Mean pooling discards length and word order, so three features are appended: the log length, the fraction of
    distinct words and the fraction of words that repeat the previous word.
    """
    words = _tokenize(texts)
    buckets = _hash_to_buckets(words.hashes(), len(vectors))
    dimensions = vectors.shape[1]
    features = np.zeros((len(texts), 2 * dimensions + 3), np.float32)
    for row, start, end in zip(
        features, words.bounds[:-1].tolist(), words.bounds[1:].tolist()
    ):
        if len(token_ids := buckets[start:end]):
            unique_ids, counts = np.unique(token_ids, return_counts=True)
            weights = np.array(
                [counts / len(token_ids), np.full(len(counts), 1 / len(counts))],
                np.float32,
            )
            row[:-3] = (weights @ vectors.take(unique_ids, axis=0)).ravel()
            row[-3:] = (
                np.log1p(len(token_ids)),
                len(unique_ids) / len(token_ids),
                np.count_nonzero(token_ids[1:] == token_ids[:-1]) / len(token_ids),
            )
    return features


def _tokenize(texts: list[bytes]) -> TokenizedTexts:
    return split_words(texts, WORDS_AND_PUNCTUATION, lower=False)


def _hash_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return hashes.astype(np.uint32) % np.uint32(num_buckets)


def _accumulate_contexts(
    sums: np.ndarray, words: TokenizedTexts, window_size: int
) -> None:
    hashes, text_indices, (num_buckets, dimensions) = (
        words.hashes(),
        words.owners(),
        sums.shape,
    )
    row_offsets = _hash_to_buckets(hashes, num_buckets).astype(np.int64) * dimensions
    positions_by_sign = {
        sign: (hashes >> np.uint64(shift)).astype(np.uint16) % dimensions
        for sign, shift in ((1, 32), (-1, 48))
    }
    for distance in range(1, window_size + 1):
        same_text_mask = (text_indices[distance:] == text_indices[:-distance]).astype(
            sums.dtype
        )
        for sign, positions in positions_by_sign.items():
            np.add.at(
                sums.reshape(-1),
                row_offsets[distance:] + positions[:-distance],
                sign * same_text_mask,
            )
            np.add.at(
                sums.reshape(-1),
                row_offsets[:-distance] + positions[distance:],
                sign * same_text_mask,
            )


def _serialize_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero_blocks = {
        start: block.tobytes() for start, block in blocks.items() if block.any()
    }
    return pa.record_batch(
        {
            "start": pa.array(list(nonzero_blocks), pa.int32()),
            "sums": pa.array(nonzero_blocks.values(), pa.binary()),
        }
    )


def _deserialize_blocks(
    batch: pa.RecordBatch | pa.Table, dtype: type, dimensions: int
) -> Iterator[tuple[int, np.ndarray]]:
    for start, sums in zip(batch["start"].to_pylist(), batch["sums"]):
        yield start, np.frombuffer(sums.as_buffer(), dtype).reshape(-1, dimensions)
