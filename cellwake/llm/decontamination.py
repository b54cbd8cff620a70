"""Detect and remove benchmark contamination in training documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    unhex,
    when,
)

from cellwake.execution import repartition_small_input, union_all
from cellwake.llm.tables import (
    stash_columns,
    restore_columns,
    materialize_and_free_shuffle,
)
from cellwake.llm.words import (
    GOLDEN_RATIO_64,
    WORDS_ONLY,
    TokenizedTexts,
    apply_model_to_texts,
    split_words,
)
from cellwake.operators.joins import lookup_join
from cellwake.operators.ordering import add_running_total

MAX_INDEX_BYTES = 8 << 20

_SPANS_SCHEMA = "ARRAY<STRUCT<first_word: BIGINT, end_word: BIGINT, first_byte: INT, end_byte: INT>>"
_MATCHES_SCHEMA = (
    f"STRUCT<n_words: BIGINT, spans: {_SPANS_SCHEMA}, item_ids: ARRAY<STRING>>"
)
_SEPARATORS_TO_SPACES = bytes(
    byte if kind else 32 for byte, kind in enumerate(WORDS_ONLY)
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Flag the spans of each document's ``text`` that match an n-gram of ``window`` words in a benchmark (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than
    ``window`` is a single n-gram. The n-gram hashes are broadcast, the corpus is scanned without a shuffle, and every
    hash match is verified word by word. A benchmark larger than ``max_index_bytes`` is split into chunks of that size,
    with one corpus scan per chunk.

    Adds ``n_words``, ``n_hit`` (words covered by any match), ``item_ids`` (as sorted strings), ``spans`` (runs of
    matched words, zero-based and end-exclusive) and ``contaminated``. A null or empty text has no words, in either
    input. An item with a null id still contaminates but is omitted from ``item_ids``. Duplicate documents are all
    returned; duplicate items count once.
    """
    spark = documents.sparkSession
    *other_chunks, last_chunk = _split_benchmark(
        benchmark.select(col("item_id").cast("string"), "text"), max_index_bytes
    )

    def find_matches(chunk: DataFrame) -> Column:
        return apply_model_to_texts(
            spark,
            col("text"),
            _NgramIndex.of(chunk, window),
            _NgramIndex.search,
            _MATCHES_SCHEMA,
        )

    df = stash_columns(repartition_small_input(documents), text="text")
    flagged_df = df.withColumn("found", find_matches(last_chunk)).select("*", "found.*")
    if other_chunks:
        scans = (
            df.select(_text_digest(), find_matches(chunk).alias("found"))
            for chunk in other_chunks
        )
        flagged_df = _merge_matches(
            flagged_df,
            union_all(
                materialize_and_free_shuffle(scan.filter("size(found.spans) > 0"))
                for scan in scans
            ),
        )
    flagged_df = flagged_df.withColumns(
        {
            "n_hit": expr(
                "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
            ),
            "contaminated": size("spans") > 0,
        }
    )
    return restore_columns(
        flagged_df, documents, "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = 10,
) -> DataFrame:
    """Drop the contaminated ``documents``, or remove only the matched ``spans`` from ``text``. The columns are unchanged.

    See ``find_contamination`` for the matching rules. Clean documents, including null texts, pass through unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"can remove documents or spans, not {remove!r}")
    flagged_df = find_contamination(
        stash_columns(documents, text="text"), benchmark, window
    )
    if remove == "documents":
        return restore_columns(flagged_df.filter(~col("contaminated")), documents)
    clean_segments_sql = """transform(sequence(0, size(spans)), gap -> CAST(substring(
        bytes, coalesce(get(spans, gap - 1).end_byte, 0) + 1,
        coalesce(get(spans, gap).first_byte, length(bytes)) - coalesce(get(spans, gap - 1).end_byte, 0)) AS STRING))"""
    clean_text = when(
        col("contaminated"), array_join(expr(clean_segments_sql), "")
    ).otherwise(col("text"))
    return restore_columns(
        flagged_df.withColumn("bytes", col("text").cast("binary")).withColumn(
            "text", clean_text
        ),
        documents,
        "text",
    )


class _NgramIndex(NamedTuple):
    """Benchmark n-grams sorted by hash, with a bitmap prefilter that rejects most non-matching hashes in one lookup."""

    lengths: list[int]
    occupied: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    data: bytes
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: DataFrame, window: int) -> _NgramIndex:
        items_table = items.select("item_id", col("text").cast("binary")).toArrow()
        words = split_words(items_table["text"].to_pylist())
        word_items = words.owners()
        item_ngram_lengths = np.minimum(np.diff(words.bounds), window)
        lengths = sorted(set(item_ngram_lengths.tolist()) - {0})
        hashes = [np.empty(0, np.uint64)]
        locations = [np.empty((0, 3), np.int32)]
        for length, ngram_hashes in _rolling_hashes(words, lengths):
            ngram_items = word_items[: len(ngram_hashes)]
            positions = np.flatnonzero(
                (item_ngram_lengths[ngram_items] == length)
                & (ngram_items == word_items[length - 1 :])
            )
            hashes.append(ngram_hashes[positions])
            locations.append(
                np.column_stack(
                    [
                        ngram_items[positions],
                        words.starts[positions],
                        words.ends[positions + length - 1],
                    ]
                ).astype(np.int32)
            )
        hashes = np.concatenate(hashes)
        locations = np.concatenate(locations)
        occupied = np.zeros(16 << len(hashes).bit_length(), bool)
        occupied[_get_hash_slots(hashes, occupied)] = True
        order = np.argsort(hashes)
        normalized_data = words.data.translate(_SEPARATORS_TO_SPACES)
        return cls(
            lengths,
            occupied,
            hashes[order],
            locations[order],
            normalized_data,
            items_table["item_id"].to_pylist(),
        )

    def search(self, texts: list[bytes]) -> list[tuple]:
        words = split_words(texts)
        match_mask = np.zeros(len(words.starts), bool)
        item_ids_by_text = {}
        for length, ngram_hashes in _rolling_hashes(words, self.lengths):
            positions = np.flatnonzero(
                self.occupied[_get_hash_slots(ngram_hashes, self.occupied)]
            )
            low, high = (
                np.searchsorted(self.hashes, ngram_hashes[positions], side)
                for side in ("left", "right")
            )
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            candidates = np.column_stack([positions, text_indices, low, high])[
                (low < high) & (positions + length <= words.bounds[text_indices + 1])
            ]
            for first_word, text_idx, start, stop in candidates.tolist():
                ngram = words.data[
                    words.starts[first_word] : words.ends[first_word + length - 1]
                ]
                if matched_ids := self._items_with(ngram, start, stop):
                    match_mask[first_word : first_word + length] = True
                    item_ids_by_text.setdefault(text_idx, set()).update(matched_ids)
        return [
            (
                (
                    n_words,
                    _find_matched_spans(words, match_mask, idx),
                    sorted(item_ids_by_text[idx] - {None}),
                )
                if idx in item_ids_by_text
                else (n_words, [], [])
            )
            for idx, n_words in enumerate(np.diff(words.bounds).tolist())
        ]

    def _items_with(self, ngram: bytes, start: int, stop: int) -> list[str | None]:
        ngram_words = ngram.translate(_SEPARATORS_TO_SPACES).split()
        locations = self.places[start:stop].tolist()
        return [
            self.item_ids[item_idx]
            for item_idx, first_byte, end_byte in locations
            if self.data[first_byte:end_byte].split() == ngram_words
        ]


def _rolling_hashes(words: TokenizedTexts, lengths: list[int]):
    """Yield each n-gram length with the rolling hash of the n-gram starting at each word."""
    ngram_hashes = word_hashes = words.hashes()
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[length:]


def _get_hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) & (len(table) - 1)


def _find_matched_spans(
    words: TokenizedTexts, match_mask: np.ndarray, text_idx: int
) -> list[tuple]:
    word_offset = words.bounds[text_idx]
    byte_offset = words.origins[text_idx]
    boundaries = np.flatnonzero(
        np.diff(
            match_mask[word_offset : words.bounds[text_idx + 1]],
            prepend=False,
            append=False,
        )
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    spans = np.column_stack(
        [
            starts,
            ends,
            words.starts[word_offset + starts] - byte_offset,
            words.ends[word_offset + ends - 1] - byte_offset,
        ]
    )
    return list(map(tuple, spans.tolist()))


def _split_benchmark(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into chunks, each exceeding ``max_bytes`` by at most the size of its last item."""
    item_bytes = octet_length("text").cast("long") + coalesce(
        octet_length("item_id"), lit(0)
    )
    sized_df = items.filter("text != ''").withColumn("size", item_bytes)
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= max_bytes:
        return [sized_df]
    offsets_df = materialize_and_free_shuffle(
        add_running_total(sized_df, ["item_id", "text"], "size", "before")
    )
    return [
        offsets_df.filter(col("before").between(offset, offset + max_bytes - 1))
        for offset in range(0, total_bytes, max_bytes)
    ]


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _merge_matches(flagged_df: DataFrame, other_matches_df: DataFrame) -> DataFrame:
    """Merge in matches from the other benchmark chunks by text digest, combining overlapping or adjacent spans."""
    grouped_df = (
        other_matches_df.distinct()
        .groupBy("digest")
        .agg(collect_list("found").alias("others"))
    )
    joined_df = lookup_join(
        flagged_df.select("*", _text_digest()), grouped_df, ["digest"]
    ).withColumn("all_found", array_append(coalesce("others", array()), col("found")))
    # With starts and ends sorted independently, a merged span ends wherever the next start is past the current end.
    boundaries_df = joined_df.withColumn(
        "spans", flatten("all_found.spans")
    ).withColumns(
        {
            "opens": expr(
                "sort_array(transform(spans, span -> struct(span.first_word, span.first_byte)))"
            ),
            "closes": expr(
                "sort_array(transform(spans, span -> struct(span.end_word, span.end_byte)))"
            ),
        }
    )
    merged_spans_sql = """zip_with(
        filter(opens, (edge, i) -> coalesce(edge.first_word > get(closes, i - 1).end_word, true)),
        filter(closes, (edge, i) -> coalesce(get(opens, i + 1).first_word > edge.end_word, true)),
        (head, tail) -> struct(head.first_word, tail.end_word, head.first_byte, tail.end_byte))"""
    item_ids = sort_array(array_distinct(flatten("all_found.item_ids")))
    return boundaries_df.withColumns(
        {"spans": expr(merged_spans_sql).cast(_SPANS_SCHEMA), "item_ids": item_ids}
    )
