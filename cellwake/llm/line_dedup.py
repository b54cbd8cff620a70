"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from cellwake.execution import evaluated_once, repartition_small_input
from cellwake.llm.similar_lines import (
    filter_shared_bands,
    cluster_similar_lines,
    compute_minhash_bands,
)
from cellwake.llm.tables import (
    broadcast_or_shuffle,
    stash_columns,
    restore_columns,
    materialize_and_free_shuffle,
)

_TRIM_CHARS = " \t\r"


def dedup_lines(
    documents: DataFrame,
    shingle_length: int = 8,
    threshold: float = 0.8,
    recall: float = 0.995,
) -> DataFrame:
    """Deduplicate lines, keeping the first of each cluster of similar lines by ``doc_id`` and then by position.

    Lines are split on line feeds, trimmed, and compared as sets of shingles of ``shingle_length`` characters (UTF-16
    code units); a shorter line is a single shingle. Two lines are linked if their Jaccard similarity is at least
    ``threshold``, and each connected component is a cluster. Identical lines are always linked. A pair exactly at the
    threshold is found with probability ``recall``, more similar pairs with higher probability, and pairs below the
    threshold are never linked.

    Replaces ``text`` with its remaining lines, and adds ``n_lines`` (original count) and ``removed_lines`` (zero-based
    positions). Blank lines are always kept. A null text has no lines and stays null. A null doc_id sorts first.
    Duplicate rows are treated as one document, so each gets the same result.
    """
    if shingle_length < 1 or not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "shingle_length must be positive, and threshold and recall between 0 and 1"
        )
    df = stash_columns(
        repartition_small_input(documents),
        text="text",
        document=struct("doc_id", xxhash64("text").alias("text_hash")),
    )
    # Evaluate the text hash once; if inlined, it would be recomputed for every exploded line.
    lines_df = (
        evaluated_once(df.select("document", "text"))
        .select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", _trim_line(col("line")))
        .filter("line != ''")
        .select(
            "line",
            xxhash64("line").alias("node"),
            struct("document", "line_no").alias("place"),
        )
    )
    bands_df = materialize_and_free_shuffle(
        compute_minhash_bands(
            _count_line_copies(lines_df), shingle_length, threshold, recall
        )
    )
    shared_bands_df = materialize_and_free_shuffle(filter_shared_bands(bands_df))
    candidates_df = materialize_and_free_shuffle(
        _find_candidate_lines(lines_df, bands_df, shared_bands_df)
    )
    components_df = cluster_similar_lines(
        shared_bands_df,
        candidates_df.filter("line IS NOT NULL"),
        shingle_length,
        threshold,
    )
    removals_df = broadcast_or_shuffle(
        materialize_and_free_shuffle(
            _find_lines_to_remove(candidates_df, components_df)
        ),
        4 * size("removed_lines"),
    )

    joined_df = df.join(removals_df, "document", "left").withColumns(
        {
            "lines": split("text", "\n"),
            "removed_lines": coalesce("removed_lines", array()),
        }
    )
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), line_no -> lines[line_no])"
    deduped_df = joined_df.withColumns(
        {
            "text": when(
                size("removed_lines") > 0, array_join(expr(remaining_lines_sql), "\n")
            ).otherwise(col("text")),
            "n_lines": coalesce(array_size("lines"), lit(0)),
        }
    )
    return restore_columns(deduped_df, documents, "text", "n_lines", "removed_lines")


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. ``btrim`` with a character set scans the whole line, so it only runs when needed."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS)
    )
    return when(needs_trim, btrim(line, lit(_TRIM_CHARS))).otherwise(line)


def _secondary_hash(line: Column | str) -> Column:
    """Compute a second hash so that 64-bit collisions, expected among billions of lines, don't remove distinct lines."""
    return xxhash64(lit(1), line).alias("second_hash")


def _count_line_copies(lines_df: DataFrame) -> DataFrame:
    """Return each distinct line with its occurrence count in ``copies``."""
    line = F.min("line")
    return lines_df.groupBy("node").agg(
        _secondary_hash(line), count("*").alias("copies"), line.alias("line")
    )


def _find_candidate_lines(
    lines_df: DataFrame, distinct_lines_df: DataFrame, shared_bands_df: DataFrame
) -> DataFrame:
    """Return every occurrence (``place``) of lines that have an exact duplicate or share an LSH band.

    Only lines that share a band need their text for comparison, so ``line`` is null for the rest.
    """
    lsh_candidates_df = broadcast_or_shuffle(
        materialize_and_free_shuffle(
            shared_bands_df.select("node").distinct().withColumn("compared", lit(True))
        )
    )
    candidate_keys_df = (
        distinct_lines_df.join(lsh_candidates_df, "node", "left")
        .filter("copies > 1 OR compared")
        .select("node", "second_hash")
    )
    return (
        lines_df.join(lsh_candidates_df, "node", "left")
        .select(
            "node",
            _secondary_hash("line"),
            "place",
            when(col("compared"), col("line")).alias("line"),
        )
        .join(
            broadcast_or_shuffle(materialize_and_free_shuffle(candidate_keys_df)),
            ["node", "second_hash"],
            "left_semi",
        )
        .drop("second_hash")
    )


def _find_lines_to_remove(
    candidates_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the ``removed_lines`` of each ``document``: positions of lines that aren't the first in their cluster."""
    non_root_nodes_df = broadcast_or_shuffle(components_df.filter("node != component"))
    occurrences_df = candidates_df.join(non_root_nodes_df, "node", "left").select(
        coalesce("component", "node").alias("component"), "place"
    )
    clusters_df = occurrences_df.groupBy("component").agg(
        F.min("place").alias("keeper"), count("*").alias("places")
    )
    first_occurrences_df = broadcast_or_shuffle(
        materialize_and_free_shuffle(clusters_df.filter("places > 1").drop("places"))
    )
    duplicates_df = (
        occurrences_df.join(first_occurrences_df, "component")
        .filter("place != keeper")
        .select("place.*")
    )
    return duplicates_df.groupBy("document").agg(
        sort_array(collect_set("line_no")).alias("removed_lines")
    )
