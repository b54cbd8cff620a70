"""Mix the sources of a corpus to target weights, using full epochs followed by weighted sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    log2,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cellwake.execution import repartition_small_input
from cellwake.llm.tables import (
    stash_columns,
    restore_columns,
    materialize_and_free_shuffle,
)
from cellwake.operators.joins import lookup_join

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_RUN_PATTERN = r"[#$%&*+<=>@^_|~!]{2,}|\|"
_MIN_QUALITY = 1e-9
_MAX_QUALITY = 1e9
# Buckets per doubling of the sampling key. This leaves at most 1 in 16,000 of a source's documents in any bucket.
_BUCKETS_PER_OCTAVE = 4096


def prose_quality_score(text: Column, word_count: Column) -> Column:
    """Return a heuristic quality score from 0.05 to 1 that decreases with the number of symbol runs per word."""
    return greatest(
        lit(0.05),
        1 - try_divide(regexp_count(text, lit(_SYMBOL_RUN_PATTERN)), word_count),
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (doc_id, source, text) to include in the mix.

    A document's ``size`` is its word count, split on ASCII whitespace. The budget, ``budget_share`` times the total
    size, is allocated to sources by weight. Each target is capped at ``max_epochs`` times the source's size, and the
    excess is redistributed to the other sources. ``weights`` maps sources to weights, with unlisted sources getting
    zero. If it is a sequence, weights are assigned round-robin to the sources in code point order, nulls last.

    Each source first contributes as many full epochs as fit its target. The remainder is sampled without replacement,
    weighted by ``quality`` (Efraimidis and Spirakis, 2006), which defaults to ``prose_quality_score``: documents are
    sorted by an exponential key divided by their quality, and the prefix whose size is closest to the remainder is
    selected. Keys are hashes of doc_id and ``seed``, so reruns and retries are deterministic. Ties are broken by doc_id.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (in words). A null
    source is treated as its own source, and a null text has size 0. Documents without a positive quality are sampled
    last. Rows with the same source and doc_id, including a null one, are aggregated into one document with their total
    size and maximum quality.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    doc_sizes_df = materialize_and_free_shuffle(
        _compute_document_sizes(documents, quality)
    )
    targets_df = materialize_and_free_shuffle(
        _compute_source_targets(doc_sizes_df, weights, budget_share, max_epochs)
    )

    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / float(
        1 << 52
    )
    keyed_df = doc_sizes_df.withColumn("key", -ln(uniform) / col("quality"))
    keyed_df = keyed_df.withColumn("slice", floor(log2("key") * _BUCKETS_PER_OCTAVE))
    plan_df = lookup_join(
        _add_cumulative_size(keyed_df), targets_df, ["origin"], "inner"
    )

    is_sampled = col("before") + col("size") / 2 < col("target") - col("epochs") * col(
        "source_size"
    )
    return plan_df.withColumn("copies", col("epochs") + is_sampled.cast("int")).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        expr("copies * size AS taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row ``copies`` times according to a ``plan_mix`` plan. The columns are unchanged."""
    join_key = struct("source", "doc_id")
    selected_df = plan.filter("copies > 0").select(join_key.alias("identity"), "copies")
    joined_df = stash_columns(documents, identity=join_key).join(
        selected_df, "identity"
    )
    return restore_columns(
        joined_df.withColumn("epoch", explode(sequence(lit(1), "copies"))), documents
    )


def _compute_document_sizes(documents: DataFrame, quality: Column | None) -> DataFrame:
    """Return each document's size and quality. The source is wrapped in a struct, ``origin``, to make joins null-safe."""
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    df = repartition_small_input(documents).select(
        struct("source").alias("origin"),
        "doc_id",
        "text",
        word_count.alias("size"),
        lit(quality).alias("quality"),
    )
    raw_quality = (
        prose_quality_score(col("text"), col("size"))
        if quality is None
        else col("quality").cast("double")
    )
    clamped_quality = least(
        greatest(nanvl(raw_quality, lit(0.0)), lit(_MIN_QUALITY)), lit(_MAX_QUALITY)
    )
    return df.groupBy("origin", "doc_id").agg(
        F.sum("size").alias("size"), F.max(clamped_quality).alias("quality")
    )


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling, so that all uncapped sources get the same number of words per unit of weight.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that only the first k are capped gives a lower
    bound on the words per unit of weight. The bound is exact for the correct k, so the result is the maximum bound.
    The unpartitioned windows only process one row per source.
    """
    sources_df = doc_sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources_df = sources_df.withColumns(
        {"weight": _source_weight(weights), "cap": col("source_size") * max_epochs}
    )
    global_window = Window.partitionBy()
    asc_window = global_window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "origin"
    )
    capped_size = F.sum("cap").over(
        asc_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("cap")
    desc_window = global_window.orderBy(
        try_divide("cap", "weight").desc_nulls_first(), desc("origin")
    )
    uncapped_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bounds_df = sources_df.withColumn(
        "bound",
        try_divide(
            F.sum("source_size").over(global_window) * float(budget_share)
            - capped_size,
            uncapped_weight,
        ),
    )
    words_per_weight = coalesce(F.max("bound").over(global_window), lit(0.0))
    targets_df = bounds_df.withColumn(
        "target", least(col("cap").cast("double"), words_per_weight * col("weight"))
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    return targets_df.select("origin", "source_size", "target", epochs.alias("epochs"))


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative ones")
    source = col("origin.source")
    if isinstance(weights, Mapping):
        map_args = [
            lit(arg)
            for name, value in weights.items()
            if name is not None
            for arg in (name, float(value))
        ]
        mapped_weight = coalesce(
            create_map(*map_args).cast("MAP<STRING, DOUBLE>")[source], lit(0.0)
        )
        return when(source.isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
    source_idx = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return lit([float(value) for value in values])[source_idx % len(values)]


def _add_cumulative_size(keyed_df: DataFrame) -> DataFrame:
    """Add ``before``, the total size of the source's preceding documents in key order.

    The running total is computed per bucket so that no task has to sort an entire source.
    """
    bucket_sizes_df = keyed_df.groupBy("origin", "slice").agg(
        F.sum("size").alias("size")
    )
    bucket_offset = F.sum("size").over(
        Window.partitionBy("origin").orderBy("slice")
    ) - col("size")
    joined_df = keyed_df.join(
        bucket_sizes_df.select("origin", "slice", bucket_offset.alias("base")),
        ["origin", "slice"],
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("origin", "slice").orderBy("key", "doc_id")
    ) - col("size")
    return joined_df.withColumn("before", col("base") + offset_in_bucket)
