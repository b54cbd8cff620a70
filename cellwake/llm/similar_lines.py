"""Near-duplicate line clustering with MinHash LSH, exact Jaccard verification and connected components."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    ceil,
    col,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cellwake.execution import evaluated_once
from cellwake.llm.banding import Banding
from cellwake.llm.components import connected_components, map_to_components
from cellwake.llm.tables import broadcast_or_shuffle, materialize_and_free_shuffle
from cellwake.operators.joins import lookup_join

_ROWS_PER_BAND = 4
# Each row of a band orders shingles by a different bit range of their hashes, offset by this many bits per row.
_BITS_PER_ROW = 11
# An aggregate update costs far more than a hash comparison, so each update processes a batch of this many shingles.
_HASH_COLUMNS = [f"hash_{i}" for i in range(48)]
_FINE_SKETCH_WORDS = 64
_COARSE_SKETCH_WORDS = 16
_PIVOT_GROWTH_FACTOR = 64
_LINES_PER_SALT_BUCKET = 128


def compute_minhash_bands(
    distinct_lines: DataFrame, shingle_length: int, threshold: float, recall: float
) -> DataFrame:
    """Replace each distinct ``line`` with its MinHash ``bands``. Input already grouped by line isn't reshuffled."""
    banding = Banding.reaching(recall, threshold, _ROWS_PER_BAND)
    rng = random.Random(0)

    def build_minhash_sql(band: int, row: int) -> str:
        # XORing the hashes with a random mask gives another random permutation of the shingles.
        shift = row * _BITS_PER_ROW + band % _BITS_PER_ROW
        mask = rng.getrandbits(64) - (1 << 63)
        # Inverting both hash and mask preserves that order and makes each hash a common subexpression, which Spark
        # stores once per row. A bare column reference would be copied for every min aggregate.
        return f"min(least({', '.join(f'shiftleft(~{name}, {shift}) ^ {~mask}L' for name in _HASH_COLUMNS)}))"

    band_minhashes = (
        ", ".join(build_minhash_sql(band, row) for row in range(banding.rows))
        for band in range(banding.bands)
    )
    bands = expr(
        f"array({', '.join(f'xxhash64({minhashes})' for minhashes in band_minhashes)}) AS bands"
    )
    return (
        _explode_shingle_hashes(distinct_lines, shingle_length)
        .groupBy(*distinct_lines.drop("line").columns)
        .agg(bands)
    )


def filter_shared_bands(banded: DataFrame) -> DataFrame:
    """Keep only the ``bands`` shared by multiple lines, returning one band per row with ``node`` and ``copies``."""
    band_rows = _explode_bands(banded)
    shared_bands = materialize_and_free_shuffle(
        band_rows.groupBy("band").count().filter("count > 1").select("band")
    )
    shared_rows = band_rows.join(
        broadcast_or_shuffle(shared_bands), "band", "left_semi"
    )
    return shared_rows.select("node", "copies", array("band").alias("bands"))


def cluster_similar_lines(
    banded: DataFrame, lines: DataFrame, shingle_length: int, threshold: float
) -> DataFrame:
    """Return the connected ``component`` of each ``node``.

    ``banded`` holds each distinct line's ``node``, ``copies`` and ``bands``; the output of ``filter_shared_bands`` is
    sufficient. ``lines`` must contain the ``line`` of each of these nodes at least once.

    The result is the same as verifying all pairs in every band, but far fewer pairs are generated. A band's lines are
    first compared with its leader (the most frequent line), which resolves large clusters of variants of one line.
    Each later iteration selects more lines as pivots, compares them only with lines in other components, and drops the
    bands whose remaining lines all belong to one component.
    """
    texts = materialize_and_free_shuffle(
        lines.groupBy("node").agg(F.min("line").alias("line"))
    )
    components = texts.selectExpr("node", "node AS component")

    two_line_pairs, pending = _split_by_band_size(_explode_bands(banded))
    leader_pairs = two_line_pairs.unionByName(pending.drop("band"))
    pairs = _normalize_pairs(
        leader_pairs,
        "struct(node, node AS component)",
        "struct(leader AS node, leader AS component)",
    )
    num_pivots, sketches = _PIVOT_GROWTH_FACTOR, None
    while True:
        edges = _verify_pairs(pairs, texts, shingle_length, threshold)
        components = materialize_and_free_shuffle(
            map_to_components(components, "component", connected_components(edges))
        )
        unresolved = materialize_and_free_shuffle(
            _find_unresolved_members(
                lookup_join(
                    pending.select("band", "node"), components, ["node"], "inner"
                ),
                num_pivots,
            )
        )
        if unresolved.isEmpty():
            return components
        if sketches is None:
            sketches = materialize_and_free_shuffle(
                _build_sketches(
                    texts.join(unresolved, "node", "left_semi"), shingle_length
                )
            )
        pairs = _find_candidate_pairs(unresolved, sketches, threshold)
        pending = unresolved.filter("NOT is_pivot")
        num_pivots *= _PIVOT_GROWTH_FACTOR


def _explode_shingle_hashes(lines: DataFrame, shingle_length: int) -> DataFrame:
    """Explode each ``line`` into rows of shingle hashes (``_HASH_COLUMNS``), padding the last row with its first hash.

    ``run`` holds a row's hashes as an array, without the padding.

    Exploded rows support code generation, unlike higher-order functions over an array. The cost of slicing UTF-8 text
    grows with the offset, so shingles are sliced from the line's UTF-16 bytes.
    """
    passthrough_columns = lines.drop("line").columns
    shingle_bytes = 2 * shingle_length
    stride = 2 * len(_HASH_COLUMNS)
    hash_exprs = (
        f"xxhash64(substring(block, IF({2 * i} <= room, {2 * i + 1}, 1), {shingle_bytes})) AS {name}"
        for i, name in enumerate(_HASH_COLUMNS)
    )
    return (
        lines.withColumn("units", encode(make_valid_utf8("line"), "UTF-16BE"))
        .withColumn("last", greatest(length("units") - (shingle_bytes - 1), lit(1)))
        .withColumn("start", explode(sequence(lit(1), "last", lit(stride))))
        .selectExpr(
            *passthrough_columns,
            f"substring(units, start, {stride + shingle_bytes - 2}) AS block",
            "last - start AS room",
        )
        .selectExpr(*passthrough_columns, "room", *hash_exprs)
        .selectExpr(
            *passthrough_columns,
            *_HASH_COLUMNS,
            f"slice(array({', '.join(_HASH_COLUMNS)}), 1, int(room DIV 2) + 1) AS run",
        )
    )


def _explode_bands(banded: DataFrame) -> DataFrame:
    return banded.select("node", "copies", explode_outer("bands").alias("band"))


def _split_by_band_size(band_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pair lines with their band's ``leader``, split into two-line bands (one comparison each) and larger bands."""
    leader_rank = "shiftleft(least(copies, 65535), 47) | shiftrightunsigned(node, 17)"
    agg_exprs = (
        f"max_by(node, {leader_rank}) AS leader",
        "count(*) AS crowd",
        "min(node) AS low",
        "max(node) AS high",
    )
    band_stats = materialize_and_free_shuffle(
        band_rows.groupBy("band").agg(*map(expr, agg_exprs))
    )
    leaders = broadcast_or_shuffle(
        band_stats.filter("crowd > 2").select("band", "leader")
    )
    non_leaders = (
        band_rows.select("band", "node").join(leaders, "band").filter("node != leader")
    )
    return band_stats.filter("crowd = 2").selectExpr(
        "low AS node", "high AS leader"
    ), materialize_and_free_shuffle(non_leaders)


def _find_unresolved_members(members: DataFrame, num_pivots: int) -> DataFrame:
    """Return the members of bands that span multiple components, marking about ``num_pivots`` per band ``is_pivot``.

    Any cross-component pair has a line outside the band's largest component, so only those lines become pivots.
    """
    band_stats = (
        members.groupBy("band", "component")
        .count()
        .groupBy("band")
        .agg(
            F.sum("count").alias("crowd"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .selectExpr(
            "band",
            "crowd",
            "largest.component AS largest",
            "crowd - largest.count AS outsiders",
        )
    )
    return lookup_join(
        members, band_stats.filter("outsiders > 0"), ["band"], "inner"
    ).selectExpr(
        *members.columns,
        f"ceil(crowd / {_LINES_PER_SALT_BUCKET}) AS lanes",
        f"component != largest AND pmod(node, outsiders) < {num_pivots} AS is_pivot",
    )


def _build_sketches(texts: DataFrame, shingle_length: int) -> DataFrame:
    """Compute each line's distinct shingle count and its ``coarse`` and ``fine`` bitmaps (one bit set per shingle)."""
    fine_words = [f"coalesce(`{word}`, 0L)" for word in range(_FINE_SKETCH_WORDS)]
    coarse_words = (
        " | ".join(fine_words[word::_COARSE_SKETCH_WORDS])
        for word in range(_COARSE_SKETCH_WORDS)
    )
    return (
        _explode_shingle_hashes(_repartition_by(texts, "node"), shingle_length)
        # This explode keeps the hashing out of the collect_list aggregate, which doesn't use code generation.
        .selectExpr("node", "explode_outer(array(run)) AS run")
        .groupBy("node")
        .agg(expr("array_distinct(flatten(collect_list(run))) AS shingles"))
        .selectExpr(
            "node", "size(shingles) AS size", "explode_outer(shingles) AS shingle"
        )
        .withColumn("word", expr(f"shiftright(shingle, 6) & {_FINE_SKETCH_WORDS - 1}"))
        .groupBy("node", "size")
        .pivot("word", list(range(_FINE_SKETCH_WORDS)))
        .agg(expr("bit_or(shiftleft(1L, int(shingle & 63)))"))
        .selectExpr(
            "node",
            "size",
            f"array({', '.join(coarse_words)}) AS coarse",
            f"array({', '.join(fine_words)}) AS fine",
        )
    )


def _find_candidate_pairs(
    members: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Pair each pivot with its band's lines in other components, pruning pairs that the sketches prove too different.

    Each bit that differs between two bitmaps implies a shingle that only one line has (Sandes et al., 2020). Large
    bands are salted to mitigate skew, and their pivots are replicated to every salt bucket (``lane``).
    """
    is_candidate = expr(
        "a.component != b.component AND (NOT a.is_pivot OR a.node < b.node)"
    )
    coarse_distance = " + ".join(
        f"bit_count(get(a.coarse, {i}) ^ get(b.coarse, {i}))"
        for i in range(_COARSE_SKETCH_WORDS)
    )
    fine_distance = "aggregate(zip_with(a.fine, b.fine, (x, y) -> x ^ y), 0, (total, bits) -> total + bit_count(bits))"
    max_distance = ceil(expr("a.size + b.size") * ((1 - threshold) / (1 + threshold)))
    for lower_bound in ("abs(a.size - b.size)", coarse_distance, fine_distance):
        # Nesting stops the optimizer from reordering the predicates, which run from cheapest to most expensive.
        is_candidate = when(is_candidate, expr(lower_bound) <= max_distance)

    members = lookup_join(members, sketches, ["node"], "inner")
    salted_lines = members.withColumn("lane", pmod(xxhash64("node"), "lanes"))
    pivots = members.filter("is_pivot").withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    join_keys = ["band", "lane"]
    pairs = (
        _repartition_by(salted_lines, *join_keys)
        .alias("a")
        .join(_repartition_by(pivots, *join_keys).hint("merge").alias("b"), join_keys)
    )
    return _normalize_pairs(
        pairs.filter(is_candidate),
        "struct(a.node, a.component)",
        "struct(b.node, b.component)",
    )


def _normalize_pairs(pairs: DataFrame, left_expr: str, right_expr: str) -> DataFrame:
    return pairs.selectExpr(
        f"least({left_expr}, {right_expr}) AS a",
        f"greatest({left_expr}, {right_expr}) AS b",
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_length: int, threshold: float
) -> DataFrame:
    """Return edges between the components of pairs whose shingle sets have Jaccard similarity >= ``threshold``."""
    endpoints = pairs.selectExpr(
        "*", "posexplode(array(a.node, b.node)) AS (side, node)"
    )
    lines = lookup_join(endpoints, texts, ["node"], "inner").drop("node")
    # The collect_list aggregate sorts rows by grouping key, and a leading numeric key compares faster than a struct.
    shingle_lists = (
        _explode_shingle_hashes(_repartition_by(lines, "a", "b"), shingle_length)
        .groupBy("b.node", "a", "b")
        .agg(
            *(
                expr(
                    f"flatten(collect_list(IF(side = {side}, run, NULL))) AS list_{side}"
                )
                for side in (0, 1)
            )
        )
    )
    # array_distinct preserves order, so a sentinel between the lists lets one pass count the first set and the union.
    with_union = evaluated_once(shingle_lists).withColumn(
        "marked", expr("array_distinct(concat(list_0, array(0L), list_1))")
    )
    first_size = array_position("marked", 0) - 1
    union_size = size("marked") - 1

    def meets_threshold(second_shingles: Column) -> Column:
        return (
            first_size + size(second_shingles) - union_size
        ) / union_size >= threshold

    # Duplicate shingles can only overestimate the intersection, so skip deduplication for pairs that already fail.
    is_similar = when(
        meets_threshold(col("list_1")), meets_threshold(array_distinct("list_1"))
    )
    return (
        evaluated_once(with_union.drop("list_0"))
        .filter(is_similar)
        .selectExpr("a.component AS a", "b.component AS b")
    )


def _repartition_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Repartition lines before they expand into shingles or pairs, with a fixed count that AQE won't coalesce."""
    return lines.repartition(
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
