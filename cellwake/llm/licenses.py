"""Detect license notices anywhere in a text using MinHash LSH over sliding windows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    collect_set,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from cellwake.execution import evaluated_once, repartition_small_input
from cellwake.llm.banding import Banding
from cellwake.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from cellwake.llm.tables import (
    stash_columns,
    struct_array_literal,
    restore_columns,
    materialize_and_free_shuffle,
)
from cellwake.operators.joins import lookup_join

MAX_TEMPLATE_CHARACTERS = 1 << 20

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SHINGLE_WORDS = 3
_WINDOW_SIZE = 6
_WINDOW_STRIDE = 4
_MAX_HASHES = 96


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Add the sorted ``licenses`` detected in each ``text`` and their ``matches`` (license, containment).

    Texts are compared as three-word shingles, ignoring case and punctuation. A template is a candidate if it shares a
    MinHash band with any sliding window of the text; ``choose_banding`` ensures that a true match becomes a candidate
    with probability at least ``recall``. A candidate matches if the text contains at least ``min_containment`` of its
    shingles and no template in its family scores higher. The template bands are broadcast to avoid shuffling windows.

    A null, empty or unlicensed text gets empty arrays. Tied templates all match, and duplicate rows are all returned.
    Each template needs at least three words, and their total length must not exceed ``MAX_TEMPLATE_CHARACTERS``.
    """
    if (
        not templates
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"give templates of at most {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    template_array = struct_array_literal(
        templates, "license STRING, family STRING, text STRING"
    )
    exploded_templates = posexplode(template_array).alias("template", "row")
    templates_df = _add_shingles(
        documents.sparkSession.range(0, 1, 1, 1)
        .select(exploded_templates)
        .select("template", "row.*")
    )
    template_sizes = templates_df.agg(collect_set(F.size("shingles"))).first()[0]
    if not min(template_sizes):
        raise ValueError(f"every template needs at least {_SHINGLE_WORDS} words")
    banding = choose_banding(template_sizes, min_containment, recall)

    df = stash_columns(
        repartition_small_input(documents), text="text", digest=_text_hash()
    )
    texts_df = df.select("digest", "text")
    index_df = _compute_lsh_bands(
        templates_df, "template", banding, stride=1
    ).distinct()
    band_matches_df = _compute_lsh_bands(
        _add_shingles(texts_df), "digest", banding, _WINDOW_STRIDE
    ).join(broadcast(index_df), "band")
    candidates_df = materialize_and_free_shuffle(
        band_matches_df.groupBy("digest").agg(
            collect_set("template").alias("templates")
        )
    )

    # Null out texts without candidates so that they aren't tokenized again.
    joined_df = lookup_join(df, candidates_df, ["digest"]).withColumn(
        "text", expr("nvl2(templates, text, NULL)")
    )
    template_rows = (
        templates_df.select("template", "license", "family", array_distinct("shingles"))
        .orderBy("template")
        .collect()
    )
    catalog = struct_array_literal(
        template_rows,
        "template INT, license STRING, family STRING, shingles ARRAY<BIGINT>",
    )
    return restore_columns(
        _verify_candidates(_add_shingles(joined_df), catalog, min_containment),
        documents,
        "licenses",
        "matches",
    )


def choose_banding(
    template_sizes: Sequence[int], min_containment: float, recall: float
) -> Banding:
    """Return the most selective LSH banding that retrieves a match of any template with probability ``recall``.

    Windows overlap so that every short run of a text's shingles falls entirely within one window. In a matching text,
    at least one such run contains its proportional share of the template's shingles, which gives a lower bound on the
    Jaccard similarity between that window and the corresponding template window.
    """

    def similarity_lower_bound(size: int) -> float:
        min_overlap = max(
            1,
            math.floor(min_containment * min(size, _WINDOW_SIZE - _WINDOW_STRIDE + 1)),
        )
        return min_overlap / (_WINDOW_SIZE + min(size, _WINDOW_SIZE) - min_overlap)

    similarity = min(map(similarity_lower_bound, template_sizes))
    options = [
        Banding.reaching(recall, similarity, rows_per_band)
        for rows_per_band in (4, 3, 2, 1)
    ]
    return next(
        (option for option in options if option.bands * option.rows <= _MAX_HASHES),
        options[-1],
    )


def _text_hash() -> Column:
    """Hash ``text`` into a join key. Colliding texts only share their candidates, so 64 bits are enough."""
    return xxhash64("text")


def _add_shingles(df: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)
    shingle_words_sql = ", ".join(
        f"words[i + {offset}]" for offset in range(_SHINGLE_WORDS)
    )
    start_words_sql = (
        f"slice(words, 1, greatest(size(words) - {_SHINGLE_WORDS - 1}, 0))"
    )
    shingles = expr(
        f"transform({start_words_sql}, (word, i) -> xxhash64({shingle_words_sql}))"
    )
    return df.withColumn("words", words).withColumn("shingles", shingles).drop("words")


def _compute_lsh_bands(
    df: DataFrame, key: str, banding: Banding, stride: int
) -> DataFrame:
    """Return one row per window and LSH ``band``. Windows are fixed-size, so the MinHash expressions support codegen."""
    last_start_sql = f"greatest(size(shingles) - {_WINDOW_SIZE - stride + 1}, 0)"
    window_starts = expr(
        f"IF(size(shingles) > 0, sequence(0, {last_start_sql}, {stride}), NULL)"
    )
    shingle_cols = [f"member_{offset}" for offset in range(_WINDOW_SIZE)]
    windows_df = df.select(
        key, "shingles", explode(window_starts).alias("start")
    ).selectExpr(
        key,
        *(
            f"coalesce(get(shingles, start + {offset}), shingles[start], 0) {name}"
            for offset, name in enumerate(shingle_cols)
        ),
    )
    salts = expr(
        f"array({', '.join(f'xxhash64({band})' for band in range(banding.bands))})"
    )
    hash_exprs = (
        [f"xxhash64({name} ^ salt ^ {row})" for name in shingle_cols]
        for row in range(banding.rows)
    )
    minhash_exprs = [f"least({', '.join(hashes)})" for hashes in hash_exprs]
    salted_df = evaluated_once(windows_df).withColumn("salt", explode(salts))
    return salted_df.select(key, expr(" ^ ".join(minhash_exprs)).alias("band"))


def _verify_candidates(
    df: DataFrame, catalog: Column, min_containment: float
) -> DataFrame:
    def score_template(template_idx: Column) -> Column:
        template = catalog[template_idx]
        containment = F.size(array_intersect("shingles", template.shingles)) / F.size(
            template.shingles
        )
        return struct(
            template.license.alias("license"),
            containment.alias("containment"),
            template.family.alias("family"),
        )

    scores = transform(coalesce("templates", array()), score_template)
    best_per_family_sql = """sort_array(array_distinct(transform(
        filter(found, own -> NOT exists(
            found, other -> other.family = own.family AND other.containment > own.containment)),
        own -> named_struct('license', own.license, 'containment', own.containment))))"""
    return (
        df.withColumn(
            "found",
            F.filter(scores, lambda match: match.containment >= min_containment),
        )
        .withColumn("matches", expr(best_per_family_sql))
        .withColumn("licenses", array_distinct("matches.license"))
    )
