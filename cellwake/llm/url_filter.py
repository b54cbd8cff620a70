"""Filter pages using allowlist and blocklist rules on URL host and path."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    struct,
    transform,
    translate,
    xxhash64,
)

from cellwake.execution import collect_bounded
from cellwake.llm.bloom_cascade import (
    CascadeTooLargeError,
    build_cascade,
    cascade_contains,
)
from cellwake.llm.tables import stash_columns, struct_array_literal, restore_columns
from cellwake.operators.joins import lookup_join

MAX_FILTER_BYTES = 128 << 20
VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its longest matching ``rule`` and the ``verdict``.

    ``rules`` has columns host, path and verdict (allow or block). A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. Ties on length are broken by the longer host, then in favour of block. If no
    rule matches, rule is null and the verdict is ``default``. Host matching is case-insensitive for ASCII letters.

    Each URL expands to a few candidate rule keys. A Bloom filter cascade is built over the keys of all pages, so it has
    no false positives for them and pages are classified without a join or shuffle. If the filters would exceed
    ``max_filter_bytes`` (tens of millions of rules), matching falls back to a join with the same result.

    A null URL, or one without ``://``, has an empty host and path. Duplicate pages are preserved. A rule with a null
    path matches every path on its host, and a rule without a host is ignored.
    """
    rules = rules.filter("host != ''").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule_shapes_df = rules.select(
        _count_host_labels(col("host")), length("path"), "verdict"
    ).distinct()
    rule_shapes = collect_bounded(rule_shapes_df, "different lengths of rules")
    if not {default, *(shape.verdict for shape in rule_shapes)} <= set(VERDICTS):
        raise ValueError(f"verdicts must be among {VERDICTS}")

    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    keyed_pages = stash_columns(pages, host=_ascii_lower(host), path=path).withColumn(
        "keys", _candidate_rule_keys(rule_shapes)
    )
    rule_keys = rules.select(
        _key(col("host"), col("path"), col("verdict")).alias("key")
    )
    try:
        classified = _match_rules_by_cascade(keyed_pages, rule_keys, max_filter_bytes)
    except CascadeTooLargeError:
        classified = _match_rules_by_join(keyed_pages, rule_keys)
    classified = classified.withColumns(
        {
            "rule": concat("best.host", "best.path"),
            "verdict": coalesce("best.verdict", lit(default)),
        }
    )
    return restore_columns(classified, pages, "host", "path", "rule", "verdict")


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the pages that ``classify_urls`` allows, preserving the input schema."""
    return restore_columns(
        classify_urls(stash_columns(pages, url="url"), rules, default).filter(
            "verdict = 'allow'"
        ),
        pages,
    )


def _match_rules_by_cascade(
    keyed_pages: DataFrame, rule_keys: DataFrame, max_bytes: int
) -> DataFrame:
    hash_columns = [
        _hash_high(col("key")).alias("high"),
        _hash_low(col("key")).alias("low"),
    ]
    candidate_keys = keyed_pages.select(explode_outer("keys").alias("key"))
    cascade = build_cascade(
        rule_keys.select(*hash_columns), candidate_keys.select(*hash_columns), max_bytes
    )
    match_flags = cascade_contains(
        keyed_pages.sparkSession,
        cascade,
        transform("keys", _hash_high),
        transform("keys", _hash_low),
    )
    return keyed_pages.withColumn("flags", match_flags).withColumn(
        "best", expr("array_max(filter(keys, (key, i) -> flags[i]))")
    )


def _match_rules_by_join(keyed_pages: DataFrame, rule_keys: DataFrame) -> DataFrame:
    matches = keyed_pages.select("host", "path", explode("keys").alias("key")).join(
        rule_keys, "key", "left_semi"
    )
    return lookup_join(
        keyed_pages,
        matches.groupBy("host", "path").agg(F.max("key").alias("best")),
        ["host", "path"],
    )


def _candidate_rule_keys(rule_shapes: list) -> Column:
    """Build lookup keys from host suffixes and path prefixes, limited to the lengths that occur in the rules."""
    host, path = col("host"), col("path")
    applicable_shapes = F.filter(
        struct_array_literal(rule_shapes, "labels INT, characters INT, verdict STRING"),
        lambda shape: (shape.characters <= length(path))
        & (shape.labels <= _count_host_labels(host)),
    )

    def build_key(shape: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -shape.labels)
        return _key(suffix, left(path, shape.characters), shape.verdict)

    return transform(applicable_shapes, build_key)


def _key(host: Column, path: Column, verdict: Column) -> Column:
    """Build a rule key struct that sorts by precedence, so the maximum key is the best match."""
    return struct(
        (length(host) + length(path)).alias("length"),
        length(host).alias("host_length"),
        verdict.alias("verdict"),
        host.alias("host"),
        path.alias("path"),
    )


def _hash_high(key: Column) -> Column:
    return xxhash64(lit(1), key)


def _hash_low(key: Column) -> Column:
    return xxhash64(lit(2), key)


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
