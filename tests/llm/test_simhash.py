import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cellwake.llm import queries
from cellwake.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    simhash_components,
)
from tests.helpers import assert_rows, collect_multiset, get_plan_metrics, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    least_reachable,
    generate_text,
    collect_checked_results,
    with_colliding_columns,
)


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_components(fingerprints, distance=4):
    pairs = combinations(fingerprints.items(), 2)
    return least_reachable(
        fingerprints,
        [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= distance],
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_links_match_brute_force_components_at_hamming_distance(spark, distance):
    rng, values = random.Random(distance), set()
    for num_flips in [*range(1, 7)] * 20:
        base_value = rng.getrandbits(64)
        values |= {
            base_value,
            *(
                base_value ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
                for _ in range(2)
            ),
        }
    values |= {
        sum(1 << 5 * bit for bit in rng.sample(range(12), 5)) for _ in range(300)
    }
    fingerprints = dict(enumerate(values))
    fingerprints_df = frame(
        spark,
        [(to_signed_int64(value), node) for node, value in fingerprints.items()],
        "fingerprint LONG, node LONG",
    )
    assert least_reachable(
        fingerprints,
        collect_multiset(link_similar_fingerprints(fingerprints_df, distance)),
    ) == brute_force_components(fingerprints, distance)


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    original = generate_text("original", 900)
    near_duplicates = [
        replace_random_words(original, seed, seed % 5) for seed in range(30)
    ]
    texts = [*EDGE_CASE_TEXTS, "a b c d e", "A\tb c\nD e", original, *near_duplicates]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    components = brute_force_components(fingerprints)
    assert components[2] == 0 and 1 < list(components.values()).count(
        texts.index(original)
    )

    docs = documents(
        spark,
        [*texts, original, original, "alone"],
        doc_id=[*fingerprints, texts.index(original), None, None],
    )
    docs, original_id = with_colliding_columns(docs), texts.index(original)
    extra_rows = [
        (doc_id, to_signed_int64(fingerprints[original_id]), original_id)
        for doc_id in (original_id, None)
    ]
    extra_rows.append((None, to_signed_int64(fingerprint("alone")), None))
    assert_rows(
        simhash_components(docs),
        [
            *(
                (doc_id, to_signed_int64(fingerprints[doc_id]), components[doc_id])
                for doc_id in fingerprints
            ),
            *extra_rows,
        ],
    )
    retained_ids = [
        row["doc_id"] for row in collect_checked_results(drop_near_duplicates(docs))
    ]
    assert sorted(retained_ids, key=str) == sorted(
        [*set(components.values()), None], key=str
    )


def test_texts_are_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(
        documents(spark, [generate_text(seed, 5000) for seed in range(4)])
    )
    assert (
        sum(
            size > 50_000
            for size in get_plan_metrics(deduplicated_df, "Exchange", "dataSize")
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark, data_dir, table_rows):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"]) for row in table_rows("documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in brute_force_components(fingerprints).items()
    ]
    assert_rows(queries.simhash_groups(spark, data_dir), expected)
