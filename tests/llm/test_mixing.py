import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from cellwake.llm import queries
from cellwake.llm.mixing import apply_mix, plan_mix
from tests.helpers import collect_multiset, dicts, get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_checked_results,
    with_colliding_columns,
)


def compute_capped_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_cap = {
            source: cap
            for source in uncapped
            if scale * uncapped[source] > (cap := max_epochs * sizes[source])
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def assert_meets_targets(plan, weights=None, budget_share=1.0, max_epochs=3):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    weights = weights or dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = compute_capped_targets(
        sizes,
        dict.fromkeys(sizes, 0) | weights,
        budget_share * sum(sizes.values()),
        max_epochs,
    )
    for source, rows in rows_by_source.items():
        assert all(row["source_size"] == sizes[source] for row in rows)
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )
        copy_counts = {row["copies"] for row in rows}
        assert max(copy_counts) <= min(max_epochs, min(copy_counts) + 1)


def test_mixes_and_repeats_edge_case_rows_as_planned(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40) for seed in range(60)),
        None,
        "twice told",
        "twice told",
    ]
    sources = [
        *["b"] * len(EDGE_CASE_TEXTS),
        *[None, "", "Z", "é", "🍐", "\uff5e"] * 10,
        "blank",
        "Z",
        "Z",
    ]
    doc_ids = [None, *range(1, len(texts) - 1), len(texts) - 2]
    docs = with_colliding_columns(
        documents(spark, texts, source=sources, doc_id=doc_ids)
    )
    plan_df = plan_mix(docs, [5, 2, 1])
    plan_rows = dicts(plan_df)
    assert_meets_targets(plan_rows)
    assert "Python" not in get_final_plan(plan_df)
    expected = Counter(
        {
            row["doc_id"]: row["copies"] * doc_ids.count(row["doc_id"])
            for row in plan_rows
        }
    )
    assert (
        Counter(
            row["doc_id"] for row in collect_checked_results(apply_mix(docs, plan_df))
        )
        == expected
    )


@pytest.mark.parametrize("budget_share", [0.3, 9.0])
def test_respects_named_weights_and_budget_share(spark, budget_share):
    docs = documents(
        spark,
        [generate_text(seed, 5 + seed) for seed in range(40)],
        source=["a", "b", None, "unnamed"] * 10,
    )
    weights = {"a": 0.7, "b": 0.1, None: 0.2}
    assert_meets_targets(
        dicts(plan_mix(docs, weights, budget_share, max_epochs=2)),
        weights,
        budget_share,
        2,
    )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'s' AS source"
    )
    quality = lit([1.0, 4.0, None, float("nan")])[col("doc_id") % 4]
    sample, repartitioned_sample = (
        collect_multiset(
            plan_mix(df, [1], 0.04, quality=quality).filter("copies = 1"), "doc_id"
        )
        for df in (docs, docs.repartition(3))
    )
    bucket_counts = Counter(doc_id % 4 for (doc_id,) in sample)
    assert (
        sample == repartitioned_sample
        and bucket_counts[0] + bucket_counts[1] == len(sample) == 480
        and 3 < bucket_counts[1] / bucket_counts[0] < 5
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), [1]).isEmpty()


def test_source_mix_query_meets_targets(spark, data_dir, table_rows):
    plan_rows = dicts(queries.source_mix(spark, data_dir))
    word_counts = {
        row["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        for row in table_rows("documents")
    }
    assert sorted((row["doc_id"], row["size"]) for row in plan_rows) == sorted(
        word_counts.items()
    )
    assert_meets_targets(plan_rows)
