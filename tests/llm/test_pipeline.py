from collections import Counter

import corpus_pipeline
from cellwake.llm import queries
from tests.helpers import dicts
from tests.llm import test_decontamination, test_sharding, test_simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, table_rows, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sharded = dicts(corpus_pipeline.run(spark, data_dir))
    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    _, non_toxic, deduplicated, decontaminated, mixed = map(dicts, stage_inputs)

    non_toxic_ids = {row["doc_id"] for row in non_toxic}
    retained_by_label = [
        [
            row["doc_id"] in non_toxic_ids
            for row in table_rows("labels")
            if row["toxic"] == label
        ]
        for label in (0, 1)
    ]
    assert sum(retained_by_label[0]) >= 0.98 * len(retained_by_label[0]) and sum(
        retained_by_label[1]
    ) <= 0.2 * len(retained_by_label[1])

    components = test_simhash.brute_force_components(
        {row["doc_id"]: test_simhash.fingerprint(row["text"]) for row in non_toxic}
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        set(components.values())
    )

    benchmark_items = [(row["item_id"], row["text"]) for row in table_rows("benchmark")]
    contamination = test_decontamination.brute_force_contamination(
        [row["text"] for row in deduplicated], benchmark_items
    )
    uncontaminated_ids = [
        row["doc_id"]
        for row, (_, hit, _) in zip(deduplicated, contamination)
        if not hit
    ]
    assert sorted(row["doc_id"] for row in decontaminated) == sorted(
        uncontaminated_ids
    ) and len(decontaminated) < len(deduplicated) < len(non_toxic)

    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert (
        set(copy_counts) < set(uncontaminated_ids)
        and 1 < max(copy_counts.values()) <= 3
    )
    assert Counter(row["doc_id"] for row in sharded) == copy_counts
    assert (
        len(test_sharding.get_checked_shard_sizes(sharded, lambda row: row["size"]))
        == 24
    )


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, folder):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30),
        generate_text(1, 30),
        generate_text(2, 30),
    ]
    with_colliding_columns(
        documents(spark, texts, doc_id=[*range(8), 7, None])
    ).write.parquet(folder("documents.parquet"))
    spark.sql("SELECT 7L AS doc_id, 0 AS toxic").write.parquet(folder("labels.parquet"))
    spark.sql("SELECT 1L AS item_id, 'X' AS text").write.parquet(
        folder("benchmark.parquet")
    )
    output_id_counts = Counter(
        row["doc_id"] for row in dicts(corpus_pipeline.run(spark, folder("")))
    )
    assert output_id_counts == Counter([0, 4, 5, 6, 7, None])

    empty_df = queries.read_table(spark, folder(""), "documents").limit(0)
    assert all(
        stage(spark, empty_df, folder("")).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
