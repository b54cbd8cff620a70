import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from cellwake.llm import queries
from cellwake.llm.bin_packing import pack_evenly, pack_to_capacity
from cellwake.llm.sharding import assign_shards, write_shards
from tests.helpers import dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_checked_results,
    with_colliding_columns,
)

SIZES_STRATEGY = st.lists(st.integers(0, 40), min_size=1, max_size=120)


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def compute_bin_loads(runs, sizes):
    loads, assigned_counts = Counter(), Counter()
    for run in runs:
        assert run.first == assigned_counts[run.size]
        assigned_counts[run.size] += run.count
        loads[run.bin] += run.count * run.size
    assert assigned_counts == Counter(sizes)
    return loads


def naive_best_fit(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    return sorted(loads)


def get_checked_shard_sizes(rows, size_fn):
    """Return each shard's size, asserting that slots are contiguous and identical texts are adjacent in one shard."""
    slots_by_shard = defaultdict(list)
    positions_by_text = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        positions_by_text[row["text"]].append((row["shard"], row["slot"]))
        shard_sizes[row["shard"]] += size_fn(row)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        max(positions) == (min(positions)[0], min(positions)[1] + len(positions) - 1)
        for positions in positions_by_text.values()
    )
    return shard_sizes


@settings(database=None, deadline=None)
@given(SIZES_STRATEGY, st.integers(1, 70))
def test_pack_to_capacity_matches_naive_best_fit(sizes, capacity):
    loads = compute_bin_loads(pack_to_capacity(histogram(sizes), capacity), sizes)
    assert sorted(loads.values()) == naive_best_fit(sizes, capacity)


@settings(database=None, deadline=None, max_examples=500)
@given(SIZES_STRATEGY, st.integers(1, 12))
def test_pack_evenly_loads_differ_by_at_most_largest_item(sizes, num_bins):
    loads = compute_bin_loads(
        pack_evenly(histogram(sizes), sum(sizes), num_bins), sizes
    )
    assert set(loads) <= set(range(num_bins)) and max(loads.values()) - min(
        loads[n] for n in range(num_bins)
    ) <= max(sizes)


def test_tree_stays_balanced_when_bins_are_inserted_in_sorted_order():
    assert (
        len(
            {
                run.bin
                for run in pack_to_capacity(
                    [(size, 1) for size in range(9999, 5000, -1)], 10_000
                )
            }
        )
        == 4999
    )


@pytest.mark.usefixtures("many_partitions")
def test_packs_and_writes_edge_case_rows_and_skewed_group(spark, folder):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *["copy"] * 5000,
        *(f"{i:05d}" for i in range(9000)),
    ]
    texts += [generate_text(seed, 30 * seed) for seed in range(40)]
    docs = with_colliding_columns(
        documents(spark, texts, doc_id=[i // 2 or None for i in range(len(texts))])
    )
    assigned_df = assign_shards(docs, length("text"), col("text"), capacity=24_000)
    rows = collect_checked_results(assigned_df)
    group_sizes = [len(text or "") * copies for text, copies in Counter(texts).items()]
    assert Counter(row["text"] for row in rows) == Counter(texts)
    assert sorted(
        get_checked_shard_sizes(rows, lambda row: len(row["text"] or "")).values()
    ) == naive_best_fit(group_sizes, 24_000)

    write_shards(assigned_df, folder("shards"))
    for shard, count in Counter(row["shard"] for row in rows).items():
        part_files = sorted(Path(folder(f"shards/shard={shard}")).glob("*.parquet"))
        slots = [
            slot
            for part_file in part_files
            for slot in pq.ParquetFile(part_file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_handles_empty_input_and_rejects_invalid_options(spark):
    assert queries.shard_documents(documents(spark, [])).isEmpty()
    for options in ({}, {"shards": 0}, {"shards": 2, "capacity": 9}):
        with pytest.raises(ValueError):
            assign_shards(documents(spark, []), lit(1), col("text"), **options)


def test_balanced_shards_query_balances_by_byte_size(spark, data_dir, table_rows):
    texts_by_id = {row["doc_id"]: row["text"] for row in table_rows("documents")}
    rows = [
        row | {"text": texts_by_id.pop(row["doc_id"])}
        for row in dicts(queries.balanced_shards(spark, data_dir))
    ]
    group_sizes = Counter()
    for row in rows:
        content = (row["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(content) + 8,
            zlib.crc32(content),
            "bytes",
        )
        group_sizes[row["text"]] += row["size"]
    shard_sizes = get_checked_shard_sizes(rows, lambda row: row["size"])
    assert not texts_by_id and sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) <= max(
        1.02 * shard_sizes.total() / 24, *group_sizes.values()
    )
