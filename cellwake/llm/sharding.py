"""Corpus sharding with best-fit bin packing, keeping each group of rows in one shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from cellwake.execution import create_literal_df
from cellwake.llm.bin_packing import pack_evenly, pack_to_capacity
from cellwake.llm.tables import (
    stash_columns,
    restore_columns,
    materialize_and_free_shuffle,
)
from cellwake.operators.joins import lookup_join
from cellwake.operators.ordering import add_row_number, add_running_total

# Salt each group before numbering its rows, so that a skewed group isn't processed by a single task.
_NUM_SALT_BUCKETS = 4096
_RANKS_PER_BLOCK = 4096


def assign_shards(
    rows: DataFrame,
    size: Column,
    group_key: Column,
    shards: int | None = None,
    capacity: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (position in the shard), both zero-based.

    Rows with the same ``group_key``, compared as strings, go to the same shard. Groups are packed best-fit decreasing:
    largest first, into the fullest shard that has room. Pass either ``capacity``, to get few shards of at most that
    size, or a number of ``shards``, whose sizes then differ by at most the size of the largest group. A group that
    exceeds the capacity gets its own shard.

    Only the histogram of group sizes is collected to the driver. For a total size ``n`` it has at most ``sqrt(2 * n)``
    entries, regardless of row count. The rows themselves are shuffled once.

    Slots are contiguous within each shard and group. Equal-sized groups are ordered by hash, and rows by ``doc_id``
    and its hash, so the result is deterministic. Null keys form their own group, a null or negative size counts as 0,
    and each duplicate row gets its own slot. With fewer groups than shards, some shards stay empty.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "give a positive number of shards or a positive capacity, not both"
        )
    keyed = stash_columns(
        rows,
        doc_id="doc_id",
        size=greatest(size.cast("long"), lit(0)),
        digest=coalesce(unhex(sha2(group_key.cast("string"), 256)), lit(b"")),
        lane=pmod(xxhash64("doc_id"), lit(_NUM_SALT_BUCKETS)),
    )
    salted_groups = materialize_and_free_shuffle(
        keyed.groupBy("digest", "lane").agg(
            F.sum("size").alias("size"), F.count("*").alias("members")
        )
    )
    group_shards = _assign_groups_to_shards(
        salted_groups.groupBy("digest").agg(F.sum("size").alias("size")),
        shards,
        capacity,
    )

    sharded_groups = materialize_and_free_shuffle(
        salted_groups.drop("size").join(group_shards, "digest")
    )
    first_slots = add_running_total(
        sharded_groups, ["digest", "lane"], "members", "first_slot", groups=["shard"]
    )
    slot_offset = (
        row_number().over(Window.partitionBy("digest", "lane").orderBy("doc_id")) - 1
    )
    with_slots = keyed.join(first_slots, ["digest", "lane"]).withColumn(
        "slot", col("first_slot") + slot_offset
    )
    return restore_columns(with_slots, rows, "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, with one ``shard=N`` partition per shard.

    Reading a shard's files in filename order yields its rows in slot order. Large shards are written by multiple tasks.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _assign_groups_to_shards(
    groups: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    """Map each ``digest`` to a ``shard``: bin-pack the size histogram, then range-join groups on rank within size."""
    ranked = add_row_number(groups, ["size"], ["digest"], "place").withColumn(
        "rank", col("place") - 1
    )
    size_counts = groups.groupBy("size").count().toArrow()
    histogram = sorted(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist()),
        reverse=True,
    )
    if shards is None:
        packed = pack_to_capacity(histogram, capacity)
    else:
        packed = pack_evenly(
            histogram, sum(size * count for size, count in histogram), shards
        )

    rank_ranges = create_literal_df(
        groups.sparkSession, packed, "size BIGINT, low BIGINT, taken BIGINT, shard INT"
    )
    blocks = expr(
        f"sequence(low DIV {_RANKS_PER_BLOCK}, (low + taken - 1) DIV {_RANKS_PER_BLOCK})"
    )
    matched = lookup_join(
        ranked.withColumn("block", expr(f"rank DIV {_RANKS_PER_BLOCK}")),
        rank_ranges.withColumn("block", explode(blocks)),
        ["size", "block"],
        "inner",
    )
    return matched.filter("rank >= low AND rank < low + taken").select(
        "digest", "shard"
    )
