import pytest

from cellwake.execution import materialize
from cellwake.operators import joins
from tests.helpers import (
    assert_rows,
    collect_multiset,
    get_plan_metrics,
    get_final_plan,
    frame,
)

SKEWED_ROWS = [
    ("hot" if seq % 3 else f"key {seq % 150}", seq) for seq in range(1500)
] + [(None, -1)]
SCHEMA = "key STRING, seq INT"
LABELS = {"hot": "h", **{f"key {number}": str(number) for number in range(0, 150, 2)}}


@pytest.fixture
def sides(spark, configure, many_partitions):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return frame(spark, SKEWED_ROWS, SCHEMA).repartition(8), frame(
        spark, LABELS.items(), "key STRING, label STRING"
    )


def test_salted_join_distributes_hot_key_without_losing_rows(sides):
    hot_keys = joins.find_hot_keys(sides[0], ["key"])
    joined = joins.lookup_join(*sides, ["key"], salted=hot_keys)
    assert_rows(joined, [(key, seq, LABELS.get(key)) for key, seq in SKEWED_ROWS])
    assert (
        max(
            collect_multiset(
                joined.selectExpr("spark_partition_id() AS task", "label"), "task"
            ).values()
        )
        < len(SKEWED_ROWS) / 2
    )
    assert_rows(
        joins.lookup_join(*sides, ["key"], "left_anti", hot_keys),
        [row for row in SKEWED_ROWS if row[0] not in LABELS],
    )


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_aggregate_is_broadcast_only_within_limits(sides, monkeypatch, limit):
    within_limit = joins.join_with_aggregate(*sides, ["key"])
    monkeypatch.setattr(joins, limit, 10)
    over_limit = joins.join_with_aggregate(*sides, ["key"])
    assert "Broadcast" in get_final_plan(
        within_limit
    ) and "Broadcast" not in get_final_plan(over_limit)
    assert collect_multiset(within_limit) == collect_multiset(over_limit)


def test_prefilter_is_skipped_above_broadcast_limit(sides, monkeypatch):
    assert_rows(
        joins.prefilter_by_keys(*sides, ["key"]),
        [row for row in SKEWED_ROWS if row[0] in LABELS],
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    assert joins.prefilter_by_keys(*sides, ["key"]) is sides[0]


def test_anti_join_history_returns_only_new_rows(spark):
    history = frame(spark, SKEWED_ROWS[:400], SCHEMA)
    assert_rows(
        joins.anti_join_history(
            frame(spark, SKEWED_ROWS[300:], SCHEMA), history, ["seq", "key"], "seq"
        ),
        SKEWED_ROWS[400:],
    )
    assert joins.anti_join_history(
        frame(spark, [], SCHEMA), history, ["seq", "key"], "seq"
    ).isEmpty()


def test_anti_join_history_prunes_scan_despite_a_late_row(spark):
    history = materialize(spark.range(0, 20_000, 2, numPartitions=20))
    new_rows = joins.anti_join_history(
        frame(spark, [(2,), (19_996,), (19_997,)], "id BIGINT"),
        history,
        ["id"],
        "id",
        width=1000,
    )
    assert get_plan_metrics(new_rows, "Scan parquet", "numOutputRows") == [1000]
    assert_rows(new_rows, [(19_997,)])
