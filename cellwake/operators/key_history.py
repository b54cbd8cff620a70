"""Tracking rows across primary key changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, desc

from cellwake.execution import materialize, union_all
from cellwake.operators.ordering import add_previous_value
from cellwake.operators.row_changes import IS_KEY_CHANGE_SQL, filter_valid_changes
from cellwake.schemas import DELETE

_JOINS_PER_PASS = 3


def trace_key_changes(changes: DataFrame) -> DataFrame:
    """Resolve each key change to the final key of its row.

    The successor of a key change is the next key change or delete on its new key. The result has the ``final_id`` at
    the end of that chain, the number of ``hops``, whether the row was then ``deleted``, and the ``end_seq`` of the
    last change reached.

    Chains are resolved by pointer jumping: each pass extends every open path with the paths that start where it ends,
    so the number of passes is logarithmic in the length of the longest chain. A finished path is written once, and
    read again only if another path leads into it.
    """
    paths = _build_initial_paths(changes)
    finished = []
    reachable = []
    while True:
        progress = Observation()
        paths = materialize(paths.observe(progress, count("next_seq").alias("open")))
        newly_finished = paths.filter("next_seq IS NULL")
        paths = paths.filter("next_seq IS NOT NULL")
        finished.append(newly_finished)
        if not progress.get["open"]:
            return union_all(finished).drop("next_seq")
        if not reachable:
            newly_finished = materialize(
                newly_finished.join(
                    paths.selectExpr("next_seq AS seq").distinct(), "seq", "left_semi"
                )
            )
        reachable.append(newly_finished)
        successors = union_all([paths, *reachable]).selectExpr(
            "seq AS start",
            "struct(final_id, hops, deleted, end_seq, next_seq) AS onward",
        )
        for _ in range(_JOINS_PER_PASS):
            paths = _extend_paths(paths, successors)


def _build_initial_paths(changes: DataFrame) -> DataFrame:
    """Build a one-hop path for each key change. ``next_seq`` identifies the next key change on the path, if any."""
    transitions = (
        filter_valid_changes(changes)
        .filter(f"{IS_KEY_CHANGE_SQL} OR change_type = '{DELETE}'")
        .selectExpr(
            "seq", "before_id", f"if({IS_KEY_CHANGE_SQL}, after_id, NULL) AS after_id"
        )
        .distinct()
    )
    # Unpivot each change into a ``departure`` event on its old key and, unless it is a delete, an event on its new key.
    # In descending seq order, the successor of a new-key event is the last ``departure`` seen for that key.
    key_events = transitions.selectExpr(
        "seq",
        "before_id",
        "stack(2, before_id, struct(seq, after_id IS NULL AS deletes), after_id, NULL) AS (id, departure)",
    ).filter("id IS NOT NULL")
    return (
        add_previous_value(key_events, ["id"], [desc("seq")], "departure", "successor")
        .filter("departure IS NULL")
        .selectExpr(
            "seq",
            "before_id",
            "id AS final_id",
            "1L AS hops",
            "successor.deletes IS TRUE AS deleted",
            "if(successor.deletes, successor.seq, seq) AS end_seq",
            "if(NOT successor.deletes, successor.seq, NULL) AS next_seq",
        )
    )


def _extend_paths(paths: DataFrame, successors: DataFrame) -> DataFrame:
    # Partition paths that finished earlier in this pass by their own seq; a null join key would send them to one task.
    join_condition = (coalesce("next_seq", "seq") == col("start")) & col(
        "next_seq"
    ).isNotNull()
    return paths.join(successors, join_condition, "left").selectExpr(
        "seq",
        "before_id",
        "coalesce(onward.final_id, final_id) AS final_id",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.deleted, deleted) AS deleted",
        "coalesce(onward.end_seq, end_seq) AS end_seq",
        "onward.next_seq AS next_seq",
    )
