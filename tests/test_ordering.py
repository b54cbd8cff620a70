import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from cellwake.operators import ordering
from tests.helpers import assert_rows, frame

SCHEMA = "key STRING, seq BIGINT, amount BIGINT"

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows():
    """Return skewed rows whose hot key spans several partitions, some of which contain only null amounts."""
    rng = random.Random(7)
    keys = rng.choices(["a", "hot", "m", "n", "z"], [2, 40, 1, 1, 5], k=600)
    return [
        (key, seq * seq, rng.randrange(9) if seq % 190 < 12 else None)
        for seq, key in enumerate(keys)
    ]


def test_row_numbers_are_assigned_per_group(spark, rows):
    counts, expected = Counter(), []
    for row in reversed(rows):
        counts[row[0]] += 1
        expected.append((*row, counts[row[0]]))
    assert_rows(
        ordering.add_row_number(
            frame(spark, rows, SCHEMA), ["key"], [desc("seq")], "place"
        ),
        expected,
    )


def test_running_total_sums_preceding_rows(spark, rows):
    totals = ordering.add_running_total(
        frame(spark, rows, SCHEMA), ["seq"], "seq", "before"
    )
    assert_rows(
        totals,
        [
            (*row, sum(prev_row[1] for prev_row in rows[:index]))
            for index, row in enumerate(rows)
        ],
    )


def test_previous_value_carries_across_partitions_but_not_groups(spark, rows):
    last_amount, expected = {}, []
    for key, seq, amount in rows:
        expected.append((key, seq, amount, last_amount.get(key)))
        last_amount[key] = last_amount.get(key) if amount is None else amount
    assert_rows(
        ordering.add_previous_value(
            frame(spark, rows, SCHEMA), ["key"], ["seq"], "amount", "previous"
        ),
        expected,
    )


def test_empty_input_returns_empty_output(spark):
    assert ordering.add_row_number(
        frame(spark, [], SCHEMA), [], ["seq"], "place"
    ).isEmpty()
    assert ordering.add_previous_value(
        frame(spark, [], SCHEMA), ["key"], ["seq"], "amount", "previous"
    ).isEmpty()
