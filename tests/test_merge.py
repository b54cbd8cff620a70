import json
import random

import pytest
from cellwake.operators.key_history import trace_key_changes
from cellwake.schemas import row_changes_schema
from tests.helpers import PRICE_CHANGES_SCHEMA, assert_rows, make_price_change, frame
from tests.models import merge as model

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_change_history(seed):
    """Return an initial table and shuffled changes covering a hot key, ties, nulls, duplicates and invalid changes."""
    rng = random.Random(seed)

    def random_key():
        return rng.choices([7, rng.randrange(120), None], [30, 69, 1])[0]

    def random_row():
        return rng.choice([None, "", str(rng.random())]), rng.choice(
            [None, -1.0, 0.0, 2.0, 3.0]
        )

    table = {
        key: dict(zip(("title", "price"), random_row())) for key in range(0, 120, 2)
    }
    changes = []
    for seq in range(-50, 900):
        change_type = rng.choices(
            ["INSERT", "UPDATE", "DELETE", "INSERTONDUP", "update", None],
            [50, 20, 15, 5, 1, 1],
        )[0]
        old_key = random_key()
        changes.append(
            make_price_change(
                seq * 3,
                change_type,
                old_key,
                random_key() if rng.random() < 0.3 else old_key,
                random_row(),
            )
        )
    changes += rng.sample(changes, 100)
    rng.shuffle(changes)
    return table, changes


def table_to_rows(table):
    return [(key, *row.values()) for key, row in table.items()]


def test_key_changes_are_traced_through_long_and_merging_chains(spark):
    _, changes = generate_change_history(3)
    changes += [
        make_price_change(
            9000 + step, "UPDATE", 7 + step % 3, 7 + (step + 1) % 3, ("", 0.0)
        )
        for step in range(300)
    ]
    assert_rows(
        trace_key_changes(frame(spark, changes, PRICE_CHANGES_SCHEMA)),
        model.trace_changes(changes),
    )
    assert trace_key_changes(
        frame(spark, [make_price_change(1, "DELETE", 1)], PRICE_CHANGES_SCHEMA)
    ).isEmpty()
