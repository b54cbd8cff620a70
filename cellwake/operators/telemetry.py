"""Synthetic vehicle telemetry events for load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellwake.operators.row_forms import TypedColumn, rows_to_cells

COLUMN_FAMILY = "cf"
PREFIX_DIGITS = 6

EVENT_COLUMNS = (
    TypedColumn("org_id", "string", COLUMN_FAMILY, "orgId"),
    TypedColumn("tool_event_id", "string", COLUMN_FAMILY, "toolEventId"),
    TypedColumn("event_id", "int", COLUMN_FAMILY, "eventId"),
    TypedColumn("vehicle_id", "int", COLUMN_FAMILY, "vehicleId"),
    TypedColumn("speed", "int", COLUMN_FAMILY, "speed"),
    TypedColumn("location", "string", COLUMN_FAMILY, "location"),
    TypedColumn("latitude", "string", COLUMN_FAMILY, "latitude"),
    TypedColumn("longitude", "string", COLUMN_FAMILY, "longitude"),
    TypedColumn("event_time", "bigint", COLUMN_FAMILY, "timestamp"),
)

# Exclusive upper bounds of the random integer columns.
_RANDOM_VALUE_BOUNDS = {"event_id": 2147483647, "vehicle_id": 100, "speed": 140}

# Vehicle locations as (name, latitude, longitude).
_LOCATIONS = (
    ("Amsterdam", "52.37", "4.90"),
    ("Bogotá", "4.71", "-74.07"),
    ("Cape Town", "-33.92", "18.42"),
    ("Kraków", "50.06", "19.94"),
    ("Lima", "-12.05", "-77.04"),
    ("Montréal", "45.50", "-73.57"),
    ("Nairobi", "-1.29", "36.82"),
    ("Osaka", "34.69", "135.50"),
    ("Perth", "-31.95", "115.86"),
    ("Reykjavík", "64.15", "-21.94"),
)

_EVENTS_PER_PARTITION = 1_000_000


def get_split_keys(num_splits: int) -> list[bytes]:
    """Return the split keys at the boundaries between generated row key prefixes."""
    return [
        f"{prefix:0{PREFIX_DIGITS}d}".encode() for prefix in range(1, num_splits + 1)
    ]


def generate_events(
    spark: SparkSession,
    num_tasks: int,
    rows_per_task: int,
    num_splits: int,
    seed: int,
    org_id: str,
    event_time: int,
) -> DataFrame:
    """Generate events whose row keys are distributed round-robin over ``num_splits + 1`` prefixes.

    Every random value is a hash of the seed, task number and row index, so the output is deterministic across clusters
    and retries. Row keys have the form ``<prefix>_<task>-<turn>-<noise>_<index>:<org>``, where ``turn`` counts the
    task's cycles through the prefixes. Events are generated in row key order, so they can be written as sorted ranges
    without a shuffle.
    """
    if min(num_tasks, rows_per_task, num_splits) < 1:
        raise ValueError("tasks, rows per task and splits must each be at least 1")
    if num_splits >= 10**PREFIX_DIGITS:
        raise ValueError(f"splits must be below {10**PREFIX_DIGITS}")

    def seeded_hash_sql(label: str) -> str:
        return f"xxhash64({seed}L, '{label}', task_no, row_index)"

    num_prefixes = num_splits + 1
    num_cycles = rows_per_task // num_prefixes + 1
    num_ids = min(num_prefixes, rows_per_task + 1) * num_tasks * num_cycles
    locations_sql = ", ".join(
        f"struct('{name}' AS location, '{lat}' AS latitude, '{lon}' AS longitude)"
        for name, lat, lon in _LOCATIONS
    )
    key_format = f"%0{PREFIX_DIGITS}d_%0{len(str(num_tasks))}d-%0{len(str(num_cycles))}d-%016X_%d"
    return (
        spark.range(
            num_ids,
            numPartitions=max(
                spark.sparkContext.defaultParallelism, num_ids // _EVENTS_PER_PARTITION
            ),
        )
        .selectExpr(
            f"id div {num_tasks * num_cycles} AS prefix",
            f"id div {num_cycles} % {num_tasks} AS task_no",
            f"id % {num_cycles} AS turn",
        )
        .selectExpr("*", f"turn * {num_prefixes} + prefix AS row_index")
        .filter(col("row_index").between(1, rows_per_task))
        .selectExpr(
            f"format_string('{key_format}', prefix, task_no, turn, {seeded_hash_sql('noise')}, row_index) AS tool_event_id",
            *[
                f"int(pmod({seeded_hash_sql(name)}, {limit})) AS {name}"
                for name, limit in _RANDOM_VALUE_BOUNDS.items()
            ],
            f"array({locations_sql})[int(pmod({seeded_hash_sql('place')}, {len(_LOCATIONS)}))] AS place",
        )
        .withColumns(
            {"org_id": lit(org_id), "event_time": lit(event_time).cast("long")}
        )
        .selectExpr(
            "concat(tool_event_id, ':', org_id) AS row_key",
            "* EXCEPT (place)",
            "place.*",
        )
    )


def events_to_cells(events: DataFrame, table: str, ts: int) -> DataFrame:
    """Convert each event to nine text-encoded cells, one per column in ``EVENT_COLUMNS``."""
    renamed = events.select(
        "row_key",
        *[col(column.name).alias(column.qualifier) for column in EVENT_COLUMNS],
    )
    return rows_to_cells(
        renamed,
        table,
        "row_key",
        {column.qualifier: COLUMN_FAMILY for column in EVENT_COLUMNS},
        ts,
    )
