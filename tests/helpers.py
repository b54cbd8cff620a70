"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from cellwake.execution import create_literal_df
from cellwake.schemas import row_changes_schema
from cellwake.sources import files

CLUSTER_ID = "c7e1a2b4-5d03-4f68-9a1c-0e2f4b6d8a31"

PRICES_SCHEMA = "id BIGINT, title STRING, price DOUBLE"
PRICE_CHANGES_SCHEMA = row_changes_schema("BIGINT", "title STRING, price DOUBLE")


def frame(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    values = [
        (
            tuple(row.get(name) for name in struct_type.names)
            if isinstance(row, dict)
            else row
        )
        for row in rows
    ]
    return create_literal_df(spark, values, struct_type)


def dicts(rows):
    return rows.toArrow().to_pylist()


def collect_multiset(rows, *columns):
    """Collect a DataFrame, or the given columns of it, as a multiset of tuples."""
    return Counter(
        tuple(row.values())
        for row in dicts(rows.selectExpr(*columns) if columns else rows)
    )


def assert_rows(rows, expected):
    actual = collect_multiset(rows)
    expected = Counter(map(tuple, expected))
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}, missing: {missing}"


def cell(
    qualifier="a",
    ts=10,
    value=b"x",
    kind="Put",
    row=b"r",
    family="cf",
    table="shop:fruit",
    seq=0,
    pos=0,
):
    namespace, _, table_name = table.rpartition(":")
    return {
        "namespace": namespace or "default",
        "table_name": table_name,
        "row_key": row,
        "family": family,
        "qualifier": qualifier,
        "ts": ts,
        "cell_type": kind,
        "value": value,
        "seq": seq,
        "pos": pos,
    }


def entry(
    seq,
    cells,
    table="shop:fruit",
    region="region-1",
    write_time=1000,
    clusters=(CLUSTER_ID,),
    replay=False,
):
    namespace, _, table_name = table.rpartition(":")
    fields = ("row_key", "family", "qualifier", "ts", "cell_type", "value")
    return {
        "namespace": namespace or "default",
        "table_name": table_name,
        "region_name": region,
        "seq": seq,
        "write_time": write_time,
        "cluster_ids": list(clusters),
        "replay": replay,
        "cells": [{name: record[name] for name in fields} for record in cells],
    }


def build_batch(batch_id, entries):
    """Build a replication batch with one header per entry and all cells in a single flat list."""
    headers = [
        {
            "full_name": f"{record['namespace']}:{record['table_name']}",
            **{
                name: record[name]
                for name in ("region_name", "seq", "write_time", "cluster_ids")
            },
            "cell_count": len(record["cells"]),
        }
        for record in entries
    ]
    return {
        "batch_id": batch_id,
        "headers": headers,
        "cells": [cell for record in entries for cell in record["cells"]],
    }


def make_price_change(seq, kind, before=None, after=None, row=None, table="goods"):
    """Build a change record matching ``PRICE_CHANGES_SCHEMA``. ``row`` is a (title, price) tuple."""
    return {
        "seq": seq,
        "namespace": "north",
        "table_name": table,
        "change_type": kind,
        "before_id": before,
        "after_id": after,
        "after_row": row and dict(zip(("title", "price"), row)),
    }


def family(
    name="cf",
    table="shop:fruit",
    versions=1,
    min_versions=0,
    ttl=2147483647,
    keep_deleted=False,
    scope=1,
):
    namespace, _, table_name = table.rpartition(":")
    return (
        namespace or "default",
        table_name,
        name,
        versions,
        min_versions,
        ttl,
        keep_deleted,
        scope,
    )


def lines(spark, texts):
    rows = [("lines.txt", line_no, text) for line_no, text in enumerate(texts, 1)]
    return frame(spark, rows, "file_name STRING, line_no BIGINT, line STRING")


def write_text(directory, **contents):
    Path(directory).mkdir(exist_ok=True)
    for name, texts in contents.items():
        Path(directory, f"{name}.txt").write_text(
            "".join(f"{text}\n" for text in texts), encoding="utf-8"
        )
    return directory


def read_output_lines(output_dir):
    """Read the lines of a job's output in part file order."""
    parts = sorted(Path(output_dir).rglob("part-*"))
    return [
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def get_final_plan(rows):
    """Run a query and return its physical plan after adaptive execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_plan_metrics(rows, node_name, metric):
    """Run a query and return the value of ``metric`` for each plan node whose name starts with ``node_name``."""

    def collect_metrics(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_metrics(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_metrics(node.plan())
        node_values = (
            [node.metrics().apply(metric).value()]
            if node.nodeName().startswith(node_name)
            else []
        )
        return node_values + [
            value
            for i in range(node.children().size())
            for value in collect_metrics(node.children().apply(i))
        ]

    rows.collect()
    return collect_metrics(rows._jdf.queryExecution().executedPlan())


class StreamInputDir:
    """A landing directory for a test's Parquet files, streamed at one file per micro-batch."""

    def __init__(self, spark, path, schema):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._numbers = count()
        Path(path).mkdir()

    def land(self, rows):
        pq.write_table(
            frame(self._spark, rows, self._schema).toArrow(),
            f"{self._path}/{next(self._numbers)}.parquet",
        )

    def stream(self):
        return files.stream_parquet(
            self._spark, self._path, self._schema, files_per_batch=1
        )


def fail_once(monkeypatch, cls, method, after=False, when=lambda self: True):
    """Patch a method to raise an error once, either before or after the original method runs."""
    original, failed = getattr(cls, method), []

    def wrapper(self, *args, **kwargs):
        if failed or not when(self):
            return original(self, *args, **kwargs)
        failed.append(True)
        if after:
            original(self, *args, **kwargs)
        raise OSError("injected failure")

    monkeypatch.setattr(cls, method, wrapper)
