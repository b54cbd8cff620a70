"""Job execution helpers: scratch directories, lineage truncation, bounded collects and concurrent actions."""

from __future__ import annotations

import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellwake.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CATALOG_ROWS = 100_000
MAX_CONCURRENT_ACTIONS = 8

_MIN_PARTITION_BYTES = 128 << 10
_SPLIT_BYTES = 128 << 20

_current_scratch_scope: contextvars.ContextVar[list[str] | None] = (
    contextvars.ContextVar("scratch_scope", default=None)
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellwake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage, deleted when its ``scratch_scope`` (or else the application) exits."""
    scratch_dir = files.join(get_checkpoint_dir(spark), f"cellwake-{uuid.uuid4().hex}")
    fs, hadoop_path = files.resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    scope_dirs = _current_scratch_scope.get()
    if scope_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that long-running streams don't accumulate them."""
    scope_dirs: list[str] = []
    token = _current_scratch_scope.set(scope_dirs)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        for scratch_dir in scope_dirs:
            fs, hadoop_path = files.resolve(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing the rows to shared storage and reading them back. This survives executor loss."""
    spark = rows.sparkSession
    path = files.join(create_scratch_dir(spark), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small, possibly non-splittable files ahead of expensive per-row work.

    Inputs large enough to use every core are returned unchanged, so the shuffle is always small.
    """
    spark = rows.sparkSession
    paths = rows.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(paths) >= num_cores:
        return rows
    total_bytes = sum(files.get_total_bytes(spark, unquote(path)) for path in paths)
    partitions = min(num_cores, total_bytes // _MIN_PARTITION_BYTES)
    return (
        rows.repartition(partitions)
        if partitions > len(paths) and total_bytes < num_cores * _SPLIT_BYTES
        else rows
    )


def evaluated_once(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown past expensive columns, which would otherwise be recomputed in every filter."""
    return rows.select(inline(array(struct("*"))))


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_CATALOG_ROWS
) -> list[Row]:
    """Collect small metadata such as layouts or table names, raising ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of settings or report rows embedded in the query plan, so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
