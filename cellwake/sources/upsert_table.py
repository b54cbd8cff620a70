"""Keyed tables that accept out-of-order upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from cellwake.functions.names import quoted
from cellwake.sources import files
from cellwake.sources.stored_table import MicroBatchId, StoredTable

_MAX_DELTA_RATIO = 0.25


class UpsertTable:
    """A merge-on-read table. Rows have a sortable ``_version`` and a ``_deleted`` flag; the highest version per key wins.

    Deleted keys are retained as tombstones, so a late-arriving older change can't restore them. Changes accumulate in
    a delta layer and are compacted into the ``base`` layer once they exceed a quarter of its size, so write cost scales
    with change volume rather than table size.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._spark = spark
        self._keys = list(keys)
        self._stored = StoredTable(spark, path, partition_by="layer")

    @property
    def exists(self) -> bool:
        return self._stored.exists

    @property
    def properties(self) -> dict:
        return self._stored.properties

    def load(self, df: DataFrame, properties: dict | None = None) -> None:
        """Overwrite the table with the latest row for each key in ``df``."""
        self._stored.replace(self._latest(df), properties=properties, into="base")

    def upsert(self, df: DataFrame, micro_batch_id: MicroBatchId | None = None) -> None:
        self._stored.append(self._latest(df), micro_batch_id, into="recent")
        if self._bytes("recent") > _MAX_DELTA_RATIO * self._bytes("base"):
            self.load(self._stored.read())

    def rows(self) -> DataFrame:
        """Return the current rows with their ``_version``, excluding tombstones."""
        stored_df = self._stored.read()
        latest_df = (
            self._latest(stored_df) if self._stored.folders(["recent"]) else stored_df
        )
        return latest_df.filter("NOT _deleted").drop("_deleted")

    def _latest(self, df: DataFrame) -> DataFrame:
        value_struct = struct(
            *[quoted(name) for name in df.columns if name not in self._keys]
        )
        keys = [quoted(name) for name in self._keys]
        return (
            df.groupBy(*keys)
            .agg(max_by(value_struct, "_version").alias("_latest"))
            .select(*keys, "_latest.*")
        )

    def _bytes(self, layer: str) -> int:
        return sum(
            files.get_total_bytes(self._spark, folder)
            for folder in self._stored.folders([layer])
        )
