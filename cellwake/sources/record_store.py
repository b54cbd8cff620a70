"""Storage for one extractor's decoded records: valid typed rows and quarantined records."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, max_by, size, struct

from cellwake.operators.joins import (
    lookup_join,
    build_range_predicate,
    anti_join_history,
)
from cellwake.schemas import PACKAGE_KEY, RECORD_KEY
from cellwake.sources import files
from cellwake.sources.stored_table import MicroBatchId, StoredTable

_FAULT_COLUMNS = ["fault", "field_name", "pieces"]
_FINAL_STATES = ["sound", "faulty"]
_INITIAL_LOAD_PROPERTIES = {"reloads": 0, "streamed": False}
_STATE_EXPR = "CASE WHEN fault IS NULL THEN 'sound' WHEN fault = 'fragments' THEN 'incomplete' ELSE 'faulty' END AS state"


def get_extractor_folder(root: str, extractor: str) -> str:
    """Return an extractor's data folder under ``root``. The name is URL-encoded because it may contain slashes."""
    return files.join(root, quote(extractor, safe=""))


class RecordStore:
    """Decoded records, partitioned by state: ``sound`` (valid), ``incomplete`` or ``faulty`` (any other error).

    All three partitions are written in one pass and committed atomically, so a record is always in exactly one state.
    Streaming writes are append-only: when an incomplete record gains fragments, reads ignore its earlier versions.
    """

    def __init__(self, spark: SparkSession, root: str, extractor: str):
        path = files.join(get_extractor_folder(root, extractor), "records")
        self._stored = StoredTable(spark, path, partition_by="state")

    @property
    def exists(self) -> bool:
        return self._stored.exists

    def records(self, states: Sequence[str] | None = None) -> DataFrame:
        """Return the records in the given states (default: all), using only the latest load of each package."""
        if not self._stored.properties.get("streamed") or (
            states is not None and "incomplete" not in states
        ):
            return self._loaded(states)
        pending_df = self.unsettled(self._loaded(["incomplete"]))
        most_complete = max_by(struct("*"), size(array_compact("pieces"))).alias(
            "fullest"
        )
        finalized_df = self._loaded(
            [state for state in states or _FINAL_STATES if state in _FINAL_STATES]
        )
        return finalized_df.unionByName(
            pending_df.groupBy(*RECORD_KEY).agg(most_complete).select("fullest.*")
        )

    def sound(self) -> DataFrame:
        return self.records(["sound"]).drop(*_FAULT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the faulty and incomplete records with their raw ``pieces``."""
        return self.records(["faulty", "incomplete"]).select(
            *RECORD_KEY, *_FAULT_COLUMNS
        )

    def earlier_pieces(self, fragments: DataFrame) -> DataFrame:
        """Return the stored ``pieces`` of the incomplete records that match ``fragments`` on the record key."""
        pruned_df = self._loaded(["incomplete"]).filter(
            build_range_predicate(fragments, "pointer")
        )
        return pruned_df.join(
            fragments.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi"
        ).select(*RECORD_KEY, "pieces")

    def load(self, records: DataFrame) -> None:
        """Overwrite all stored records."""
        self._stored.replace(
            records.selectExpr("*", "0 AS load_no", _STATE_EXPR),
            properties=_INITIAL_LOAD_PROPERTIES,
        )

    def reload(self, records: DataFrame) -> None:
        """Replace the packages present in ``records`` without rewriting the files of other packages."""
        load_no = self._stored.properties.get("reloads", 0) + 1
        self._stored.append(
            records.selectExpr("*", f"{load_no} AS load_no", _STATE_EXPR),
            properties={"reloads": load_no},
        )

    def unsettled(self, df: DataFrame) -> DataFrame:
        """Return the rows whose record is not yet stored in a final state (``sound`` or ``faulty``)."""
        return anti_join_history(df, self._loaded(_FINAL_STATES), RECORD_KEY, "pointer")

    def receive(self, records: DataFrame, micro_batch_id: MicroBatchId) -> None:
        """Append a micro-batch's new or previously incomplete records, each decoded with its ``earlier_pieces``."""
        self._stored.append(
            records.selectExpr("*", "0 AS load_no", _STATE_EXPR),
            micro_batch_id,
            {"streamed": True},
        )

    def _loaded(self, states: Sequence[str] | None) -> DataFrame:
        records = self._stored.read(states)
        if self._stored.properties.get("reloads"):
            latest_loads = (
                self._stored.read()
                .filter("load_no > 0")
                .groupBy(*PACKAGE_KEY)
                .agg(F.max("load_no").alias("last"))
            )
            records = (
                lookup_join(records, latest_loads, PACKAGE_KEY)
                .filter("load_no = coalesce(last, 0)")
                .drop("last")
            )
        return records.drop("load_no")
