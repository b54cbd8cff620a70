"""Mutable tables made of ordinary Spark output folders and a manifest that lists the active ones.

Each write goes to a new folder and becomes visible when the next manifest version is committed. A job can therefore
read the table it overwrites, an interrupted job leaves the table unchanged, and micro-batch writes are idempotent.
This module never deletes data; ``unused_folders`` lists what can be cleaned up. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellwake.sources import files

# The folder name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch of a streaming query."""

    stream_id: str
    batch_id: int


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    delivered: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    held_back: str | None = None


class StoredTable:
    """A table at ``path``, optionally partitioned by the string column ``partition_by`` (stored only in folder names).

    Reading a table that was never written returns an empty DataFrame if ``schema`` is given and raises otherwise. When
    a partition exceeds ``max_folders`` folders, the smaller half is compacted so frequent small writes don't slow reads.
    Set ``followed`` for a table read as a file stream: this disables compaction and stages each write until its commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        partition_by: str | None = None,
        file_format: str = "parquet",
        max_folders: int = 32,
        followed: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partition_by = partition_by
        self._format = file_format
        self._max_folders = max_folders
        self._followed = followed
        self._write_root = files.join(path, "_uncommitted") if followed else path
        self._last_read = _Manifest()

    @property
    def exists(self) -> bool:
        return self._manifest().schema is not None

    @property
    def properties(self) -> dict[str, Any]:
        """Small metadata values committed atomically with the data."""
        return self._manifest().properties

    def partitions(self) -> list[str]:
        return sorted(self._manifest().folders)

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data folders of the given partitions (default: all)."""
        folders_by_partition = self._manifest().folders
        names = (
            folders_by_partition if partitions is None else dict.fromkeys(partitions)
        )
        return [
            files.join(self.path, folder)
            for name in names
            for folder in folders_by_partition.get(name, [])
        ]

    def holds(self, delivery: MicroBatchId | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return (
            delivery is not None
            and self._manifest().delivered.get(delivery.stream_id, -1)
            >= delivery.batch_id
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the committed rows. Later writes don't affect the returned DataFrame."""
        manifest = self._manifest()
        schema = (
            StructType.fromJson(manifest.schema) if manifest.schema else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        paths = self.folders(partitions)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self._load(paths, schema)

    def append(
        self,
        df: DataFrame,
        delivery: MicroBatchId | None = None,
        properties: Mapping[str, Any] | None = None,
        into: str | None = None,
    ) -> None:
        """Append rows, unless the micro-batch identified by ``delivery`` has already been committed."""
        self.replace(df, [], delivery, properties, into)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        delivery: MicroBatchId | None = None,
        properties: Mapping[str, Any] | None = None,
        into: str | None = None,
        split_by: str | None = None,
    ) -> None:
        """Atomically drop the given partitions (default: all) and append ``df``.

        If ``into`` names a single target partition, ``df`` needs no partition column. ``split_by`` can then
        subpartition the rows by another column, which is also omitted from the data files.
        """
        if self.holds(delivery):
            return
        manifest = self._manifest()
        dropped = set(manifest.folders if partitions is None else partitions)
        folders = {
            name: paths
            for name, paths in manifest.folders.items()
            if name not in dropped
        }
        partition_column = self._partition_by if into is None else split_by
        schema = df.drop(partition_column).schema if partition_column else df.schema
        if (
            folders
            and schema.simpleString()
            != StructType.fromJson(manifest.schema).simpleString()
        ):
            raise ValueError(
                f"rows of {schema.simpleString()} don't fit the table at {self.path}"
            )
        write_dir = self._write(df, into, partition_column)
        for name, folder in self._folders_of(write_dir, self._write_root).items():
            folders[name] = [*folders.get(name, []), folder]
        last_batch_ids = manifest.delivered | (
            {delivery.stream_id: delivery.batch_id} if delivery else {}
        )
        new_manifest = replace(
            manifest,
            schema=schema.jsonValue(),
            folders=folders,
            delivered=last_batch_ids,
        )
        self._commit(
            replace(new_manifest, held_back=write_dir if self._followed else None),
            properties,
        )
        for name, partition_folders in folders.items():
            if len(partition_folders) > self._max_folders and not self._followed:
                self._merge_small_folders(name)

    def alter(
        self, properties: Mapping[str, Any], drop_partitions: Iterable[str] = ()
    ) -> None:
        """Set properties and drop partitions in a metadata-only commit."""
        manifest = self._manifest()
        dropped = set(drop_partitions)
        folders = {
            name: paths
            for name, paths in manifest.folders.items()
            if name not in dropped
        }
        self._commit(replace(manifest, folders=folders), properties)

    def unused_folders(self) -> list[str]:
        """Return the folders of replaced or aborted writes, which can be deleted once no job is using the table."""
        active_folders = {
            folder
            for folders in self._manifest().folders.values()
            for folder in folders
        }
        return [
            files.join(root, folder)
            for root in dict.fromkeys([self.path, self._write_root])
            for name in files.list_names(self.spark, files.join(root, "data"))
            for folder in self._folders_of(f"data/{name}", root).values()
            if folder not in active_folders
        ]

    def folder_pattern(self) -> str:
        """Return a glob that matches the current and future committed folders of a ``followed`` table."""
        self._manifest()
        return files.join(
            self.path,
            "data",
            "*",
            *([f"{self._partition_by}=*"] if self._partition_by else []),
        )

    def _merge_small_folders(self, partition: str) -> None:
        manifest = self._manifest()
        paths = {
            folder: files.join(self.path, folder)
            for folder in manifest.folders[partition]
        }
        by_size = sorted(
            paths,
            key=lambda folder: files.get_total_bytes(self.spark, paths[folder]),
            reverse=True,
        )
        large_folders = by_size[: len(paths) // 2]
        small_folders = by_size[len(paths) // 2 :]
        df = self._load(
            [paths[folder] for folder in small_folders],
            StructType.fromJson(manifest.schema),
        )
        write_dir = self._write(
            df.hint("rebalance"), partition if self._partition_by else None, None
        )
        compacted_folder = self._folders_of(write_dir, self.path)[partition]
        self._commit(
            replace(
                manifest,
                folders={
                    **manifest.folders,
                    partition: [*large_folders, compacted_folder],
                },
            ),
            None,
        )

    def _load(self, paths: list[str], schema: str | StructType) -> DataFrame:
        return self.spark.read.load(
            paths, self._format, schema, recursiveFileLookup=True
        )

    def _write(
        self, df: DataFrame, into: str | None, partition_column: str | None
    ) -> str:
        write_dir = f"data/{uuid.uuid4().hex}"
        partition = (
            []
            if into is None
            else [
                f"{self._partition_by}={quote(into, safe='') or _HIVE_DEFAULT_PARTITION}"
            ]
        )
        df.write.save(
            files.join(self._write_root, write_dir, *partition),
            self._format,
            partitionBy=partition_column,
        )
        return write_dir

    def _folders_of(self, write_dir: str, root: str) -> dict[str, str]:
        if not self._partition_by:
            return {"": write_dir}
        prefix = f"{self._partition_by}="
        folders = {}
        for name in files.list_names(self.spark, files.join(root, write_dir)):
            if name.startswith(prefix):
                value = unquote(name.removeprefix(prefix))
                folders["" if value == _HIVE_DEFAULT_PARTITION else value] = (
                    f"{write_dir}/{name}"
                )
        return folders

    def _manifest_path(self, version: int) -> str:
        return files.join(self.path, "_manifests", f"{version:012d}.json")

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids listing them all."""
        version, step = self._last_read.version, 1
        while step:
            if files.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._last_read.version:
            self._adopt(
                _Manifest(**files.read_json(self.spark, self._manifest_path(version)))
            )
        return self._last_read

    def _commit(
        self, manifest: _Manifest, properties: Mapping[str, Any] | None
    ) -> None:
        merged_properties = {**manifest.properties, **(properties or {})}
        new_manifest = replace(
            manifest, version=manifest.version + 1, properties=merged_properties
        )
        files.create_json(
            self.spark, self._manifest_path(new_manifest.version), asdict(new_manifest)
        )
        self._adopt(new_manifest)

    def _adopt(self, manifest: _Manifest) -> None:
        """Move any staged write into place and cache the manifest. Readers do this too, in case the writer crashed."""
        if staged_dir := manifest.held_back:
            files.ensure_moved(
                self.spark,
                files.join(self.path, "_uncommitted", staged_dir),
                files.join(self.path, staged_dir),
            )
        self._last_read = manifest
