"""Helpers for folders and small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import suppress
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# SQL expression for a row's source file name, which Spark reports percent-encoded.
FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, so that it resolves the same way on every node."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(qualified_path: str) -> str:
    """Convert a qualified Hadoop path to a URI for the Arrow file systems that tasks use."""
    scheme, _, rest = qualified_path.partition(":")
    return (
        "/" + rest.lstrip("/")
        if scheme == "file"
        else f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def ensure_moved(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Does nothing if this or another process has already moved it."""
    fs, source_path = resolve(spark, source)
    if fs.exists(source_path):
        make_folder(spark, target.rpartition("/")[0])
        with suppress(Py4JJavaError):
            fs.rename(source_path, resolve(spark, target)[1])
        if fs.exists(source_path):
            raise OSError(f"could not rename {source} to {target}")


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder is missing or empty."""
    fs, hadoop_path = resolve(spark, folder)
    return not (fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder doesn't exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a small JSON document, such as a rule or a manifest."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a small JSON document to a new file. Raises ``FileExistsError`` if the path exists."""
    fs, hadoop_path = resolve(spark, path)
    _, temp_path = resolve(
        spark, join(path.rpartition("/")[0], f".{uuid.uuid4().hex}.draft")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer made {path} first")


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. A path to a single file produces one micro-batch."""
    fs, hadoop_path = resolve(spark, path)
    if fs.isFile(hadoop_path):
        # The file stream source only accepts folders and globs, so build a glob that matches just this file.
        folder, _, file_name = qualified(spark, path).rpartition("/")
        path = join(folder, "{" + re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", file_name) + "}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
