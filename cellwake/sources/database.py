"""Read and write relational database tables over JDBC.

Each transaction on a target table covers at most one batch of rows. Executors commit inserts through Spark's JDBC
writer. That writer can't update or delete, so executors load those changes into a staging table and the database
applies them batch by batch. The driver only issues SQL statements; row data never passes through it.
"""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_json, xxhash64
from pyspark.sql.types import LongType, NumericType, StructField, StructType

from cellwake.execution import (
    MAX_CONCURRENT_ACTIONS,
    is_local,
    map_concurrently,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from cellwake.functions.names import quoted
from cellwake.operators.ordering import add_row_number
from cellwake.sources import files, outputs

URL_SETTING = "spark.cellwake.database.url"

# Surrogate key for tables created without a primary key: a hash of the load's rows and the row number within the load.
LOAD_KEY_COLUMNS = ("load_id", "load_row")

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
_MAX_ATTEMPTS = 3
_MAX_BATCHES_PER_JOB = 4096
# SQLSTATE class for transactions rolled back by the database, e.g. after a deadlock.
_ROLLBACK_SQLSTATE_CLASS = "40"


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties. The JDBC driver jar must be on Spark's classpath."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 500
    max_connections: int = 16


def get_session_database(spark: SparkSession) -> Database:
    """Return the database set in the session config. Local sessions fall back to a temporary embedded database."""
    if not spark.conf.get(URL_SETTING, None):
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        scheme, _, folder = files.qualified(spark, create_scratch_dir(spark)).partition(
            ":"
        )
        folder = folder if scheme == "file" else tempfile.mkdtemp(prefix="cellwake-")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        spark.conf.set(URL_SETTING, f"jdbc:derby:{folder}/database;create=true")
    return Database(spark.conf.get(URL_SETTING))


class _JdbcConnection:
    """JDBC connection wrapper that runs each call in its own transaction."""

    def __init__(self, connection: JavaObject):
        self._connection = connection
        self._quote = connection.getMetaData().getIdentifierQuoteString()
        self._statement = connection.createStatement()

    def name(self, column: str) -> str:
        return self._quote + column.replace(self._quote, self._quote * 2) + self._quote

    def execute(self, *statements: str) -> None:
        """Execute the statements in one transaction, rolling back if any of them fails."""
        with self._transaction():
            for statement in statements:
                self._statement.executeUpdate(statement)

    def prepare(self, sql: str) -> JavaObject:
        return self._connection.prepareStatement(sql)

    def execute_prepared(
        self, statements: Sequence[JavaObject], parameters: Sequence[Any]
    ) -> None:
        """Execute prepared statements with the same parameters in one transaction, retrying on deadlock."""
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                with self._transaction():
                    for statement in statements:
                        for index, parameter in enumerate(parameters, 1):
                            statement.setObject(index, parameter)
                        statement.executeUpdate()
                return
            except Py4JJavaError as error:
                if not attempts_left or not (
                    error.java_exception.getSQLState() or ""
                ).startswith(_ROLLBACK_SQLSTATE_CLASS):
                    raise

    def select(self, query: str) -> list[list[Any]]:
        """Run a query and fetch all of its rows to the driver. Intended for small results only."""
        with self._transaction(), closing(
            self._statement.executeQuery(query)
        ) as result_set:
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                [result_set.getObject(index) for index in column_indexes]
                for _ in iter(result_set.next, False)
            ]

    def count(self, table: str) -> int:
        return int(self.select(f"SELECT COUNT(*) FROM {table}")[0][0])

    def has_table(self, table: str) -> bool:
        try:
            self.select(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    @contextmanager
    def _transaction(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self._connection.rollback()
            raise
        self._connection.commit()


class DatabaseTable:
    """Handle to a database table, which may not exist yet."""

    def __init__(self, spark: SparkSession, database: Database, name: str):
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain table name")
        self._spark = spark
        self._database = database
        self._name = name

    def exists(self) -> bool:
        with self._connect() as conn:
            return conn.has_table(self._name)

    def create(
        self,
        schema: StructType,
        primary_key: Sequence[str] = (),
        required: Sequence[str] = (),
    ) -> None:
        """Create the table using Spark's JDBC type mapping. Adds ``LOAD_KEY_COLUMNS`` if no primary key is given."""
        fields = [
            *schema,
            *(
                []
                if primary_key
                else [StructField(name, LongType()) for name in LOAD_KEY_COLUMNS]
            ),
        ]
        key_columns = primary_key or LOAD_KEY_COLUMNS
        table_fields = [
            StructField(f.name, f.dataType, f.name not in {*key_columns, *required})
            for f in fields
        ]
        self._write(
            self._spark.createDataFrame([], StructType(table_fields)).limit(0),
            self._name,
        )
        with self._connect() as conn:
            conn.execute(
                f"ALTER TABLE {self._name} ADD PRIMARY KEY ({', '.join(map(conn.name, key_columns))})"
            )

    def count(self) -> int:
        """Return the row count, computed in the database."""
        with self._connect() as conn:
            return conn.count(self._name)

    def insert(self, rows: DataFrame, primary_key: Sequence[str] = ()) -> None:
        """Insert rows in batches, one transaction per task. A failed batch is rolled back; committed batches remain.

        Rows already stored under the same ``primary_key`` (or ``LOAD_KEY_COLUMNS`` if none is given) are skipped. This
        makes the insert idempotent: rerunning an interrupted load completes it, and task retries create no duplicates.
        A table with neither key has no such guarantee, and rows are simply appended.
        """
        with scratch_scope(self._spark):
            if primary_key:
                self._insert_missing(
                    add_row_number(rows, [], list(map(quoted, primary_key)), "_place"),
                    primary_key[0],
                )
                return
            hashed_df = materialize(
                rows.withColumn("_hash", xxhash64(to_json(struct("*"))))
            )
            numbered_df = add_row_number(hashed_df, [], ["_hash"], "_place").drop(
                "_hash"
            )
            if set(LOAD_KEY_COLUMNS) <= set(self._read().columns):
                (load_id,) = hashed_df.agg(
                    xxhash64(F.sum(col("_hash").cast("decimal(38,0)")))
                ).first()
                key_values = lit(load_id).cast("long"), col("_place")
                self._insert_missing(
                    numbered_df.withColumns(dict(zip(LOAD_KEY_COLUMNS, key_values))),
                    LOAD_KEY_COLUMNS[-1],
                )
            else:
                self._commit_batches(numbered_df)

    def merge(self, rows: DataFrame, primary_key: Sequence[str]) -> None:
        """Upsert rows, or delete them where ``_deleted`` is true. ``rows`` must be unique by primary key.

        Batches run concurrently, each in its own transaction that is rolled back on failure. The merge is idempotent,
        so an interrupted job can safely be rerun.
        """
        existing_keys_df = self.scan(
            primary_key, _column_if_numeric(rows, primary_key[0])
        ).withColumn("_stored", lit(True))
        with scratch_scope(self._spark):
            joined_df = materialize(
                rows.join(existing_keys_df, list(primary_key), "left")
            )
            self.insert(
                joined_df.filter("_stored IS NULL AND NOT _deleted").drop(
                    "_stored", "_deleted"
                ),
                primary_key,
            )
            self._change_stored(
                joined_df.filter("_stored").drop("_stored"), primary_key
            )

    def scan(
        self, columns: Sequence[str], partition_column: str | None = None
    ) -> DataFrame:
        """Read the given columns, in parallel ranges of the numeric or timestamp ``partition_column`` if given.

        The database computes the bounds as quantiles, so unevenly distributed values don't cause partition skew.
        """
        return self._read(
            self._ranges(partition_column) if partition_column else None
        ).select(*map(quoted, columns))

    def _read(self, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self._database.properties,
        }
        return self._spark.read.jdbc(
            self._database.url, self._name, predicates=predicates, properties=properties
        )

    def _ranges(self, partition_column: str) -> list[str]:
        num_partitions = min(self._database.max_connections, self._cores())
        rows_per_partition = max(
            math.ceil(self.count() / num_partitions), self._database.batch_size
        )
        with self._connect() as conn:
            column = conn.name(partition_column)
            ordered_sql = f"SELECT {column} AS bound FROM {self._name} WHERE {column} IS NOT NULL ORDER BY {column}"
            numbered_sql = (
                f"SELECT bound, ROW_NUMBER() OVER () AS place FROM ({ordered_sql}) o"
            )
            row_numbers = ", ".join(
                str(rows_per_partition * i) for i in range(num_partitions)
            )
            bounds = conn.select(
                f"SELECT bound FROM ({numbered_sql}) n WHERE place IN ({row_numbers}) ORDER BY bound"
            )
        predicates = [f"{column} IS NULL"]
        lower_predicate = f"{column} IS NOT NULL"
        for (bound,) in bounds:
            literal = (
                f"{{ts '{bound.toString()}'}}"
                if isinstance(bound, JavaObject)
                else str(bound)
            )
            predicates.append(f"{lower_predicate} AND {column} <= {literal}")
            lower_predicate = f"{column} > {literal}"
        return [*predicates, lower_predicate]

    def _insert_missing(self, numbered_df: DataFrame, key_column: str) -> None:
        """Insert the rows that are not yet in the table.

        A task rerun after it committed violates the primary key. The insert is then retried with the remaining rows.
        """
        schema = numbered_df.drop("_place").schema
        row_struct = (
            struct(*map(quoted, schema.names)).cast(schema.toNullable()).alias("_row")
        )
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            missing_df = numbered_df
            count_before = self.count()
            if count_before:
                existing_df = self.scan(
                    schema.names, _column_if_numeric(numbered_df, key_column)
                ).select(row_struct)
                missing_df = materialize(
                    numbered_df.select("*", row_struct)
                    .join(existing_df, "_row", "left_anti")
                    .drop("_row")
                )
            try:
                self._commit_batches(missing_df)
                return
            except (Py4JJavaError, PySparkException):
                if not attempts_left or self.count() == count_before:
                    raise

    def _commit_batches(self, numbered_df: DataFrame) -> None:
        """Append rows with one partition per batch, because Spark commits once per partition.

        Jobs are sized so that the number of concurrent tasks never exceeds ``max_connections``.
        """
        batch_size = self._database.batch_size
        max_connections = self._database.max_connections
        batches_per_job = (
            _MAX_BATCHES_PER_JOB
            if is_local(self._spark) and self._cores() <= max_connections
            else max_connections
        )
        first_row, last_row = numbered_df.agg(F.min("_place"), F.max("_place")).first()
        job_starts = range(
            first_row or 1, (last_row or 0) + 1, batch_size * batches_per_job
        )
        rows_per_folder = job_starts.step * math.ceil(
            _MAX_BATCHES_PER_JOB / batches_per_job
        )
        numbered_df = numbered_df.withColumn(
            "_folder", expr(f"(_place - {job_starts.start}) DIV {rows_per_folder}")
        )
        if len(job_starts) > 1:
            # Stage the rows partitioned by folder so that each job prunes partitions instead of scanning the full load.
            numbered_df = outputs.write(
                numbered_df, create_scratch_dir(self._spark), split_by="_folder"
            )
        for start in job_starts:
            end = min(last_row, start + job_starts.step - 1)
            job_filter = f"_folder = {(start - job_starts.start) // rows_per_folder} AND _place BETWEEN {start} AND {end}"
            batch_no = expr(f"int((_place - {start}) DIV {batch_size})")
            batched_df = numbered_df.filter(job_filter).repartitionById(
                (end - start) // batch_size + 1, batch_no
            )
            self._write(batched_df.drop("_place", "_folder"), self._name, "append")

    def _cores(self) -> int:
        return self._spark.sparkContext.defaultParallelism

    def _change_stored(self, rows: DataFrame, primary_key: Sequence[str]) -> None:
        """Update and delete existing rows. Each connection applies a range of batches; no two batches share a key."""
        row_count = rows.count()
        batch_size = self._database.batch_size
        if not row_count:
            return
        columns = rows.drop("_deleted").columns
        batched_df = add_row_number(
            rows, [], list(map(quoted, primary_key)), "_place"
        ).selectExpr(
            *map(quoted, columns),
            "int(_deleted) AS is_delete",
            f"(_place - 1) DIV {batch_size} AS batch_no",
        )
        with self._connect() as conn, self._staged(
            conn, batched_df, row_count
        ) as staging_table:
            batch_column = conn.name("batch_no")
            key_columns = [conn.name(key) for key in primary_key]
            index_prefix = staging_table.rpartition(".")[2]
            conn.execute(
                f"CREATE INDEX {index_prefix}_b ON {staging_table} ({batch_column})",
                f"CREATE UNIQUE INDEX {index_prefix}_k ON {staging_table} ({', '.join(key_columns)})",
            )
            batches = range(math.ceil(row_count / batch_size))
            batches_per_worker = math.ceil(
                len(batches)
                / min(self._database.max_connections, MAX_CONCURRENT_ACTIONS)
            )
            statements = self._change_sql(conn, staging_table, primary_key, columns)
            apply_batches = partial(
                self._apply_batches, staging_table, key_columns[0], statements
            )
            map_concurrently(
                self._spark,
                apply_batches,
                [
                    batches[i : i + batches_per_worker]
                    for i in batches[::batches_per_worker]
                ],
            )

    def _apply_batches(
        self,
        staging_table: str,
        leading_key: str,
        statements: list[str],
        batches: range,
    ) -> None:
        with self._connect() as conn:
            batch_column = conn.name("batch_no")
            prepared_statements = [conn.prepare(sql) for sql in statements]
            for batch_no in batches:
                bounds_sql = f"SELECT MIN({leading_key}), MAX({leading_key}) FROM {staging_table} WHERE {batch_column} = {batch_no}"
                conn.execute_prepared(
                    prepared_statements, [*conn.select(bounds_sql)[0], batch_no]
                )

    def _change_sql(
        self,
        conn: _JdbcConnection,
        staging_table: str,
        primary_key: Sequence[str],
        columns: Sequence[str],
    ) -> list[str]:
        """Build DELETE and UPDATE statements parameterized by a batch's min and max leading key and its batch number.

        Batches are contiguous in key order, so filtering on the key range avoids a full table scan.
        """
        target_table, quote = self._name, conn.name
        range_filter = f"{quote(primary_key[0])} BETWEEN ? AND ?"
        delete_filter, update_filter = (
            f"s.{quote('batch_no')} = ? AND s.{quote('is_delete')} = {flag}"
            for flag in (1, 0)
        )
        join_condition = " AND ".join(
            f"s.{quote(column)} = {target_table}.{quote(column)}"
            for column in primary_key
        )
        from_staging = f"FROM {staging_table} s WHERE {join_condition}"
        value_columns = [
            quote(column) for column in columns if column not in primary_key
        ]
        assignments = ", ".join(
            f"{column} = (SELECT s.{column} {from_staging})" for column in value_columns
        )
        delete_sql = f"DELETE FROM {target_table} WHERE {range_filter} AND EXISTS (SELECT 1 {from_staging} AND {delete_filter})"
        update_sql = f"UPDATE {target_table} SET {assignments} WHERE {range_filter} AND EXISTS (SELECT 1 {from_staging} AND {update_filter})"
        return [delete_sql, update_sql] if value_columns else [delete_sql]

    @contextmanager
    def _staged(
        self, conn: _JdbcConnection, rows: DataFrame, expected_count: int
    ) -> Iterator[str]:
        """Yield the name of a new staging table that holds each row exactly once, and drop the table on exit."""
        for _ in range(_MAX_ATTEMPTS):
            staging_table = f"{self._name}_{uuid.uuid4().hex[:8]}"
            try:
                self._write(
                    rows.repartition(
                        min(self._database.max_connections, self._cores())
                    ),
                    staging_table,
                )
                if conn.count(staging_table) == expected_count:
                    yield staging_table
                    return
            finally:
                if conn.has_table(staging_table):
                    conn.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"repeated tasks doubled rows for {self._name} in {_MAX_ATTEMPTS} attempts"
        )

    def _write(self, rows: DataFrame, table: str, mode: str = "errorifexists") -> None:
        properties = {
            "batchsize": str(self._database.batch_size),
            **self._database.properties,
        }
        rows.write.jdbc(self._database.url, table, mode, properties)

    @contextmanager
    def _connect(self) -> Iterator[_JdbcConnection]:
        properties = self._spark._jvm.java.util.Properties()
        for name, value in self._database.properties.items():
            properties.setProperty(name, value)
        connection = self._spark._jvm.java.sql.DriverManager.getConnection(
            self._database.url, properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield _JdbcConnection(connection)
            finally:
                connection.rollback()


def _column_if_numeric(rows: DataFrame, column: str) -> str | None:
    return column if isinstance(rows.schema[column].dataType, NumericType) else None
