"""Command-line interface: ``python -m cellwake JOB --option value``. A job's options map to its function parameters.

Pass tables, stores and topics by path. Pass lists, maps and settings as inline JSON, or as ``@path`` to a JSON
file. Pass layouts as the path of a field definition table, optionally followed by ``#EXTRACTOR,...``. Pass a
passphrase as the name of the environment variable that holds it.
"""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, NamedTuple, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from cellwake import schemas, settings
from cellwake.operators import changelog as log_operators
from cellwake.operators import estimates, key_history, reconcile
from cellwake.operators import wide_tables as table_operators
from cellwake.operators.layouts import Layout, read_layouts
from cellwake.plans import (
    archives,
    changelog,
    columns,
    extract_rules,
    extracts,
    full_sync,
    keyed_tables,
    loading,
    snapshots,
    text_jobs,
    verification,
    wide_tables,
)
from cellwake.session import start_session
from cellwake.sources import files, key_ranges, outputs, text
from cellwake.sources.cell_store import CellSource, CellStore
from cellwake.sources.snapshots import SnapshotRoot
from cellwake.sources.stored_table import StoredTable
from cellwake.sources.topics import KAFKA_PREFIX, Topics, open_topics
from cellwake.streaming import extracts as extract_streams
from cellwake.streaming import (
    replication,
    rolling_archive,
    rules,
    throughput,
    typed_tables,
)


class Job(NamedTuple):
    """A job function and the name of its streaming input parameter, if any."""

    function: Callable
    stream: str | None = None


JOBS = {
    "load-cells": Job(wide_tables.load_cells),
    "drop-tables": Job(wide_tables.drop_tables),
    "put-rows": Job(wide_tables.put_rows),
    "put-nested-rows": Job(wide_tables.put_nested_rows),
    "put-cells": Job(wide_tables.put_cells),
    "replay-log": Job(wide_tables.replay_log),
    "convert-upserts": Job(wide_tables.convert_upserts),
    "delete-families": Job(wide_tables.delete_families),
    "delete-rows": Job(wide_tables.delete_rows),
    "look-up-cells": Job(wide_tables.look_up_cells),
    "count-rows": Job(table_operators.count_rows),
    "describe-tables": Job(table_operators.describe_tables),
    "check-empty": Job(wide_tables.check_empty),
    "compact-tables": Job(wide_tables.compact_tables),
    "export-nested-rows": Job(wide_tables.export_nested_rows),
    "export-typed-table": Job(wide_tables.export_typed_table),
    "import-delimited": Job(loading.import_delimited),
    "bulk-load": Job(key_ranges.write_key_ranges),
    "load-presplit": Job(loading.load_presplit),
    "generate-telemetry": Job(loading.generate_telemetry),
    "load-time-series": Job(loading.load_time_series),
    "load-database-table": Job(loading.load_table),
    "scan-database-table": Job(loading.scan_table),
    "create-snapshots": Job(snapshots.create_snapshots),
    "describe-snapshots": Job(snapshots.describe_snapshots),
    "export-snapshots": Job(snapshots.export_snapshots),
    "restore-snapshots": Job(snapshots.restore_snapshots),
    "rename-tables": Job(snapshots.rename_tables),
    "full-sync": Job(full_sync.full_sync),
    "compare-row-counts": Job(reconcile.compare_row_counts),
    "verify-replication": Job(verification.verify_replication),
    "repair-replica": Job(verification.repair_replica),
    "rehearse-replication": Job(verification.rehearse_replication),
    "log-stats": Job(log_operators.log_stats),
    "filter-for-peers": Job(changelog.filter_for_peers),
    "route-log": Job(changelog.route_log),
    "export-documents": Job(changelog.export_documents),
    "import-documents": Job(changelog.import_documents),
    "decode-records": Job(changelog.decode_records),
    "mirror-topics": Job(changelog.mirror_topics),
    "poll-topics": Job(changelog.poll_topics),
    "archive-log": Job(archives.archive_log),
    "unpack-archive": Job(archives.unpack_archive),
    "audit-archive": Job(archives.audit_archive),
    "recover-tables": Job(archives.recover_tables),
    "reassemble-records": Job(extracts.reassemble_records),
    "validate-records": Job(extracts.validate_records),
    "load-records": Job(extracts.load_records),
    "load-full-extracts": Job(extracts.load_full_extracts),
    "reload-packages": Job(extracts.reload_packages),
    "load-extract-changes": Job(extracts.load_changes),
    "merge-extract-deltas": Job(extracts.merge_deltas),
    "check-extract-deltas": Job(extracts.check_deltas),
    "export-extract-json": Job(extracts.export_json),
    "replicate-extract": Job(extract_rules.replicate_extract),
    "audit-extracts": Job(extract_rules.audit_extracts),
    "insert-rows": Job(keyed_tables.insert_rows),
    "update-where": Job(keyed_tables.update_where),
    "delete-where": Job(keyed_tables.delete_where),
    "transform-changes": Job(keyed_tables.transform_changes),
    "apply-changes": Job(keyed_tables.apply_changes),
    "apply-changes-to-database": Job(keyed_tables.apply_changes_to_database),
    "track-changes": Job(keyed_tables.track_changes),
    "trace-key-changes": Job(key_history.trace_key_changes),
    "export-json": Job(columns.export_json),
    "import-json": Job(columns.import_json),
    "encrypt-table": Job(columns.encrypt_table),
    "decrypt-table": Job(columns.decrypt_table),
    "rotate-sealed-lines": Job(columns.rotate_sealed_lines),
    "word-count": Job(text_jobs.word_count),
    "sort-distinct": Job(text_jobs.sort_distinct),
    "estimate-changed-rows": Job(estimates.changed_rows),
    "estimate-hot-rows": Job(estimates.hot_rows),
    "estimate-lag": Job(estimates.replication_lag),
    "estimate-split-keys": Job(estimates.split_keys),
    "replicate": Job(replication.replicate, stream="batches"),
    "publish-log": Job(replication.publish_log, stream="entries"),
    "consume-topics": Job(replication.consume_topics, stream="records"),
    "bootstrap-then-tail": Job(replication.bootstrap_then_tail, stream="entries"),
    "follow-deltas": Job(extract_streams.follow_deltas, stream="fragments"),
    "maintain-extract-table": Job(extract_streams.maintain_table, stream="fragments"),
    "maintain-typed-table": Job(typed_tables.maintain_typed_table, stream="entries"),
    "run-rule": Job(rules.run_rule, stream="changes"),
    "track-throughput": Job(throughput.track_throughput, stream="entries"),
    "archive-to-ring": Job(rolling_archive.archive_to_ring, stream="entries"),
}

# Fixed input schemas, keyed by parameter name. Other inputs infer their schema from their Parquet files.
_DECLARED_SCHEMAS = {
    "cells": schemas.CELLS_SCHEMA,
    "families": schemas.FAMILIES_SCHEMA,
    "entries": schemas.ENTRIES_SCHEMA,
    "batches": schemas.BATCHES_SCHEMA,
    "records": schemas.TOPIC_RECORDS_SCHEMA,
    "fragments": schemas.FRAGMENTS_SCHEMA,
}
_TEXT_INPUT_PARAMS = ("lines", "requests")
_DATAFRAME_TYPES = (DataFrame, DataFrame | None)
_LAYOUT_TYPES = (Layout, Sequence[Layout])
_SCALAR_TYPES = (str, date, datetime, str | None, str | DataFrame)
_RESOURCE_FACTORIES = {
    CellSource: CellStore,
    CellStore: CellStore,
    SnapshotRoot: SnapshotRoot,
    StoredTable: StoredTable,
    Topics: open_topics,
}

# When a job returns a named tuple, the first of these fields that it has is printed as the summary.
_SUMMARY_FIELDS = ("totals", "counters", "damaged")
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("save_result", None)
    spark = SparkSession.getActiveSession() or start_session(
        SparkSession.builder.appName(f"cellwake {job_name}")
    )

    job = JOBS[job_name]
    hints = get_type_hints(JOBS[job_name].function)
    kwargs = {"spark": spark} if "spark" in hints else {}
    for param_name, raw_value in options.items():
        if param_name == job.stream:
            kwargs[param_name] = _read_stream(spark, param_name, raw_value)
        else:
            kwargs[param_name] = _parse_argument(
                spark, param_name, hints[param_name], raw_value
            )
    _print_report(job.function(**kwargs), output_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cellwake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job.function).replace("``", "")
        hints = get_type_hints(job.function)
        job_parser = subparsers.add_parser(
            job_name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in inspect.signature(job.function).parameters.values():
            if parameter.name != "spark":
                job_parser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=parameter.default is parameter.empty,
                    help=(
                        "folder to follow"
                        if parameter.name == job.stream
                        else _format_help(parameter, hints[parameter.name])
                    ),
                )
        if hints["return"] is DataFrame:
            job_parser.add_argument(
                "--save-result",
                metavar="FOLDER",
                help="write the result instead of showing it",
            )
    return parser


def _format_help(parameter: inspect.Parameter, param_type: Any) -> str:
    if parameter.name.endswith("passphrase"):
        return "name of an environment variable"
    if parameter.name in _TEXT_INPUT_PARAMS:
        return "folder of text files"
    if param_type in _DATAFRAME_TYPES:
        return "path of Parquet data or of a stored table"
    if param_type in _RESOURCE_FACTORIES:
        return f"path of the {param_type.__name__}"
    if param_type in _LAYOUT_TYPES:
        return "PATH[#EXTRACTOR,...] of a table of fields"
    return (
        parameter.annotation
        if param_type in _SCALAR_TYPES
        else f"{parameter.annotation}, as JSON or @PATH"
    )


def _parse_argument(
    spark: SparkSession, param_name: str, param_type: Any, raw_value: str
) -> Any:
    if param_name.endswith("passphrase"):
        return os.environ[raw_value]
    if param_type in _RESOURCE_FACTORIES:
        return _RESOURCE_FACTORIES[param_type](spark, raw_value)
    if param_type in _DATAFRAME_TYPES:
        return _read_table(spark, param_name, raw_value)
    if param_type in _LAYOUT_TYPES:
        path, _, extractors = raw_value.partition("#")
        layouts = read_layouts(
            _read_table(spark, param_name, path),
            extractors.split(",") if extractors else None,
        )
        if param_type is Layout and len(layouts) != 1:
            raise settings.SettingsError("name one extractor, as in PATH#EXTRACTOR")
        return layouts[0] if param_type is Layout else layouts
    if param_type in _SCALAR_TYPES:
        return settings.convert(
            param_type,
            None if raw_value == "null" and get_args(param_type) else raw_value,
            param_name,
        )
    json_value = (
        files.read_json(spark, raw_value[1:])
        if raw_value.startswith("@")
        else json.loads(raw_value)
    )
    return settings.convert(param_type, json_value, param_name)


def _read_table(spark: SparkSession, param_name: str, path: str) -> DataFrame:
    if param_name in _TEXT_INPUT_PARAMS:
        return text.read_numbered_lines(spark, path)
    stored_table = StoredTable(spark, path)
    if stored_table.exists:
        return (
            CellStore(spark, path).families()
            if param_name == "families"
            else stored_table.read()
        )
    return spark.read.load(path, "parquet", _DECLARED_SCHEMAS.get(param_name))


def _read_stream(spark: SparkSession, param_name: str, path: str) -> DataFrame:
    if param_name == "records" and (
        path.startswith(KAFKA_PREFIX) or StoredTable(spark, path).exists
    ):
        return open_topics(spark, path).stream()
    schema = (
        _DECLARED_SCHEMAS.get(param_name) or spark.read.parquet(path).schema.toDDL()
    )
    return files.stream_parquet(spark, path, schema)


def _print_report(result: Any, output_dir: str | None) -> None:
    """Print a job's summary, omitting rows it already wrote. If ``output_dir`` is set, save the result instead."""
    summary = next(
        (
            getattr(result, field)
            for field in _SUMMARY_FIELDS
            if field in getattr(result, "_fields", ())
        ),
        result,
    )
    if output_dir is not None:
        outputs.write(result, output_dir)
    elif isinstance(summary, DataFrame):
        summary.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(summary, (int, list)):
        print(json.dumps(summary))
