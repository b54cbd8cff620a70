"""Jobs that load fixed-width extracts. Extractors have different schemas, so each runs as a separate Spark job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit

from cellwake.execution import (
    collect_bounded,
    run_concurrently,
    map_concurrently,
    materialize,
    scratch_scope,
    union_all,
)
from cellwake.functions.names import quoted
from cellwake.operators import fixed_width
from cellwake.operators.joins import join_with_aggregate
from cellwake.operators.layouts import Layout
from cellwake.operators.merge import find_conflicts
from cellwake.schemas import PACKAGE_KEY, RECORD_KEY
from cellwake.sources import files, outputs, text
from cellwake.sources.record_store import RecordStore, get_extractor_folder
from cellwake.sources.upsert_table import UpsertTable

Result = TypeVar("Result")


class ValidationResult(NamedTuple):
    """Invalid records with their raw fragments, and their counts by extractor and fault."""

    faults: DataFrame
    totals: DataFrame


def reassemble_records(
    fragments: DataFrame, layouts: Sequence[Layout], output: str, rejects: str
) -> DataFrame:
    """Write the concatenated bytes of every record, complete or not. Fragments without a layout go to ``rejects``."""
    records, _ = run_concurrently(
        fragments.sparkSession,
        lambda: outputs.write(
            fixed_width.reassemble(fragments, layouts).drop("pieces"), output
        ),
        lambda: outputs.write_rejected(
            fixed_width.without_layout(fragments, layouts), rejects
        ),
    )
    return records


def validate_records(
    fragments: DataFrame, layouts: Sequence[Layout], output: str
) -> ValidationResult:
    """Write invalid records to ``faults``, unmatched fragments to ``without_layout`` and fault counts to ``totals``."""
    decoded = union_all(
        fixed_width.decode(fragments, layout).drop("fields") for layout in layouts
    )
    faults, _ = run_concurrently(
        fragments.sparkSession,
        lambda: outputs.write(
            decoded.filter("fault IS NOT NULL"), files.join(output, "faults")
        ),
        lambda: outputs.write_rejected(
            fixed_width.without_layout(fragments, layouts),
            files.join(output, "without_layout"),
        ),
    )
    totals = faults.groupBy("extractor", "fault").agg(count("*").alias("records"))
    return ValidationResult(faults, outputs.write(totals, files.join(output, "totals")))


def load_records(
    fragments: DataFrame, layouts: Sequence[Layout], root: str
) -> dict[str, RecordStore]:
    """Decode all records into one typed table and quarantine per extractor, overwriting any previous load."""

    def load(store: RecordStore, layout: Layout) -> None:
        store.load(fixed_width.decode(fragments, layout))

    return _store_per_extractor(fragments, layouts, root, load)


def read_typed_table(store: RecordStore, layout: Layout) -> DataFrame:
    """Return the valid records of a load as a flat table with the record key and one column per data field."""
    return store.sound().selectExpr(*RECORD_KEY, *fixed_width.typed_columns_sql(layout))


def load_full_extracts(
    fragments: DataFrame,
    layouts: Sequence[Layout],
    root: str,
    pointer: str | None = None,
) -> dict[str, RecordStore]:
    """Load one extraction per extractor: the one at ``pointer`` if given, otherwise the latest full extraction."""
    full_pointers = (
        get_latest_full_pointers(fragments, layouts) if pointer is None else {}
    )

    def load(store: RecordStore, layout: Layout) -> None:
        extraction = fragments.filter(
            col("pointer") == lit(full_pointers.get(layout.extractor, pointer))
        )
        store.load(fixed_width.decode(extraction, layout))

    return _store_per_extractor(fragments, layouts, root, load)


def reload_packages(
    fragments: DataFrame, layouts: Sequence[Layout], root: str, packages: DataFrame
) -> dict[str, RecordStore]:
    """Replace the rows and rejects of only the given packages, identified by extractor, pointer and package_no."""
    selected = join_with_aggregate(
        fragments, packages.select(*PACKAGE_KEY).distinct(), PACKAGE_KEY, "left_semi"
    )
    return _store_per_extractor(
        fragments,
        layouts,
        root,
        lambda store, layout: store.reload(fixed_width.decode(selected, layout)),
    )


def load_changes(
    fragments: DataFrame, layouts: Sequence[Layout], root: str
) -> dict[str, RecordStore]:
    """Store every valid record as an insert, update or delete with typed row images, and quarantine the rest."""

    def load(store: RecordStore, layout: Layout) -> None:
        store.load(
            fixed_width.to_changes(fixed_width.decode(fragments, layout), layout)
        )

    return _store_per_extractor(fragments, layouts, root, load)


def merge_deltas(
    fragments: DataFrame, layouts: Sequence[Layout], root: str
) -> dict[str, UpsertTable]:
    """Build each extractor's current table by loading its latest full extraction and upserting all later deltas."""
    spark = fragments.sparkSession
    full_pointers = get_latest_full_pointers(fragments, layouts)

    def merge_extractor(layout: Layout) -> UpsertTable:
        full_pointer = full_pointers.get(layout.extractor)
        is_full = col("pointer") == lit(full_pointer)
        is_delta = is_after_pointer(full_pointer)
        store = RecordStore(spark, root, layout.extractor)
        table = get_upsert_table(spark, root, layout)
        store.load(
            fixed_width.decode(
                fragments.filter(is_full | is_delta), layout, require_key=True
            )
        )
        table.load(
            fixed_width.to_upserts(store.sound().filter(is_full), layout),
            {"full_pointer": full_pointer},
        )
        table.upsert(fixed_width.to_upserts(store.sound().filter(is_delta), layout))
        return table

    return _run_per_extractor(spark, layouts, merge_extractor)


def check_deltas(fragments: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Find inserts of existing keys and updates or deletes of missing keys, from the latest full extraction onward.

    A merge accepts these conflicts silently, but they indicate lost packages or quarantined records.
    """
    full_pointers = get_latest_full_pointers(fragments, layouts)

    def find_extractor_conflicts(layout: Layout) -> DataFrame:
        current_fragments = fragments.filter(
            col("pointer") >= full_pointers.get(layout.extractor, "")
        )
        valid_records = fixed_width.decode(
            current_fragments, layout, require_key=True
        ).filter("fault IS NULL")
        history = materialize(fixed_width.to_history(valid_records, layout))
        return find_conflicts(history, updates_insert=True).select("seq.*", "conflict")

    return union_all(
        map_concurrently(fragments.sparkSession, find_extractor_conflicts, layouts)
    )


def export_json(
    fragments: DataFrame,
    layouts: Sequence[Layout],
    output: str,
    rejects: str,
    mode: str | None = None,
) -> None:
    """Write records as JSON lines under ``extractor=NAME``, optionally filtered by extract mode (F or D)."""
    if mode is not None:
        fragments = fragments.filter(col("extract_mode") == mode)
    with scratch_scope(fragments.sparkSession):
        records = materialize(
            union_all(fixed_width.to_json(fragments, layout) for layout in layouts)
        )
        lines = records.filter("json IS NOT NULL").withColumnRenamed("json", "line")
        run_concurrently(
            fragments.sparkSession,
            lambda: text.write_lines(lines, output, split_by="extractor"),
            lambda: outputs.write_rejected(
                records.filter("fault IS NOT NULL").drop("json"), rejects
            ),
        )


def read_exported_json(spark: SparkSession, output: str, layout: Layout) -> DataFrame:
    """Read one extractor's records from the output of ``export_json``, parsed into a ``fields`` struct."""
    field_ddls = [
        f"{quoted(field.name)} {field.data_type}"
        for field in fixed_width.json_fields(layout)
    ]
    record_ddl = "_record STRUCT<extractor STRING, pointer STRING, package_no BIGINT, record_no BIGINT>"
    lines = text.read_split_lines(spark, output, "extractor").filter(
        col("extractor") == layout.extractor
    )
    parsed = lines.select(
        from_json("line", ", ".join([record_ddl, *field_ddls])).alias("fields")
    )
    return parsed.selectExpr(
        *[f"fields._record.{name}" for name in RECORD_KEY], "fields"
    )


def get_latest_full_pointers(
    fragments: DataFrame, layouts: Sequence[Layout]
) -> dict[str, str]:
    """Return the pointer of the latest full extraction (mode F) for each extractor that has one."""
    full_fragments = fragments.filter("extract_mode = 'F'").filter(
        col("extractor").isin([layout.extractor for layout in layouts])
    )
    return dict(
        collect_bounded(
            full_fragments.groupBy("extractor").agg(F.max("pointer")), "extractors"
        )
    )


def is_after_pointer(pointer: str | None) -> Column:
    """Return a predicate matching fragments extracted after ``pointer``, or all fragments if it is ``None``."""
    return lit(True) if pointer is None else col("pointer") > pointer


def get_upsert_table(spark: SparkSession, root: str, layout: Layout) -> UpsertTable:
    """Return an extractor's upsert table under ``root``."""
    path = files.join(get_extractor_folder(root, layout.extractor), "table")
    return UpsertTable(spark, path, [field.column for field in layout.key_fields])


def _store_per_extractor(
    fragments: DataFrame,
    layouts: Sequence[Layout],
    root: str,
    write: Callable[[RecordStore, Layout], None],
) -> dict[str, RecordStore]:
    def write_store(layout: Layout) -> RecordStore:
        store = RecordStore(fragments.sparkSession, root, layout.extractor)
        write(store, layout)
        return store

    return _run_per_extractor(fragments.sparkSession, layouts, write_store)


def _run_per_extractor(
    spark: SparkSession, layouts: Sequence[Layout], job: Callable[[Layout], Result]
) -> dict[str, Result]:
    return dict(
        zip(
            [layout.extractor for layout in layouts],
            map_concurrently(spark, job, layouts),
        )
    )
