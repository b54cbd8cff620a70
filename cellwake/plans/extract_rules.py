"""Jobs that convert fixed-width extracts to row changes and apply a replication rule to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from cellwake import settings
from cellwake.execution import map_concurrently, materialize, scratch_scope
from cellwake.functions.names import TableName
from cellwake.operators import fixed_width, merge, row_changes
from cellwake.operators.joins import anti_join_history
from cellwake.operators.layouts import Layout
from cellwake.operators.merge import ConflictPolicy
from cellwake.operators.row_changes import (
    AddedColumn,
    AuditColumns,
    OperationCodes,
    TableMapping,
)
from cellwake.plans.extracts import get_latest_full_pointers
from cellwake.plans.rules import Rule
from cellwake.sources import files, outputs
from cellwake.sources.record_store import get_extractor_folder
from cellwake.sources.stored_table import StoredTable

# Columns that identify a record's position in the source extracts.
_POSITION_COLUMN_TYPES = {
    "pointer": "string",
    "package_no": "bigint",
    "record_no": "bigint",
}


@dataclass(frozen=True)
class ExtractRule:
    """A ``Rule`` whose tables are extractors in ``namespace``, and whose keys come from their layouts. As JSON::

    {"namespace": "erp",
     "tables": {"tables": {"erp:POSTING": "ledger:posting"}},
     "columns": {"AMOUNT": "net_amount", "TOKEN": null},
     "conflicts": {"on_insert": "choose_bigger", "compared_column": "booked_on"},
     "audit": {"operation": "dml_code", "identity": "audit_id"}}
    """

    namespace: str = "extract"
    tables: TableMapping = TableMapping()
    columns: Mapping[str, str | None] = field(default_factory=dict)
    conflicts: ConflictPolicy = ConflictPolicy()
    operation_codes: OperationCodes = OperationCodes()
    audit: AuditColumns = AuditColumns()

    @classmethod
    def from_json(cls, document: str) -> ExtractRule:
        """Parse and validate a JSON rule document."""
        return settings.from_json(cls, document)

    def check_columns(self, layouts: Sequence[Layout]) -> None:
        """Raise ``ValueError`` if the case-insensitive column map references a field that is not in any layout."""
        known_columns = {
            spec.column for layout in layouts for spec in layout.data_fields
        }
        if unknown_columns := [
            name for name in self.columns if name.lower() not in known_columns
        ]:
            raise ValueError(
                f"the column map names unknown fields: {', '.join(unknown_columns)}"
            )

    def key_names(self, layout: Layout) -> dict[str, str]:
        """Return a mapping from each source key column to its target name."""
        key_mapping = {
            spec.column: self._mapped(spec.column) for spec in layout.key_fields
        }
        if None in key_mapping.values():
            raise ValueError(f"the column map drops a key field of {layout.extractor}")
        return key_mapping

    def for_changes(self, layout: Layout) -> Rule:
        """Build the rule for one extractor's row changes, which adds the source position columns to each row."""
        value_mapping = {
            spec.column: self._mapped(spec.column)
            for spec in layout.data_fields
            if not spec.is_key
        }
        position_columns = [
            AddedColumn(name, data_type, f"record.{name}")
            for name, data_type in _POSITION_COLUMN_TYPES.items()
        ]
        return Rule(
            list(self.key_names(layout)),
            self.tables,
            value_mapping,
            position_columns,
            self.conflicts,
        )

    def target(
        self, spark: SparkSession, root: str, layout: Layout
    ) -> StoredTable | None:
        """Return the extractor's mapped target table under ``root``, or ``None`` if the rule excludes it."""
        name = self.tables.target_of(TableName(self.namespace, layout.extractor))
        return name and StoredTable(
            spark, files.join(root, *(quote(part, safe="") for part in name))
        )

    def _mapped(self, column: str) -> str | None:
        return {name.lower(): new_name for name, new_name in self.columns.items()}.get(
            column, column
        )


def replicate_extract(
    fragments: DataFrame, layout: Layout, rule: ExtractRule, root: str, rejects: str
) -> DataFrame:
    """Build and return an extractor's table by applying a rule to its latest full extraction and all later ones.

    Each row includes the pointer, package and record number it was last written from. Invalid records and records
    without a key go to ``records`` under ``rejects``; records that the conflict policy treats as errors go to
    ``conflicts``. The table is fully overwritten, so the job is idempotent.
    """
    spark = fragments.sparkSession
    rule.check_columns([layout])
    target = rule.target(spark, root, layout)
    change_rule = rule.for_changes(layout)
    if target is None:
        raise ValueError(f"the rule excludes {layout.extractor}")
    current_fragments = fragments.filter(
        col("pointer")
        >= get_latest_full_pointers(fragments, [layout]).get(layout.extractor, "")
    )
    with scratch_scope(spark):
        valid_records = _filter_valid_records(
            fixed_width.decode(current_fragments, layout, require_key=True),
            files.join(rejects, "records"),
        )
        changes = change_rule.to_target_changes(
            fixed_width.to_row_changes(valid_records, layout, rule.namespace)
        )
        empty_target = changes.select("after_id.*", "after_row.*").limit(0)
        merged, conflicts = merge.merge(
            empty_target, changes, change_rule.key, change_rule.conflicts
        )
        if conflicts is not None:
            rejected = conflicts.join(changes, "seq").select("record.*", "conflict")
            outputs.write_rejected(rejected, files.join(rejects, "conflicts"))
        target.replace(
            merged.toDF(
                *rule.key_names(layout).values(),
                *merged.columns[len(change_rule.key) :],
            )
        )
    return target.read()


def audit_extracts(
    fragments: DataFrame,
    layouts: Sequence[Layout],
    rule: ExtractRule,
    loaded_at: datetime,
    root: str,
    rejects: str,
) -> dict[str, StoredTable]:
    """Append each extractor's new delta records to its audit table, with the audit columns configured in the rule.

    Records are not merged with existing rows: blank and duplicate keys are kept, and a delete shows the values from
    its own record. Identity values increase sequentially within each table. Previously loaded records are skipped,
    and invalid records are written under ``rejects``.
    """
    spark = fragments.sparkSession
    rule.check_columns(layouts)
    tables = {
        layout.extractor: table
        for layout in layouts
        if (table := rule.target(spark, root, layout))
    }

    def append_audit_rows(layout: Layout) -> None:
        table = tables[layout.extractor]
        decoded = fixed_width.decode(fragments.filter("extract_mode = 'D'"), layout)
        new_records = _filter_valid_records(
            decoded, get_extractor_folder(rejects, layout.extractor)
        )
        if table.exists:
            new_records = materialize(
                anti_join_history(
                    new_records, table.read(), list(_POSITION_COLUMN_TYPES), "pointer"
                )
            )
        existing_count = table.properties.get("rows", 0)
        changes = rule.for_changes(layout).transform(
            fixed_width.to_row_changes(
                new_records, layout, rule.namespace, existing_count
            )
        )
        audit_columns = rule.audit.of_changes(rule.operation_codes, loaded_at)
        audit_rows = changes.select(
            *_POSITION_COLUMN_TYPES, *audit_columns, *_build_value_columns(rule, layout)
        )
        table.append(
            audit_rows, properties={"rows": existing_count + new_records.count()}
        )

    with scratch_scope(spark):
        map_concurrently(
            spark,
            append_audit_rows,
            [layout for layout in layouts if layout.extractor in tables],
        )
    return tables


def _filter_valid_records(decoded: DataFrame, rejects: str) -> DataFrame:
    records = materialize(decoded)
    outputs.write_rejected(records.filter("fault IS NOT NULL").drop("fields"), rejects)
    return records.filter("fault IS NULL")


def _build_value_columns(rule: ExtractRule, layout: Layout) -> list[Column]:
    key_columns = [
        row_changes.get_affected_column("id")[old].alias(new)
        for old, new in rule.key_names(layout).items()
    ]
    return [*key_columns, inline(array(row_changes.get_affected_column("row")))]
