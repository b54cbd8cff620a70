"""Jobs that move typed tables to and from JSON, and that seal and open their columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, nullif, struct

from cellwake.execution import repartition_small_input
from cellwake.functions import envelopes
from cellwake.operators import json_rows, sealing
from cellwake.sources import outputs, text
from cellwake.sources.outputs import SplitResult


def export_json(
    rows: DataFrame,
    fields: Mapping[str, str],
    output: str,
    null_modes: Sequence[str] = ("omit",),
    date_format: str | None = None,
) -> None:
    """Write rows as JSON lines, in one ``null_mode=MODE`` folder for each way of treating nulls."""
    lines = {
        mode: json_rows.json_line(rows.schema, fields, mode, date_format)
        for mode in null_modes
    }
    variants = [
        struct(lit(mode).alias("null_mode"), line.alias("line"))
        for mode, line in lines.items()
    ]
    text.write_lines(
        rows.select(inline(array(*variants))), output, split_by="null_mode"
    )


def import_json(lines: DataFrame, schema: str, shape: str, output: str) -> SplitResult:
    """Write the members of JSON lines of shape object, array or map as typed rows, and beside them the bad lines."""
    members = json_rows.parse_members(lines, schema, shape)
    typed = [name for name in members.columns if name not in ("line", "reason")]
    return outputs.write_split(members, output, typed, lines.columns)


def encrypt_table(
    rows: DataFrame, schemes: Mapping[str, str], passphrase: str, output: str
) -> DataFrame:
    """Write a table with the given columns sealed, each under its scheme: gcm, md5 or sha256."""
    return outputs.write(
        sealing.encrypt_columns(repartition_small_input(rows), schemes, passphrase),
        output,
    )


def decrypt_table(
    rows: DataFrame, schemes: Mapping[str, str], passphrase: str, output: str
) -> SplitResult:
    """Write a table with the given columns restored, and beside it, still sealed, the rows that don't open."""
    return outputs.write_split(
        sealing.decrypt_columns(rows, schemes, passphrase),
        output,
        rows.columns,
        rows.columns,
    )


def open_sealed_lines(lines: DataFrame, passphrase: str, rejects: str) -> DataFrame:
    """Return each line with its ``outcome`` and ``plain`` bytes, which aren't stored. Failures are quarantined."""
    opened = sealing.decrypt_lines(lines, passphrase)
    outputs.write_rejected(
        opened.filter("outcome <> 'ok'").select(*lines.columns, "outcome"), rejects
    )
    return opened


def rotate_sealed_lines(
    lines: DataFrame, old_passphrase: str, new_passphrase: str, output: str
) -> SplitResult:
    """Move sealed values to authenticated envelopes under a new passphrase. Plain text never leaves its task."""
    secret = envelopes.secret(lines.sparkSession, new_passphrase)
    rotated = sealing.decrypt_lines(lines, old_passphrase).withColumns(
        {
            "envelope": envelopes.encrypt_gcm(col("plain"), secret),
            "reason": nullif("outcome", lit("ok")),
        }
    )
    origin = [name for name in lines.columns if name != "line"]
    return outputs.write_split(
        rotated, output, [*origin, "record_id", "envelope"], lines.columns
    )
