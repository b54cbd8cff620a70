"""Column encryption and decryption. See ``functions.envelopes`` for the envelope formats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnull,
    length,
    lit,
    size,
    substring,
    when,
)

from cellwake.execution import evaluated_once
from cellwake.functions import envelopes
from cellwake.functions.names import lookup_by_key, quoted
from cellwake.functions.text import from_base64

SCHEMES = ("gcm", *envelopes.DIGEST_BYTES)


def encrypt_columns(
    df: DataFrame, schemes: Mapping[str, str], passphrase: str
) -> DataFrame:
    """Replace string columns with encrypted envelopes, using the scheme given for each column.

    Nulls are preserved. Encryption is non-deterministic, so equal plaintexts produce different ciphertexts.
    """
    _validate_schemes(schemes)
    secret = envelopes.secret(df.sparkSession, passphrase)
    for name, scheme in schemes.items():
        plaintext = col(quoted(name)).cast("string").cast("binary")
        if scheme == "gcm":
            df = df.withColumn(name, envelopes.encrypt_gcm(plaintext, secret))
        else:
            encrypted = envelopes.encrypt_salted(
                plaintext, col("_salt"), secret, scheme
            )
            df = (
                df.withColumn("_salt", envelopes.random_salt())
                .withColumn(name, encrypted)
                .drop("_salt")
            )
    return df


def decrypt_columns(
    df: DataFrame, schemes: Mapping[str, str], passphrase: str
) -> DataFrame:
    """Decrypt columns written by ``encrypt_columns``.

    If any column fails to decrypt, the whole row is left encrypted and its ``reason`` is set.
    """
    _validate_schemes(schemes)
    secret = envelopes.secret(df.sparkSession, passphrase)
    decrypted, failure_reasons = df, []
    for index, (name, scheme) in enumerate(schemes.items()):
        envelope = col(quoted(name))
        if scheme == "gcm":
            decrypted = decrypted.withColumn(
                "_plain", envelopes.decrypt_gcm(envelope, secret)
            )
        else:
            decrypted = _decrypt_salted(decrypted, envelope, lit(scheme), secret)
        decrypted = decrypted.withColumnRenamed("_plain", f"_plain{index}")
        failure_reasons.append(
            when(
                envelope.isNotNull() & isnull(f"_plain{index}"), f"{name} doesn't open"
            )
        )
    with_reason = decrypted.withColumn("reason", coalesce(*failure_reasons))
    output_exprs = {
        name: when(isnull("reason"), col(f"_plain{index}").cast("string")).otherwise(
            col(quoted(name))
        )
        for index, name in enumerate(schemes)
    }
    return evaluated_once(
        with_reason.withColumns(output_exprs).select(*map(quoted, df.columns), "reason")
    )


def decrypt_lines(lines: DataFrame, passphrase: str) -> DataFrame:
    """Decrypt lines of the form ``record id,scheme,envelope`` that contain salted envelopes.

    Adds ``record_id``, ``outcome`` (ok, malformed, or integrity on a digest mismatch) and ``plain``, which holds the
    plaintext bytes when the outcome is ok.
    """
    parsed = lines.selectExpr("*", "split(line, ',') AS _fields")
    envelope = when(size("_fields") == 3, get("_fields", 2))
    decrypted = _decrypt_salted(
        parsed,
        envelope,
        get("_fields", 1),
        envelopes.secret(lines.sparkSession, passphrase),
    )
    output_exprs = ["_fields[0] AS record_id", "_outcome AS outcome", "_plain AS plain"]
    return evaluated_once(decrypted.selectExpr(*lines.columns, *output_exprs))


def _decrypt_salted(
    df: DataFrame, envelope: Column, scheme: Column, secret: Column
) -> DataFrame:
    ciphertext_length = length("_bytes") - envelopes.SALT_BYTES
    is_well_formed = (ciphertext_length > 0) & (ciphertext_length % col("_size") == 0)
    digest_matches = envelopes.digest(col("_filled"), scheme) == substring(
        "_clear", 1, col("_size")
    )
    return (
        df.withColumns(
            {
                "_bytes": from_base64(envelope),
                "_size": lookup_by_key(envelopes.DIGEST_BYTES, scheme),
            }
        )
        .withColumn(
            "_clear",
            when(
                is_well_formed, envelopes.decrypt_salted(col("_bytes"), secret, scheme)
            ),
        )
        .withColumn("_filled", expr("substring(_clear, _size + 1)"))
        .withColumn(
            "_outcome",
            when(isnull("_clear"), "malformed")
            .when(digest_matches, "ok")
            .otherwise("integrity"),
        )
        .withColumn(
            "_plain",
            expr(
                "if(_outcome = 'ok', binary(substring_index(string(_filled), char(0), 1)), NULL)"
            ),
        )
    )


def _validate_schemes(schemes: Mapping[str, str]) -> None:
    if not schemes or not set(schemes.values()) <= set(SCHEMES):
        raise ValueError(f"give each column one of the schemes {', '.join(SCHEMES)}")
