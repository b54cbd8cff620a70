"""Encrypted value envelopes, built on Spark's native hash and AES functions.

A *salted* envelope (scheme ``md5`` or ``sha256``) is the base64 encoding of an 8-byte salt followed by the unpadded
AES-ECB encryption of ``digest(P) + P`` under the key ``digest(passphrase + salt)``. P is the plaintext zero-padded to
a multiple of the digest size (at least twice that size). These schemes exist for compatibility with existing data
and readers.

A ``gcm`` envelope is the base64 encoding of a random 12-byte nonce, the AES-GCM ciphertext and its authentication
tag. The key is the SHA-256 of the passphrase. Prefer this scheme for new data.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    ceil,
    concat,
    expr,
    greatest,
    length,
    lit,
    md5,
    rpad,
    sha2,
    substr,
    substring,
    try_aes_decrypt,
    unhex,
    when,
)

from cellwake.execution import create_literal_df
from cellwake.functions.text import from_base64, to_base64

DIGEST_BYTES = {"md5": 16, "sha256": 32}
SALT_BYTES = 8


def secret(spark: SparkSession, passphrase: str) -> Column:
    """Wrap a passphrase in a column. Unlike a literal, it won't leak into query plans, error messages or event logs."""
    return create_literal_df(spark, [(passphrase.encode(),)], "secret BINARY").scalar()


def random_salt() -> Column:
    """Generate a random salt per row. It is nondeterministic, so assign it to a column before using it twice."""
    return expr(f"substring(unhex(md5(uuid())), 1, {SALT_BYTES})")


def digest(data: Column, scheme: Column) -> Column:
    return unhex(when(scheme == "md5", md5(data)).otherwise(sha2(data, 256)))


def encrypt_salted(
    plaintext: Column, salt: Column, passphrase: Column, scheme: str
) -> Column:
    """Encrypt bytes into a salted envelope."""
    digest_size = DIGEST_BYTES[scheme]
    padded_length = (
        greatest(ceil(length(plaintext) / digest_size), lit(2)) * digest_size
    ).cast("int")
    padded = rpad(plaintext, padded_length, lit(b"\0"))
    key = digest(concat(passphrase, salt), lit(scheme))
    ciphertext = aes_encrypt(
        concat(digest(padded, lit(scheme)), padded), key, lit("ECB")
    )
    # Spark always pads in ECB mode. The input is block-aligned, so the padding is a separate block that can be dropped.
    return to_base64(
        concat(salt, substring(ciphertext, 1, padded_length + digest_size))
    )


def decrypt_salted(envelope: Column, passphrase: Column, scheme: Column) -> Column:
    """Decrypt the bytes of a block-aligned salted envelope to ``digest(P) + P``. The caller must verify the digest."""
    key = digest(concat(passphrase, substring(envelope, 1, SALT_BYTES)), scheme)
    padding_block = aes_encrypt(lit(b""), key, lit("ECB"))
    return aes_decrypt(
        concat(substr(envelope, lit(SALT_BYTES + 1)), padding_block), key, lit("ECB")
    )


def encrypt_gcm(plaintext: Column, passphrase: Column) -> Column:
    """Encrypt bytes into an authenticated AES-GCM envelope."""
    return to_base64(
        aes_encrypt(plaintext, digest(passphrase, lit("sha256")), lit("GCM"))
    )


def decrypt_gcm(envelope: Column, passphrase: Column) -> Column:
    """Decrypt an AES-GCM envelope to bytes, returning null if decryption fails."""
    return try_aes_decrypt(
        from_base64(envelope), digest(passphrase, lit("sha256")), lit("GCM")
    )
