"""Queries for JSON export and import, and for column encryption, decryption and key rotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from cellwake.execution import map_concurrently, create_scratch_dir, union_all
from cellwake.functions import envelopes
from cellwake.operators.json_rows import NULL_MODES
from cellwake.plans import columns as jobs
from cellwake.queries.tables import landed_lines, read_table
from cellwake.sources import text

# Dummy passphrases for the sample data. These are not real secrets.
SAMPLE_PASSPHRASE = "demo-phrase-1"
NEXT_SAMPLE_PASSPHRASE = "demo-phrase-2"

_MEMBER_SCHEMA = "id BIGINT, name STRING, age INT, isMale BOOLEAN, email STRING, birthday TIMESTAMP_NTZ"


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the goods table in each null mode (omit, keep and default) and return the JSON lines."""
    field_mapping = {
        "title": "goodsName",
        "stock": "stock",
        "organic": "organic",
        "contact": "contact",
        "listed_at": "listed",
        "goods_id": "id",
    }
    output_dir = create_scratch_dir(spark)
    jobs.export_json(
        read_table(spark, data_dir, "goods"),
        field_mapping,
        output_dir,
        NULL_MODES,
        "yyyy-MM-dd",
    )
    exported = text.read_split_lines(spark, output_dir, "null_mode")
    return exported.selectExpr(
        "from_json(line, 'id BIGINT').id AS goods_id", "null_mode", "line AS json_line"
    )


EXPORT_JSON_SQL = """
    WITH objects AS (
        SELECT goods_id, {goodsName: title, stock: stock, organic: organic, contact: contact,
                          listed: strftime(listed_at, '%Y-%m-%d'), id: goods_id} AS object
        FROM goods)
    SELECT goods_id, 'keep' AS null_mode, to_json(object)::VARCHAR AS json_line FROM objects
    UNION ALL SELECT goods_id, 'omit', json_merge_patch('{}', to_json(object))::VARCHAR FROM objects
    UNION ALL SELECT goods_id, 'default', to_json(struct_update(
        object, stock := coalesce(object.stock, 0), organic := coalesce(object.organic, false),
        contact := coalesce(object.contact, '')))::VARCHAR FROM objects"""


def import_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON objects, arrays and maps into typed member records."""
    shape_by_folder = {
        "json_objects": "object",
        "json_arrays": "array",
        "json_maps": "map",
    }

    def import_folder(folder: str) -> DataFrame:
        lines = landed_lines(spark, data_dir, folder)
        result = jobs.import_json(
            lines, _MEMBER_SCHEMA, shape_by_folder[folder], create_scratch_dir(spark)
        )
        return result.accepted.select(lit(folder).alias("folder"), "*")

    return union_all(
        map_concurrently(spark, import_folder, shape_by_folder)
    ).withColumnRenamed("isMale", "is_male")


def encrypt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt the goods table's title and contact columns, returning the salted envelopes and their lengths."""
    goods = read_table(spark, data_dir, "goods")
    schemes = {"title": "md5", "contact": "sha256"}
    return jobs.encrypt_table(
        goods, schemes, SAMPLE_PASSPHRASE, create_scratch_dir(spark)
    ).selectExpr(
        "goods_id",
        "title AS title_sealed",
        "contact AS contact_sealed",
        "length(title) AS title_chars",
        "length(contact) AS contact_chars",
    )


def decrypt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plaintext of each input envelope, or the reason decryption failed."""
    decrypted = jobs.open_sealed_lines(
        landed_lines(spark, data_dir, "sealed"),
        SAMPLE_PASSPHRASE,
        create_scratch_dir(spark),
    )
    return decrypted.selectExpr(
        "file_name",
        "line_no",
        "record_id",
        "outcome",
        "make_valid_utf8(string(plain)) AS plain_text",
    )


def rotate_sealed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encrypt each input value and return its new authenticated envelope with the SHA-256 of its plaintext."""
    lines = landed_lines(spark, data_dir, "sealed")
    rotated, failed = jobs.rotate_sealed_lines(
        lines, SAMPLE_PASSPHRASE, NEXT_SAMPLE_PASSPHRASE, create_scratch_dir(spark)
    )
    plaintext = envelopes.decrypt_gcm(
        col("envelope"), envelopes.secret(spark, NEXT_SAMPLE_PASSPHRASE)
    )
    with_checksums = rotated.withColumn("text_sha256", sha2(plaintext, 256)).selectExpr(
        "file_name",
        "line_no",
        "'ok' AS outcome",
        "envelope AS new_envelope",
        "text_sha256",
    )
    return with_checksums.unionByName(
        failed.selectExpr("file_name", "line_no", "reason AS outcome"),
        allowMissingColumns=True,
    )
