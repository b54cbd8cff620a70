"""String conversions for bytes, numbers and timestamps, independent of the session time zone and ANSI mode."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    coalesce,
    decode,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    substring_index,
    timestamp_add,
    try_validate_utf8,
    unbase64,
    url_decode,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    TimestampNTZType,
    TimestampType,
)

# Full-match patterns. They end in \z because $ would also match before a trailing newline.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BASE64_PATTERN = r"^[A-Za-z0-9+/]*={0,2}\z"

_TRIM_CHARS_SQL = f"string(X'{bytes(range(0x20, -1, -1)).hex()}')"
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def split_literal(text: Column | str, separator: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty fields."""
    if not separator:
        raise ValueError("the separator is empty")
    return split(text, re.escape(separator))


def trim_sql(text: str) -> str:
    """Build SQL that trims U+0000 to U+0020 from both ends. Spaces are trimmed first, as that is much cheaper."""
    return f"btrim(trim({text}), {_TRIM_CHARS_SQL})"


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text to the given type, returning null if it doesn't match the pattern or the cast fails."""
    return when(text.rlike(pattern), text.try_cast(data_type))


def utf8_or_null(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def to_base64(data: Column) -> Column:
    """Encode bytes as standard padded base64, without the line breaks that Spark inserts."""
    return replace(base64(data), lit("\r\n"), lit(""))


def from_base64(text: Column) -> Column:
    """Decode standard padded base64, returning null for any other input."""
    return when(
        (octet_length(text) % 4 == 0) & text.rlike(_BASE64_PATTERN), unbase64(text)
    )


def printable(data: Column) -> Column:
    """Format bytes as ASCII, escaping backslashes and bytes outside 0x20 to 0x7E as ``\\xHH``.

    Every byte is percent-encoded, then the ``%`` of each byte that needs escaping is replaced with an encoded ``\\x``.
    URL-decoding the result restores the remaining bytes as characters.
    """
    latin1_text = decode(data, "ISO-8859-1")
    percent_encoded = regexp_replace(F.hex(data), "..", "%$0")
    escaped = url_decode(
        regexp_replace(percent_encoded, "%(?=[0189A-F]|5C|7F)", "%5Cx")
    )
    return when(latin1_text.rlike(r"[^\x20-\x5B\x5D-\x7E]"), escaped).otherwise(
        latin1_text
    )


def utc_time(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ`` in UTC, returning null if out of range."""
    return when(
        epoch_millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS),
        timestamp_add(
            "MILLISECOND", epoch_millis, expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        ),
    )


def shortest_double(number: Column) -> Column:
    """Format a double with the fewest digits that round-trip, such as ``800.0`` or ``1.5E7``.

    Before Java 19, casting to string can emit extra digits in scientific notation (2E23 as 1.9999999999999998E23), so
    long results are reformatted with 15, 16 and 17 significant digits.
    """
    cast_text = number.cast("string")
    candidates = []
    for fraction_digits in (14, 15, 16):
        padded = format_string(f"%.{fraction_digits}E", number)
        trimmed = regexp_replace(padded, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
        candidates.append(when(padded.try_cast("double") == number, trimmed))
    return when(
        cast_text.contains("E") & (length(cast_text) > 17),
        coalesce(*candidates, cast_text),
    ).otherwise(cast_text)


def cell_bytes(value: Column, data_type: DataType) -> Column:
    """Serialize a typed value to cell bytes. Binary values pass through; all others are encoded as UTF-8 text."""
    if isinstance(data_type, BinaryType):
        return value
    text = value.cast("string")
    if isinstance(data_type, DoubleType):
        text = shortest_double(value)
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = substring_index(text, ".", 1)
    return text.cast("binary")
