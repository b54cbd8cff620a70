"""Strict JSON parsing that rejects invalid input that ``from_json`` tolerates, with no limit on document size.

By default ``from_json`` ignores trailing text, accepts single quotes, unwraps arrays and coerces any value into a
string field. To detect coercion, ``parse`` first prefixes every JSON string, including object keys, with a tag. A
parsed string field that starts with the tag was a JSON string; any other holds the raw JSON of a non-string value.
Read string fields and map keys with ``as_text``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRING_TAG = "~"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}


def parse(text: Column, data_type: str) -> Column:
    """Parse text that contains exactly one JSON document of the given type, returning null otherwise.

    The text is wrapped as the first entry of a two-entry map. The second entry is a sentinel with an untagged key,
    which no input can produce, so any trailing content either adds entries or stops the parser before the sentinel.
    """
    target_type = DataType.fromDDL(data_type)
    tagged = regexp_replace(text, f'(?s)"{_STRING_BODY_PATTERN}', f'"{_STRING_TAG}$1')
    wrapped = concat(lit('{"document":'), tagged, lit(',"end":null}'))

    def extract_document(parsed: Column) -> Column:
        return when(
            map_keys(parsed) == lit(["document", "end"]),
            parsed["document"].cast(target_type),
        )

    return transform(
        array(
            _parse_or_null(wrapped, MapType(StringType(), _to_tagged_type(target_type)))
        ),
        extract_document,
    )[0]


def as_text(value: Column) -> Column:
    """Strip the tag from a parsed string field, returning null if the value was not a JSON string."""
    return when(value.startswith(_STRING_TAG), substr(value, lit(2)))


def as_text_or_integer(value: Column) -> Column:
    """Return a JSON string or integer as text, or null for any other value."""
    return when(value.rlike(r"^-?[0-9]+\z"), value).otherwise(as_text(value))


def as_type(value: Column, data_type: DataType) -> Column:
    """Convert a string field to a type serialized using JSON strings, such as a date or array. Null on mismatch."""
    untagged = regexp_replace(value, f'(?s)"{_STRING_TAG}{_STRING_BODY_PATTERN}', '"$1')
    json_array = when(value.startswith(_STRING_TAG), to_json(array(as_text(value))))
    return _parse_or_null(
        json_array.otherwise(concat(lit("["), untagged, lit("]"))), ArrayType(data_type)
    )[0]


def _parse_or_null(text: Column, data_type: DataType) -> Column:
    """Parse JSON text, returning null instead of a partial result if it doesn't match the type."""
    schema = StructType().add("value", data_type).add("broken", StringType())
    parsed = from_json(concat(lit('{"value":'), text, lit("}")), schema, _JSON_OPTIONS)
    return transform(
        array(parsed), lambda result: when(result["broken"].isNull(), result["value"])
    )[0]


def _to_tagged_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(_STRING_TAG + field.name, _to_tagged_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_tagged_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _to_tagged_type(data_type.valueType))
    return data_type
