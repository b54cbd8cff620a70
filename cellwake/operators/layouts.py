"""Fixed-width record layouts and the parsing rules for each field type."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cellwake.execution import collect_bounded
from cellwake.functions.text import FLOAT_PATTERN

FRAGMENT_WIDTH = 250

CHANGE_MODE_FIELD = "ODQ_CHANGEMODE"
CONTROL_FIELDS = (CHANGE_MODE_FIELD, "ODQ_ENTITYCNTR")

# Source type codes of extract fields, grouped by logical type. Any other code is treated as STRING.
_TYPE_CODES = {
    "INT": ("INT1", "INT2", "INT4"),
    "BIGINT": ("INT8",),
    "DECIMAL": (
        "CURR",
        "DEC",
        "PREC",
        "QUAN",
        "DF16_DEC",
        "DF16_SCL",
        "DF34_DEC",
        "DF34_SCL",
    ),
    "DOUBLE": ("FLTP", "DF16_RAW", "DF34_RAW"),
    "DATE": ("DATS",),
    "TIME": ("TIMS",),
    "BINARY": ("RAW", "LRAW", "RAWSTRING"),
}
_TYPE_BY_CODE = {code: kind for kind, codes in _TYPE_CODES.items() for code in codes}


@dataclass(frozen=True)
class Field:
    """A field of ``width`` UTF-16 code units. ``length`` and ``decimals`` are the precision and scale of decimal types."""

    name: str
    type_code: str
    width: int
    is_key: bool = False
    length: int = 0
    decimals: int = 0

    @property
    def column(self) -> str:
        return self.name.lower()

    @property
    def kind(self) -> str:
        return _TYPE_BY_CODE.get(self.type_code.upper(), "STRING")

    @property
    def is_number(self) -> bool:
        return self.kind in ("INT", "BIGINT", "DECIMAL", "DOUBLE")

    @property
    def data_type(self) -> str:
        if self.kind == "DECIMAL":
            return f"DECIMAL({min(max(self.length, self.decimals, 1), 38)}, {self.decimals})"
        return "STRING" if self.kind == "TIME" else self.kind

    @property
    def placeholder_sql(self) -> str:
        """SQL for the default to use when this field's value is unknown."""
        return (
            "''"
            if self.kind == "STRING"
            else f"CAST({0 if self.is_number else 'NULL'} AS {self.data_type})"
        )

    def value_sql(self, text: str) -> str:
        """Return SQL that parses trimmed text as this field's type, yielding null if it is blank or invalid."""
        if self.kind in ("STRING", "BINARY"):
            return f"CAST(if({text} = '', NULL, {text}) AS {self.data_type})"
        if self.kind == "DATE":
            pattern = r"^(?!0000)[0-9]{8}\z"
            value = f"concat_ws('-', left({text}, 4), substr({text}, 5, 2), right({text}, 2))"
        elif self.kind == "TIME":
            pattern = r"^[0-9]{6}\z"
            value = f"concat_ws(':', left({text}, 2), substr({text}, 3, 2), right({text}, 2))"
        elif self.kind == "DOUBLE":
            pattern, value = FLOAT_PATTERN, text
        else:
            # Digits beyond the scale must be zeros, so that the cast is lossless.
            digits = (
                rf"(?=\.?[0-9])[0-9]*(\.[0-9]{{0,{self.decimals}}}0*)?"
                if self.kind == "DECIMAL"
                else "[0-9]+"
            )
            pattern = rf"^([+-]?{digits}|{digits}-)\z"
            value = (
                f"if(endswith({text}, '-'), concat('-', replace({text}, '-')), {text})"
            )
        return f"if({text} RLIKE r'{pattern}', try_cast({value} AS {self.data_type}), NULL)"

    def broken_sql(self, text: str, value: str) -> str:
        """Return SQL that is true if the text is malformed. An invalid eight-character date just parses to null."""
        if self.kind == "DATE":
            return f"length({text}) NOT IN (0, 8)"
        return f"({text} <> '' AND {value} IS NULL)"


@dataclass(frozen=True)
class Layout:
    """The ordered fields of one extractor's records."""

    extractor: str
    fields: Sequence[Field]

    def __post_init__(self):
        if CHANGE_MODE_FIELD not in [field.name for field in self.fields]:
            raise ValueError(
                f"the layout of {self.extractor} lacks the field {CHANGE_MODE_FIELD}"
            )

    @property
    def fragments_per_record(self) -> int:
        return math.ceil(sum(field.width for field in self.fields) / FRAGMENT_WIDTH)

    @property
    def data_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name not in CONTROL_FIELDS]

    @property
    def key_fields(self) -> list[Field]:
        return [field for field in self.data_fields if field.is_key]


def read_layouts(
    fields: DataFrame, extractors: Sequence[str] | None = None
) -> list[Layout]:
    """Build layouts from a table of field definitions, for the given extractors or by default for all of them."""
    by_extractor = defaultdict(list)
    for row in sorted(
        set(collect_bounded(fields, "layout fields")),
        key=lambda row: (row.extractor, row.field_no),
    ):
        field = Field(
            row.field_name,
            row.type_code,
            row.output_length,
            row.is_key,
            row.field_length,
            row.decimals,
        )
        by_extractor[row.extractor].append(field)
    unknown = [
        extractor for extractor in extractors or [] if extractor not in by_extractor
    ]
    if unknown:
        raise LookupError(f"no layout for {', '.join(unknown)}")
    return [
        Layout(name, tuple(by_extractor[name]))
        for name in (by_extractor if extractors is None else extractors)
    ]
