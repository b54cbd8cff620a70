import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

INTEGER_BITS = {"INT1": 32, "INT2": 32, "INT4": 32, "INT8": 64}
DECIMAL_TYPES = {
    "CURR",
    "DEC",
    "PREC",
    "QUAN",
    "DF16_DEC",
    "DF16_SCL",
    "DF34_DEC",
    "DF34_SCL",
}
DOUBLE_TYPES = {"FLTP", "DF16_RAW", "DF34_RAW"}
BINARY_TYPES = {"RAW", "LRAW", "RAWSTRING"}
JSON_NUMBER_TYPES = {"INT4", "INT8", "DEC", "FLTP"}
CHANGE_TYPES = {"C": "INSERT", "U": "UPDATE", "D": "DELETE"}
TRIM_CHARS = "".join(map(chr, range(33)))


class DecodeError(Exception):
    def __init__(self, fault, field=None):
        super().__init__(fault, field and field["field_name"])


def layouts(fields):
    fields_by_extractor = defaultdict(list)
    for field in sorted(fields, key=lambda field: field["field_no"]):
        fields_by_extractor[field["extractor"]].append(
            {**field, "type_code": field["type_code"].upper()}
        )
    return dict(fields_by_extractor)


def decode_records(fragments, fields, convert):
    """Return two dicts ordered by record ID: values for valid records and (fault, field) for invalid ones."""
    layouts_by_extractor = layouts(fields)
    payloads_by_record = defaultdict(dict)
    fragments_per_record = {
        name: -(-sum(field["output_length"] for field in layout) // 250)
        for name, layout in layouts_by_extractor.items()
    }
    for fragment in fragments:
        if fragment["extractor"] in fragments_per_record:
            record_no = (
                fragment["fragment_no"] // fragments_per_record[fragment["extractor"]]
            )
            record_id = (
                fragment["extractor"],
                fragment["pointer"],
                fragment["package_no"],
                record_no,
            )
            payloads_by_record[record_id][fragment["fragment_no"]] = fragment["payload"]
    valid_records, errors = {}, {}
    for record_id, payloads in sorted(payloads_by_record.items()):
        layout = layouts_by_extractor[record_id[0]]
        try:
            if len(payloads) < fragments_per_record[record_id[0]]:
                raise DecodeError("fragments")
            valid_records[record_id] = convert(
                texts(
                    b"".join(payloads[fragment_no] for fragment_no in sorted(payloads)),
                    layout,
                ),
                layout,
            )
        except DecodeError as error:
            errors[record_id] = error.args
    return valid_records, errors


def texts(payload, layout):
    try:
        characters = list(payload.decode())
    except UnicodeDecodeError:
        raise DecodeError("encoding") from None
    if len("".join(characters).encode("utf-16-le")) // 2 < sum(
        field["output_length"] for field in layout
    ):
        raise DecodeError("short")
    sliced = []
    for field in layout:
        text, code_units = "", 0
        while code_units < field["output_length"]:
            text += characters.pop(0)
            code_units += 2 if ord(text[-1]) > 0xFFFF else 1
        if code_units > field["output_length"]:
            raise DecodeError("split", field)
        sliced.append(text.strip(TRIM_CHARS))
    return sliced


def value(text, field):
    type_code = field["type_code"]
    if not text:
        return None
    if type_code in INTEGER_BITS or type_code in DECIMAL_TYPES:
        signed_text = "-" + text[:-1] if text.endswith("-") else text
        if type_code in INTEGER_BITS and re.fullmatch(r"[+-]?[0-9]+", signed_text):
            if (
                -(2 ** (INTEGER_BITS[type_code] - 1))
                <= int(signed_text)
                < 2 ** (INTEGER_BITS[type_code] - 1)
            ):
                return int(signed_text)
        elif type_code in DECIMAL_TYPES and re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", signed_text
        ):
            unscaled = Fraction(Decimal(signed_text)) * 10 ** field["decimals"]
            if (
                unscaled.denominator == 1
                and abs(unscaled) < 10 ** field["field_length"]
            ):
                return Decimal(signed_text)
    elif type_code in DOUBLE_TYPES:
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return float(text)
    elif type_code == "DATS":
        if len(text) == 8:
            try:
                return (
                    date.fromisoformat(text) if re.fullmatch("[0-9]+", text) else None
                )
            except ValueError:
                return None
    elif type_code == "TIMS":
        if re.fullmatch("[0-9]{6}", text):
            return f"{text[:2]}:{text[2:4]}:{text[4:]}"
    else:
        return text.encode() if type_code in BINARY_TYPES else text
    raise DecodeError("value", field)


def typed_values(sliced, layout):
    values = [value(text, field) for text, field in zip(sliced, layout)]
    if values[-2] not in CHANGE_TYPES:
        raise DecodeError("mode")
    return values


def json_values(sliced, layout):
    return [
        (
            value(text or "blank", field)
            if field["type_code"] in JSON_NUMBER_TYPES
            else text
        )
        for text, field in zip(sliced, layout)
    ]


def get_latest_full_load_pointer(fragments, extractor):
    full_load_pointers = [
        fragment["pointer"]
        for fragment in fragments
        if (fragment["extractor"], fragment["extract_mode"]) == (extractor, "F")
    ]
    return max(full_load_pointers, default="")


def build_current_table(fragments, fields, extractor):
    """Replay records from the latest full load onward and return (data values, pointer) for each non-deleted key."""
    start_pointer = get_latest_full_load_pointer(fragments, extractor)
    table = {}
    key_flags = [field["is_key"] for field in layouts(fields)[extractor]]
    for (record_extractor, pointer, _, _), values in decode_records(
        fragments, fields, typed_values
    )[0].items():
        key = tuple(
            field_value for field_value, is_key in zip(values, key_flags) if is_key
        )
        if (
            record_extractor == extractor
            and pointer >= start_pointer
            and None not in key
        ):
            table[key] = None if values[-2] == "D" else (values[:-2], pointer)
    return [row for row in table.values() if row]
