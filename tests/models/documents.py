import base64
import json
from datetime import datetime, timedelta

from tests.models.cells import split_table_name

CELL_TYPES = ("Put", "Delete", "DeleteColumn", "DeleteFamilyVersion", "DeleteFamily")
PARSE_ERRORS = (ValueError, KeyError, TypeError, AttributeError, StopIteration)


def typed(value, expected_type, bits=64):
    if type(value) is not expected_type or (
        expected_type is int and not -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    ):
        raise TypeError(value)
    return value


def validate_optional(value, expected_type, bits=64):
    return None if value is None else typed(value, expected_type, bits)


def message_entry(record):
    """Parse a topic record into a log entry, or return None if it is malformed."""
    try:
        key = json.loads(record["record_key"].decode())
        value = json.loads(record["record_value"].decode())
        namespace, table_name = split_table_name(typed(key["tableName"], str))
        return {
            "namespace": namespace,
            "table_name": table_name,
            "region_name": typed(key["encodedRegionName"], str),
            "seq": typed(key["sequenceId"], int),
            "write_time": typed(key["writeTime"], int),
            "cluster_ids": [
                typed(cluster_id, str) for cluster_id in typed(key["clusterIds"], list)
            ],
            "replay": typed(value["replay"], bool),
            "cells": [
                {
                    "row_key": typed(cell["row"], str).encode(),
                    "family": typed(cell["family"], str),
                    "qualifier": typed(cell["qualifier"], str),
                    "ts": typed(cell["timestamp"], int),
                    "cell_type": CELL_TYPES[CELL_TYPES.index(cell["type"])],
                    "value": base64.b64decode(typed(cell["value"], str), validate=True),
                }
                for cell in typed(value["cells"], list)
            ],
        }
    except PARSE_ERRORS:
        return None


def parse_document_entry(line):
    """Parse a JSON line containing both key and edit into a log entry, or return None if it is malformed."""
    try:
        document = typed(json.loads(line), dict)
        key, value = (json.dumps(document[field]).encode() for field in ("key", "edit"))
    except PARSE_ERRORS:
        return None
    return message_entry({"record_key": key, "record_value": value})


def parse_upsert_cells(line):
    """Return (pos, namespace, table, row_key, family, qualifier, ts, value) for each cell in an upsert."""
    try:
        change = json.loads(line)
        table = split_table_name(typed(change["table"], str))
        ts = typed(change["ts"], int)
        columns = []
        for column in typed(change["columns"], list):
            value = column.get("value")
            columns.append(
                (
                    typed(column["name"], str),
                    str(value) if type(value) is int else validate_optional(value, str),
                )
            )
        row_key = next(value for name, value in columns if name.upper() == "ROW")
        if change["action"] != "INSERTONDUP" or row_key is None:
            return []
    except PARSE_ERRORS:
        return []
    return [
        (pos, *table, row_key, *name.split(".", 1), ts, value)
        for pos, (name, value) in enumerate(columns)
        if "." in name and value is not None
    ]


def members(line, shape):
    """Return (key, id, name, age, is_male, email, birthday) for each member in a JSON line."""
    try:
        document = json.loads(line)
        if shape == "object":
            document = {"": document}
        elif shape == "array":
            document = {
                str(index): member for index, member in enumerate(typed(document, list))
            }
        return [
            (key, *_parse_member(typed(member, dict)))
            for key, member in document.items()
        ]
    except PARSE_ERRORS:
        return []


def _parse_member(member):
    birthday_ms = validate_optional(member.get("birthday"), int)
    return (
        validate_optional(member.get("id"), int),
        validate_optional(member.get("name"), str),
        validate_optional(member.get("age"), int, bits=32),
        validate_optional(member.get("isMale"), bool),
        validate_optional(member.get("email"), str),
        (
            None
            if birthday_ms is None
            else datetime(1970, 1, 1) + timedelta(milliseconds=birthday_ms)
        ),
    )
