"""Reference implementation of the archive format using the Protocol Buffers runtime."""

import uuid

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError

from tests.models.cells import split_table_name

CELL_TYPE_CODES = {
    "Put": 4,
    "Delete": 8,
    "DeleteFamilyVersion": 10,
    "DeleteColumn": 12,
    "DeleteFamily": 14,
}
CELL_TYPE_NAMES = {code: name for name, code in CELL_TYPE_CODES.items()}

# Fields are listed in field-number order. A "*" prefix on the type marks a repeated field.
PROTO_MESSAGE_FIELDS = {
    "Uuid": "low:uint64 high:uint64",
    "Cell": "row:bytes family:bytes qualifier:bytes ts:int64 kind:int64 value:bytes",
    "Key": "region:bytes table:bytes seq:int64 write_time:int64 clusters:*Uuid",
    "Edit": "replay:bool cells:*Cell",
    "Entry": "edit:Edit key:Key",
}


def _build_entry_class():
    file_proto = descriptor_pb2.FileDescriptorProto(name="archive.proto")
    field_proto_cls = descriptor_pb2.FieldDescriptorProto
    for message_name, fields in PROTO_MESSAGE_FIELDS.items():
        message = file_proto.message_type.add(name=message_name)
        for number, (name, field_type) in enumerate(
            (field.split(":") for field in fields.split()), 1
        ):
            label = (
                field_proto_cls.LABEL_REPEATED
                if field_type.startswith("*")
                else field_proto_cls.LABEL_REQUIRED
            )
            field = message.field.add(name=name, number=number, label=label)
            if field_type.lstrip("*") in PROTO_MESSAGE_FIELDS:
                field.type, field.type_name = (
                    field_proto_cls.TYPE_MESSAGE,
                    field_type.lstrip("*"),
                )
            else:
                field.type = getattr(field_proto_cls, f"TYPE_{field_type.upper()}")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Entry"))


Entry = _build_entry_class()


def encode(entry):
    table = (
        entry["table_name"]
        if entry["namespace"] == "default"
        else f"{entry['namespace']}:{entry['table_name']}"
    )
    message = Entry()
    message.edit.replay = entry["replay"]
    for cell in entry["cells"]:
        message.edit.cells.add(
            row=cell["row_key"],
            family=cell["family"].encode(),
            qualifier=cell["qualifier"].encode(),
            ts=cell["ts"],
            kind=CELL_TYPE_CODES[cell["cell_type"]],
            value=cell["value"],
        )
    message.key.region, message.key.table = (
        entry["region_name"].encode(),
        table.encode(),
    )
    message.key.seq, message.key.write_time = entry["seq"], entry["write_time"]
    for cluster_id in entry["cluster_ids"]:
        high, low = divmod(uuid.UUID(cluster_id).int, 2**64)
        message.key.clusters.add(low=low, high=high)
    body = message.SerializeToString()
    prefix, length = b"", len(body)
    while length > 127:
        prefix = prefix + bytes([length % 128 + 128])
        length = length // 128
    return prefix + bytes([length]) + body


def decode(data):
    """Decode a file up to the first corrupt frame and return the entries and the number of unread bytes."""
    entries = []
    while data:
        prefix_length = next(
            (index + 1 for index, byte in enumerate(data[:10]) if byte < 128),
            len(data) + 1,
        )
        frame_end = prefix_length + sum(
            (byte % 128) * 128**index
            for index, byte in enumerate(data[: min(prefix_length, 10)])
        )
        try:
            message = Entry.FromString(data[prefix_length:frame_end])
            if frame_end > len(data) or not message.IsInitialized():
                break
            entries.append(_entry_to_dict(message))
        except (DecodeError, KeyError, UnicodeDecodeError):
            break
        data = data[frame_end:]
    return entries, len(data)


def _entry_to_dict(message):
    namespace, table_name = split_table_name(message.key.table.decode())
    return {
        "namespace": namespace,
        "table_name": table_name,
        "region_name": message.key.region.decode(),
        "seq": message.key.seq,
        "write_time": message.key.write_time,
        "cluster_ids": [
            str(uuid.UUID(int=cluster.high * 2**64 + cluster.low))
            for cluster in message.key.clusters
        ],
        "replay": message.edit.replay,
        "cells": [
            {
                "row_key": cell.row,
                "family": cell.family.decode(),
                "qualifier": cell.qualifier.decode(),
                "ts": cell.ts,
                "cell_type": CELL_TYPE_NAMES[cell.kind],
                "value": cell.value,
            }
            for cell in message.edit.cells
        ],
    }
