"""Test queries that have no SQL equivalent against Python reference models or their documented invariants."""

import hashlib
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from cellwake.operators.sealing import decrypt_columns
from cellwake.queries import (
    archives,
    changelog,
    columns,
    estimates,
    extracts,
    replication,
    topics,
    wide_tables,
)
from cellwake.queries.tables import MARCH_21_MILLIS, MARCH_26_MILLIS
from tests.helpers import assert_rows, collect_multiset, dicts
from tests.models import aes, cells, documents, frames, merge
from tests.models import extracts as extract_model
from tests.models.cells import to_hex


def distinct(rows, *key_columns):
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def position(record):
    return record["topic"], record["partition_no"], record["offset_no"]


def entry_to_tuple(entry):
    names = ("namespace", "table_name", "region_name", "seq", "write_time", "replay")
    return (*(entry[name] for name in names), ",".join(entry["cluster_ids"]))


def cell_to_tuple(cell):
    return (
        to_hex(cell["row_key"]),
        cell["family"],
        cell["qualifier"],
        cell["ts"],
        cell["cell_type"],
        to_hex(cell["value"]),
    )


@pytest.fixture(scope="module")
def landed(table_rows):
    rows = table_rows("landed_lines")
    return lambda name: [
        (row["file_name"], row["line_no"], row["line"])
        for row in rows
        if row["folder"] == name
    ]


@pytest.fixture(scope="module")
def log(table_rows):
    return distinct(table_rows("wal_entries"), "region_name", "seq")


@pytest.fixture(scope="module")
def records(table_rows):
    return distinct(table_rows("topic_records"), "topic", "partition_no", "offset_no")


class TestMessages:
    @staticmethod
    def decoded_view(entry):
        if entry is None:
            return False, *[None] * 8
        return (
            True,
            *entry_to_tuple(entry),
            ";".join(
                "/".join(map(str, cell_to_tuple(cell))) for cell in entry["cells"]
            ),
        )

    def test_decode_entries_json(self, spark, data_dir, records):
        expected = [
            (*position(record), *self.decoded_view(documents.message_entry(record)))
            for record in records
        ]
        assert_rows(changelog.decode_entries_json(spark, data_dir), expected)

    def test_import_entry_documents(self, spark, data_dir, table_rows):
        expected = [
            (
                row["file_name"],
                row["line_no"],
                *self.decoded_view(documents.parse_document_entry(row["line"])),
            )
            for row in table_rows("entry_documents")
        ]
        assert_rows(changelog.import_entry_documents(spark, data_dir), expected)

    def test_consume_topics_to_replica(self, spark, data_dir, table_rows, records):
        received_cells = cells.flatten_cells(
            filter(None, map(documents.message_entry, records))
        )
        expected = cells.build_current_view(
            table_rows("replica_cells") + received_cells
        )
        assert_rows(replication.consume_topics_to_replica(spark, data_dir), expected)

    def test_changes_to_cells(self, spark, data_dir, landed):
        expected = [
            (file, line_no, *cell)
            for file, line_no, line in landed("upserts")
            for cell in documents.parse_upsert_cells(line)
        ]
        assert_rows(changelog.changes_to_cells(spark, data_dir), expected)

    def test_import_json(self, spark, data_dir, landed):
        expected = [
            (f"json_{shape}s", file, line_no, *member)
            for shape in ("object", "array", "map")
            for file, line_no, line in landed(f"json_{shape}s")
            for member in documents.members(line, shape)
        ]
        assert_rows(columns.import_json(spark, data_dir), expected)

    def test_topic_write(self, spark, data_dir, records):
        def md5(data):
            return None if data is None else hashlib.md5(data).hexdigest()

        written_rows = sorted(
            dicts(topics.topic_write(spark, data_dir)),
            key=lambda row: row["target_offset"],
        )
        published = [
            (*position(row), row["target_topic"], row["key_md5"], row["value_md5"])
            for row in written_rows
        ]
        assert Counter(published) == Counter(
            (
                *position(row),
                "mirror_" + row["topic"],
                md5(row["record_key"]),
                md5(row["record_value"]),
            )
            for row in records
        )
        next_offset = Counter()
        last_source_offset = {}
        partition_by_key = {}
        for row in written_rows:
            partition = row["target_partition"]
            assert (
                0 <= partition < 8
                and row["target_offset"] == next_offset[row["topic"], partition]
            )
            next_offset[row["topic"], partition] += 1
            assert row["offset_no"] > last_source_offset.get(
                (row["topic"], partition, row["partition_no"]), -1
            )
            last_source_offset[row["topic"], partition, row["partition_no"]] = row[
                "offset_no"
            ]
            if row["key_md5"]:
                assert (
                    partition_by_key.setdefault(
                        (row["topic"], row["key_md5"]), partition
                    )
                    == partition
                )


class TestArchives:
    @pytest.fixture
    def archived(self, table_rows):
        return {
            row["file_name"]: frames.decode(row["file_bytes"])
            for row in table_rows("wal_archives")
        }

    def test_archive_entries(self, spark, data_dir, log):
        encoded = {
            (entry["region_name"], entry["seq"]): frames.encode(entry) for entry in log
        }
        expected = [
            (*key, len(frame), hashlib.md5(frame).hexdigest())
            for key, frame in encoded.items()
        ]
        assert_rows(
            archives.archive_entries(spark, data_dir).drop("file_name"), expected
        )

    def test_stream_rolling_archive(self, spark, data_dir, log):
        retained_df = archives.stream_rolling_archive(spark, data_dir)
        expected = [
            (entry["region_name"], entry["seq"], len(entry["cells"]), 0)
            for entry in log
        ]
        assert_rows(
            retained_df.select("region_name", "seq", "cell_count", "evicted_entries"),
            expected,
        )

    def test_read_entry_archive(self, spark, data_dir, archived):
        expected = [
            (name, frame_no, pos, *entry_to_tuple(entry), *cell_to_tuple(cell))
            for name, (entries, _) in archived.items()
            for frame_no, entry in enumerate(entries)
            for pos, cell in enumerate(entry["cells"])
        ]
        assert_rows(archives.read_entry_archive(spark, data_dir), expected)

    def test_archive_file_totals(self, spark, data_dir, archived):
        expected = []
        for name, (entries, unread_bytes) in archived.items():
            write_times = [entry["write_time"] for entry in entries]
            time_range = min(write_times, default=None), max(write_times, default=None)
            expected.append(
                (
                    name,
                    len(entries),
                    len(cells.flatten_cells(entries)),
                    *time_range,
                    unread_bytes,
                    unread_bytes > 0,
                )
            )
        assert_rows(archives.archive_file_totals(spark, data_dir), expected)

    def test_recover_to_point_in_time(self, spark, data_dir, table_rows, archived):
        replayed = [
            entry
            for entries, _ in archived.values()
            for entry in entries
            if entry["write_time"] <= MARCH_26_MILLIS
        ]
        expected = cells.build_current_view(
            table_rows("source_cells") + cells.flatten_cells(replayed)
        )
        assert_rows(archives.recover_to_point_in_time(spark, data_dir), expected)


class TestExtracts:
    @pytest.fixture(autouse=True)
    def decode(self, table_rows):
        self.fragments, self.fields = table_rows("extract_fragments"), table_rows(
            "extract_fields"
        )
        self.layouts = extract_model.layouts(self.fields)
        self.sound, self.faulty = extract_model.decode_records(
            self.fragments, self.fields, extract_model.typed_values
        )

    @staticmethod
    def shown(values):
        return [
            to_hex(value) if isinstance(value, bytes) else value for value in values
        ]

    def row_per_field(self, valid_records, *column_types):
        return [
            (
                *record,
                field["field_name"],
                *self.shown(
                    value if type(value) in allowed_types else None
                    for allowed_types in column_types
                ),
            )
            for record, values in valid_records.items()
            for field, value in zip(self.layouts[record[0]], values)
        ]

    def test_decode_fixed_width(self, spark, data_dir):
        expected = self.row_per_field(
            self.sound, [int], [Decimal], [float], [date], [bytes], [str]
        )
        assert_rows(extracts.decode_fixed_width(spark, data_dir), expected)

    def test_extract_to_json(self, spark, data_dir):
        valid_records, _ = extract_model.decode_records(
            self.fragments, self.fields, extract_model.json_values
        )
        assert_rows(
            extracts.extract_to_json(spark, data_dir),
            self.row_per_field(valid_records, [str], [int, Decimal], [float]),
        )

    def test_validate_extract_records(self, spark, data_dir):
        expected = [(*record, *error) for record, error in self.faulty.items()]
        assert_rows(extracts.validate_extract_records(spark, data_dir), expected)

    def test_load_full_extract(self, spark, data_dir):
        latest_load = "POSTING", extract_model.get_latest_full_load_pointer(
            self.fragments, "POSTING"
        )
        expected = [
            (*record[2:], *self.shown(values[:-2]))
            for record, values in self.sound.items()
            if record[:2] == latest_load
        ]
        assert_rows(extracts.load_full_extract(spark, data_dir), expected)

    def test_reload_extract_packages(self, spark, data_dir):
        key_columns = ("extractor", "pointer", "package_no", "fragment_no")
        fragment_counts = Counter(
            tuple(fragment[name] for name in key_columns) for fragment in self.fragments
        )
        refetched = {
            fragment[:3] for fragment, count in fragment_counts.items() if count > 1
        }
        stored, rejected = (
            Counter(record[:3] for record in records)
            for records in (self.sound, self.faulty)
        )
        expected = [
            (*package, package in refetched, stored[package], rejected[package])
            for package in stored | rejected
        ]
        assert_rows(extracts.reload_extract_packages(spark, data_dir), expected)

    def test_extract_to_changes(self, spark, data_dir):
        expected = []
        for record, values in self.sound.items():
            if record[0] == "POSTING":
                image = self.shown(values[:-2])
                null_image = [None] * 14
                placeholder = [*image[:3], "", None, None, 0, 0, "", 0, 0, None, "", ""]
                images = {
                    "C": null_image + image,
                    "U": placeholder + image,
                    "D": image + null_image,
                }[values[-2]]
                expected.append(
                    (
                        *record[1:],
                        extract_model.CHANGE_TYPES[values[-2]],
                        "TENANT,DOC_NO,LINE_NO",
                        *images,
                    )
                )
        assert_rows(extracts.extract_to_changes(spark, data_dir), expected)

    def test_merge_extract_deltas(self, spark, data_dir):
        table = extract_model.build_current_table(
            self.fragments, self.fields, "POSTING"
        )
        assert_rows(
            extracts.merge_extract_deltas(spark, data_dir),
            [self.shown(values) for values, _ in table],
        )

    def test_replicate_extract_by_rule(self, spark, data_dir):
        start_pointer = extract_model.get_latest_full_load_pointer(
            self.fragments, "POSTING"
        )
        table = {}
        for record, values in sorted(self.sound.items()):
            key = tuple(values[:3])
            booked_on = values[4]
            mode = values[-2]
            if record[0] != "POSTING" or record[1] < start_pointer or None in key:
                continue
            if mode == "D":
                table.pop(key, None)
            elif (
                mode == "U"
                or key not in table
                or (booked_on and table[key][4] and booked_on > table[key][4])
            ):
                table[key] = (*values[:11], *values[12:-2], *record[1:])
        assert_rows(extracts.replicate_extract_by_rule(spark, data_dir), table.values())

    def test_audit_extract_by_rule(self, spark, data_dir):
        deltas = {
            (row["extractor"], row["pointer"])
            for row in self.fragments
            if row["extract_mode"] == "D"
        }
        expected = [
            (
                *record[1:],
                values[-2].replace("C", "I"),
                date(2025, 4, 1),
                "00:00:00",
                *values[:-2],
            )
            for record, values in self.sound.items()
            if record[0] == "ARTICLE" and record[:2] in deltas
        ]
        audit_df = extracts.audit_extract_by_rule(spark, data_dir)
        assert_rows(audit_df.drop("audit_id"), expected)
        assert_rows(
            audit_df.select("audit_id"), [(i + 1,) for i in range(len(expected))]
        )

    def test_stream_extract_to_table(self, spark, data_dir):
        table = extract_model.build_current_table(
            self.fragments, self.fields, "ARTICLE"
        )
        assert_rows(
            extracts.stream_extract_to_table(spark, data_dir),
            [(*values, pointer) for values, pointer in table],
        )

    def test_check_extract_deltas(self, spark, data_dir):
        start_pointers = {
            name: extract_model.get_latest_full_load_pointer(self.fragments, name)
            for name in self.layouts
        }
        conflicts = {
            ("C", True): "insert_present",
            ("U", False): "update_absent",
            ("D", False): "delete_absent",
        }
        key_exists, expected = defaultdict(bool), []
        for record, values in self.sound.items():
            key = record[0], *(
                value
                for value, field in zip(values, self.layouts[record[0]])
                if field["is_key"]
            )
            if record[1] >= start_pointers[record[0]] and None not in key:
                if (values[-2], key_exists[key]) in conflicts:
                    expected.append((*record, conflicts[values[-2], key_exists[key]]))
                key_exists[key] = values[-2] != "D"
        assert expected
        assert_rows(extracts.check_extract_deltas(spark, data_dir), expected)

    def test_stream_delta_extract(self, spark, data_dir):
        deltas = {
            (row["extractor"], row["pointer"])
            for row in self.fragments
            if row["extract_mode"] == "D"
        }
        expected = []
        for record, values in self.sound.items():
            keys = [
                value
                for value, field in zip(values, self.layouts[record[0]])
                if field["is_key"]
            ]
            key_text = "|".join("" if key is None else str(key) for key in keys)
            if record[:2] in deltas:
                expected.append(
                    (*record, extract_model.CHANGE_TYPES[values[-2]], key_text)
                )
        assert_rows(extracts.stream_delta_extract(spark, data_dir), expected)


class TestSealing:
    @pytest.fixture
    def opened(self, landed):
        return {
            (file, line_no): aes.decrypt_line(line, columns.SAMPLE_PASSPHRASE)
            for file, line_no, line in landed("sealed")
        }

    def test_decrypt_columns(self, spark, data_dir, opened):
        assert_rows(
            columns.decrypt_columns(spark, data_dir),
            [(*line, *result) for line, result in opened.items()],
        )

    def test_encrypt_columns(self, spark, data_dir, table_rows):
        encrypted = {
            row["goods_id"]: row
            for row in dicts(columns.encrypt_columns(spark, data_dir))
        }
        goods = table_rows("goods")
        assert len({row["title_sealed"][:10] for row in encrypted.values()}) == len(
            goods
        )
        for row in goods:
            for name, scheme, block_size in (
                ("title", "md5", 16),
                ("contact", "sha256", 32),
            ):
                envelope = encrypted[row["goods_id"]][f"{name}_sealed"]
                length = encrypted[row["goods_id"]][f"{name}_chars"]
                if row[name] is None:
                    assert envelope is None and length is None
                    continue
                assert aes.decrypt_line(
                    f"id,{scheme},{envelope}", columns.SAMPLE_PASSPHRASE
                )[1:] == ("ok", row[name])
                num_blocks = 1 + max(2, math.ceil(len(row[name].encode()) / block_size))
                assert (
                    length
                    == len(envelope)
                    == 4 * math.ceil((8 + block_size * num_blocks) / 3)
                )

    def test_rotate_sealed_values(self, spark, data_dir, opened):
        rotated_df = columns.rotate_sealed_values(spark, data_dir)
        expected = [
            (
                *line,
                outcome,
                text,
                None if text is None else hashlib.sha256(text.encode()).hexdigest(),
                None,
            )
            for line, (_, outcome, text) in opened.items()
        ]
        assert_rows(
            decrypt_columns(
                rotated_df, {"new_envelope": "gcm"}, columns.NEXT_SAMPLE_PASSPHRASE
            ),
            expected,
        )
        assert (
            max(
                collect_multiset(
                    rotated_df.filter("outcome = 'ok'"), "left(new_envelope, 16)"
                ).values()
            )
            == 1
        )


class TestEstimates:
    def test_approx_changed_rows(self, spark, data_dir, log):
        changed_keys = defaultdict(set)
        for entry in log:
            day = date.fromordinal(
                date(1970, 1, 1).toordinal() + entry["write_time"] // 86_400_000
            )
            for cell in entry["cells"]:
                for period in (day.isoformat(), "all"):
                    changed_keys[entry["namespace"], entry["table_name"], period].add(
                        cell["row_key"]
                    )
        estimated = {
            row[:3]: row[3]
            for row in collect_multiset(estimates.approx_changed_rows(spark, data_dir))
        }
        assert estimated.keys() == changed_keys.keys()
        assert all(
            abs(estimated[key] - len(rows)) <= max(2, 0.05 * len(rows))
            for key, rows in changed_keys.items()
        )

    def test_approx_hot_rows(self, spark, data_dir, log):
        writes = [
            (entry["region_name"], to_hex(cell["row_key"]))
            for entry in log
            for cell in entry["cells"]
        ]
        writes_per_row = Counter(writes)
        writes_per_region = Counter(region for region, _ in writes)
        actual = {
            row[:2]: row[2:]
            for row in collect_multiset(estimates.approx_hot_rows(spark, data_dir))
        }
        assert {
            key
            for key, count in writes_per_row.items()
            if 50 * count >= writes_per_region[key[0]]
        } <= actual.keys()
        for key, (region_cells, row_cells) in actual.items():
            assert (
                region_cells == writes_per_region[key[0]] <= 100 * writes_per_row[key]
            )
            assert abs(row_cells - writes_per_row[key]) <= 0.01 * region_cells

    def test_approx_replication_lag(self, spark, data_dir, records):
        lags_by_topic = defaultdict(list)
        for record in records:
            if record["append_time"] is not None and (
                entry := documents.message_entry(record)
            ):
                lags_by_topic[record["topic"]].append(
                    record["append_time"] - entry["write_time"]
                )
        actual = collect_multiset(estimates.approx_replication_lag(spark, data_dir))
        assert {row[:3] for row in actual} == {
            (topic, len(lags), max(lags)) for topic, lags in lags_by_topic.items()
        }
        for topic, count, _, *percentiles in actual:
            sorted_lags = sorted(lags_by_topic[topic])
            tolerance = 0.005 * count + 1
            for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
                assert lag in sorted_lags
                assert (
                    bisect_left(sorted_lags, lag) + 1 - tolerance
                    <= quantile * count
                    <= bisect_right(sorted_lags, lag) + tolerance
                )

    def test_approx_split_keys(self, spark, data_dir, table_rows):
        keys_by_table = defaultdict(set)
        for cell in table_rows("source_cells"):
            keys_by_table[cell["namespace"], cell["table_name"]].add(cell["row_key"])
        expected = [
            (*table, split, to_hex(sorted(row_keys)[len(row_keys) * split // 11]))
            for table, row_keys in keys_by_table.items()
            for split in range(1, 11)
        ]
        assert_rows(estimates.approx_split_keys(spark, data_dir), expected)


def test_rows_to_cells(spark, data_dir, table_rows):
    expected = [
        (
            str(row["goods_id"]),
            "priv" if name == "contact" else "cf",
            name,
            MARCH_21_MILLIS,
            "Put",
            cells.to_cell_text(value),
        )
        for row in table_rows("goods")
        for name, value in row.items()
        if name != "goods_id" and value is not None
    ]
    assert_rows(wide_tables.rows_to_cells(spark, data_dir), expected)
