from pathlib import Path

from hypothesis import settings
from cellwake.plans import archives as jobs
from cellwake.schemas import (
    ARCHIVE_FILES_SCHEMA,
    CELLS_SCHEMA,
    ENTRIES_SCHEMA,
    ENTRY_COLUMNS,
)
from cellwake.sources import archive
from cellwake.sources.cell_store import CellStore
from tests.helpers import CLUSTER_ID, assert_rows, cell, dicts, entry, frame
from tests.models import frames as model

VARINT_EDGE_CASES = [
    0,
    1,
    127,
    128,
    16383,
    16384,
    2**56 - 1,
    2**56,
    2**63 - 1,
    -1,
    -(2**63),
]
CLUSTER_IDS = [
    CLUSTER_ID,
    "00000000-0000-0000-0000-000000000000",
    "ffffffff-ffff-ffff-8000-000000000000",
]


def test_minimal_frame_matches_expected_bytes(spark):
    frames_df = archive.to_frames(
        frame(
            spark, [entry(1, [], "t", "r", write_time=300, clusters=[])], ENTRIES_SCHEMA
        )
    )
    assert_rows(
        frames_df.select("frame"),
        [(bytes.fromhex("11 0a020800 120b 0a0172 120174 1801 20ac02"),)],
    )


def test_frames_match_protobuf_runtime_and_round_trip(spark, folder):
    edge_case_cells = [
        cell("", value=bytes(range(256)) * 70),
        cell("é", row=b"", value=b"", kind="DeleteFamilyVersion"),
    ]
    entries = [
        entry(
            value,
            [cell(ts=value), *edge_case_cells],
            write_time=value,
            clusters=CLUSTER_IDS,
            replay=True,
        )
        for value in VARINT_EDGE_CASES
    ]
    assert_rows(
        archive.to_frames(frame(spark, entries, ENTRIES_SCHEMA)).select("frame"),
        [(model.encode(e),) for e in entries],
    )

    jobs.archive_log(frame(spark, entries, ENTRIES_SCHEMA), folder("an archive"))
    restored_df = jobs.unpack_archive(
        spark, folder("an archive"), folder("out")
    ).entries
    assert dicts(restored_df.select(*ENTRY_COLUMNS).orderBy("seq")) == sorted(
        entries, key=lambda e: e["seq"]
    )


def test_archive_limits_file_size_and_appends_only_new_entries(spark, folder):
    entries = [
        entry(seq, [cell(value=b"v" * 100)], write_time=seq - 12) for seq in range(30)
    ]
    assert (
        jobs.archive_log(
            frame(spark, entries[:20] * 2, ENTRIES_SCHEMA),
            folder("archive"),
            max_file_bytes=500,
        )
        == 20
    )
    assert (
        jobs.archive_log(
            frame(spark, entries[10:], ENTRIES_SCHEMA),
            folder("archive"),
            max_file_bytes=500,
        )
        == 10
    )
    assert (
        jobs.archive_log(frame(spark, entries, ENTRIES_SCHEMA), folder("archive")) == 0
    )

    file_contents = [path.read_bytes() for path in Path(folder("archive")).iterdir()]
    assert max(map(len, file_contents)) <= 500
    assert sorted(
        e["seq"] for data in file_contents for e in model.decode(data)[0]
    ) == list(range(30))


def test_point_in_time_recovery_stops_at_cutoff_and_reports_corrupt_files(
    spark, folder
):
    after_cutoff, at_cutoff = (
        model.encode(entry(time, [cell(ts=900 - time)], write_time=time))
        for time in (501, 500)
    )
    Path(folder("archive")).mkdir()
    # The corrupt trailing bytes are synthetic test data.
    for name, data in {
        "cut": after_cutoff + at_cutoff + after_cutoff[:-1],
        "zeros": bytes(9),
        "whole": after_cutoff,
        "empty": b"",
    }.items():
        Path(folder("archive"), name).write_bytes(data)
    target = CellStore(spark, folder("store"))
    corrupt_files_df = jobs.recover_tables(
        frame(spark, [cell(ts=1)], CELLS_SCHEMA), folder("archive"), 500, target
    )
    assert_rows(corrupt_files_df, [("cut", len(after_cutoff) - 1), ("zeros", 9)])
    assert_rows(target.cells().select("ts"), [(1,), (400,)])
    assert_rows(
        jobs.audit_archive(spark, folder("archive")).drop("unread_bytes"),
        [
            ("cut", 2, 2, 500, 501, True),
            ("zeros", 0, 0, None, None, True),
            ("whole", 1, 1, 501, 501, False),
            ("empty", 0, 0, None, None, False),
        ],
    )


def test_scan_validates_cells_but_returns_only_requested_data(spark):
    early_frame, late_frame = (
        model.encode(entry(time, [cell(), cell()], write_time=time)) for time in (1, 2)
    )
    # The last frame is deliberately corrupted: its column family is not valid UTF-8.
    files_df = frame(
        spark,
        [("file", late_frame + early_frame + early_frame.replace(b"cf", b"\xff\xff"))],
        ARCHIVE_FILES_SCHEMA,
    )
    scanned_df = archive.scan_frames(files_df, with_cells=False, until=1)
    assert_rows(
        scanned_df.select(
            "frame_no", "cell_count", "entry.cells", "frame_md5", "unread_bytes"
        ),
        [(1, 2, None, None, None), (None, None, None, None, len(early_frame))],
    )
