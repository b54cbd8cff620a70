from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cellwake import execution
from cellwake.functions.names import TableName
from cellwake.operators.routing import Scope
from cellwake.operators.row_changes import TableMapping
from cellwake.plans import snapshots as jobs
from cellwake.plans.full_sync import full_sync
from cellwake.schemas import CELLS_SCHEMA, FAMILIES_SCHEMA
from cellwake.sources import files, outputs
from cellwake.sources.cell_store import CellStore
from cellwake.sources.snapshots import SnapshotRoot
from cellwake.sources.stored_table import MicroBatchId, StoredTable
from cellwake.sources.upsert_table import UpsertTable
from tests.helpers import assert_rows, cell, family, frame

DAY = date(2025, 3, 21)


def create_store(spark, path, cells, families=()):
    store = CellStore(spark, path)
    store.define_tables(frame(spark, families, FAMILIES_SCHEMA))
    store.append(frame(spark, cells, CELLS_SCHEMA))
    return store


def select_stored_cells(store):
    return store.cells().selectExpr("concat(namespace, ':', table_name)", "ts")


def test_stored_table_writes_are_atomic_and_idempotent(spark, folder):
    table = StoredTable(spark, folder("table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    for batch_id in (0, 0, 1, 0):
        table.append(
            spark.range(batch_id, batch_id + 1), MicroBatchId("stream", batch_id)
        )
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    with pytest.raises(ValueError, match="don't fit"):
        table.append(spark.range(1).selectExpr("string(id)"))

    before_df = table.read()
    table.replace(before_df.selectExpr("id + 10 AS id"))
    assert_rows(before_df, [(0,), (1,)])
    assert_rows(StoredTable(spark, folder("table")).read(), [(10,), (11,)])
    assert len(table.unused_folders()) == 3 and not set(table.unused_folders()) & set(
        table.folders()
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_compaction_merges_only_small_folders(spark, folder, partition_by):
    table = StoredTable(
        spark, folder("table"), partition_by=partition_by, max_folders=2
    )
    table.append(spark.range(4, 5000).selectExpr("id", "'a:b' AS part"))
    (large_folder,) = table.folders()
    for batch_id in range(4):
        table.append(
            spark.range(batch_id, batch_id + 1).selectExpr("id", "'a:b' AS part"),
            MicroBatchId("s", batch_id),
        )
    assert (
        len(table.folders()) == 2
        and large_folder in table.folders()
        and table.holds(MicroBatchId("s", 3))
    )
    assert_rows(table.read().select("id"), [(i,) for i in range(5000)])


def test_create_json_does_not_overwrite_existing_file(spark, folder):
    files.create_json(spark, folder("state.json"), {"writer": "é"})
    with pytest.raises(FileExistsError):
        files.create_json(spark, folder("state.json"), {"writer": "second"})
    assert files.read_json(spark, folder("state.json")) == {"writer": "é"}


def test_write_overwrites_only_previous_output(spark, folder):
    outputs.write(spark.range(5), folder("out"))
    written_df = outputs.write(spark.range(1), folder("out"))
    with pytest.raises(ValueError, match="input of the job"):
        outputs.write(written_df, folder("out"))
    assert_rows(written_df, [(0,)])
    Path(folder("out"), "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        outputs.write(spark.range(1), folder("out"))


def test_scratch_scope_is_shared_across_threads_and_cleaned_up(spark):
    with execution.scratch_scope(spark):
        (scratch_dir,) = execution.run_concurrently(
            spark, lambda: execution.create_scratch_dir(spark)
        )
        assert scratch_dir.startswith(
            execution.get_checkpoint_dir(spark)
        ) and files.exists(spark, scratch_dir)
    assert not files.exists(spark, scratch_dir)

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(execution.collect_bounded(spark.range(3), "numbers", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 2 numbers"):
        execution.collect_bounded(spark.range(3), "numbers", limit=2)


def test_small_upserts_do_not_rewrite_base_and_tombstones_survive_compaction(
    spark, folder
):
    def build_df(count, version, deleted):
        return spark.range(count).selectExpr(
            "id",
            "sha2(string(id), 256) text",
            f"{version} _version",
            f"{deleted} _deleted",
        )

    table = UpsertTable(spark, folder("table"), ["id"])
    backing_table = StoredTable(spark, folder("table"))
    table.load(build_df(2000, 0, False))
    base_folders = backing_table.folders(["base"])
    table.upsert(build_df(2, 5, True))
    table.upsert(build_df(1, 6, False))
    assert backing_table.folders(["base"]) == base_folders
    assert_rows(
        table.rows().filter("id < 3").select("id", "_version"), [(0, 6), (2, 0)]
    )
    table.upsert(build_df(2000, 1, False))
    assert backing_table.partitions() == ["base"]
    assert_rows(
        table.rows().filter("id < 3").select("id", "_version"), [(0, 6), (2, 1)]
    )


def test_data_column_does_not_collide_with_layer_partitioning(spark, folder):
    table = UpsertTable(spark, folder("table"), ["id"])
    table.load(
        spark.range(1).selectExpr(
            "id", "'top' AS layer", "0 AS _version", "false AS _deleted"
        )
    )
    assert_rows(table.rows(), [(0, "top", 0)])


def test_table_names_support_special_characters(spark, folder):
    names = ["007:1e3", "a b:c/d", "x:50%", "x:*", "x:[{=}]", "x:größe", "x:"]
    store = create_store(spark, folder("store"), [cell(table=name) for name in names])
    assert store.tables() == sorted(map(TableName.parse, names))
    store.drop_tables(["x:*"])
    assert_rows(
        select_stored_cells(store), [(name, 10) for name in names if name != "x:*"]
    )
    with pytest.raises(LookupError):
        store.cells(["x:*"])


def test_table_changes_do_not_rewrite_other_tables_and_listing_reads_no_data(
    spark, folder, monkeypatch
):
    store = create_store(spark, folder("store"), [cell(table=name) for name in "abc"])
    original_files = store.cells(["c"]).inputFiles()
    store.drop_tables(["a"])
    store.replace_tables(
        [TableName.parse("b")], frame(spark, [cell(table="b", ts=11)], CELLS_SCHEMA)
    )
    assert store.cells(["c"]).inputFiles() == original_files
    assert_rows(select_stored_cells(store), [("default:b", 11), ("default:c", 10)])
    monkeypatch.delattr(StoredTable, "read")
    assert [str(table) for table in store.tables()] == ["b", "c"]


def test_export_is_idempotent_and_failed_write_preserves_existing_snapshot(
    spark, folder
):
    store = create_store(
        spark, folder("store"), [cell(table="a b:50%"), cell(table="a b:50%", ts=11)]
    )
    root = SnapshotRoot(spark, folder("root"))
    remote_root = SnapshotRoot(spark, folder("far"))
    jobs.create_snapshots(store, root, DAY)
    jobs.export_snapshots(root, remote_root)
    jobs.export_snapshots(root, remote_root)
    with pytest.raises(PySparkException):
        jobs.create_snapshots(
            store, remote_root, DAY, condition="if(ts = 10, true, raise_error('stop'))"
        )
    assert_rows(
        spark.read.option("recursiveFileLookup", True)
        .parquet(folder("far"))
        .select("ts"),
        [(10,), (11,)],
    )
    assert_rows(remote_root.cells().select("snapshot_name"), [("a b-50%_250321",)] * 2)


def test_snapshots_replace_export_and_restore(spark, folder):
    store = create_store(
        spark,
        folder("store"),
        [cell(), cell(), cell(table="my-table")],
        [family(versions=3)],
    )
    root = SnapshotRoot(spark, folder("root"))
    remote_root = SnapshotRoot(spark, folder("far"))
    assert jobs.create_snapshots(store, root, DAY) == [
        "my-table_250321",
        "shop-fruit_250321",
    ]
    jobs.export_snapshots(root, remote_root)

    peer = create_store(
        spark, folder("peer"), [cell(ts=99, kind="DeleteFamily"), cell(table="own")]
    )
    jobs.restore_snapshots(
        remote_root, peer, {"shop-fruit_250321": None, "my-table_250321": "new:name"}
    )
    assert_rows(
        select_stored_cells(peer),
        [("shop:fruit", 10), ("shop:fruit", 10), ("new:name", 10), ("default:own", 10)],
    )
    assert_rows(peer.families(), [family(versions=3)])

    store.drop_tables(["shop:fruit"], keep_settings=True)
    jobs.export_snapshots(
        root, remote_root, jobs.create_snapshots(store, root, DAY, ["shop:fruit"])
    )
    assert_rows(remote_root.cells().select("snapshot_name"), [("my-table_250321",)])

    remote_root.drop(["my-table_250321"])
    with pytest.raises(LookupError, match="my-table_250321"):
        jobs.restore_snapshots(remote_root, peer, {"my-table_250321": None})
    with pytest.raises(LookupError, match="shop:gone"):
        jobs.create_snapshots(store, root, DAY, ["shop:gone"])


def test_renames_can_swap_and_replace_tables(spark, folder):
    cells = [cell(table=name, ts=ts) for ts, name in enumerate("abcd")]
    store = create_store(
        spark, folder("store"), cells, [family("of_a", "a"), family("of_d", "d")]
    )
    jobs.rename_tables(store, {"a": "b", "b": "a", "c": "d"})
    assert_rows(
        select_stored_cells(store),
        [("default:b", 0), ("default:a", 1), ("default:d", 2)],
    )
    assert_rows(store.families(), [family("of_a", "b")])
    with pytest.raises(ValueError, match="same target"):
        jobs.rename_tables(store, {"a": "x", "b": "x"})


class TestFullSync:
    @pytest.fixture
    def sync(self, spark, folder):
        broken_table_cells = [
            cell(table="shop:broken"),
            cell(table="shop:broken", row=b"s", value=None),
        ]
        source = create_store(
            spark,
            folder("source"),
            [cell(), cell(table="crm:x"), *broken_table_cells],
            [family(table="shop:empty")],
        )
        self.target = create_store(
            spark,
            folder("target"),
            [cell(table=name, ts=1) for name in ("dr:fruit", "dr:broken", "own")],
        )
        roots = SnapshotRoot(spark, folder("near")), SnapshotRoot(spark, folder("far"))
        mapping = TableMapping(namespaces={"shop": "dr"})

        def run_sync(on_error, scope=Scope(["gone"], ["shop"])):
            report_df = full_sync(
                source,
                *roots,
                self.target,
                DAY,
                scope,
                mapping,
                on_error,
                folder("rejects"),
            )
            return report_df.select("target_name", "success", "row_count")

        return run_sync

    def test_stop_table_skips_only_failed_tables(self, sync):
        expected = [
            ("dr:fruit", True, 1),
            ("dr:empty", True, 0),
            ("dr:broken", False, -1),
            ("gone", False, -1),
        ]
        assert_rows(sync("stoptabld"), expected)
        assert_rows(
            select_stored_cells(self.target),
            [("dr:fruit", 10), ("dr:broken", 1), ("default:own", 1)],
        )

    def test_continue_quarantines_invalid_cells(self, spark, folder, sync):
        expected = [
            ("dr:fruit", True, 1),
            ("dr:empty", True, 0),
            ("dr:broken", True, 1),
            ("gone", False, -1),
        ]
        assert_rows(sync("continue"), expected)
        assert_rows(spark.read.parquet(folder("rejects")).select("row_key"), [(b"s",)])

    def test_stop_run_leaves_target_unchanged(self, sync):
        with pytest.raises(LookupError):
            sync("stop_run")
        with pytest.raises(PySparkException, match="broken cell"):
            sync("stop_run", Scope())
        assert_rows(
            select_stored_cells(self.target),
            [("dr:fruit", 1), ("dr:broken", 1), ("default:own", 1)],
        )
