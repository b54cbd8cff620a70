import json
from pathlib import Path

import pytest

from cellwake import cli
from cellwake.queries import replication
from cellwake.queries.tables import read_table
from cellwake.queries.views import current_view
from cellwake.sources.cell_store import CellStore
from cellwake.sources.record_store import RecordStore
from tests.helpers import collect_multiset, read_output_lines, write_text

pytestmark = pytest.mark.usefixtures("spark")


def run(job, **options):
    cli.main(
        [
            job,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def test_every_job_has_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([job, "--help"])
        assert exc_info.value.code == 0 and job in capsys.readouterr().out


def test_load_replicate_and_snapshot(spark, data_dir, folder, capsys):
    Path(folder("sink.json")).write_text(
        json.dumps({"kind": "table", "target": folder("store")})
    )
    families = f"{data_dir}/column_families.parquet"
    run(
        "load-cells",
        store=folder("store"),
        cells=f"{data_dir}/replica_cells.parquet",
        families=families,
    )
    batches = f"{data_dir}/wal_batches.parquet"
    run(
        "replicate",
        batches=batches,
        sink="@" + folder("sink.json"),
        checkpoint=folder("at"),
        families=folder("store"),
    )
    replica = current_view(CellStore(spark, folder("store")).cells())
    assert collect_multiset(replica) == collect_multiset(
        replication.replicate_batches_to_table(spark, data_dir)
    )

    run(
        "create-snapshots",
        source=folder("store"),
        root=folder("root"),
        day="2025-03-21",
        tables='["counters"]',
    )
    assert json.loads(capsys.readouterr().out) == ["counters_250321"]
    run("count-rows", cells=folder("root"), save_result=folder("counts"))
    assert collect_multiset(spark.read.parquet(folder("counts")), "table_name") == {
        ("counters",): 1
    }


def test_layout_path_suffix_selects_extractors(spark, data_dir, folder):
    layouts = f"{data_dir}/extract_fields.parquet#ARTICLE"
    run(
        "load-full-extracts",
        fragments=f"{data_dir}/extract_fragments.parquet",
        layouts=layouts,
        root=folder("root"),
    )
    assert [
        RecordStore(spark, folder("root"), name).exists
        for name in ("ARTICLE", "POSTING")
    ] == [True, False]


def test_word_count_reports_counters(folder, capsys):
    run(
        "word-count",
        folder=write_text(folder("in"), words=["b a, b"]),
        output=folder("out"),
        separator="null",
    )
    assert (
        read_output_lines(folder("out")) == ["a,\t1", "b\t2"]
        and "lines_read" in capsys.readouterr().out
    )


def test_passphrase_is_read_from_environment_variable(
    spark, data_dir, folder, monkeypatch
):
    # Dummy passphrase, used only in this test.
    monkeypatch.setenv("SEALING_PHRASE", "made-up-phrase")
    options = {"schemes": '{"title": "gcm"}', "passphrase": "SEALING_PHRASE"}
    run(
        "encrypt-table",
        rows=f"{data_dir}/goods.parquet",
        output=folder("sealed"),
        **options,
    )
    run("decrypt-table", rows=folder("sealed"), output=folder("opened"), **options)
    decrypted = spark.read.parquet(folder("opened/verdict=accepted")).drop("reason")
    assert collect_multiset(decrypted) == collect_multiset(
        read_table(spark, data_dir, "goods")
    )
