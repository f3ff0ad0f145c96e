"""Tests for the CLI and its settings files."""

from pathlib import Path

import pytest

from rowmill import CatalogTable, FileTable, TableState, WarehouseTable, table_state
from rowmill.cli import main
from rowmill.errors import SettingsError
from rowmill.queries import get_all_queries
from rowmill.settings import Settings, TargetSettings
from tests import odd_tables
from tests.building import at, row, stopped_while_writing

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
TARGET_TOML = '[target]\ndataset = "test"\ntable = "rows"\n'


@pytest.fixture
def rowmill(request, spark, tmp_path, capsys):
    """Provide a CLI runner that uses an isolated target and returns the exit code and output."""
    path = tmp_path / "job.toml"
    storage_format = getattr(request, "param", "parquet")
    path.write_text(
        f'{TARGET_TOML}root = "{tmp_path}"\nformat = "{storage_format}"\n[load]\nrows = 4\n'
    )

    def run_command(command: str, *options: str) -> tuple[int, str]:
        return main([command, str(path), *options]), "".join(capsys.readouterr())

    return run_command


@pytest.mark.parametrize("rowmill", ["parquet", "csv"], indirect=True)
def test_create_and_load_target(rowmill):
    assert rowmill("load") == (1, "error: table test.rows does not exist\n")
    assert rowmill("create") == (0, "created test.rows\n")

    exit_code, output = rowmill("load")
    assert exit_code == 0
    assert output.endswith(
        "include 1 2 3 4\n0 rows before, 4 written, 4 after: rows tally\n"
    )

    assert rowmill("load", "--goal", "10")[1].count("rows tally") == 2
    for rows_written in (2, 0):
        assert (
            f" {rows_written} written"
            in rowmill("load", "--token", "night", "--rows", "2")[1]
        )
    assert "16 after" in rowmill("load", "--dry-run", "--token", "trial")[1]
    assert rowmill("load", "--rows", "-1")[0] == 3
    assert rowmill("load", "--rows", "0", "--goal", "99")[0] == 1
    assert rowmill("state") == (0, "test.rows: 12 rows, highest id 12, next id 13\n")


def test_ingest_and_repair_commands(rowmill, tmp_path):
    # Synthetic batch file with one duplicate line and one malformed line.
    (tmp_path / "batch.csv").write_text("1,0,0,0,a,b,c\n1,0,0,0,a,b,c\nbroken\n")
    rowmill("create")
    for _ in range(2):
        assert (
            "2 stored, 1 quarantined"
            in rowmill("ingest", str(tmp_path / "batch.csv"))[1]
        )
    assert rowmill("reassign")[0] == rowmill("dedupe")[0] == rowmill("mend")[0] == 0
    assert "2 rows, highest id 2" in rowmill("state")[1]


def test_merge_inserts_new_ids_or_upserts(spark, rowmill, tmp_path):
    rowmill("create")
    sent_rows = [
        (1, *row(7, at(1), op_type="first"), None),
        (2, *row(7, at(2), op_type="later"), None),
    ]
    odd_tables.write_file(tmp_path, "sent_rows", sent_rows)
    for options, expected_op_type in ((["--new-ids-only"], "first"), ([], "later")):
        assert rowmill("merge", str(tmp_path), *options)[0] == 0
        stored_rows = spark.read.parquet(str(tmp_path / "test" / "rows")).collect()
        assert [record.op_type for record in stored_rows] == [expected_op_type]


@pytest.mark.parametrize(("remedy", "rows_left"), [("resume", 4), ("rollback", 0)])
def test_interrupted_load_fails_audit_until_resumed_or_rolled_back(
    rowmill, remedy, rows_left
):
    rowmill("create")
    with stopped_while_writing("test.rows", "id > 2"):
        rowmill("load")
    exit_code, output = rowmill("audit")
    assert exit_code == 3
    assert "stopped_runs    1 found, affecting 4 rows" in output

    assert f"{rows_left} after: rows tally" in rowmill(remedy)[1]
    assert rowmill("audit")[0] == 0


def test_list_and_run_queries(spark, sample_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    assert (
        main(["query", "preview_ids", sample_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


def test_work_dir_persists_target_across_queries(spark, empty_dir, tmp_path):
    options = (empty_dir, "--work-dir", str(tmp_path))
    assert [main(["query", "incremental_load", *options]) for _ in range(2)] == [0, 0]
    stored_df = spark.read.parquet(str(tmp_path / "test" / "loaded_rows"))
    assert table_state(stored_df) == TableState(2500, 2500)
    assert main(["query", "preview_ids", *options]) == 1


def test_settings_open_each_target_kind(spark):
    assert isinstance(
        Settings.from_file(EXAMPLES_DIR / "files.toml").target.open(spark), FileTable
    )
    assert isinstance(
        TargetSettings("test", "rows", "catalog").open(spark), CatalogTable
    )
    assert Settings.from_file(EXAMPLES_DIR / "catalog.toml").target.kind == "catalog"


def test_yaml_settings(spark):
    pytest.importorskip("yaml")
    settings = Settings.from_file(EXAMPLES_DIR / "warehouse.yaml")
    table = settings.target.open(spark)
    assert isinstance(table, WarehouseTable)
    assert (str(table), settings.load.rows) == (
        "example-project.test.synthetic_rows",
        1_000_000,
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "dataset"),
        ("[target", "job.toml"),
        (TARGET_TOML, "needs target.root"),
        (f'{TARGET_TOML}kind = "tape"', "target.kind"),
        (f'{TARGET_TOML}kind = "warehouse"\nproject = "p"', "staging_bucket"),
        (f'{TARGET_TOML}root = "r"\nrot = "r"', "rot"),
        (f'{TARGET_TOML}root = "r"\n[lode]', "unknown section lode"),
        (f'{TARGET_TOML}root = "r"\n[load]\nrows = "5"', "whole number"),
        (f'{TARGET_TOML}root = "r"\n[load]\nrandomness = "dice"', "randomness"),
    ],
)
def test_invalid_settings_raise_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "job.toml").write_text(text)
    with pytest.raises(SettingsError, match=complaint):
        Settings.from_file(tmp_path / "job.toml")


def test_verify_detects_modified_random_values_with_32_bit_ids(
    spark, rowmill, tmp_path
):
    rowmill("create", "--id-type", "int")
    rowmill("load")
    assert rowmill("verify")[0] == 0

    target = FileTable(spark, str(tmp_path), "test", "rows")
    assert target.read().dtypes[0] == ("id", "int")
    target.replace(target.read().replace(row(2, batch_size=4).random_string, "a" * 50))
    assert rowmill("audit")[0] == 0
    assert rowmill("verify") == (
        3,
        "1 rows have other random values than their load drew\n",
    )


def test_outdated_lists_backups_beyond_retention_count(spark, rowmill, tmp_path):
    assert rowmill("outdated") == (0, "")
    rowmill("create")
    target = FileTable(spark, str(tmp_path), "test", "rows")
    for _ in range(2):
        target.replace(target.read())
    older, latest = sorted(tmp_path.glob("test/rows.replaced-*"))
    assert rowmill("outdated") == (0, f"{older}\n")
    assert rowmill("outdated", "--keep", "0") == (0, f"{latest}\n{older}\n")
