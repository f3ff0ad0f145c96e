"""Tests for file-based tables, working copies and scratch storage."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from rowmill import FileTable, WorkingCopy
from rowmill.errors import (
    MissingTableError,
    SettingsError,
    TableExistsError,
    WriteFailedError,
)
from rowmill.schema import ROW_SCHEMA
from rowmill.sources import scratch
from rowmill.sources.inputs import DataFolder
from rowmill.sources.location import Location
from tests.building import make_failing_df, row, make_rows_df
from tests.comparing import assert_tables_equal, to_sorted_records

OLD = [row(1), row(2)]
NEW = [row(2), row(3), row(4)]


@pytest.fixture(params=["table", "working copy"])
def filled(request, spark, target, tmp_path):
    target.write(make_rows_df(spark, OLD))
    if request.param == "table":
        yield target
    else:
        yield WorkingCopy(target.read(), "test", "copy", str(tmp_path))
        assert to_sorted_records(target.read()) == OLD


@pytest.mark.parametrize(
    ("mode", "stored", "written"),
    [("append", OLD + NEW, 3), ("overwrite", NEW, 3), ("ignore", OLD, 0)],
)
def test_save_modes(spark, filled, mode, stored, written):
    result = filled.write(make_rows_df(spark, NEW), mode)
    assert (result.rows_written, result.skipped) == (written, mode == "ignore")
    assert to_sorted_records(filled.read()) == stored


def test_errorifexists_and_unknown_save_modes_raise(spark, filled):
    with pytest.raises(TableExistsError, match=str(filled)):
        filled.write(make_rows_df(spark, NEW), "errorifexists")
    with pytest.raises(ValueError, match="save mode"):
        filled.write(make_rows_df(spark, NEW), "merge")


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_failed_write_raises_and_leaves_table_unchanged(spark, filled, mode):
    with pytest.raises(WriteFailedError, match=f"{filled} failed.*made to fail"):
        filled.write(make_failing_df(make_rows_df(spark, NEW)), mode)
    assert to_sorted_records(filled.read()) == OLD


def test_replace_accepts_rows_derived_from_same_table(filled):
    for threshold, remaining in ((1, OLD[1:]), (2, [])):
        assert filled.replace(filled.read().filter(f"id > {threshold}")) == len(
            remaining
        )
        assert to_sorted_records(filled.read()) == remaining


def test_overwrite_keeps_backup_in_sibling_directory(spark, target, tmp_path):
    target.write(make_rows_df(spark, OLD))
    target.write(make_rows_df(spark, NEW), "overwrite")
    (backup_dir,) = (tmp_path / "test").glob("rows.replaced-*")
    assert to_sorted_records(spark.read.parquet(str(backup_dir))) == OLD
    assert to_sorted_records(spark.read.parquet(str(tmp_path / "test" / "rows"))) == NEW


@pytest.mark.parametrize(("renames_done", "visible"), [(0, OLD), (1, OLD), (2, NEW)])
def test_replace_interrupted_at_any_rename_leaves_table_consistent(
    spark, target, monkeypatch, renames_done, visible
):
    target.write(make_rows_df(spark, OLD))
    original_rename, renames = Location.rename_to, []

    def rename_or_fail(source, destination):
        if len(renames) == renames_done:
            raise OSError("cut off")
        renames.append(original_rename(source, destination))

    with monkeypatch.context() as patch, pytest.raises(
        WriteFailedError, match="cut off"
    ):
        patch.setattr(Location, "rename_to", rename_or_fail)
        target.replace(make_rows_df(spark, NEW))
    assert to_sorted_records(target.read()) == visible

    target.write(make_rows_df(spark, [row(9)]))
    target.replace(target.read().filter("id > 2"))
    assert to_sorted_records(target.read()) == [
        record for record in visible if record.id > 2
    ] + [row(9)]


@pytest.mark.usefixtures("foreign_zone")
@pytest.mark.parametrize("storage_format", ["parquet", "orc", "json", "csv"])
def test_strings_and_timestamps_round_trip_in_every_format(
    spark, tmp_path, storage_format
):
    # Generate random strings from characters that text formats treat specially.
    rng, tokens = random.Random(1), [*",\"\\\n\r\t \0#'a\u2028\x85\x1a", "\r\n", "NULL"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3000)]
    rows = [row(1, random_string=text, op_type=text[::-1]) for text in texts]
    rows += [
        row(2, datetime(year, 3, 10, 2, 30, 0, 1, UTC)) for year in (1901, 2024, 9999)
    ]
    rows += [(None,) * 9]

    table = FileTable(
        spark,
        str(tmp_path),
        "表",
        "é",
        storage_format=storage_format,
        schema=ROW_SCHEMA,
    )
    table.write(make_rows_df(spark, rows))
    assert_tables_equal(table.read(), make_rows_df(spark, rows).toArrow())


def test_uses_session_scoped_file_system_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.made-up.link./tables", tmp_path.as_uri())
    table = FileTable(session, "viewfs://made-up/tables", "test", "rows")
    table.write(make_rows_df(session, OLD))
    assert to_sorted_records(spark.read.parquet(str(tmp_path / "test" / "rows"))) == OLD
    assert to_sorted_records(table.read()) == OLD


def test_missing_table_error_includes_table_name(spark, target, tmp_path):
    with pytest.raises(MissingTableError, match="test.rows"):
        target.read()
    with pytest.raises(MissingTableError, match="load_runs"):
        DataFolder(spark, str(tmp_path)).read("load_runs")


@pytest.mark.parametrize("name", ["", "..", "a/b", "rows.outgoing", "a*"])
def test_rejects_table_names_that_resolve_to_other_directories(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot name"):
        FileTable(spark, str(tmp_path), "test", name)


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = scratch.materialize(spark.range(5)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cleanup_deletes_only_backups_written_by_current_process(spark, tmp_path):
    make_rows_df(spark, OLD).write.parquet(str(tmp_path / "test" / "rows"))
    table = FileTable(spark, str(tmp_path), "test", "rows", keep_replaced=1)
    for row_id in (7, 8, 9, 10):
        table.replace(make_rows_df(spark, [row(row_id)]))
    backup_dirs = sorted((tmp_path / "test").glob("rows.replaced-*"))
    assert [
        to_sorted_records(spark.read.parquet(str(path))) for path in backup_dirs
    ] == [OLD, [row(9)]]
    assert not Location(spark, str(tmp_path)).remove_if_own()


def test_orc_write_rejects_lossy_timestamps_just_before_epoch(spark, tmp_path):
    table = FileTable(spark, str(tmp_path), "test", "rows", storage_format="orc")
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    valid_rows = [
        row(1, epoch - timedelta(microseconds=n))
        for n in (1_500_000, 10**6, 999_001, 0)
    ]
    table.write(make_rows_df(spark, valid_rows))
    for offset_micros in (999_000, 1):
        with pytest.raises(WriteFailedError, match="last second of 1969"):
            table.write(
                make_rows_df(
                    spark, [row(1, epoch - timedelta(microseconds=offset_micros))]
                )
            )
    assert to_sorted_records(table.read()) == valid_rows
