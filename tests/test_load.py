"""Tests for incremental loads and row count reconciliation."""

import re

import pytest
from pyspark import TaskContext

from rowmill import (
    FileTable,
    TableState,
    append_and_tally,
    create_target,
    fill_to_goal,
    run_load,
)
from rowmill.errors import (
    IdOverflowError,
    MissingTableError,
    NoIdsError,
    SchemaMismatchError,
    TableExistsError,
)
from rowmill.operators.state import table_state
from rowmill.queries import loads, storage
from rowmill.schema import ROW_SCHEMA
from rowmill.sources.records import from_records
from rowmill.sources.table import WriteResult
from tests.building import row, make_rows_df
from tests.comparing import to_sorted_records


def test_load_report(spark, odd, odd_dir):
    rows_before = len(odd["loaded_rows"])
    size = 1000 + rows_before // 2
    start_id = max(record.id for record in odd["loaded_rows"]) + 1
    ((*counts, started, finished, elapsed),) = to_sorted_records(
        loads.incremental_load(spark, odd_dir)
    )
    assert counts == [
        rows_before,
        start_id,
        start_id + size,
        size,
        size,
        rows_before + size,
        0,
        True,
    ]
    for timestamp in (started, finished):
        assert re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:(\d\d)\.\1", timestamp)
    assert elapsed > 0
    assert spark.read.parquet(f"{odd_dir}/loaded_rows.parquet").count() == rows_before


def test_ids_begin_at_one_and_continue_across_loads(spark, odd, odd_dir):
    size = 100 + len(odd["loaded_rows"]) // 4
    stored_rows = to_sorted_records(loads.load_from_empty(spark, odd_dir))
    first_op_time = stored_rows[0][-1]
    second_op_time = stored_rows[-1][-1]
    assert first_op_time < second_op_time
    assert stored_rows == [
        *(row(i, first_op_time, size, op_type="first") for i in range(1, size + 1)),
        *(
            row(i, second_op_time, size, op_type="second")
            for i in range(size + 1, 2 * size + 1)
        ),
    ]


def test_load_preserves_existing_rows_and_id_gaps(spark, target):
    existing_rows = [row(2), row(2), row(40)]
    target.write(make_rows_df(spark, existing_rows))
    report = run_load(target, 30, "insert")
    stored_rows = to_sorted_records(target.read())
    assert stored_rows == existing_rows + [
        row(i, stored_rows[-1][-1], 30) for i in range(41, 71)
    ]
    assert len(report.preview_ids) == 20
    assert set(report.preview_ids) <= {record[0] for record in stored_rows}


@pytest.mark.parametrize(("size", "tallied"), [(0, True), (-4, False)])
def test_non_positive_size_writes_no_rows(target, size, tallied):
    create_target(target)
    result = run_load(target, size, "insert").tally
    assert (result.rows_written, result.after, result.tallied) == (
        0,
        TableState(0, None),
        tallied,
    )


def test_concurrent_write_fails_reconciliation_without_raising(
    spark, target, monkeypatch, caplog
):
    create_target(target)
    original_write = target.write

    def simulate_concurrent_write(batch_df):
        original_write(make_rows_df(spark, [row(1), row(2)]))
        return original_write(batch_df)

    monkeypatch.setattr(target, "write", simulate_concurrent_write)
    result = run_load(target, 5, "insert").tally
    assert (result.rows_written, result.delta, result.tallied) == (5, 2, False)
    assert "do not tally, off by +2" in caplog.text


def test_invalid_target_or_schema_raises(spark, target):
    with pytest.raises(MissingTableError):
        run_load(target, 5, "insert")
    assert not target.exists()

    target.write(make_rows_df(spark, [row(1, id=None)]))
    with pytest.raises(NoIdsError):
        run_load(target, 5, "insert")
    with pytest.raises(TableExistsError):
        create_target(target)
    with pytest.raises(SchemaMismatchError):
        append_and_tally(target, make_rows_df(spark, [row(1)]).drop("padding"))
    assert target.read().count() == 1


def test_load_preserves_uppercase_columns_and_32_bit_ids(spark, tmp_path):
    schema = ROW_SCHEMA.replace("bigint", "int").upper()
    table = FileTable(spark, str(tmp_path), "test", "narrow")
    table.write(from_records(spark, [row(2**31 - 4)], schema))
    original_dtypes = table.read().dtypes

    assert run_load(table, 3, "insert").tally.after == TableState(4, 2**31 - 1)
    files = table.read().inputFiles()
    assert {tuple(spark.read.parquet(file).dtypes) for file in files} == {
        tuple(original_dtypes)
    }
    with pytest.raises(IdOverflowError, match="2147483648"):
        run_load(table, 1, "insert")


def test_fill_to_goal_stops_at_exact_row_count(target):
    create_target(target)
    assert [
        result.rows_written for result in fill_to_goal(target, 11, 4, "insert")
    ] == [4, 4, 3]
    assert to_sorted_records(target.read().select("id")) == [(i,) for i in range(1, 12)]
    assert fill_to_goal(target, 11, 4, "insert") == []


def test_fill_to_goal_stops_when_target_does_not_grow(target, monkeypatch):
    create_target(target)
    monkeypatch.setattr(target, "write", lambda batch_df: WriteResult(4))
    assert [result.tallied for result in fill_to_goal(target, 100, 4, "insert")] == [
        False
    ]


@pytest.mark.parametrize(
    "ids",
    [[], [None], [-5, -9], [1, 2, 3], [1, 900], [*range(1, 40), 7], [1, 1, 1, 2, None]],
)
def test_table_state_returns_row_count_and_max_id(spark, ids):
    expected = TableState(
        len(ids), max((i for i in ids if i is not None), default=None)
    )
    assert table_state(from_records(spark, zip(ids), "id bigint")) == expected


def test_target_remains_queryable_in_sql(spark, odd, odd_dir):
    storage.table_state_sql(spark, odd_dir, "my_target")
    assert spark.sql("SELECT count(*) FROM my_target").first()[0] == len(
        odd["loaded_rows"]
    )


def test_task_retry_does_not_affect_rows_or_row_count(spark, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    create_target(target)
    rows = [row(row_id) for row_id in range(1, 41)]
    batch_df = make_rows_df(spark, rows).mapInArrow(fail_first_attempt, ROW_SCHEMA)
    result = append_and_tally(target, batch_df)
    assert (result.rows_written, result.tallied) == (40, True)
    assert to_sorted_records(target.read()) == rows


def test_create_target_with_32_bit_ids(spark, tmp_path):
    table = FileTable(spark, str(tmp_path), "test", "narrow")
    create_target(table, "int")
    assert run_load(table, 3, "insert").tallied
    create_target(table, mode="ignore")
    assert (table.read().dtypes[0], table.read().count()) == (("id", "int"), 3)


def test_prints_reconciliation_and_twenty_preview_ids_by_default(
    spark, odd_dir, capsys
):
    loads.incremental_load(spark, odd_dir)
    assert re.search(
        r"stored ids include( -?\d+){20}\n.*rows tally", capsys.readouterr().err
    )
    loads.append_and_tally(spark, odd_dir)
    assert "rows tally" in capsys.readouterr().err
