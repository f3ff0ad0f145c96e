"""Tests for the output, idempotency and failure safety of repair jobs."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from rowmill import FileTable
from rowmill.errors import IdOverflowError, TallyError, WriteFailedError
from rowmill.operators import repair
from rowmill.plans import maintenance
from rowmill.plans.compaction import compact, month_summary, monthly_table
from rowmill.plans.tally import rewrite_and_reconcile
from rowmill.queries import repairs, storage
from rowmill.schema import ROW_SCHEMA
from rowmill.sources.inputs import DataFolder
from rowmill.sources.records import from_records
from tests.building import at, make_failing_df, row, make_rows_df, run, make_runs_df
from tests.comparing import assert_tables_equal, to_sorted_records

JOBS = [
    (maintenance.resume_stopped_runs, "loaded_rows", ["load_runs"]),
    (maintenance.roll_back_stopped_runs, "loaded_rows", ["load_runs"]),
    (maintenance.mend_broken_rows, "loaded_rows", ["load_runs"]),
    (maintenance.append_new_ids, "loaded_rows", ["sent_rows"]),
    (maintenance.upsert, "loaded_rows", ["sent_rows"]),
    (maintenance.deduplicate, "loaded_rows", []),
    (maintenance.reassign_colliding_ids, "loaded_rows", []),
    (maintenance.assign_missing_ids, "target_rows", []),
    (maintenance.close_id_gaps, "target_rows", []),
]


@pytest.mark.parametrize(
    ("job", "name", "inputs"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_repair_reconciles_and_is_idempotent(spark, odd_dir, job, name, inputs):
    data = DataFolder(spark, odd_dir)
    target = data.working_copy(name)
    input_dfs = [data.read(input_name) for input_name in inputs]
    # Materialize the working copy so the job overwrites the same files it reads.
    target.replace(target.read())

    first_result = job(target, *input_dfs)
    assert first_result.tally.tallied
    assert first_result.changes.count() > 0
    assert spark.read.parquet(target.folder.path).dtypes == data.read(name).dtypes
    repaired_snapshot = target.read().toArrow()
    files = set(target.read().inputFiles())

    second_result = job(target, *input_dfs)
    assert second_result.tally.tallied
    assert second_result.changes.count() == 0
    assert_tables_equal(target.read(), repaired_snapshot)
    assert files <= set(target.read().inputFiles())


@pytest.mark.usefixtures("either_size")
def test_resume_backfills_missing_rows_of_interrupted_runs(spark, odd, odd_dir):
    existing_ids = {record.id for record in odd["loaded_rows"]}
    expected = []
    for run in sorted(odd["load_runs"], key=lambda run: run.run_id):
        if run.finished_text is None and None not in (
            run.start_id,
            run.num_rows,
            run.op_time,
        ):
            missing_ids = sorted(
                set(range(run.start_id, run.start_id + run.num_rows)) - existing_ids
            )
            new_rows = [
                row(row_id, run.op_time, run.num_rows, op_type=run.op_type)
                for row_id in missing_ids
            ]
            expected += [(run.run_id, *record) for record in new_rows]
            existing_ids.update(missing_ids)
    assert to_sorted_records(repairs.resume_stopped_loads(spark, odd_dir)) == expected


def test_reassign_changes_only_colliding_ids_from_later_loads(spark, target):
    later = row(1, at(1), padding="later")
    latest = row(1, at(2))
    target.write(make_rows_df(spark, [row(1), later, later, latest, row(4, at(2))]))
    maintenance.reassign_colliding_ids(target)
    reassigned_rows = [
        later._replace(id=5),
        later._replace(id=5),
        latest._replace(id=6),
    ]
    assert to_sorted_records(target.read()) == [row(1), row(4, at(2)), *reassigned_rows]


@pytest.mark.usefixtures("as_if_large")
def test_repairs_preserve_uppercase_columns_and_32_bit_ids(spark, tmp_path):
    schema = ROW_SCHEMA.replace("bigint", "int").upper()
    table = FileTable(spark, str(tmp_path), "test", "narrow")
    table.write(
        from_records(spark, [row(1), row(1, at(1)), row(2, at(2))] * 20, schema)
    )
    original_dtypes = table.read().dtypes

    stopped_runs_df = make_runs_df(spark, [run(1, 2, 5, at(2), finished_text=None)])
    maintenance.roll_back_stopped_runs(table, stopped_runs_df)
    maintenance.reassign_colliding_ids(table)
    maintenance.deduplicate(table)
    assert table.read().dtypes == original_dtypes
    assert to_sorted_records(table.read()) == [row(1), row(1, at(1), id=2)]

    table.write(from_records(spark, [row(2**31 - 1), row(1, at(3))], schema))
    with pytest.raises(IdOverflowError):
        maintenance.reassign_colliding_ids(table)


def test_deduplicate_keeps_all_rows_with_null_ids(spark, target):
    null_id_row = row(2, id=None)
    target.write(make_rows_df(spark, [row(1), row(1), null_id_row, null_id_row]))
    assert maintenance.deduplicate(target).tally.tallied
    assert to_sorted_records(target.read()) == [row(1), null_id_row, null_id_row]


def test_signed_zeros_compare_equal_and_keep_their_sign(spark):
    incoming_df = make_rows_df(
        spark, [row(row_id, clustered=-0.0) for row_id in (1, 2, 2)]
    )
    new_rows_df = repair.unstored_rows(incoming_df, make_rows_df(spark, [row(1)]))
    assert to_sorted_records(new_rows_df.selectExpr("id", "string(clustered)")) == [
        (2, "-0.0")
    ]


def test_failed_upsert_leaves_target_unchanged(spark, target, monkeypatch):
    target.write(make_rows_df(spark, [row(1), row(2)]))
    original_replace = repair.replace_by_id
    monkeypatch.setattr(
        repair, "replace_by_id", lambda *args: make_failing_df(original_replace(*args))
    )
    updates_df = make_rows_df(spark, [row(2, at(1))]).withColumn("send_id", lit(1))
    with pytest.raises(WriteFailedError):
        maintenance.upsert(target, updates_df)
    assert to_sorted_records(target.read()) == [row(1), row(2)]


def test_rewrite_with_row_count_mismatch_is_not_committed(spark, target):
    target.write(make_rows_df(spark, [row(1), row(2)]))
    with pytest.raises(TallyError, match="1 rows instead of 2"):
        rewrite_and_reconcile(target, target.read().filter("id = 1"))
    assert to_sorted_records(target.read()) == [row(1), row(2)]


@pytest.mark.usefixtures("foreign_zone")
def test_compaction_preserves_rows_and_is_idempotent(spark, odd, odd_dir, tmp_path):
    for _ in range(2):
        summary = to_sorted_records(
            storage.compact_table(spark, odd_dir, str(tmp_path))
        )
    output_dir = tmp_path / "test" / "monthly_rows"
    expected = []
    for month in sorted({f"{record.op_time:%Y-%m}" for record in odd["loaded_rows"]}):
        rows = [
            record
            for record in odd["loaded_rows"]
            if f"{record.op_time:%Y-%m}" == month
        ]
        ids = [record.id for record in rows]
        files = list(output_dir.glob(f"load_month={month}/*.parquet"))
        load_count = len({record.op_time for record in rows})
        expected.append((month, len(rows), load_count, min(ids), max(ids), len(files)))
    assert summary == expected
    original = DataFolder(spark, odd_dir).read("loaded_rows").toArrow()
    assert_tables_equal(
        spark.read.parquet(str(output_dir)).drop("load_month"), original
    )


def test_large_month_partition_is_split_into_evenly_sized_files(spark, tmp_path):
    rows = [row(row_id) for row_id in range(2000)] + [row(1, at(24 * 40))]
    output = monthly_table(spark, str(tmp_path), "test", "rows")
    assert compact(make_rows_df(spark, rows), output, rows_per_file=200).tallied
    assert to_sorted_records(
        month_summary(output).select("load_month", "file_count")
    ) == [
        ("2024-01", 11),
        ("2024-02", 1),
    ]
    assert (
        max(
            Counter(
                to_sorted_records(output.read().select("_metadata.file_path"))
            ).values()
        )
        < 300
    )
