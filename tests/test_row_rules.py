"""Tests for detecting and repairing invalid rows. The corrupted values are synthetic."""

from itertools import islice
from math import nan

from rowmill.operators.row_rules import broken_rows, regenerate_invalid_values
from rowmill.plans.maintenance import mend_broken_rows
from rowmill.queries import audits, repairs
from rowmill.schema import ROW_COLUMNS
from rowmill.sources.inputs import DataFolder
from rowmill.sources.records import from_records
from rowmill.sources.scratch import materialize
from tests.building import at, row, make_rows_df, run, make_runs_df
from tests.comparing import assert_tables_equal, sort_rows, to_sorted_records

RANDOM_COLUMNS = ("randomised", "random_string")
RUNS = [run(2, 1, 4, at()), run(1, 1, 10, at())]
MODIFIED_ROW = row(2, clustered=nan, random_string="A" * 50, padding=None)
UNLOGGED_ROW = row(11, clustered=nan, small_vc="11")


def test_invalid_rows_are_returned_intact_with_invalid_column_names(spark):
    invalid_df = broken_rows(
        make_rows_df(spark, [row(1), MODIFIED_ROW, UNLOGGED_ROW]),
        make_runs_df(spark, RUNS),
    )
    assert to_sorted_records(invalid_df.drop("clustered")) == [
        (2, *MODIFIED_ROW[2:], 10, ["clustered", "padding"]),
        (11, *UNLOGGED_ROW[2:], None, ["small_vc"]),
    ]


def test_large_negative_id_is_validated_without_allocating_padding(spark):
    invalid_df = broken_rows(
        make_rows_df(spark, [row(1, id=-(2**62))]), make_runs_df(spark, RUNS)
    )
    assert to_sorted_records(invalid_df.select("broken_columns")) == [(["small_vc"],)]


def test_regenerates_only_invalid_values_of_logged_rows(spark):
    invalid_df = broken_rows(
        make_rows_df(spark, [MODIFIED_ROW, UNLOGGED_ROW]), make_runs_df(spark, RUNS)
    )
    assert to_sorted_records(
        regenerate_invalid_values(invalid_df).select(*ROW_COLUMNS)
    ) == [row(2, random_string="A" * 50)]


def test_repair_preserves_valid_duplicate_and_unlogged_rows(spark, target):
    unlogged_row = row(2, at(1), padding="")
    target.write(
        make_rows_df(spark, [row(1), row(2), MODIFIED_ROW, MODIFIED_ROW, unlogged_row])
    )
    assert mend_broken_rows(target, make_runs_df(spark, RUNS)).tally.tallied
    repaired_row = row(2, random_string="A" * 50)
    assert to_sorted_records(target.read()) == sort_rows(
        [row(1), row(2), repaired_row, repaired_row, unlogged_row]
    )


def test_audit_rerun_overwrites_quarantine(spark, odd_dir, tmp_path):
    violations = to_sorted_records(audits.row_rule_audit(spark, odd_dir, str(tmp_path)))
    assert violations
    assert (
        to_sorted_records(audits.row_rule_audit(spark, odd_dir, str(tmp_path)))
        == violations
    )


def test_repaired_rows_pass_audit(spark, odd_dir):
    data = DataFolder(spark, odd_dir)
    invalid_df = broken_rows(data.read("loaded_rows"), data.read("load_runs"))
    repaired_df = materialize(
        repairs.regenerate_broken_rows(spark, odd_dir).select(*ROW_COLUMNS)
    )
    assert (
        repaired_df.count() == invalid_df.filter("batch_size IS NOT NULL").count() > 0
    )
    assert broken_rows(repaired_df, data.read("load_runs")).isEmpty()


def test_detects_row_inconsistent_only_with_run_log(spark, either_size):
    wrong_size_row = row(3, batch_size=5, randomised=0.0)
    stored_df = make_rows_df(spark, [row(3), wrong_size_row, row(20, batch_size=5)])
    invalid_df = broken_rows(stored_df, make_runs_df(spark, RUNS))
    assert to_sorted_records(invalid_df) == [(*wrong_size_row, 10, ["clustered"])]


def test_random_values_are_verified_against_generator(spark, either_size, odd, odd_dir):
    runs = sorted(run for run in odd["seeded_runs"] if None not in run)
    expected_mismatches = []
    for stored in odd["seeded_rows"]:
        covering_runs = (
            r for r in runs if r[4] == stored.op_time and 0 <= stored.id - r[1] < r[2]
        )
        for run_id, _, size, *_ in islice(covering_runs, 1):
            generated = row(stored.id, batch_size=size)
            pairs = {
                name: (getattr(stored, name), getattr(generated, name))
                for name in RANDOM_COLUMNS
            }
            mismatched_columns = [
                name for name, (actual, expected) in pairs.items() if actual != expected
            ]
            if mismatched_columns:
                mismatch = (
                    "both" if len(mismatched_columns) == 2 else mismatched_columns[0]
                )
                values = sum(pairs.values(), ())
                expected_mismatches.append(
                    (run_id, stored.id, stored.op_time, mismatch, *values)
                )
    result = audits.verify_random_values(spark, odd_dir)
    assert {record[3] for record in expected_mismatches} == {*RANDOM_COLUMNS, "both"}
    assert_tables_equal(
        result,
        from_records(spark, expected_mismatches, result.schema.toDDL()).toArrow(),
    )
