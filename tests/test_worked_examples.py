"""Test queries on small inputs against hand-computed results, not a reference implementation."""

import hashlib
import string
from datetime import date
from math import inf, nan, sqrt

import pytest

from rowmill.functions.clock import format_timestamp
from rowmill.operators.reconcile import infer_unlogged_batches, unlogged_ranges
from rowmill.queries import get_all_queries
from rowmill.sources.inputs import DataFolder
from tests import odd_tables
from tests.building import Request, at, row, run
from tests.comparing import to_sorted_records

CATALOG = [(number, "test", f"t{number}", None) for number in (1, 2, 3)]
TARGET_ROWS = [
    (1, *row(1)),
    (1, *row(4)),
    (1, *row(4)),
    (3, *row(1, id=None)),
    (9, *row(1)),
]
LOAD_REQUESTS = [
    Request(1, 1, 2, "insert", None),
    Request(2, 1, 3, "insert", at(1)),
    Request(2, 1, 3, "insert", at(1)),
    Request(3, 2, -1, "insert", at()),
    Request(4, 3, 5, "insert", at()),
    Request(5, 9, 5, "insert", at()),
    Request(6, 2, None, "insert", at()),
]
MULTI_TARGET_TABLES = {
    "target_tables": CATALOG,
    "target_rows": TARGET_ROWS,
    "load_requests": LOAD_REQUESTS,
}


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, **tables):
        return to_sorted_records(
            get_all_queries()[name](spark, odd_tables.write(tables, tmp_path))
        )

    return run_query


def batch(start_id, size, op_time=None):
    return [row(row_id, op_time, size) for row_id in range(start_id, start_id + size)]


def make_sent_rows(*rows):
    return [(send_id, *record, None) for send_id, record in enumerate(rows)]


def make_timed_run(run_id, start_hour, end_hour, executors=1):
    timestamps = {"started_text": at(start_hour), "finished_text": at(end_hour)}
    timestamps = {name: format_timestamp(ts) for name, ts in timestamps.items()}
    return run(run_id, 1, 3600, executors=executors, **timestamps)


def test_peak_demand_counts_runs_that_cross_midnight(result):
    overnight_runs = [
        make_timed_run(run_id, 23.5, 26, executors=4) for run_id in range(3)
    ]
    runs = [
        *overnight_runs,
        make_timed_run(3, 36, 37),
        make_timed_run(4, 95, 144, executors=2),
    ]
    assert result("peak_demand", load_runs=runs) == [
        (date(2024, 1, 1), 3, 3, 12),
        (date(2024, 1, 2), 1, 3, 12),
        (date(2024, 1, 4), 1, 1, 2),
        (date(2024, 1, 5), 0, 1, 2),
        (date(2024, 1, 6), 0, 1, 2),
    ]


def test_infer_unlogged_batches_separates_batches_with_same_op_time(result):
    loaded_rows = [
        *batch(1, 10),
        *batch(11, 5),
        *batch(16, 10),
        *batch(26, 10),
        *batch(36, 7),
    ]
    loaded_rows[19] = row(20, batch_size=19, randomised=0.0)
    del loaded_rows[21]
    logged_runs = [run(1, 11, 5, at())]
    assert result(
        "infer_unlogged_batches", loaded_rows=loaded_rows, load_runs=logged_runs
    ) == [
        (at(), 1, 10, 10, 9),
        (at(), 16, 10, 9, 8),
        (at(), 26, 10, 10, 10),
        (at(), 36, 7, 7, 7),
    ]


def test_logging_inferred_batches_leaves_no_unlogged_rows(spark, odd_dir):
    rows_df, runs_df = map(
        DataFolder(spark, odd_dir).read, ("loaded_rows", "load_runs")
    )
    inferred_runs_df = infer_unlogged_batches(rows_df, runs_df).selectExpr(
        "-99L AS run_id", "start_id", "int(batch_size) AS num_rows", "op_time"
    )
    assert not unlogged_ranges(rows_df, runs_df).isEmpty()
    assert unlogged_ranges(
        rows_df, runs_df.unionByName(inferred_runs_df, allowMissingColumns=True)
    ).isEmpty()


def test_differing_blocks_reports_only_blocks_changed_by_rollback(result):
    loaded_rows = [row(5), row(1999), row(1999, at(1)), row(2000, at(1)), row(3000)]
    unfinished_run = run(1, 1999, 2, at(1), finished_text=None)
    assert result(
        "differing_blocks", loaded_rows=loaded_rows, load_runs=[unfinished_run]
    ) == [
        (19, "row_count", 2, 1),
        (20, "one_sided", 1, 0),
    ]


def test_differing_blocks_compares_two_data_folders(spark, tmp_path):
    left_dir = odd_tables.write(
        {"loaded_rows": [row(5), row(1000), row(2000)]}, tmp_path / "ours"
    )
    changed_rows = [row(5), row(1000, padding=""), row(2000), row(2001)]
    right_dir = odd_tables.write({"loaded_rows": changed_rows}, tmp_path / "theirs")
    blocks_df = get_all_queries()["differing_blocks"](spark, left_dir, right_dir)
    assert to_sorted_records(blocks_df) == [
        (10, "contents", 1, 1),
        (20, "id_count", 1, 2),
    ]


def test_block_skipping(result):
    values = {
        -1: (0.0, 5.0),
        0: (-0.0, 1.0),
        999: (2.0, 9.0),
        1000: (3.0, 5.0),
        1001: (inf, 7.0),
    }
    loaded_rows = [
        row(n, clustered=a, scattered=nan, randomised=b) for n, (a, b) in values.items()
    ]
    assert result("block_skipping", loaded_rows=loaded_rows * 2) == [
        ("clustered", 3, 3, 4, 4, 2, 4 / 9),
        ("randomised", 3, 4, 7, 5, 3, 7 / 12),
        ("scattered", 0, 0, 0, 0, 0, None),
    ]


def test_state_history_excludes_nulls_from_id_counts(result, either_size):
    loaded_rows = [row(1), *[row(1, id=None)] * 3, row(1, at(1)), row(7, at(1))]
    assert result("state_history", loaded_rows=loaded_rows) == [
        (at(), 4, 1, 4, 1, 1),
        (at(1), 2, 1, 6, 2, 7),
    ]


def test_contested_ranges(result):
    runs = [run(1, 1, 10), run(2, 6, 10), run(3, 9, 1), run(4, 16, 5), run(5, 1, 0)]
    actual = result("contested_ranges", load_runs=runs)
    assert [record[:3] for record in actual] == [(6, 8, 2), (9, 9, 3), (10, 10, 2)]


def test_duplicate_ids(result):
    loaded_rows = [
        row(1),
        row(1, clustered=-0.0),
        row(2),
        row(2, at(1), padding=None),
        row(3),
    ]
    assert result("duplicate_ids", loaded_rows=loaded_rows) == [
        (1, 2, 1, 1, at(), at(), "retry"),
        (2, 2, 2, 2, at(), at(1), "race"),
    ]


def test_id_gaps(result):
    loaded_rows = [row(row_id) for row_id in (-5, 3, 4, 4, 63, 65)]
    assert result("id_gaps", loaded_rows=loaded_rows) == [
        (1, 2, 2),
        (5, 62, 58),
        (64, 64, 1),
    ]


def test_collision_groups_are_transitive(result):
    loaded_rows = [
        row(1),
        row(1, at(1)),
        row(2, at(1)),
        row(2, at(2)),
        row(3, at(3)),
        row(3, at(3)),
    ]
    assert result("collision_groups", loaded_rows=loaded_rows) == [
        (at(n), at(), 3, 4) for n in range(3)
    ]


def test_unlogged_ranges(result):
    loaded_rows = [*batch(1, 6), row(6), row(8), row(3, at(1))]
    assert result(
        "unlogged_ranges", loaded_rows=loaded_rows, load_runs=[run(1, 3, 2, at())]
    ) == [
        (at(), 1, 2, 2),
        (at(), 5, 6, 3),
        (at(), 8, 8, 1),
        (at(1), 3, 3, 1),
    ]


def test_audit_summary(result):
    loaded_rows = [*batch(1, 4)[1:], row(2, batch_size=4), row(9, at(1), padding="")]
    runs = [run(1, 1, 4, at()), run(2, 20, 3, at(2), finished_text=None)]
    assert result("audit_summary", loaded_rows=loaded_rows, load_runs=runs) == [
        ("broken_rows", 1, 1),
        ("damaged_runs", 2, 5),
        ("id_gaps", 2, 5),
        ("repeated_ids", 1, 1),
        ("stopped_runs", 1, 3),
        ("unlogged_loads", 1, 1),
    ]


def test_compare_sent_stored(result):
    loaded_rows = [row(1, clustered=nan, padding=None)] * 2
    sent_rows = make_sent_rows(loaded_rows[0], row(1), row(1, at(1)), row(2))
    assert result(
        "compare_sent_stored", loaded_rows=loaded_rows, sent_rows=sent_rows
    ) == [
        (0, 1, "stored", 2),
        (1, 1, "altered", 0),
        (2, 1, "other_load", 0),
        (3, 2, "absent", 0),
    ]


def test_upsert_applies_only_new_ids_and_newer_rows(result):
    loaded_rows = [row(1), row(1), row(2), row(2)]
    latest_row = row(2, at(1), padding=None)
    sent_rows = make_sent_rows(
        row(1, padding="same time"), row(2, at(1)), latest_row, row(3)
    )
    assert result("upsert_sent_rows", loaded_rows=loaded_rows, sent_rows=sent_rows) == [
        (*row(1), "kept"),
        (*row(1), "kept"),
        (*latest_row, "replaced"),
        (*row(3), "inserted"),
    ]


def test_dedupe_keeps_earliest_row_and_sorts_nulls_last(result):
    loaded_rows = [
        row(1, at(1), clustered=-1.0),
        row(1, clustered=None),
        row(1),
        row(1),
        row(2),
    ]
    assert result("dedupe_table", loaded_rows=loaded_rows) == [
        (*row(1), 3),
        (*row(2), 0),
    ]


def test_tally_logged_runs(result):
    runs = [
        run(n, 1, 5, rows_after=row_count)
        for n, row_count in enumerate((5, 7, 4, None))
    ]
    assert result("tally_logged_runs", load_runs=runs) == [
        (0, 0, "tallied"),
        (1, 2, "surplus"),
        (2, -1, "short"),
        (3, None, "unknown"),
    ]


def test_daily_run_report(result):
    untimed_runs = [
        make_timed_run(3, 5, 4),
        run(4, 1, 5, finished_text=None),
        run(5, 1, 5, started_text=""),
    ]
    assert result(
        "daily_run_report",
        load_runs=[make_timed_run(1, 0, 1), make_timed_run(2, 23, 26), *untimed_runs],
    ) == [
        (date(2024, 1, 1), 4, 1, 2, 14_400, 7200, 10_800, 0.5),
        (None, 1, 0, 0, 0, 0, None, None),
    ]


def test_target_states(result):
    assert result("target_states", **MULTI_TARGET_TABLES) == [
        (1, "test", "t1", 3, 4, "ready", 5),
        (2, "test", "t2", 0, None, "empty", 1),
        (3, "test", "t3", 1, None, "no_ids", None),
    ]


def test_allocate_id_ranges(result):
    assert result("allocate_id_ranges", **MULTI_TARGET_TABLES) == [
        (1, 1, "allocated", 8, 10),
        (2, 1, "allocated", 5, 8),
        (3, 2, "nothing", None, None),
        (4, 3, "no_ids", None, None),
        (5, 9, "no_target", None, None),
        (6, 2, "no_size", None, None),
    ]


def test_load_requested_targets(result):
    assert result("load_requested_targets", **MULTI_TARGET_TABLES) == [
        (1, False, 2, 3, 5, 8, 9, True),
        (2, False, 0, 0, 0, 0, None, False),
        (3, True, 0, 1, 0, 1, None, False),
    ]


def test_target_id_health(result):
    assert result("target_id_health", **MULTI_TARGET_TABLES) == [
        (1, True, 3, 0, 1, 1, 2, 2, 1, False),
        (3, True, 1, 1, 0, 0, 0, 0, None, False),
        (9, False, 1, 0, 0, 0, 0, 0, 1, True),
    ]


def test_id_headroom(result):
    tables_near_id_limit = MULTI_TARGET_TABLES | {
        "target_rows": [*TARGET_ROWS, (1, *row(2**31 - 4))]
    }
    assert result("id_headroom", **tables_near_id_limit) == [
        (1, 2**31 - 4, 5, -2, 1, True),
        (2, 0, 0, 2**31 - 1, None, False),
    ]


def test_growth_forecast(result):
    rows = [(1, *row(1, at(24 * day))) for day in (0, 1, 1, 3, 3, 3, 3)] + [
        (2, *row(1))
    ]
    assert result("growth_forecast", target_rows=rows) == [pytest.approx((1, 3, 2, 67))]


def test_column_correlations(result):
    values = {1: (1.0, 9.0), 2: (2.0, 0.0), 3: (3.0, 0.0), 4: (nan, None)}
    loaded_rows = [
        row(n, clustered=a, scattered=1.0, randomised=b) for n, (a, b) in values.items()
    ]
    assert result("column_correlations", loaded_rows=loaded_rows) == [
        pytest.approx(("clustered", 3, 1, 1)),
        pytest.approx(("randomised", 3, -sqrt(0.75), -sqrt(0.75))),
        ("scattered", 4, None, None),
    ]


def test_column_profile(result):
    values = [(0.0, "é"), (-0.0, ""), (3.0, None), (nan, "😀 ")]
    loaded_rows = [
        row(1, clustered=number, scattered=None, padding=text)
        for number, text in values
    ]
    profiles = {
        record[0]: record[1:]
        for record in result("column_profile", loaded_rows=loaded_rows)
    }
    assert profiles["clustered"] == (0, 3, 0, 3, 1)
    assert profiles["scattered"] == (4, 0, None, None, None)
    assert profiles["padding"] == (1, 3, 0, 2, 1)


def test_string_collisions(result):
    id_string_pairs = [
        (1, ""),
        (5, ""),
        (5, ""),
        (2, "a"),
        (2, "a"),
        (3, "A"),
        (6, None),
        (7, None),
    ]
    loaded_rows = [row(row_id, random_string=text) for row_id, text in id_string_pairs]
    assert result("string_collisions", loaded_rows=loaded_rows) == [("", 2, 3, 1, 5)]


def test_letter_frequencies(result):
    texts = ["a" * 50, "a" * 50, "B" + "a" * 49, "a" * 50 + "\n"]
    actual = result(
        "letter_frequencies", loaded_rows=[row(1, random_string=t) for t in texts]
    )
    assert len(actual) == 2600
    assert [record for record in actual if record[2]][:3] == [
        pytest.approx((1, "B", 1, 50 / sqrt(102))),
        pytest.approx((1, "a", 1, 50 / sqrt(102))),
        pytest.approx((2, "a", 2, 102 / sqrt(102))),
    ]


def test_portable_random_columns(result):
    def hash_to_int(text):
        return int(hashlib.md5(text.encode()).hexdigest()[:12], 16)

    expected_string = "".join(
        string.ascii_letters[hash_to_int(f"-7:{k}") % 52] for k in range(1, 51)
    )
    negative_id_row, positive_id_row = result(
        "portable_random_columns", orders=[(-7, "F", None), (1, "F", None)]
    )
    assert negative_id_row == (-7, hash_to_int("-7") % 15_001 % 15_000, expected_string)
    assert positive_id_row[2].startswith("yhHVhWkIhn")


def test_ingest_staged_lines(result):
    errors_by_line = {
        "1,2": "field_count",
        ",x,,,,,": "id_missing",
        "1.0,,,,,,": "id_malformed",
        "2147483648,,,,,,": "id_overflow",
        "1,1e39,,,,,": "float_malformed",
    }
    lines = [
        (n, "a.csv", n, line)
        for n, line in enumerate(["+07,1.5,,-2e1, a,,x", *errors_by_line])
    ]
    valid_row, *invalid_rows = result("ingest_staged_lines", staged_lines=lines)
    assert valid_row == (0, "ok", 7, 1.5, None, -20, " a", None, "x")
    assert [record[1:] for record in invalid_rows] == [
        (error, *[None] * 7) for error in errors_by_line.values()
    ]


def test_rerun_safe_load(result):
    assert result("rerun_safe_load", loaded_rows=batch(41, 10)) == [
        (1, 51, 0, 10, 50),
        (2, 51, 1001, 1011, 1051),
        (3, 51, 0, 1011, 1051),
        (4, 1052, 1001, 2012, 2052),
    ]


def test_write_save_modes(result):
    actual = result(
        "write_save_modes",
        loaded_rows=[row(8), row(9)],
        sent_rows=make_sent_rows(row(3)),
    )
    assert {record[2:] for record in actual if not record[1]} == {("written", 1, 3)}
    assert [(record[0], *record[2:]) for record in actual if record[1]] == [
        ("append", "written", 3, 9),
        ("errorifexists", "refused", 2, 9),
        ("ignore", "skipped", 2, 9),
        ("overwrite", "written", 1, 3),
    ]


def test_copy_table_formats(result):
    source_row = row(
        1, at(0, 1), random_string="NULL", small_vc="", padding=None, op_type=' "a,\n'
    )
    actual = result("copy_table_formats", loaded_rows=[source_row])
    assert actual == [
        (file_format, *source_row) for file_format in ("csv", "json", "orc", "parquet")
    ]
