"""Tests for loads into targets with 32-bit ids, compared with a sequential simulation."""

import random

import pytest

from rowmill.errors import TableExistsError
from rowmill.queries.targets import load_int32_targets
from rowmill.sources.records import from_records
from tests import odd_tables
from tests.building import Request, at, row
from tests.comparing import (
    assert_tables_equal,
    sort_rows,
    to_sorted_records,
    expected_synthetic_values,
)

INT32_MAX = 2**31 - 1


def simulate_sequential_loads(tables):
    """Return the expected report, stored rows (without op_time) and rejected requests."""
    report, stored, rejected = [], [], []
    queue = [
        request
        for request in set(tables["load_requests"])
        if (request.num_rows or 0) > 0
    ]
    queue.sort(
        key=lambda r: (r.requested_at is None, r.requested_at or at(), r.request_id)
    )
    for target_id, *_ in tables["target_tables"]:
        existing = [
            record[:-1] for record in tables["target_rows"] if record[0] == target_id
        ]
        rows = [
            record
            for record in existing
            if record[1] is not None and -INT32_MAX - 1 <= record[1] <= INT32_MAX
        ]
        rows_before = len(rows)
        requests = [r for r in queue if r.target_id == target_id]
        failed = []
        for request in requests:
            max_id = max((record[1] for record in rows), default=0)
            size = request.num_rows
            if max_id + size > INT32_MAX:
                failed.append(request)
                continue
            for row_id in range(max_id + 1, max_id + size + 1):
                rows.append(
                    (
                        target_id,
                        row_id,
                        *expected_synthetic_values(row_id, size),
                        request.op_type,
                    )
                )
        ids = sorted(record[1] for record in rows)
        counts = (
            rows_before,
            len(existing) - rows_before,
            len(requests) - len(failed),
            len(failed),
            len(rows),
        )
        preview = ",".join(map(str, ids[:20]))
        report.append((target_id, *counts, max(ids, default=None), preview, not failed))
        stored = stored + rows
        rejected = rejected + failed
    return report, stored, sort_rows(rejected)


def test_overflowing_loads_are_rejected_entirely(spark, either_size, odd, tmp_path):
    rng = random.Random(2)
    near_limit_requests = [
        Request(2000 + n, 12, rng.randint(1, 90), "tight", None) for n in range(300)
    ]
    tables = {
        "target_tables": odd["target_tables"],
        "target_rows": [*odd["target_rows"], (12, *row(INT32_MAX - 333))],
        "load_requests": odd["load_requests"] + near_limit_requests,
    }
    report, stored, rejected = simulate_sequential_loads(tables)
    result = load_int32_targets(
        spark, odd_tables.write(tables, tmp_path), str(tmp_path)
    )
    assert to_sorted_records(result) == report
    assert report[-1][6] == INT32_MAX

    written_df = spark.read.parquet(str(tmp_path / "test" / "int32_rows")).drop(
        "op_time"
    )
    assert dict(written_df.dtypes)["id"] == dict(result.dtypes)["max_id_after"] == "int"
    assert_tables_equal(
        written_df, from_records(spark, stored, written_df.schema.toDDL()).toArrow()
    )
    assert (
        to_sorted_records(
            spark.read.parquet(str(tmp_path / "test" / "overflowing_requests"))
        )
        == rejected
    )


def test_existing_table_raises_by_default_and_is_reused_in_ignore_mode(spark, tmp_path):
    tables = {
        "target_tables": [(1, "test", "rows", None)],
        "target_rows": [(1, *row(5))],
        "load_requests": [Request(1, 1, 2, "insert", None)],
    }
    args = spark, odd_tables.write(tables, tmp_path), str(tmp_path)
    assert to_sorted_records(load_int32_targets(*args)) == [
        (1, 1, 0, 1, 0, 3, 7, "5,6,7", True)
    ]
    with pytest.raises(TableExistsError):
        load_int32_targets(*args)
    assert load_int32_targets(*args, mode="ignore").first().preview == "5,6,7,8,9"
