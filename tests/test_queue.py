"""Tests for the multi-target request queue, compared with a sequential simulation."""

import pytest

from rowmill import FileTable
from rowmill.plans.queue import run_queue
from rowmill.queries import targets
from rowmill.sources.inputs import DataFolder
from tests import odd_tables
from tests.building import Request
from tests.comparing import to_sorted_records, expected_synthetic_values


def simulate_sequential_requests(tables):
    next_ids = odd_tables.get_next_ids(tables)
    rows = []
    queue = sorted(set(tables["load_requests"]), key=lambda request: request.request_id)
    timestamped = sorted(
        (r for r in queue if r.requested_at), key=lambda request: request.requested_at
    )
    for request_id, target_id, size, op_type, _ in timestamped + [
        r for r in queue if not r.requested_at
    ]:
        for _ in range((size or 0) if target_id in next_ids else 0):
            row_id = next_ids[target_id]
            rows.append(
                (
                    target_id,
                    request_id,
                    row_id,
                    *expected_synthetic_values(row_id, size),
                    op_type,
                )
            )
            next_ids[target_id] += 1
    return sorted(rows)


@pytest.mark.usefixtures("either_size")
def test_requested_rows(spark, odd, odd_dir):
    rows = to_sorted_records(targets.requested_rows(spark, odd_dir))
    assert [record[:-1] for record in rows] == simulate_sequential_requests(odd)
    assert len({record[-1] for record in rows}) == 1


def test_duplicate_and_rejected_requests_add_no_partitions(spark, odd, tmp_path):
    requests = [Request(1, 2, 9000, "copied", None)] * 3000 + [
        Request(2, 77, 10**9, "lost", None)
    ]
    data_dir = odd_tables.write({**odd, "load_requests": requests}, tmp_path)
    assert targets.requested_rows(spark, data_dir).rdd.getNumPartitions() == 1


def test_run_queue_writes_rows_and_reports_rejected_requests(
    spark, odd, odd_dir, tmp_path
):
    data = DataFolder(spark, odd_dir)
    working_copy = data.working_copy("target_rows")
    rejected_table = FileTable(spark, str(tmp_path), "a", "refused")
    run_queue(
        data.read("target_tables"),
        data.read("load_requests"),
        working_copy,
        rejected_table,
    )

    expected = sorted(
        (target_id, *rest) for target_id, _, *rest in simulate_sequential_requests(odd)
    )
    assert to_sorted_records(working_copy.own_rows().drop("op_time")) == expected
    reasons = {3: "no_ids", 77: "no_target", 99: "no_target", None: "no_target"}
    requests = set(odd["load_requests"])
    assert to_sorted_records(
        rejected_table.read().select("request_id", "verdict")
    ) == sorted(
        (r.request_id, reasons[r.target_id]) for r in requests if r.target_id in reasons
    )
