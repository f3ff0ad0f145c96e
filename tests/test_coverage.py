"""Tests comparing run coverage with brute force for widely varying run sizes at one op_time."""

import random
from itertools import combinations

import pytest

from rowmill.operators.coverage import RunCoverage
from rowmill.operators.reconcile import reconcile_runs
from rowmill.operators.run_log import find_overlapping_runs
from rowmill.sources.records import from_records
from tests.building import at, run, make_runs_df
from tests.comparing import to_sorted_records


@pytest.fixture(params=[0, 600], ids=["roomy", "crowded"])
def claims(request):
    """Return ID ranges by run_id. Many short ranges force small blocks and start ID groups."""
    rng = random.Random(11)
    starts = [rng.randrange(-(10**6), 10**6) for _ in range(40)]
    ranges = [range(start, start + 2 ** rng.randrange(24)) for start in starts]
    ranges += [range(start, start + 3) for start in range(request.param)]
    return dict(enumerate([*ranges, ranges[0]]))


@pytest.fixture
def runs(spark, claims):
    return make_runs_df(
        spark,
        [run(run_id, ids.start, len(ids), at()) for run_id, ids in claims.items()],
    )


@pytest.mark.usefixtures("either_size")
def test_boundary_rows_match_correct_runs(spark, claims, runs):
    bounds = [
        bound for id_range in claims.values() for bound in (id_range[0], id_range[-1])
    ]
    ids = [bound + offset for bound in bounds for offset in (-1, 0, 1)]
    rows_df = from_records(
        spark, [(row_id, at()) for row_id in ids], "id bigint, op_time timestamp"
    )

    first_runs_df = RunCoverage(runs).with_first_run(rows_df).select("id", "run.run_id")
    assert to_sorted_records(first_runs_df) == [
        (row_id, next((run_id for run_id in claims if row_id in claims[run_id]), None))
        for row_id in sorted(ids)
    ]

    ids_by_run = {
        run_id: [row_id for row_id in ids if row_id in claims[run_id]]
        for run_id in claims
    }
    assert to_sorted_records(
        reconcile_runs(rows_df, runs).select("run_id", "rows_found", "ids_missing")
    ) == [
        (
            run_id,
            len(ids_by_run[run_id]),
            len(claims[run_id]) - len(set(ids_by_run[run_id])),
        )
        for run_id in claims
    ]


def test_each_overlap_is_reported_once(claims, runs):
    intersections = (
        (a, b, max(claims[a][0], claims[b][0]), min(claims[a][-1], claims[b][-1]))
        for a, b in combinations(claims, 2)
    )
    overlaps_df = find_overlapping_runs(runs).select(
        "run_a", "run_b", "first_id", "last_id"
    )
    assert to_sorted_records(overlaps_df) == [
        pair for pair in intersections if pair[2] <= pair[3]
    ]
