"""Tests that archiving expired rows never loses or duplicates data, whichever step fails."""

import pytest

from rowmill.errors import TallyError, WriteFailedError
from rowmill.plans.retention import Archive
from rowmill.queries.targets import expire_old_rows
from rowmill.sources.inputs import DataFolder
from rowmill.sources.location import Location
from tests import odd_tables
from tests.building import at, row
from tests.comparing import sort_rows, to_sorted_records

EXPIRED_ROWS = [
    (1, *row(1)),
    (1, *row(1)),
    (1, *row(2, id=None)),
    (2, *row(1, id=None)),
]
RETAINED_ROWS = [
    (1, *row(9)),
    (1, *row(9)),
    (1, *row(3, at(1))),
    (1, *row(4)._replace(op_time=None)),
]


@pytest.fixture
def expire(spark, tmp_path):
    data_dir = odd_tables.write(
        {"target_rows": EXPIRED_ROWS + RETAINED_ROWS}, tmp_path / "data"
    )
    return lambda cutoff: to_sorted_records(
        expire_old_rows(spark, data_dir, str(tmp_path), cutoff)
    )


def assert_archived_once(spark, base_dir):
    working_copy = DataFolder(
        spark, str(base_dir / "data"), str(base_dir)
    ).working_copy("target_rows")
    assert to_sorted_records(working_copy.read()) == sort_rows(RETAINED_ROWS)
    assert to_sorted_records(
        Archive(spark, str(base_dir), "test", "archived_rows").read()
    ) == sort_rows(EXPIRED_ROWS)


def test_archives_expired_rows_except_max_id(spark, tmp_path, expire):
    assert expire(at(1)) == [(1, 7, 3, 4, 2, 3, 9), (2, 1, 1, 0, 0, None, None)]
    assert expire(at(1)) == [(1, 4, 0, 4, 2, 3, 9)]
    assert_archived_once(spark, tmp_path)


@pytest.mark.parametrize("renames_done", range(5))
def test_rerun_recovers_from_failure_at_any_step(
    spark, tmp_path, monkeypatch, expire, renames_done
):
    original_rename, renames = Location.rename_to, []

    def rename_or_fail(source, destination):
        if len(renames) == renames_done:
            raise OSError("cut off")
        renames.append(original_rename(source, destination))

    with monkeypatch.context() as patch, pytest.raises(
        (OSError, WriteFailedError), match="cut"
    ):
        patch.setattr(Location, "rename_to", rename_or_fail)
        expire(at(1))
    expire(at(1))
    assert_archived_once(spark, tmp_path)


@pytest.mark.parametrize("tallies", [True, False])
def test_replaced_files_are_deleted_only_if_row_counts_match(
    tmp_path, monkeypatch, expire, tallies
):
    expire(at(1))
    if tallies:
        expire(at(2))
    else:
        original_admit = Archive.admit
        monkeypatch.setattr(
            Archive, "admit", lambda archive: original_admit(archive).limit(0)
        )
        with pytest.raises(TallyError):
            expire(at(2))
    assert any(tmp_path.glob("test/*.replaced-*/*.parquet")) != tallies
