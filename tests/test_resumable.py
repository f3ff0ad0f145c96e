"""Tests for resuming interrupted loads."""

import pytest

from rowmill import FileTable, ResumableLoader, run_load
from rowmill.errors import ClaimConflictError, SettingsError
from tests.building import row, make_rows_df
from tests.comparing import to_sorted_records


@pytest.fixture
def restart(spark, target, tmp_path):
    """Return a factory for loaders that share only the persisted target and journal."""
    target.write(make_rows_df(spark, [row(5)]))
    return lambda: ResumableLoader(
        target, FileTable(spark, str(tmp_path), "test", "journal")
    )


def make_batch_for_claim(claim):
    ids = range(claim.start_id, claim.last_id + 1)
    return [row(row_id, claim.op_time, claim.batch_size) for row_id in ids]


@pytest.mark.usefixtures("foreign_zone")
@pytest.mark.parametrize("landed", [slice(0), slice(0, 150, 2), slice(150)])
def test_restart_appends_only_missing_rows(spark, target, restart, landed):
    batch = make_batch_for_claim(restart().claim("a", 150, "insert"))
    target.write(make_rows_df(spark, batch[landed]))

    result = restart().load("a", 150, "insert")
    assert (result.rows_written, result.tallied) == (150 - len(batch[landed]), True)
    assert to_sorted_records(target.read()) == [row(5), *batch]


def test_duplicates_do_not_mask_missing_rows(spark, target, restart):
    batch = make_batch_for_claim(restart().claim("a", 4, "insert"))
    target.write(make_rows_df(spark, batch[:2] * 2))
    assert restart().load("a", 4, "insert").rows_written == 2
    assert to_sorted_records(target.read().distinct()) == [row(5), *batch]


def test_ids_of_unfinished_load_are_not_reallocated(target, restart):
    pending_claim = restart().claim("a", 3, "insert")
    restart().load("b", 2, "insert")
    restart().load("a", 3, "insert")
    other_claim = restart().claim("b", 2, "insert")
    assert (pending_claim.start_id, other_claim.start_id) == (6, 9)
    assert to_sorted_records(target.read()) == [
        row(5),
        *make_batch_for_claim(pending_claim),
        *make_batch_for_claim(other_claim),
    ]


def test_token_cannot_be_reused_for_another_batch(restart):
    restart().claim("a", 3, "insert")
    with pytest.raises(ClaimConflictError, match="another batch"):
        restart().load("a", 4, "insert")


@pytest.mark.parametrize(("size", "randomness"), [(0, "seeded"), (3, "dice")])
def test_invalid_batch_settings_do_not_consume_token(restart, size, randomness):
    with pytest.raises(SettingsError):
        restart().load("a", size, "insert", randomness)
    assert not restart().journal.exists()


def test_claim_conflicting_with_non_resumable_load_is_rejected(target, restart):
    restart().claim("a", 3, "insert")
    run_load(target, 2, "insert")
    with pytest.raises(ClaimConflictError, match="another load"):
        restart().load("a", 3, "insert")
    assert target.read().count() == 3
