"""Incremental loads that append batches of synthetic rows to a target.

A load assumes that it is the target's only writer. Concurrent loads allocate the same ids, which
row count reconciliation detects and ``plans.maintenance`` repairs.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from rowmill.errors import SettingsError
from rowmill.functions.clock import format_timestamp, utc_now
from rowmill.operators.generate import generate_batch
from rowmill.operators.state import PREVIEW_SIZE, TableState, table_state
from rowmill.plans.tally import Tally, append_and_tally, validate_id_capacity
from rowmill.schema import ROW_SCHEMA
from rowmill.sources.records import from_records
from rowmill.sources.run_log import RunLog
from rowmill.sources.table import CREATION_MODES, Table

log = logging.getLogger(__name__)

ID_TYPES = ("bigint", "int")

REPORT_SCHEMA = (
    "rows_before bigint, start_id bigint, end_id bigint, rows_expected bigint, "
    "rows_written bigint, rows_after bigint, delta bigint, tallied boolean, "
    "started_text string, finished_text string, elapsed_seconds double"
)


@dataclass(frozen=True)
class LoadReport:
    """Row counts, sample ids and timings for one load."""

    tally: Tally
    preview_ids: list[int]
    started_at: datetime
    finished_at: datetime
    elapsed_seconds: float

    def __str__(self) -> str:
        return (
            f"started {format_timestamp(self.started_at)} at id {self.tally.before.next_id}\n"
            f"finished {format_timestamp(self.finished_at)} after {self.elapsed_seconds:.1f} seconds\n"
            f"stored ids include {' '.join(map(str, self.preview_ids))}\n"
            f"{self.tally}"
        )

    @property
    def tallied(self) -> bool:
        """Whether the row counts reconcile."""
        return self.tally.tallied

    def as_record(self) -> tuple:
        """Return the report as a tuple in ``REPORT_SCHEMA`` order. The end_id is exclusive."""
        tally = self.tally
        return (
            tally.before.row_count,
            tally.before.next_id,
            tally.before.next_id + tally.rows_expected,
            tally.rows_expected,
            tally.rows_written,
            tally.after.row_count,
            tally.delta,
            tally.tallied,
            format_timestamp(self.started_at),
            format_timestamp(self.finished_at),
            self.elapsed_seconds,
        )


def create_target(
    target: Table, id_type: str = "bigint", mode: str = "errorifexists"
) -> None:
    """Create an empty target with the nine ``ROW_SCHEMA`` columns and a 'bigint' or 'int' id.

    An existing target raises an error, or is left unchanged if ``mode`` is 'ignore'.
    """
    if id_type not in ID_TYPES or mode not in CREATION_MODES:
        raise SettingsError(
            f"cannot create a target with the id type {id_type} in mode {mode}"
        )
    empty_df = from_records(target.spark, [], ROW_SCHEMA)
    target.write(empty_df.withColumn("id", empty_df.id.cast(id_type)), mode)


def run_load(
    target: Table,
    batch_size: int | Callable[[int], int],
    op_type: str,
    randomness: str = "seeded",
    run_log: RunLog | None = None,
) -> LoadReport:
    """Append ``batch_size`` rows starting after the target's maximum id, and reconcile row counts.

    ``batch_size`` can be a function of the current row count. The batch is generated once and never
    shuffled, and the target's state is read once before and once after. A load recorded in a
    ``run_log`` can be audited later, and resumed or rolled back if it is interrupted.
    """
    started_at = utc_now()
    timer_start = time.perf_counter()
    before = table_state(target.read())
    num_rows = batch_size(before.row_count) if callable(batch_size) else batch_size
    tally = _append_next_batch(target, before, num_rows, op_type, randomness, run_log)
    preview_ids = [row[0] for row in target.read().select("id").take(PREVIEW_SIZE)]
    log.info("%s: stored ids include %s", target, preview_ids)
    return LoadReport(
        tally, preview_ids, started_at, utc_now(), time.perf_counter() - timer_start
    )


def fill_to_goal(
    target: Table,
    desired_row_count: int,
    batch_size: int,
    op_type: str,
    randomness: str = "seeded",
    run_log: RunLog | None = None,
) -> list[Tally]:
    """Append batches until the target reaches ``desired_row_count``; the last may be smaller.

    Each batch starts from the state read after the previous one. The loop exits early if a batch
    does not increase the row count, since it would otherwise never terminate.
    """
    if batch_size <= 0:
        raise SettingsError(f"the batch size must be positive, not {batch_size}")
    tallies = []
    state = table_state(target.read())
    while state.row_count < desired_row_count:
        num_rows = min(batch_size, desired_row_count - state.row_count)
        tallies.append(
            tally := _append_next_batch(
                target, state, num_rows, op_type, randomness, run_log
            )
        )
        if tally.after.row_count <= state.row_count:
            break
        state = tally.after
    return tallies


def _append_next_batch(
    target: Table,
    before: TableState,
    batch_size: int,
    op_type: str,
    randomness: str,
    run_log: RunLog | None,
) -> Tally:
    start_id, op_time = before.next_id, utc_now()
    validate_id_capacity(target, start_id + batch_size - 1)
    log.info("%s: loading %d rows from id %d", target, batch_size, start_id)
    batch_df = generate_batch(
        target.spark, start_id, batch_size, op_type, op_time, randomness
    )
    if run_log:
        run_log.start(op_time, start_id, batch_size, op_type, before.row_count)
    tally = append_and_tally(target, batch_df, batch_size, before)
    if run_log:
        run_log.finish(op_time, tally.after.row_count)
    return tally
