"""Idempotent loads that can be retried after an interruption without losing or duplicating rows.

The caller supplies an idempotency token, such as a scheduler's run id. Before any row is written,
the batch parameters are recorded in a write-ahead journal under that token. That entry fully
determines the rows, so a retry can detect which were already written and append only the rest.
This holds even when appends are not atomic.
"""

from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct, when

from rowmill.errors import ClaimConflictError, SettingsError
from rowmill.functions.clock import utc_now
from rowmill.operators.generate import (
    validate_random_source,
    generate_batch,
    with_audit_columns,
    with_synthetic_values,
)
from rowmill.operators.state import table_state
from rowmill.plans.tally import Tally, validate_id_capacity, conform_to_schema
from rowmill.scale.id_sets import count_packed_ids, pack_ids, find_missing_ids
from rowmill.scale.ranges import RangeStats, block_index
from rowmill.scale.sizing import compute_task_count
from rowmill.sources.records import from_records
from rowmill.sources.run_log import RunLog
from rowmill.sources.table import Table

JOURNAL_SCHEMA = (
    "token string, start_id bigint, batch_size bigint, op_type string, randomness string, "
    "op_time timestamp"
)


@dataclass(frozen=True)
class Claim:
    """A journal entry with all the parameters needed to regenerate a token's batch."""

    token: str
    start_id: int
    batch_size: int
    op_type: str
    randomness: str
    op_time: datetime

    @property
    def last_id(self) -> int:
        """The highest id of the batch."""
        return self.start_id + self.batch_size - 1


class ResumableLoader:
    """Loads a target exactly once per token, relying only on persisted state."""

    def __init__(self, target: Table, journal: Table, run_log: RunLog | None = None):
        self.target = target
        self.journal = journal
        self.run_log = run_log

    def load(
        self, token: str, batch_size: int, op_type: str, randomness: str = "seeded"
    ) -> Tally:
        """Run or resume the token's load, and reconcile row counts for this attempt."""
        claim = self.claim(token, batch_size, op_type, randomness)
        before = table_state(self.target.read())
        if self.run_log:
            self.run_log.start(
                claim.op_time, claim.start_id, batch_size, op_type, before.row_count
            )
        rows_written = self.land(claim)
        after = table_state(self.target.read())
        if self.run_log:
            self.run_log.finish(claim.op_time, after.row_count)
        return Tally(before, after, rows_written, rows_written)

    def claim(
        self, token: str, batch_size: int, op_type: str, randomness: str = "seeded"
    ) -> Claim:
        """Get or create the token's claim, skipping ids reserved by other tokens."""
        if batch_size <= 0:
            raise SettingsError(f"the batch size must be positive, not {batch_size}")
        validate_random_source(randomness)
        claim, next_unclaimed_id = self._look_up(token)
        batch_params = (batch_size, op_type, randomness)
        if claim is None:
            start_id = table_state(self.target.read()).next_id
            if next_unclaimed_id is not None:
                start_id = max(start_id, next_unclaimed_id)
            claim = Claim(token, start_id, *batch_params, utc_now())
            validate_id_capacity(self.target, claim.last_id)
            self.journal.write(
                from_records(self.journal.spark, [astuple(claim)], JOURNAL_SCHEMA)
            )
        elif (claim.batch_size, claim.op_type, claim.randomness) != batch_params:
            raise ClaimConflictError(
                f"token {token!r} stands for another batch: {claim}"
            )
        return claim

    def land(self, claim: Claim) -> int:
        """Append the claim's rows that are missing from the target, and return their count."""
        target_df = self.target.read()
        in_range_df = target_df.filter(col("id").between(claim.start_id, claim.last_id))
        is_other_load = col("op_time") != claim.op_time
        packed_ids_df = pack_ids(
            in_range_df, [], bool_or(is_other_load).alias("foreign")
        )
        existing_count, has_conflict = packed_ids_df.agg(
            count_packed_ids(), bool_or("foreign")
        ).first()
        if has_conflict:
            raise ClaimConflictError(f"another load has stored ids of {claim}")
        if existing_count == claim.batch_size:
            return 0
        batch_df = (
            self._remaining_rows(claim, in_range_df)
            if existing_count
            else self._all_rows(claim)
        )
        return self.target.write(
            conform_to_schema(batch_df, target_df.schema)
        ).rows_written

    def _look_up(self, token: str) -> tuple[Claim | None, int | None]:
        """Return the token's claim, if any, and the first id after all claimed ranges."""
        if not self.journal.exists():
            return None, None
        journal_df = self.journal.read()
        entry_expr = F.min(when(journal_df.token == token, struct("*")))
        next_id_expr = expr("max(start_id + batch_size)")
        entry, next_unclaimed_id = journal_df.agg(entry_expr, next_id_expr).first()
        if entry is None:
            return None, next_unclaimed_id
        return (
            Claim(**entry.asDict() | {"op_time": entry.op_time.astimezone(UTC)}),
            next_unclaimed_id,
        )

    def _all_rows(self, claim: Claim) -> DataFrame:
        return generate_batch(
            self.target.spark,
            claim.start_id,
            claim.batch_size,
            claim.op_type,
            claim.op_time,
            claim.randomness,
        )

    def _remaining_rows(self, claim: Claim, existing_df: DataFrame) -> DataFrame:
        spark = self.target.spark
        id_bounds = (claim.start_id, claim.last_id)
        id_range_df = from_records(
            spark, [id_bounds], "first_id bigint, last_id bigint"
        )
        missing_ids_df = find_missing_ids(
            id_range_df, RangeStats(1, claim.batch_size), existing_df
        )
        missing_ids_df = missing_ids_df.repartition(
            compute_task_count(spark, claim.batch_size), block_index("id")
        )
        batch_df = with_synthetic_values(
            missing_ids_df, claim.batch_size, randomness=claim.randomness
        )
        return with_audit_columns(batch_df, claim.op_type, claim.op_time)
