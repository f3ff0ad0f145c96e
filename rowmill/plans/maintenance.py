"""Idempotent merge and repair jobs for a target table.

Jobs that rewrite the target stage the new rows and validate their count before swapping them in,
so a failure leaves the existing data readable. The rewrite is skipped if there is nothing to
change.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rowmill.operators import repair, row_rules
from rowmill.operators.coverage import RunCoverage
from rowmill.operators.id_checks import repeated_ids
from rowmill.operators.state import TableState, table_state
from rowmill.plans.tally import (
    Tally,
    append_and_tally,
    validate_id_capacity,
    conform_to_schema,
    rewrite_and_reconcile,
)
from rowmill.sources.scratch import materialize, materialize_with_metric
from rowmill.sources.table import Table


@dataclass(frozen=True)
class MaintenanceResult:
    """A job's row count reconciliation and its change set, readable until the application ends.

    With ``annotate=True``, ``annotated`` holds the new table contents plus the job's per-row
    metadata. This costs an extra write but no extra shuffle.
    """

    tally: Tally
    changes: DataFrame
    annotated: DataFrame | None = None


def resume_stopped_runs(
    target: Table, runs: DataFrame, randomness: str = "seeded"
) -> MaintenanceResult:
    """Backfill the rows missing from interrupted runs. ``changes`` holds them, with run_id."""
    missing_df = materialize(
        repair.generate_missing_rows(target.read(), runs, randomness)
    )
    return MaintenanceResult(
        append_and_tally(target, missing_df.drop("run_id")), missing_df
    )


def append_new_ids(target: Table, sent: DataFrame) -> MaintenanceResult:
    """Append one ``sent`` row per id not in the target. ``changes`` holds them, with send_id."""
    new_rows_df = materialize(repair.rows_with_new_ids(sent, target.read()))
    return MaintenanceResult(
        append_and_tally(target, new_rows_df.drop("send_id")), new_rows_df
    )


def upsert(target: Table, sent: DataFrame, annotate: bool = False) -> MaintenanceResult:
    """Upsert ``sent`` by id. ``changes`` holds the applied rows; the annotation is ``origin``."""
    target_df = target.read()
    changes_df, expected_growth = materialize_with_metric(
        repair.compute_upserts(sent, target_df), expr("sum(1 - rows_replaced)")
    )
    merged_df = repair.replace_by_id(target_df, changes_df)
    if annotate:
        with target.writing():
            merged_df = materialize(merged_df)
    tally = _rewrite(
        target, merged_df.drop("origin"), changes_df, expected_growth
    ).tally
    return MaintenanceResult(tally, changes_df, merged_df if annotate else None)


def deduplicate(target: Table, annotate: bool = False) -> MaintenanceResult:
    """Keep the earliest row per id. ``changes`` and the annotation report ``rows_removed``."""
    target_df = target.read()
    deduped_df = repair.deduplicate_by_id(target_df)
    if annotate:
        with target.writing():
            deduped_df, removed_count = materialize_with_metric(
                deduped_df, F.sum("rows_removed")
            )
        changes_df = deduped_df.filter("rows_removed > 0").select("id", "rows_removed")
    else:
        duplicates_df = repeated_ids(target_df).selectExpr(
            "id", "row_count - 1 AS rows_removed"
        )
        changes_df, removed_count = materialize_with_metric(
            duplicates_df, F.sum("rows_removed")
        )
    tally = _rewrite(
        target, deduped_df.drop("rows_removed"), changes_df, -removed_count
    ).tally
    return MaintenanceResult(tally, changes_df, deduped_df if annotate else None)


def reassign_colliding_ids(target: Table) -> MaintenanceResult:
    """Assign new ids to colliding rows from later loads. ``changes`` holds the id mapping."""
    target_df = target.read()
    before = table_state(target_df)
    mapping_df, last_id = materialize_with_metric(
        repair.build_id_mapping(target_df, before.next_id), F.max("new_id")
    )
    validate_id_capacity(target, last_id)
    return _rewrite(
        target,
        repair.apply_id_mapping(target_df, mapping_df),
        mapping_df,
        before=before,
    )


def assign_missing_ids(targets: Table) -> MaintenanceResult:
    """Assign ids to rows with a null id within each target. ``changes`` holds those rows."""
    targets_df = targets.read()
    assigned_df = materialize(repair.number_rows_without_id(targets_df))
    return _rewrite(
        targets,
        targets_df.filter("id IS NOT NULL").unionByName(assigned_df),
        assigned_df,
    )


def close_id_gaps(targets: Table) -> MaintenanceResult:
    """Renumber each target from 1, changing only ids. ``changes`` lists the affected targets."""
    targets_df = targets.read()
    packed_ids_df = materialize(repair.pack_target_ids(targets_df))
    targets_with_gaps_df = materialize(repair.find_targets_with_gaps(packed_ids_df))
    return _rewrite(
        targets,
        repair.without_id_gaps(targets_df, packed_ids_df, targets_with_gaps_df),
        targets_with_gaps_df,
    )


def roll_back_stopped_runs(target: Table, runs: DataFrame) -> MaintenanceResult:
    """Delete rows covered only by interrupted runs. ``changes`` has id, op_time, rows_removed."""
    target_df = target.read()
    coverage = RunCoverage(runs)
    rollback_groups = coverage.left_by_stopped_runs(target_df).groupBy("id", "op_time")
    changes_df, removed_count = materialize_with_metric(
        rollback_groups.agg(count("*").alias("rows_removed")), F.sum("rows_removed")
    )
    return _rewrite(
        target, coverage.not_left_by_stopped_runs(target_df), changes_df, -removed_count
    )


def mend_broken_rows(
    target: Table, runs: DataFrame, randomness: str = "seeded"
) -> MaintenanceResult:
    """Regenerate invalid values in rows from logged runs. ``changes`` holds the repaired rows."""
    repaired_df, output_df = row_rules.RuleAudit(target.read(), runs).mend(randomness)
    return _rewrite(target, output_df, repaired_df)


def _rewrite(
    target: Table,
    output_df: DataFrame,
    changes_df: DataFrame,
    expected_growth: int = 0,
    before: TableState | None = None,
) -> MaintenanceResult:
    before = before or table_state(target.read())
    if changes_df.isEmpty():
        return MaintenanceResult(
            Tally(before, before, rows_expected=0, rows_written=0), changes_df
        )
    return MaintenanceResult(
        rewrite_and_reconcile(
            target, conform_to_schema(output_df, target.layout), expected_growth, before
        ),
        changes_df,
    )
