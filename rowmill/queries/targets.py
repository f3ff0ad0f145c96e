"""Queries across multiple targets: table state, queued loads and growth."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowmill.functions.clock import utc_now
from rowmill.operators import allocation, capacity, id_checks, state
from rowmill.plans import narrow_targets
from rowmill.plans.queue import run_queue
from rowmill.plans.retention import Archive, archive_expired_rows
from rowmill.sources.inputs import DEFAULT_DATASET, DataFolder

DEFAULT_CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)


def target_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, max id and next id of each target in the catalog.

    ``readiness`` is 'ready', 'empty' (ids start at 1) or 'no_ids'. A 'no_ids' target has rows but
    only null ids, and cannot be loaded until ``assign_missing_ids`` has run.
    """
    data = DataFolder(spark, data_dir)
    return state.target_states(data.read("target_tables"), data.read("target_rows"))


def allocate_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preallocate an id range for each queued load, or report why it was rejected.

    Loads with allocated ranges can run concurrently without id collisions. Each target's requests
    are deduplicated and processed by time, then request_id. ``verdict`` is 'allocated' or a
    rejection reason: 'no_target', 'no_ids', 'no_size' or 'nothing' (batch size below 1).
    """
    requests = DataFolder(spark, data_dir).read("load_requests")
    allocations = allocation.allocate_ranges(requests, target_states(spark, data_dir))
    return allocations.select(
        "request_id", "target_id", "verdict", "start_id", "end_id"
    )


def requested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the rows for all queued loads, using each load's target, batch size and op_type.

    Returns one row per id allocated by ``allocate_id_ranges``. Nothing is written.
    """
    requests = DataFolder(spark, data_dir).read("load_requests")
    allocations = allocation.allocate_ranges(requests, target_states(spark, data_dir))
    return allocation.generate_allocated_rows(
        allocations.withColumn("op_time", lit(utc_now()))
    )


def load_requested_targets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all queued loads on a working copy of the targets and reconcile counts per target.

    All batches are written in a single append. Requests for missing or blocked targets are recorded
    in the refused_requests table. A target reconciles if it grew by its total requested batch size.
    """
    data = DataFolder(spark, data_dir, work_dir)
    return run_queue(
        data.read("target_tables"),
        data.read("load_requests"),
        data.working_copy("target_rows"),
        data.output_table("refused_requests"),
    )


def id_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag targets whose queued loads will overflow a 32-bit id or lose float precision.

    ``ids_left`` is negative if the target will overflow, and ``first_overflow_request`` identifies
    the request that causes it. ``floats_inexact`` flags targets where the ``scattered`` column will
    no longer distinguish all ids. Targets that cannot be loaded are excluded.
    """
    requests = DataFolder(spark, data_dir).read("load_requests")
    return allocation.id_headroom(requests, target_states(spark, data_dir))


def target_id_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each target's ids start at 1 and have no gaps, duplicates or nulls.

    Returns one row per non-empty target, ``catalogued`` or not, with a count for each type of
    violation. ``intact`` is true if there are no violations.
    """
    data = DataFolder(spark, data_dir)
    return id_checks.target_id_health(
        data.read("target_tables"), data.read("target_rows")
    )


def growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each target's row count 30 days after its last load.

    Fits a least-squares line to the target's row count on each UTC day that it was loaded. Targets
    loaded on fewer than two days get no forecast.
    """
    return capacity.growth_forecast(DataFolder(spark, data_dir).read("target_rows"))


def load_int32_targets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Recreate the targets with 32-bit ids, run the loads that fit and reconcile each target.

    Rows with a null or out-of-range id are rejected. A request that would exceed 2147483647 is
    rejected entirely and recorded in the overflowing_requests table; later requests still run.
    Returns each target's counts and a ``preview`` of its 20 lowest ids. ``mode`` is the save mode
    to apply if the table already exists.
    """
    data = DataFolder(spark, data_dir, work_dir)
    catalog = data.read("target_tables")
    requests = data.read("load_requests")
    targets = data.output_table("int32_rows")
    overflow = data.output_table("overflowing_requests")
    rejected_counts = narrow_targets.create(
        targets, catalog, data.read("target_rows"), mode
    )
    load_counts = narrow_targets.run_loads_within_id_limit(
        catalog, requests, targets, overflow
    )
    report = load_counts.join(rejected_counts, "target_id", "left").fillna(
        {"rows_rejected": 0}
    )
    return report.select(
        *load_counts.columns[:2], "rows_rejected", *load_counts.columns[2:]
    )


def expire_old_rows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Move rows loaded before the cutoff from all targets to an archive and reconcile each target.

    Rows with a target's max id are retained regardless of age, so that the next load does not reuse
    an id. An interrupted job can be rerun with the same ``work_dir``.
    """
    data = DataFolder(spark, data_dir, work_dir)
    archive = Archive(spark, data.work_dir, DEFAULT_DATASET, "archived_rows")
    return archive_expired_rows(data.working_copy("target_rows"), archive, cutoff)
