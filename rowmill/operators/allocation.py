"""Id range allocation for queued load requests across multiple targets.

Throughout this module, ``states`` is the output of ``operators.state.target_states``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from rowmill.operators.generate import with_synthetic_values
from rowmill.scale.id_sets import find_missing_ids
from rowmill.scale.joins import lookup_join
from rowmill.scale.ranges import expand_ranges, compute_range_stats, with_id_range
from rowmill.scale.running import with_running_totals
from rowmill.scale.sizing import compute_task_count
from rowmill.schema import ROW_COLUMNS
from rowmill.sources.scratch import materialize

MAX_INT_ID = 2**31 - 1
# The scattered column is id - 1, and a 32-bit float represents integers exactly up to 2**24.
MAX_EXACT_FLOAT_ID = 2**24 + 1

VERDICT_SQL = """
    CASE WHEN readiness IS NULL THEN 'no_target'
         WHEN readiness = 'no_ids' THEN 'no_ids'
         WHEN num_rows IS NULL THEN 'no_size'
         WHEN num_rows <= 0 THEN 'nothing'
         ELSE 'allocated' END
"""
IS_ALLOCATED = "verdict = 'allocated'"


def allocate_ranges(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Deduplicate requests and add a ``verdict`` and, if 'allocated', ``start_id`` and ``end_id``.

    Each target's requests are ordered by requested_at (nulls last), then request_id. Ranges are
    contiguous, do not overlap and start right after the target's max id; ``end_id`` is exclusive.
    """
    classified = (
        lookup_join(
            requests, states.select("target_id", "readiness", "next_id"), ["target_id"]
        )
        .selectExpr(*requests.columns, "next_id", f"{VERDICT_SQL} AS verdict")
        .distinct()
        .withColumn("ids", expr(f"if({IS_ALLOCATED}, num_rows, NULL)"))
    )
    with_offsets = with_running_totals(
        classified,
        by=["target_id"],
        order=["requested_at", "request_id"],
        sums={"ahead": "ids"},
    )
    return with_offsets.selectExpr(
        *requests.columns,
        "verdict",
        f"if({IS_ALLOCATED}, next_id + ahead, NULL) AS start_id",
        "next_id + ahead + ids AS end_id",
    )


def generate_allocated_rows(
    allocations: DataFrame, landed: DataFrame | None = None
) -> DataFrame:
    """Generate synthetic rows for allocations, which must already have an op_time.

    Ids already present in ``landed`` for the same target are skipped, so an interrupted append
    can be resumed.
    """
    ranges = with_id_range(allocations.filter(IS_ALLOCATED)).select(
        "target_id",
        "request_id",
        "num_rows",
        "op_type",
        "op_time",
        "first_id",
        "last_id",
    )
    stats = compute_range_stats(ranges)
    if landed is None:
        ids = expand_ranges(ranges, stats)
    else:
        missing = find_missing_ids(ranges, stats, landed, ["target_id"])
        ids = missing.repartition(
            compute_task_count(ranges.sparkSession, stats.ids), "target_id", "id"
        )
    rows = with_synthetic_values(ids, col("num_rows"))
    return rows.select("target_id", "request_id", *ROW_COLUMNS)


def id_headroom(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Report each loadable target's headroom under the 32-bit limits after its queued loads run."""
    queue = requests.drop("op_type").filter("num_rows > 0")
    demand = (
        queue.distinct()
        .groupBy("target_id")
        .agg(F.sum("num_rows").alias("queued_rows"))
    )
    targets = materialize(
        states.filter("readiness != 'no_ids'")
        .selectExpr("target_id", "readiness", "next_id", "next_id - 1 AS top_id")
        .join(demand, "target_id", "left")
        .fillna({"queued_rows": 0})
        .selectExpr("*", f"{MAX_INT_ID} - top_id - queued_rows AS ids_left")
    )

    # Only requests for overflowing targets need to be sorted.
    overflowing = targets.filter("ids_left < 0")
    overflow_queue = lookup_join(
        queue, overflowing.select("target_id"), ["target_id"], "left_semi"
    )
    first_overflow = (
        allocate_ranges(overflow_queue, overflowing)
        .filter(f"end_id - 1 > {MAX_INT_ID}")
        .groupBy("target_id")
        .agg(min_by("request_id", "start_id").alias("first_overflow_request"))
    )
    return targets.join(first_overflow, "target_id", "left").selectExpr(
        "target_id",
        "top_id",
        "queued_rows",
        "ids_left",
        "first_overflow_request",
        f"top_id + queued_rows > {MAX_EXACT_FLOAT_ID} AS floats_inexact",
    )
