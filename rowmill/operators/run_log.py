"""Checks and reports that use only the run log, without reading the stored rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
    try_divide,
)

from rowmill.functions.clock import parse_timestamp, utc_date
from rowmill.operators.coverage import get_claimed_ranges
from rowmill.scale.joins import lookup_join
from rowmill.scale.ranges import BLOCK_BITS
from rowmill.scale.running import with_running_totals

# Block sizes grow by a factor of 32, so eleven sizes cover the full bigint range.
SIZE_STEP_BITS = 5
# A block's range starts are salted into groups of about this size to spread them across tasks.
STARTS_PER_GROUP = 256


def check_run_counts(runs: DataFrame) -> DataFrame:
    """Return each run's row count growth minus its batch size as ``delta``, with a ``verdict``."""
    return runs.selectExpr(
        "run_id", "rows_after - rows_before - num_rows AS delta"
    ).selectExpr(
        "*",
        """CASE WHEN delta IS NULL THEN 'unknown'
                WHEN delta = 0 THEN 'tallied'
                WHEN delta > 0 THEN 'surplus'
                ELSE 'short' END AS verdict""",
    )


def with_run_timing(runs: DataFrame) -> DataFrame:
    """Add the parsed ``started`` and ``finished`` timestamps and the duration in ``seconds``.

    The duration is null unless both timestamps are valid and the finish is not before the start.
    """
    timestamps = {
        name: parse_timestamp(col(f"{name}_text")) for name in ("started", "finished")
    }
    duration_sql = (
        "if(finished >= started, unix_seconds(finished) - unix_seconds(started), NULL)"
    )
    return runs.withColumns(timestamps).withColumn("seconds", expr(duration_sql))


def daily_report(runs: DataFrame) -> DataFrame:
    """Report run counts, stopped runs, wall time and throughput per UTC start date.

    Wall time and throughput include only runs with a valid duration. Runs with an invalid start
    are grouped under a null date.
    """
    return (
        with_run_timing(runs)
        .groupBy(utc_date(col("started")).alias("run_day"))
        .agg(
            expr("count(*) AS runs"),
            expr("count_if(finished_text IS NULL) AS stopped_runs"),
            expr("count(seconds) AS timed_runs"),
            expr("coalesce(sum(seconds), 0) AS wall_seconds"),
            expr(
                "sum(if(seconds IS NOT NULL AND num_rows > 0, num_rows, 0)) AS timed_rows"
            ),
            expr("max(seconds) AS longest_seconds"),
        )
        .withColumn("rows_per_second", try_divide("timed_rows", "wall_seconds"))
    )


def contested_ranges(runs: DataFrame) -> DataFrame:
    """Find id ranges claimed by multiple runs, split wherever the number of runs changes.

    Unlike a list of overlapping pairs, the output never exceeds twice the number of runs.
    """
    boundaries = (
        get_claimed_ranges(runs)
        .selectExpr("stack(2, first_id, 1, last_id + 1, -1) AS (id, step)")
        .groupBy("id")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    # Each boundary ends the range that started at the previous boundary.
    return (
        with_running_totals(
            boundaries, order=["id"], sums={"claims": "step"}, maxima={"first_id": "id"}
        )
        .filter("claims > 1")
        .selectExpr("first_id", "id - 1 AS last_id", "claims AS claiming_runs")
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return every pair of runs whose claimed id ranges overlap, with the shared range.

    When two ranges overlap, one starts within the other. Joining each range with the range starts
    in the blocks it spans therefore finds every pair once and never compares distant runs.
    """
    binned_ranges, starts = _bin_ranges_and_starts(get_claimed_ranges(runs))
    block_keys = ["bits", "block"]
    skewed_blocks = (
        starts.groupBy(block_keys)
        .agg(ceil(count("*") / STARTS_PER_GROUP).alias("groups"))
        .filter("groups > 1")
    )
    starts = lookup_join(starts, skewed_blocks, block_keys).selectExpr(
        "later",
        *block_keys,
        "pmod(xxhash64(later.run_id), coalesce(groups, 1)) AS group",
    )
    binned_ranges = lookup_join(binned_ranges, skewed_blocks, block_keys).selectExpr(
        "earlier",
        *block_keys,
        "explode(sequence(0L, coalesce(groups, 1) - 1)) AS group",
    )
    return (
        binned_ranges.hint("merge")
        .join(starts, [*block_keys, "group"])
        .filter("earlier < later AND later.first_id <= earlier.last_id")
        .selectExpr(
            "least(earlier.run_id, later.run_id) AS run_a",
            "greatest(earlier.run_id, later.run_id) AS run_b",
            "later.first_id AS first_id",
            "least(earlier.last_id, later.last_id) AS last_id",
            "least(earlier.last_id, later.last_id) - later.first_id + 1 AS shared_ids",
            "NOT (earlier.stopped OR later.stopped) AS both_finished",
        )
    )


def _bin_ranges_and_starts(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bin each range into a few blocks scaled to its length, and its start at every size in use."""
    excess_bits = f"greatest(length(bin(num_rows)) - 1 - {BLOCK_BITS}, 0)"
    ranges_with_bits = ranges.withColumn(
        "bits",
        expr(
            f"int({BLOCK_BITS} + {excess_bits} div {SIZE_STEP_BITS} * {SIZE_STEP_BITS})"
        ),
    )
    distinct_bits = lit(ranges_with_bits.agg(collect_set("bits")).first()[0]).cast(
        "array<int>"
    )

    range_struct = struct("first_id", "run_id", "last_id", "stopped")
    blocks = expr("sequence(first_id >> bits, last_id >> bits)")
    binned_ranges = ranges_with_bits.select(
        range_struct.alias("earlier"), "bits", explode(blocks).alias("block")
    )
    starts = ranges.select(
        range_struct.alias("later"), explode(distinct_bits).alias("bits")
    )
    return binned_ranges, starts.withColumn("block", expr("later.first_id >> bits"))
