"""Process a queue of load requests for multiple targets as a single job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from rowmill.functions.clock import utc_now
from rowmill.operators.allocation import allocate_ranges, generate_allocated_rows
from rowmill.operators.state import target_states
from rowmill.plans.tally import conform_to_schema
from rowmill.sources.scratch import materialize
from rowmill.sources.table import Table


def run_queue(
    catalog_df: DataFrame, requests_df: DataFrame, targets: Table, reject_table: Table
) -> DataFrame:
    """Process all requests in one append, and return a reconciliation row per catalogued target.

    ``targets`` holds the rows of all targets, keyed by target_id. Requests for missing or blocked
    targets are appended to ``reject_table`` with their verdict. A target reconciles if it grew by
    the sum of its requested sizes, so a negative size or a rejected request shows as a mismatch.
    """
    targets_df = targets.read()
    before_df = materialize(target_states(catalog_df, targets_df))
    allocations_df = materialize(allocate_ranges(requests_df, before_df))

    rejected_df = allocations_df.filter("verdict IN ('no_target', 'no_ids')")
    reject_table.write(rejected_df.select(*requests_df.columns, "verdict"))
    batch_df = generate_allocated_rows(
        allocations_df.withColumn("op_time", lit(utc_now()))
    )
    targets.write(conform_to_schema(batch_df.drop("request_id"), targets_df.schema))

    request_totals_df = allocations_df.groupBy("target_id").agg(
        count("start_id").alias("loads_done"),
        expr("sum(end_id - start_id) AS rows_written"),
        F.sum("num_rows").alias("rows_asked"),
    )
    after_df = targets.read().groupBy("target_id")
    after_df = after_df.agg(
        count("*").alias("rows_after"), F.max("id").alias("max_id_after")
    )
    return (
        before_df.join(request_totals_df, "target_id", "left")
        .join(after_df, "target_id", "left")
        .fillna(0, ["loads_done", "rows_written", "rows_asked", "rows_after"])
        .selectExpr(
            "target_id",
            "readiness = 'no_ids' AS blocked",
            "loads_done",
            "row_count AS rows_before",
            "rows_written",
            "rows_after",
            "max_id_after",
            "rows_after - row_count = rows_asked AS tallied",
        )
    )
