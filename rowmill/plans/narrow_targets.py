"""Create targets with 32-bit ids from data with wider ids, and load them without overflow."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    row_number,
    sort_array,
)

from rowmill.functions.clock import utc_now
from rowmill.operators.admission import allocate_bounded_ranges
from rowmill.operators.allocation import (
    MAX_INT_ID,
    IS_ALLOCATED,
    generate_allocated_rows,
)
from rowmill.operators.state import PREVIEW_SIZE, target_states
from rowmill.plans.tally import conform_to_schema
from rowmill.scale.joins import lookup_join
from rowmill.sources.scratch import materialize
from rowmill.sources.table import Table


def create(
    targets: Table, catalog_df: DataFrame, source_df: DataFrame, mode: str
) -> DataFrame:
    """Create the table from rows of catalogued targets whose ids fit in an int, using ``mode``.

    Returns the ``rows_rejected`` count for each target that has rejected rows.
    """
    downcast_df = source_df.withColumn("id", col("id").try_cast("int"))
    valid_df = downcast_df.filter("id IS NOT NULL")
    target_ids_df = catalog_df.select("target_id")
    targets.write(
        lookup_join(valid_df, target_ids_df, ["target_id"], "left_semi"), mode
    )
    return (
        downcast_df.filter("id IS NULL")
        .groupBy("target_id")
        .agg(expr("count(*) rows_rejected"))
    )


def run_loads_within_id_limit(
    catalog_df: DataFrame, requests_df: DataFrame, targets: Table, reject_table: Table
) -> DataFrame:
    """Load all requests within the id limit in one append, and reconcile each catalogued target.

    Other requests are appended to ``reject_table``. A target reconciles only if it received every
    requested row.
    """
    before_df = materialize(target_states(catalog_df, targets.read()))
    allocations_df = materialize(
        allocate_bounded_ranges(requests_df, before_df, MAX_INT_ID)
    )
    reject_table.write(
        allocations_df.filter(f"NOT {IS_ALLOCATED}").select(requests_df.columns)
    )
    batch_df = generate_allocated_rows(
        allocations_df.withColumn("op_time", lit(utc_now()))
    )
    targets.write(conform_to_schema(batch_df.drop("request_id"), targets.layout))

    request_totals_df = allocations_df.groupBy("target_id").agg(
        expr(f"count_if({IS_ALLOCATED}) AS loads_done"),
        expr(f"count_if(NOT {IS_ALLOCATED}) AS loads_refused"),
        F.sum("num_rows").alias("rows_asked"),
    )
    return (
        before_df.join(request_totals_df, "target_id", "left")
        .join(_summarise_targets(targets.read()), "target_id", "left")
        .fillna(0, ["loads_done", "loads_refused", "rows_asked", "rows_after"])
        .selectExpr(
            "target_id",
            "row_count AS rows_before",
            "loads_done",
            "loads_refused",
            "rows_after",
            "max_id_after",
            "concat_ws(',', CAST(lowest_ids AS array<string>)) AS preview",
            "rows_after - row_count = rows_asked AS tallied",
        )
    )


def _summarise_targets(df: DataFrame) -> DataFrame:
    # Spark applies the rank limit within each task before the shuffle.
    row_num = row_number().over(Window.partitionBy("target_id").orderBy("id"))
    lowest_ids_df = (
        df.select("target_id", "id", row_num.alias("place"))
        .filter(col("place") <= PREVIEW_SIZE)
        .groupBy("target_id")
        .agg(sort_array(collect_list("id")).alias("lowest_ids"))
    )
    agg_exprs = count("*").alias("rows_after"), F.max("id").alias("max_id_after")
    return df.groupBy("target_id").agg(*agg_exprs).join(lowest_ids_df, "target_id")
