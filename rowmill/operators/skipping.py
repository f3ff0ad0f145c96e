"""Measure how well block-level min/max statistics support data skipping for point lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rowmill.functions.numbers import floor_div, is_finite
from rowmill.operators.checksums import IDS_PER_BLOCK
from rowmill.scale.running import with_running_totals
from rowmill.schema import FLOAT_COLUMNS
from rowmill.sources.records import from_records
from rowmill.sources.scratch import materialize

COUNT_COLUMNS = [
    "block_count",
    "lookup_count",
    "blocks_read",
    "blocks_needed",
    "worst_read",
]


def block_skipping(rows: DataFrame, ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """For each float column, count the blocks read and needed to look up each of its values.

    A lookup reads the blocks whose min/max range includes its value, and needs those that contain
    it. A sweep over the sorted values avoids a range join: the blocks read for a value are those
    whose range starts at or before it, minus those whose range ends before it.
    """
    blocks = rows.select(
        floor_div(col("id"), ids_per_block).alias("block"), *FLOAT_COLUMNS
    )
    block_values = materialize(
        blocks.unpivot("block", list(FLOAT_COLUMNS), "column_name", "value")
        .filter(is_finite(col("value")))
        .distinct()
    )
    block_bounds = (
        block_values.groupBy("column_name", "block")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .selectExpr(
            "column_name", "stack(2, low, 1, 0, high, 0, 1) AS (value, opens, closes)"
        )
    )
    lookups = (
        block_values.selectExpr(
            "column_name", "value", "0 AS opens", "0 AS closes", "1 AS needs"
        )
        .unionByName(block_bounds, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(*(F.sum(name).alias(name) for name in ("opens", "closes", "needs")))
    )
    running_sums = {"opened": "opens", "closed": "closes"}
    blocks_read = expr("opened + opens - closed")
    aggregates = (
        F.sum("opens"),
        count("*"),
        F.sum(blocks_read),
        F.sum("needs"),
        F.max(blocks_read),
    )
    skipping_stats = (
        with_running_totals(
            lookups, by=["column_name"], order=["value"], sums=running_sums
        )
        .groupBy("column_name")
        .agg(
            *(
                agg.alias(name)
                for agg, name in zip(aggregates, COUNT_COLUMNS, strict=True)
            )
        )
        .selectExpr(
            "*", "blocks_read / (double(lookup_count) * block_count) AS read_share"
        )
    )
    expected_columns = from_records(
        rows.sparkSession, zip(FLOAT_COLUMNS), "column_name string"
    )
    return expected_columns.join(skipping_stats, "column_name", "left").fillna(
        0, COUNT_COLUMNS
    )
