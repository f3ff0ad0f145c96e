"""Split ID ranges into bounded blocks so that long ranges are distributed across tasks.

A range is a row with inclusive ``first_id`` and ``last_id`` bounds, plus any other columns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, sequence

from rowmill.scale.sizing import MAX_ROWS_PER_TASK, compute_task_count

# By default, a block holds 1,024 IDs and is aligned to a multiple of 1,024.
BLOCK_BITS = 10
# Very long ranges are first split into parts of 4,096 blocks, then repartitioned and split again.
PART_BITS = 12


@dataclass(frozen=True)
class RangeStats:
    """Upper bounds on the number of ranges and the number of IDs they span."""

    ranges: int
    ids: int

    def pieces(self, bits: int = BLOCK_BITS) -> int:
        """Return an upper bound on the subrange count after splitting into ``2**bits`` ID blocks."""
        return 2 * self.ranges + (self.ids >> bits)


def compute_range_stats(
    ranges_df: DataFrame, length_expr: str = "num_rows"
) -> RangeStats:
    """Count the ranges and sum their lengths."""
    totals = ranges_df.agg(count("*"), F.sum(expr(length_expr))).first()
    return RangeStats(totals[0], totals[1] or 0)


def with_id_range(df: DataFrame) -> DataFrame:
    """Add ``first_id`` and ``last_id`` for the ``num_rows`` IDs starting at ``start_id``."""
    return df.selectExpr(
        "*", "start_id AS first_id", "start_id + (num_rows - 1) AS last_id"
    )


def block_index(id_expr: str, bits: int = BLOCK_BITS) -> Column:
    """Return the index of the block containing an ID."""
    return expr(f"bigint({id_expr}) >> {bits}")


def split_ranges(
    ranges_df: DataFrame, stats: RangeStats, bits: int = BLOCK_BITS
) -> DataFrame:
    """Return one row per range and overlapping ``block`` of ``2**bits`` IDs, clipped to it."""
    if stats.ids >> bits > max(stats.ranges, MAX_ROWS_PER_TASK // 10):
        num_tasks = compute_task_count(ranges_df.sparkSession, stats.pieces(bits))
        ranges_df = _split_at_block_boundaries(ranges_df, bits + PART_BITS).repartition(
            num_tasks, *ranges_df.columns
        )
    return _split_at_block_boundaries(ranges_df, bits)


def expand_ranges(ranges_df: DataFrame, stats: RangeStats) -> DataFrame:
    """Explode each range into one row per ``id``, in evenly sized partitions."""
    num_tasks = compute_task_count(ranges_df.sparkSession, stats.ids)
    return (
        split_ranges(ranges_df, stats)
        .repartition(num_tasks, *ranges_df.columns)
        .withColumn("id", explode(sequence("first_id", "last_id")))
        .drop("block", "first_id", "last_id")
    )


def _split_at_block_boundaries(ranges_df: DataFrame, bits: int) -> DataFrame:
    blocks = sequence(block_index("first_id", bits), block_index("last_id", bits))
    return ranges_df.withColumn("block", explode(blocks)).withColumns(
        {
            "first_id": expr(f"greatest(first_id, block << {bits})"),
            "last_id": expr(f"least(last_id, (block << {bits}) + {2**bits - 1})"),
        }
    )
