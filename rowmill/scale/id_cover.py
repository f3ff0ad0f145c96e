"""Cover a batch's ids with a small number of intervals so that scans can prune other files."""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from rowmill.scale.ranges import block_index
from rowmill.scale.sizing import MAX_ROWS_PER_TASK

MAX_INTERVALS = 64
MOST_BLOCKS = 20_000
CANDIDATE_BLOCK_BITS = (6, 12, 18, 24, 36, 50)


class IdInterval(NamedTuple):
    """An inclusive id interval from ``low`` to ``high``, with the number of batch rows in it."""

    low: int
    high: int
    rows: int


class IdPruningFilter:
    """Intervals that cover a batch's ids, excluding the largest gaps between them.

    The filter only affects which files are read and written, never which rows are in a result.
    """

    def __init__(self, batch_df: DataFrame):
        blocks = _find_occupied_blocks(batch_df)
        by_gap_size = sorted(
            range(1, len(blocks)), key=lambda i: blocks[i - 1].high - blocks[i].low
        )
        boundaries = sorted({0, *by_gap_size[: MAX_INTERVALS - 1], len(blocks)})
        self.stretches = [
            IdInterval(group[0].low, group[-1].high, sum(block.rows for block in group))
            for group in (blocks[start:stop] for start, stop in pairwise(boundaries))
        ]

    @property
    def holds_id(self) -> Column:
        """A predicate that matches every id in the batch and can be pushed down to the scan."""
        predicates = (
            f"id >= {low}L AND id <= {high}L" for low, high, _ in self.stretches
        )
        return expr(" OR ".join(["id IS NULL", *predicates]))

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition the batch's rows so that no output file spans two intervals."""
        partition_id = when(isnull("id"), 0)
        num_partitions = 0
        for low, high, row_count in self.stretches:
            num_splits = -(-row_count // MAX_ROWS_PER_TASK)
            offset = (col("id").cast("double") - low) * (num_splits / (high - low + 1))
            partition_id = partition_id.when(
                col("id") <= high, num_partitions + offset.cast("int")
            )
            num_partitions += num_splits
        return rows.repartitionById(
            max(num_partitions, 1), partition_id
        ).sortWithinPartitions("id")


def _find_occupied_blocks(batch_df: DataFrame) -> list[IdInterval]:
    """Return sorted non-empty id blocks, using the smallest size within the block count limit."""
    ids = batch_df.select("id").dropna()
    for bits in CANDIDATE_BLOCK_BITS:
        blocks = ids.groupBy(block_index("id", bits)).agg(
            F.min("id"), F.max("id"), count("*")
        )
        collected_blocks = blocks.orderBy("min(id)").take(MOST_BLOCKS + 1)
        if len(collected_blocks) <= MOST_BLOCKS:
            break
    return [IdInterval(*block[1:]) for block in collected_blocks]
