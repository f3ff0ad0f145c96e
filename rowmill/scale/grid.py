"""Bin ids into blocks so that a range join can run as an equi-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr

from rowmill.scale.joins import lookup_join
from rowmill.scale.ranges import (
    BLOCK_BITS,
    block_index,
    compute_range_stats,
    split_ranges,
)
from rowmill.sources.scratch import materialize_with_metric

# Cap the endpoints of distinct ranges in a large block at the number of ids in a small block.
MAX_ENDPOINTS_PER_BLOCK = 2**BLOCK_BITS
RANGE_LENGTH_EXPR = "last_id - first_id + 1"


class BlockGrid:
    """Bins each group's ids into blocks sized for a given set of ranges.

    The block size follows the average range length, so even long ranges split into few segments.
    Dense blocks, which contain too many range endpoints, are subdivided into blocks of 1,024 ids.

    Attributes:
        pieces: One segment per range and overlapping ``block``, clipped to that block.
        most_pieces: An upper bound on the number of segments.
    """

    def __init__(self, ranges: DataFrame, by: Sequence[str]):
        stats = compute_range_stats(ranges, RANGE_LENGTH_EXPR)
        self._keys = [*by, "block"]
        self._bits = max(BLOCK_BITS, (stats.ids // max(stats.ranges, 1)).bit_length())
        self._crowded = (
            self._crowded_blocks(ranges, by) if self._bits > BLOCK_BITS else None
        )

        segments = split_ranges(ranges, stats, self._bits)
        self.most_pieces = stats.pieces(self._bits)
        if self._crowded is not None:
            sparse_segments = lookup_join(
                segments, self._crowded, self._keys, "left_anti"
            )
            dense_segments = lookup_join(
                segments, self._crowded, self._keys, "left_semi"
            )
            dense_stats = compute_range_stats(dense_segments, RANGE_LENGTH_EXPR)
            segments = sparse_segments.unionByName(
                split_ranges(dense_segments, dense_stats)
            )
            self.most_pieces += dense_stats.pieces()
        self.pieces = self.with_block(segments, "first_id")

    def with_block(self, df: DataFrame, id_col: str = "id") -> DataFrame:
        """Add a ``block`` column with the first id of the block that contains each row's id."""
        df = df.withColumn("block", block_index(id_col, self._bits))
        bits = str(self._bits)
        if self._crowded is not None:
            df = lookup_join(df, self._crowded, self._keys)
            bits = f"if(_crowded, {BLOCK_BITS}, {bits})"
        first_id = expr(f"(bigint({id_col}) >> {bits}) << {bits}")
        return df.withColumn("block", first_id).drop("_crowded")

    def _crowded_blocks(self, ranges: DataFrame, by: Sequence[str]) -> DataFrame | None:
        dense_blocks, count = materialize_with_metric(
            ranges.dropDuplicates([*by, "first_id", "last_id"])
            .withColumn("_end", explode(array("first_id", "last_id")))
            .withColumn("block", block_index("_end", self._bits))
            .groupBy(self._keys)
            .agg((F.count("*") > MAX_ENDPOINTS_PER_BLOCK).alias("_crowded"))
            .filter("_crowded"),
            F.count("*"),
        )
        return dense_blocks if count else None
