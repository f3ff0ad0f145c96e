"""Range joins between rows and the logged runs that cover them.

A run covers a row if they have the same op_time and the row's id is in the run's claimed range.
Many rows and runs can share an op_time, so using it as the only join key would compare every such
pair. To avoid that, the run log is preprocessed in two steps:

* Each run is split into *pieces*, one for every id block it overlaps.
* Each block is split at its piece boundaries into non-overlapping *segments*, within which all ids
  are covered by the same runs.

Each row is then compared only with the segments in its own block, and matches at most one.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, struct

from rowmill.scale.grid import BlockGrid
from rowmill.scale.joins import lookup_join
from rowmill.scale.ranges import with_id_range
from rowmill.sources.scratch import materialize

BLOCK_KEYS = ["op_time", "block"]
# A segment is identified by its first id.
SEGMENT_KEYS = ["op_time", "segment"]
# Upper bound on the broadcast size of one piece, or of the two segments it can add.
PIECE_BYTES = 128

# Builds the segments between a block's boundaries, each with its first covering run.
SEGMENTS_SQL = """
    transform(slice(cuts, 2, size(cuts)), (end_id, i) -> struct(
        cuts[i] AS segment,
        end_id AS end_id,
        get(filter(pieces, p -> p.first_id < end_id AND end_id <= p.end_id), 0).run AS run
    ))
"""


def get_claimed_ranges(runs: DataFrame) -> DataFrame:
    """Return the runs that claimed ids, with their range and a ``stopped`` (unfinished) flag."""
    runs_with_ids = runs.filter("start_id IS NOT NULL AND num_rows > 0")
    return with_id_range(runs_with_ids).withColumn("stopped", isnull("finished_text"))


class RunCoverage:
    """A run log prepared for range joins with rows.

    Block size roughly matches run size, so a log with few loads can be broadcast to avoid
    shuffling the rows, no matter how large the loads were.
    """

    def __init__(self, runs: DataFrame):
        claimed_ranges = get_claimed_ranges(runs.filter("op_time IS NOT NULL")).select(
            "run_id", "num_rows", "stopped", "op_time", "first_id", "last_id"
        )
        self._grid = BlockGrid(claimed_ranges, by=["op_time"])
        self._bytes = self._grid.most_pieces * PIECE_BYTES

    def with_first_run(
        self, rows: DataFrame, fields: Sequence[str] = ("run_id", "num_rows")
    ) -> DataFrame:
        """Add ``run``: the ``fields`` of the first covering run, ordered by those fields, or null.

        Also adds ``segment``. Each input row is returned once, even if several runs cover it.
        """
        joined = self._join(rows, self._segments(fields), "left")
        return joined.select(*rows.columns, "run", "segment")

    def left_by_stopped_runs(self, rows: DataFrame) -> DataFrame:
        """Return the rows covered by a stopped run but not by any finished run."""
        return self._join(rows, self._abandoned, "left_semi", stored=True).select(
            rows.columns
        )

    def not_left_by_stopped_runs(self, rows: DataFrame) -> DataFrame:
        """Return the rows covered by a finished run or by no run at all."""
        return self._join(rows, self._abandoned, "left_anti", stored=True).select(
            rows.columns
        )

    def with_segment(self, rows: DataFrame) -> DataFrame:
        """Return the rows covered by any run, adding ``segment`` as a grouping key."""
        joined = self._join(rows, self._segments(["stopped"]), "inner")
        return joined.select(*rows.columns, "segment")

    def for_each_run(self, segment_totals: DataFrame) -> DataFrame:
        """Join each per-segment row to every run that covers it, adding run_id and num_rows."""
        return lookup_join(
            self._grid.pieces,
            self._grid.with_block(segment_totals, "segment"),
            BLOCK_KEYS,
            "inner",
            condition=expr("segment BETWEEN first_id AND last_id"),
            lookup_bytes=self._bytes,
        ).select("run_id", "num_rows", *segment_totals.columns)

    @cached_property
    def _abandoned(self) -> DataFrame:
        # False sorts first, so a finished run takes precedence over a stopped one.
        return materialize(self._segments(["stopped"]).filter("run.stopped"))

    def _segments(self, fields: Sequence[str]) -> DataFrame:
        # Deduplicate pieces with the same range first. A block has at most 1,024 distinct
        # endpoints, so this bounds the collected list regardless of the number of runs.
        return (
            self._grid.pieces.groupBy(*BLOCK_KEYS, "first_id", "last_id")
            .agg(F.min(struct(*fields)).alias("run"))
            .groupBy(BLOCK_KEYS)
            .agg(
                expr(
                    "sort_array(collect_list((run, first_id, last_id + 1 end_id))) pieces"
                )
            )
            .selectExpr(
                "*", "sort_array(array_union(pieces.first_id, pieces.end_id)) AS cuts"
            )
            .selectExpr(*BLOCK_KEYS, f"inline({SEGMENTS_SQL})")
            .filter("run IS NOT NULL")
        )

    def _join(
        self, rows: DataFrame, segments: DataFrame, how: str, stored: bool = False
    ) -> DataFrame:
        return lookup_join(
            self._grid.with_block(rows),
            segments,
            BLOCK_KEYS,
            how,
            condition=expr("segment <= id AND id < end_id"),
            lookup_bytes=None if stored else self._bytes,
            salt=False,
        )
