"""Streaming metrics, updated incrementally in tables that can be queried at any time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from rowmill.functions.clock import utc_hour_start
from rowmill.operators.coverage import SEGMENT_KEYS, RunCoverage
from rowmill.operators.state import NEXT_ID_SQL, STATE_COLUMNS
from rowmill.scale.id_sets import count_packed_ids, pack_ids
from rowmill.streaming.job import StreamingJob

LATE_THRESHOLD_MICROSECONDS = 3600 * 10**6


class AggregateMonitor(StreamingJob):
    """Persists a streaming aggregate to a changelog table.

    Each micro-batch appends only the keys it updated. Reads take the latest entry for each key, so
    duplicate entries appended after a restart are harmless.
    """

    output_mode = "update"

    def __init__(self, aggregate_df: DataFrame, keys: Sequence[str], work_dir: str):
        super().__init__(aggregate_df, work_dir)
        self._keys = list(keys)
        self._values = [name for name in aggregate_df.columns if name not in keys]
        schema = StructType([*aggregate_df.schema, StructField("batch_id", LongType())])
        self._entries = self._own_table("entries", schema)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self._entries.write(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    def current(self) -> DataFrame:
        """Return the aggregate over all rows processed so far."""
        return self._latest_entries().drop("batch_id")

    def compact(self) -> None:
        """Remove superseded entries. Call only while the stream is stopped."""
        self._entries.replace(self._latest_entries())

    def _latest_entries(self) -> DataFrame:
        latest_values = (
            max_by(name, "batch_id").alias(name) for name in [*self._values, "batch_id"]
        )
        return self._entries.read().groupBy(self._keys).agg(*latest_values)


def create_target_state_monitor(rows: DataFrame, work_dir: str) -> AggregateMonitor:
    """Track each target's row count, max id and next id, so that loads can avoid a full scan."""
    states = (
        rows.groupBy("target_id")
        .agg(*map(expr, STATE_COLUMNS), F.max("op_time").alias("last_op_time"))
        .selectExpr("target_id", "row_count", "max_id", NEXT_ID_SQL, "last_op_time")
    )
    return AggregateMonitor(states, ["target_id"], work_dir)


def create_hourly_volume_monitor(
    deliveries: DataFrame, work_dir: str
) -> AggregateMonitor:
    """Track total and late (over an hour) row counts per op_type and UTC hour of op_time."""
    delay_micros = unix_micros("arrived_at") - unix_micros("op_time")
    hourly_volume = deliveries.groupBy(
        utc_hour_start(col("op_time")).alias("hour_start"), "op_type"
    ).agg(
        count("*").alias("row_count"),
        count_if(delay_micros > LATE_THRESHOLD_MICROSECONDS).alias("late_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return AggregateMonitor(hourly_volume, ["hour_start", "op_type"], work_dir)


class RunProgressMonitor(StreamingJob):
    """Tracks the exact number of distinct ids delivered for each logged run.

    Each micro-batch appends its ids as 64-bit bitmaps, which are merged on read. A redelivery,
    however late, therefore increases the row count but not the distinct id count. ``runs`` is
    snapshotted at startup, and rows that match no run are ignored.
    """

    SCHEMA = (
        "op_time timestamp, segment bigint, word bigint, bits bigint, rows bigint, "
        "arrived_at timestamp, batch_id bigint"
    )

    def __init__(self, deliveries: DataFrame, runs: DataFrame, work_dir: str):
        super().__init__(deliveries.select("op_time", "id", "arrived_at"), work_dir)
        self._coverage = RunCoverage(runs)
        self._deliveries = self._own_table("deliveries", self.SCHEMA)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregates = count("*").alias("rows"), F.max("arrived_at").alias("arrived_at")
        bitmaps = pack_ids(
            self._coverage.with_segment(batch_df), SEGMENT_KEYS, *aggregates
        )
        self._deliveries.write(
            bitmaps.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    def current(self) -> DataFrame:
        """Return one progress row for each run with at least one delivery."""
        segments = (
            self._words()
            .groupBy(SEGMENT_KEYS)
            .agg(count_packed_ids().alias("ids"), *_merge_aggregates())
        )
        return (
            self._coverage.for_each_run(segments)
            .groupBy("run_id")
            .agg(
                F.sum("rows").alias("rows_seen"),
                F.sum("ids").alias("ids_seen"),
                (F.max("num_rows") - F.sum("ids")).alias("ids_awaited"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )

    def compact(self) -> None:
        """Merge the bitmaps appended so far. Call only while the stream is stopped."""
        # The last batch may be replayed, so preserve its batch_id to deduplicate its rows.
        last_batch_id = self._deliveries.read().agg(F.max("batch_id")).first()[0]
        batch_id_col = when(col("batch_id") == last_batch_id, col("batch_id")).alias(
            "batch_id"
        )
        self._deliveries.replace(self._words(batch_id_col))

    def _words(self, *extra_keys: Column) -> DataFrame:
        # Deduplicate first, because a replayed batch appends the same rows again.
        grouped_bitmaps = (
            self._deliveries.read()
            .distinct()
            .groupBy(*SEGMENT_KEYS, "word", *extra_keys)
        )
        return grouped_bitmaps.agg(bit_or("bits").alias("bits"), *_merge_aggregates())


def _merge_aggregates() -> list[Column]:
    return [F.sum("rows").alias("rows"), F.max("arrived_at").alias("arrived_at")]
