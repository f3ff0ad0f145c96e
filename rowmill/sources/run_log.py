"""The log of load runs for a target table, used by audits and repairs."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by

from rowmill.functions.clock import format_timestamp, utc_now
from rowmill.sources.records import from_records
from rowmill.sources.table import Table

RUN_FIELDS = {
    "start_id": "bigint",
    "num_rows": "bigint",
    "op_type": "string",
    "op_time": "timestamp",
    "rows_before": "bigint",
    "rows_after": "bigint",
    "executors": "int",
    "started_text": "string",
    "finished_text": "string",
    "elapsed_seconds": "double",
}
ENTRY_FIELDS = {
    "run_id": "bigint",
    **RUN_FIELDS,
    "withdrawn": "boolean",
    "entered_at": "timestamp",
}
RUN_LOG_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in ENTRY_FIELDS.items())

EPOCH = datetime.fromtimestamp(0, UTC)


class RunLog:
    """Records two entries per load: one after allocating IDs, one after reading the target back.

    The log is append-only, so any table type can store it. A run with no finish entry is treated
    as interrupted. This includes runs still in progress, so only repair while no load is running.
    """

    def __init__(self, table: Table):
        self._table = table

    def start(
        self,
        op_time: datetime,
        start_id: int,
        batch_size: int,
        op_type: str,
        rows_before: int,
    ) -> None:
        """Record the start of a run, identified by ``op_time``, before it writes any rows."""
        self._enter(
            op_time,
            start_id=start_id,
            num_rows=batch_size,
            op_type=op_type,
            rows_before=rows_before,
            executors=_get_executor_count(self._table.spark),
            started_text=format_timestamp(op_time),
        )

    def finish(self, op_time: datetime, rows_after: int) -> None:
        """Record that a run has written all of its rows."""
        now = utc_now()
        self._enter(
            op_time,
            rows_after=rows_after,
            finished_text=format_timestamp(now),
            elapsed_seconds=(now - op_time).total_seconds(),
        )

    def finish_stopped(self) -> None:
        """Mark interrupted runs as finished. Call after backfilling their missing rows."""
        finished_df = self._stopped().withColumn(
            "finished_text", lit(format_timestamp(utc_now()))
        )
        self._enter_again(finished_df, withdrawn=False)

    def withdraw_stopped(self) -> None:
        """Soft-delete interrupted runs. Call after removing their rows from the target."""
        self._enter_again(self._stopped(), withdrawn=True)

    def runs(self) -> DataFrame:
        """Return one row per non-withdrawn run, with the columns of ``load_runs``.

        Each field takes its earliest non-null value.
        """
        first_non_null_exprs = (
            expr(
                f"min_by({name}, entered_at) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            )
            for name in RUN_FIELDS
        )
        return (
            self._entries()
            .groupBy("run_id")
            .agg(
                *first_non_null_exprs,
                max_by("withdrawn", "entered_at").alias("withdrawn"),
            )
            .filter("NOT withdrawn")
            .drop("withdrawn")
        )

    def _entries(self) -> DataFrame:
        if self._table.exists():
            return self._table.read()
        return from_records(self._table.spark, [], RUN_LOG_SCHEMA)

    def _stopped(self) -> DataFrame:
        return self.runs().filter("finished_text IS NULL")

    def _enter(self, op_time: datetime, **fields) -> None:
        run_id = (op_time - EPOCH) // timedelta(microseconds=1)
        fields.update(
            run_id=run_id, op_time=op_time, withdrawn=False, entered_at=utc_now()
        )
        entry = [fields.get(name) for name in ENTRY_FIELDS]
        self._table.write(from_records(self._table.spark, [entry], RUN_LOG_SCHEMA))

    def _enter_again(self, runs_df: DataFrame, withdrawn: bool) -> None:
        metadata_cols = {"withdrawn": lit(withdrawn), "entered_at": lit(utc_now())}
        self._table.write(runs_df.withColumns(metadata_cols))


def _get_executor_count(spark: SparkSession) -> int:
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return 1
    return max(
        1, sc.defaultParallelism // int(spark.conf.get("spark.executor.cores", "1"))
    )
