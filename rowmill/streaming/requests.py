"""Streaming job that processes load requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rowmill.functions.clock import utc_now
from rowmill.operators.allocation import allocate_ranges, generate_allocated_rows
from rowmill.operators.state import target_states
from rowmill.plans.tally import conform_to_schema
from rowmill.sources.location import Location
from rowmill.sources.scratch import materialize, make_scratch_path
from rowmill.sources.table import Table
from rowmill.streaming.job import StreamingJob

LEDGER_SCHEMA = (
    "request_id bigint, target_id bigint, num_rows int, op_type string, requested_at timestamp, "
    "verdict string, start_id bigint, end_id bigint, op_time timestamp, batch_id bigint"
)


class RequestLoader(StreamingJob):
    """Allocates the target's next id range to each new request and appends its rows exactly once.

    A micro-batch's allocations are committed atomically to a ledger before any rows are written.
    A batch replayed after a restart reuses its ledger partition and appends only the missing rows.
    No batch reads another's partition: the streaming state deduplicates requests, and a table with
    one row per target tracks the next ids.

    ``targets`` holds the rows of all targets, and must have no other writer while the job runs.
    """

    def __init__(
        self, requests: DataFrame, catalog: DataFrame, targets: Table, work_dir: str
    ):
        super().__init__(requests.dropDuplicates(["request_id"]), work_dir)
        self._targets = targets
        self._ledger = self._own_table(
            "ledger", LEDGER_SCHEMA, partition_by=["batch_id"]
        )
        self._drafts = Location(self.spark, work_dir) / "drafts"
        self._states_folder = self._drafts.temporary_folder("states")
        states = target_states(catalog, targets.read()).select(
            "target_id", "readiness", "next_id"
        )
        self._states = materialize(states, self._states_folder.path)

    def decisions(self) -> DataFrame:
        """Return every request processed so far, with its verdict and any allocated id range."""
        return self._ledger.read()

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Streaming state is committed only if the whole batch is consumed, so do that on replay too.
        requests_path = make_scratch_path(self.spark, "requests")
        batch_df.write.parquet(requests_path)
        ledger_partition = self._ledger.folder / f"batch_id={batch_id}"
        is_replay = ledger_partition.exists()
        if not is_replay:
            staging_dir = self._drafts.temporary_folder("batch")
            # Read through the main session, as a stateful stream's session disables adaptive execution.
            requests = self.spark.read.schema(batch_df.schema).parquet(requests_path)
            allocations = allocate_ranges(requests, self._states)
            materialize(
                allocations.withColumn("op_time", lit(utc_now())), staging_dir.path
            )
            staging_dir.rename_to(ledger_partition)

        committed_allocations = self.spark.read.schema(LEDGER_SCHEMA).parquet(
            ledger_partition.path
        )
        rows = generate_allocated_rows(
            committed_allocations, landed=self._targets.read() if is_replay else None
        )
        self._targets.write(
            conform_to_schema(rows.drop("request_id"), self._targets.layout)
        )
        self._advance(committed_allocations)

    def compact(self) -> None:
        """Merge all ledger partitions but the latest. Call only while the stream is stopped."""
        # The last batch may be replayed, so it must keep its own partition.
        last_batch_id = self.decisions().agg(F.max("batch_id")).first()[0]
        batch_id_col = when(col("batch_id") == last_batch_id, col("batch_id"))
        self._ledger.replace(
            self.decisions().withColumn("batch_id", batch_id_col).hint("rebalance")
        )

    def _advance(self, allocations: DataFrame) -> None:
        next_free_ids = allocations.groupBy("target_id").agg(
            F.max("end_id").alias("first_free")
        )
        states = self._states.join(next_free_ids, "target_id", "left").selectExpr(
            "target_id", "readiness", "greatest(next_id, first_free) AS next_id"
        )
        previous_dir = self._states_folder
        new_dir = self._drafts.temporary_folder("states")
        self._states, self._states_folder = materialize(states, new_dir.path), new_dir
        previous_dir.remove_if_own()
