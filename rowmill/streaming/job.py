"""Base class for streaming jobs: work directory, query startup and backlog processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowmill.sources.files import FileTable
from rowmill.sources.scratch import scratch_step

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamingJob(ABC):
    """A streaming job that processes micro-batches idempotently.

    ``work_dir`` holds the checkpoint and the job's internal tables. A job created with the same
    directory resumes where the previous one stopped and replays the interrupted batch. There is no
    watermark, so late rows are never dropped.
    """

    output_mode = "append"

    def __init__(self, stream_df: DataFrame, work_dir: str):
        self.spark = stream_df.sparkSession
        self._stream = stream_df
        self._work_dir = work_dir

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch and write its results. It may be replayed after a restart."""

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or ``availableNow`` if unset.

        ``partitions`` overrides the session's shuffle partition count. For a stateful stream, the
        count used at the first start is fixed for the lifetime of the checkpoint.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._work_dir}/checkpoint")
            .foreachBatch(self._handle_and_tidy)
            .trigger(**trigger)
        )
        with _override_shuffle_partitions(self.spark, partitions):
            return writer.start()

    def catch_up(self, partitions: int | None = None) -> None:
        """Process all input that has arrived since the last checkpoint, then stop."""
        query = self.start(partitions=partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _handle_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_step(self.spark):
            self.handle(batch_df, batch_id)

    def _own_table(
        self, name: str, schema: StructType | str, **table_options
    ) -> FileTable:
        """Return an internal table in the work directory, creating an empty one on first use."""
        table = FileTable(
            self.spark, self._work_dir, "tables", name, schema=schema, **table_options
        )
        if not table.exists():
            (table.folder / "_CREATED").touch()
        return table


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    A streaming query copies the session config at startup, and there is no per-query setting.
    """
    if partitions is None:
        yield
        return
    previous = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, partitions)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, previous)
