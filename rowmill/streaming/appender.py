"""Idempotent streaming append that writes each distinct delivered row exactly once."""

from pyspark.sql import DataFrame

from rowmill.operators.repair import unstored_rows
from rowmill.plans.tally import conform_to_schema
from rowmill.scale.id_cover import IdPruningFilter
from rowmill.schema import ROW_COLUMNS
from rowmill.sources.table import Table
from rowmill.streaming.job import StreamingJob


class IdempotentAppender(StreamingJob):
    """Appends delivered rows that are not already in the target, comparing all nine columns.

    Rows are deduplicated against the target itself, so there is no state to grow or expire.
    Redeliveries are detected however late they arrive, and a replayed batch adds only missing rows.
    Each batch reads only the files that overlap its id ranges and writes each range to separate
    files, so a few late rows touch only a few files, regardless of the table's size.
    """

    def __init__(self, deliveries: DataFrame, target: Table, work_dir: str):
        super().__init__(deliveries.select(*ROW_COLUMNS), work_dir)
        self._target = target

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        target_df = self._target.read()
        id_filter = IdPruningFilter(batch_df)
        new_rows = unstored_rows(
            conform_to_schema(batch_df, target_df.schema),
            target_df.filter(id_filter.holds_id),
        )
        self._target.write(
            conform_to_schema(id_filter.arrange(new_rows), target_df.schema)
        )
