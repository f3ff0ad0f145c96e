"""Test data builders and fault injection helpers."""

from collections import namedtuple
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, spark_partition_id, when

from rowmill.schema import ROW_COLUMNS, ROW_SCHEMA, TABLE_SCHEMAS
from rowmill.sources.records import from_records
from rowmill.sources.table import Table
from tests.comparing import expected_synthetic_values

StoredRow = namedtuple("StoredRow", ROW_COLUMNS)
Run = namedtuple(
    "Run",
    "run_id start_id num_rows op_type op_time rows_before rows_after executors "
    "started_text finished_text elapsed_seconds",
)
Request = namedtuple("Request", "request_id target_id num_rows op_type requested_at")


def at(hours: float = 0, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
        hours=hours, microseconds=microseconds
    )


def row(
    row_id: int, op_time: datetime | None = None, batch_size: int = 10, **overrides
) -> StoredRow:
    """Build a row as the loader would generate it, with optional field overrides."""
    default_row = StoredRow(
        row_id,
        *expected_synthetic_values(row_id, batch_size),
        "insert",
        op_time or at()
    )
    return default_row._replace(**overrides)


def run(
    run_id: int, start_id: int | None, num_rows: int | None, op_time=None, **overrides
) -> Run:
    """Build a completed run record, with optional field overrides."""
    timestamps = ("01/01/2024 00:00:00.00", "01/01/2024 00:00:30.30")
    default_run = Run(
        run_id, start_id, num_rows, "insert", op_time, 0, num_rows, 2, *timestamps, 30.0
    )
    return default_run._replace(**overrides)


def make_rows_df(spark: SparkSession, rows) -> DataFrame:
    return from_records(spark, rows, ROW_SCHEMA)


def make_runs_df(spark: SparkSession, runs) -> DataFrame:
    return from_records(spark, runs, TABLE_SCHEMAS["load_runs"])


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a copy of the DataFrame that raises an error when evaluated."""
    error_expr = when(spark_partition_id() >= 0, raise_error("made to fail"))
    return df.repartition(1).withColumn("padding", error_expr.otherwise(df.padding))


@contextmanager
def stopped_while_writing(target: Table | str, share: str):
    """Make the next write to ``target`` store only rows matching predicate ``share``, then fail."""
    original_write = Table.write

    def write_with_partial_failure(table, rows):
        if str(table) != str(target):
            return original_write(table, rows)
        original_write(table, rows.filter(share))
        raise ConnectionError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        ConnectionError, match="stopped"
    ):
        patch.setattr(Table, "write", write_with_partial_failure)
        yield


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    """Temporarily override Spark session config values."""
    previous = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
