"""Streaming jobs that incrementally process a data folder's tables.

Each job processes the available files and stops. When rerun with the same ``work_dir``, it resumes
from its checkpoint and processes only new files. Without a ``work_dir``, it starts from the
beginning in a scratch directory. A stateful stream keeps the session's shuffle partition count
from its first run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators.allocation import IS_ALLOCATED
from rowmill.scale.joins import lookup_join
from rowmill.sources.inputs import DataFolder
from rowmill.streaming.appender import IdempotentAppender
from rowmill.streaming.monitors import (
    RunProgressMonitor,
    create_hourly_volume_monitor,
    create_target_state_monitor,
)
from rowmill.streaming.requests import RequestLoader


def stream_load_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process each incoming load request exactly once and return its allocated id range.

    Each batch uses its target's next available ids and the request's op_type. Duplicate requests
    are detected no matter how late they arrive. ``final_max_id`` is read back from the target.
    """
    data = DataFolder(spark, data_dir, work_dir)
    catalog = data.read("target_tables")
    targets = data.working_copy("target_rows")
    job = RequestLoader(data.stream("load_requests"), catalog, targets, data.work_dir)
    job.catch_up()
    max_ids = targets.read().groupBy("target_id").agg(F.max("id").alias("final_max_id"))
    return lookup_join(
        job.decisions().filter(IS_ALLOCATED), max_ids, ["target_id"]
    ).selectExpr(
        "request_id",
        "target_id",
        "end_id - start_id AS rows_written",
        "start_id",
        "final_max_id",
    )


def stream_append_once(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming rows, then append and return those not already in the target.

    Rows are compared on all nine columns, so a row with the same id but different values is not a
    duplicate.
    """
    data = DataFolder(spark, data_dir, work_dir)
    target = data.working_copy("loaded_rows")
    IdempotentAppender(data.stream("sent_rows"), target, data.work_dir).catch_up()
    return target.own_rows()


def stream_target_states(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each target's row count, max id and next id as rows arrive.

    The state is persisted in a table, so a load can look up its start id without a target scan.
    """
    data = DataFolder(spark, data_dir, work_dir)
    monitor = create_target_state_monitor(data.stream("target_rows"), data.work_dir)
    monitor.catch_up()
    return monitor.current()


def stream_run_tally(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each run's progress as its rows arrive, including the number of pending ids.

    Redelivered rows increase ``rows_seen`` but not ``ids_seen``, so a run is complete exactly when
    ``ids_awaited`` is 0. Rows that match no logged run are excluded.
    """
    data = DataFolder(spark, data_dir, work_dir)
    monitor = RunProgressMonitor(
        data.stream("sent_rows"), data.read("load_runs"), data.work_dir
    )
    monitor.catch_up()
    return monitor.current()


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count total and late-arriving rows per load hour and op_type.

    A row is late if it arrives more than an hour after its op_time. Late rows are still counted in
    the UTC hour of their op_time.
    """
    data = DataFolder(spark, data_dir, work_dir)
    monitor = create_hourly_volume_monitor(data.stream("sent_rows"), data.work_dir)
    monitor.catch_up()
    return monitor.current()
