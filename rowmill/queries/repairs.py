"""Merge and repair jobs that run on a working copy of a data folder's target tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from rowmill.plans import maintenance
from rowmill.sources.inputs import DataFolder


def resume_stopped_loads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume interrupted runs and return the appended rows.

    Ids that an interrupted run reserved but no load has written are backfilled using that run's
    batch size, op_type and op_time. Existing rows are not modified.
    """
    data = DataFolder(spark, data_dir, work_dir)
    target = data.working_copy("loaded_rows")
    return maintenance.resume_stopped_runs(target, data.read("load_runs")).changes


def rollback_stopped_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll back partial writes from interrupted runs and return the updated target.

    A row is deleted if it matches an interrupted run and no completed run. Rows that other loads
    wrote with the same ids are preserved.
    """
    data = DataFolder(spark, data_dir, work_dir)
    target = data.working_copy("loaded_rows")
    maintenance.roll_back_stopped_runs(target, data.read("load_runs"))
    return target.read()


def append_new_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append and return the incoming rows whose id is not yet in the target.

    This makes replaying a batch idempotent. If several incoming rows share a new id, the one with
    the lowest send_id is appended.
    """
    data = DataFolder(spark, data_dir, work_dir)
    target = data.working_copy("loaded_rows")
    return maintenance.append_new_ids(target, data.read("sent_rows")).changes


def upsert_sent_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert incoming rows by id and return the target annotated with each row's origin.

    The latest incoming row per id is marked 'inserted' if the id is new. If it is strictly newer
    than all existing rows with that id, it overwrites them and is marked 'replaced'. All other
    existing rows are marked 'kept'.
    """
    data = DataFolder(spark, data_dir, work_dir)
    target = data.working_copy("loaded_rows")
    return maintenance.upsert(target, data.read("sent_rows"), annotate=True).annotated


def dedupe_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the target by id and return it with the number of rows dropped per id.

    The row from the earliest load is kept. Ties are broken by the smallest values, so the result
    is deterministic.
    """
    target = DataFolder(spark, data_dir, work_dir).working_copy("loaded_rows")
    return maintenance.deduplicate(target, annotate=True).annotated


def reassign_colliding_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve id collisions between concurrent loads and return the reassignments.

    For each id, the rows with the earliest op_time keep it. The other (id, op_time) groups get new
    ids after the max id, ordered by op_time and then id. No rows are dropped and no other values
    change.
    """
    target = DataFolder(spark, data_dir, work_dir).working_copy("loaded_rows")
    return maintenance.reassign_colliding_ids(target).changes


def assign_missing_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill null ids with each target's next available ids and return the updated rows.

    This unblocks targets that have only null ids. Ids are assigned in order of op_time and then row
    values, and each duplicate row gets its own id.
    """
    targets = DataFolder(spark, data_dir, work_dir).working_copy("target_rows")
    return maintenance.assign_missing_ids(targets).changes


def close_id_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Renumber each target from 1 to reclaim unused ids and return the targets that changed.

    Id order and duplicate ids are preserved, and no other values change. The result contains each
    target's previous id range and new max id.
    """
    targets = DataFolder(spark, data_dir, work_dir).working_copy("target_rows")
    return maintenance.close_id_gaps(targets).changes


def regenerate_broken_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair and return the rows from logged runs whose synthetic columns fail validation.

    Only the ``broken_columns`` are regenerated, using the row's id and its run's batch size.
    """
    data = DataFolder(spark, data_dir, work_dir)
    target = data.working_copy("loaded_rows")
    repaired_df = maintenance.mend_broken_rows(target, data.read("load_runs")).changes
    return repaired_df.withColumn("broken_columns", array_join("broken_columns", ","))
