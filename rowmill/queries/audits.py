"""Data quality audits of the large target table and its run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowmill.operators import audit, checksums, id_checks, reconcile, row_rules, run_log
from rowmill.plans.maintenance import roll_back_stopped_runs
from rowmill.scale.sizing import repartition_if_small
from rowmill.sources.inputs import DataFolder


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the id, run and value checks together, and count the findings of each.

    Returns one row per check. A target with no findings is ready for downstream use; otherwise the
    other audits provide the details.
    """
    data = DataFolder(spark, data_dir)
    return audit.audit_summary(data.read("loaded_rows"), data.read("load_runs"))


def tally_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of every logged run and flag shortfalls and surpluses.

    ``delta`` is the logged row count increase minus the batch size. The ``verdict`` is 'tallied',
    'surplus', 'short' or, if a count is missing, 'unknown'.
    """
    return run_log.check_run_counts(DataFolder(spark, data_dir).read("load_runs"))


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily runs, interruptions, wall time and throughput from logged timestamp strings.

    Timings include only runs whose start and finish timestamps are valid and in order. Runs with an
    invalid start are grouped under a null day.
    """
    return run_log.daily_report(DataFolder(spark, data_dir).read("load_runs"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of logged runs with overlapping id ranges.

    These runs read the same state before either had written. Each pair lists the lower run_id
    first, the overlapping range, and whether both runs finished.
    """
    return run_log.find_overlapping_runs(DataFolder(spark, data_dir).read("load_runs"))


def contested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id ranges claimed by multiple logged runs, with the number of runs for each.

    The result shows where runs collided, and stays small even if many runs claimed the same ids.
    """
    return run_log.contested_ranges(DataFolder(spark, data_dir).read("load_runs"))


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run with the target to find missing and duplicate rows that counts can hide.

    A row belongs to a run if it has the run's op_time and an id in its range. The result reports
    expected rows, found rows, missing ids and extra rows. A run is ``intact`` if it has no missing
    ids or extra rows.
    """
    data = DataFolder(spark, data_dir)
    return reconcile.reconcile_runs(data.read("loaded_rows"), data.read("load_runs"))


def unlogged_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows not covered by any logged run, as id ranges per load.

    These come from loads that bypassed the log. Each result row is a maximal range of consecutive
    ids with the same op_time, along with its row count.
    """
    data = DataFolder(spark, data_dir)
    return reconcile.unlogged_ranges(data.read("loaded_rows"), data.read("load_runs"))


def infer_unlogged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the start id and size of each unlogged batch from its stored values.

    Adding these batches to the log covers every unlogged row, so its float columns can be audited
    too. Batches that share an op_time are returned as separate rows.
    """
    data = DataFolder(spark, data_dir)
    return reconcile.infer_unlogged_batches(
        data.read("loaded_rows"), data.read("load_runs")
    )


def compare_sent_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each row sent to the writer reached the target unchanged.

    A sent row's ``verdict`` is 'stored' if a target row matches on all nine columns, 'altered' if
    one matches only on id and op_time, 'other_load' if only on id, and 'absent' otherwise.
    """
    data = DataFolder(spark, data_dir)
    return reconcile.compare_sent_stored(
        data.read("sent_rows"), data.read("loaded_rows")
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and attribute them to retried writes or concurrent loads.

    The ``cause`` is 'retry' if all of an id's rows share one op_time, which ``dedupe_table``
    repairs. Otherwise it is 'race', which ``reassign_colliding_ids`` repairs without losing rows.
    """
    return id_checks.duplicate_ids(DataFolder(spark, data_dir).read("loaded_rows"))


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the target's id sequence, which should start at 1.

    Interrupted runs and deletes leave gaps, and loads never fill them. Each row is a maximal range
    of missing ids below the maximum id, with its bounds and length.
    """
    return id_checks.id_gaps(DataFolder(spark, data_dir).read("loaded_rows"))


def collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loads into connected components by shared ids, so they can be repaired together.

    Two loads are linked if they stored the same id, and links are followed transitively. Each
    linked load is returned with its group's earliest op_time, load count and row count.
    """
    return id_checks.collision_groups(DataFolder(spark, data_dir).read("loaded_rows"))


def row_rule_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that violate the synthetic column rules, and count the violations.

    Full rows are written to quarantined_rows along with their invalid columns. The result counts
    violations per id, op_time and column. Floats are checked only where a logged run provides the
    batch size.
    """
    data = DataFolder(spark, data_dir, work_dir)
    quarantine = data.output_table(
        "quarantined_rows", schema=row_rules.INVALID_ROW_SCHEMA
    )
    invalid_df = row_rules.broken_rows(data.read("loaded_rows"), data.read("load_runs"))
    quarantine.write(invalid_df, "overwrite")
    return row_rules.count_violations(quarantine.read())


def verify_random_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute both random values for each logged row in seeded_rows, and return the mismatches.

    A row's batch size comes from its covering run with the lowest run_id. Rows not covered by any
    run are excluded. Each mismatch includes the stored and expected values.
    """
    data = DataFolder(spark, data_dir)
    runs_df = data.read("seeded_runs").withColumn("finished_text", lit(""))
    return row_rules.find_random_value_mismatches(
        repartition_if_small(data.read("seeded_rows"), "id"), runs_df
    )


def block_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum for each block of 1,000 ids in the target.

    Two copies of a table can then be compared without transferring rows. A block's checksum depends
    on all values of its rows, including duplicates, but not on row order.
    """
    return checksums.block_checksums(DataFolder(spark, data_dir).read("loaded_rows"))


def differing_blocks(
    spark: SparkSession,
    data_dir: str,
    other_dir: str | None = None,
    ids_per_block: int = 100,
) -> DataFrame:
    """Compare two copies of the target by checksum and return the id blocks that differ.

    The other copy is read from ``other_dir``. It defaults to a copy with interrupted runs rolled
    back, so the result lists the blocks that a replica must fetch after that repair.
    The ``difference`` is 'one_sided', 'id_count', 'row_count' or 'contents'.
    """
    data = DataFolder(spark, data_dir)
    other_table = DataFolder(spark, other_dir or data_dir).working_copy("loaded_rows")
    if other_dir is None:
        roll_back_stopped_runs(other_table, data.read("load_runs"))
    checksums_df = checksums.block_checksums(data.read("loaded_rows"), ids_per_block)
    return checksums.differing_blocks(
        checksums_df, checksums.block_checksums(other_table.read(), ids_per_block)
    )
