"""Inspect a target's state and write it with different save modes, formats and layouts."""

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowmill.errors import TableExistsError
from rowmill.operators import state
from rowmill.plans.compaction import compact, month_summary, monthly_table
from rowmill.schema import ROW_COLUMNS, ROW_SCHEMA
from rowmill.sources.files import WorkingCopy, make_scratch_table
from rowmill.sources.inputs import DEFAULT_DATASET, DataFolder
from rowmill.sources.records import from_records
from rowmill.sources.table import SAVE_MODES

STORAGE_FORMATS = ("parquet", "orc", "json", "csv")


def table_state_sql(
    spark: SparkSession, data_dir: str, view: str = "load_target"
) -> DataFrame:
    """Register the target as a SQL view and query its row count, max id and next id.

    All three come from a single scan, so they are consistent. The next id of an empty target is 1.
    The view remains available for the rest of the session.
    """
    return state.query_state_via_view(
        DataFolder(spark, data_dir).read("loaded_rows"), view
    )


def preview_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target's 20 lowest ids.

    Unlike the first rows of a scan, the result is deterministic. ``place`` is a 1-based row number,
    and a duplicate id appears once for each of its rows.
    """
    return state.lowest_ids(DataFolder(spark, data_dir).read("loaded_rows"))


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target's row count, distinct id count and max id as of each load.

    Loads are identified by op_time, so no run log is needed. Each row contains what the load added
    and the running totals including it. An id is attributed to the earliest load that wrote it.
    """
    return state.state_history(DataFolder(spark, data_dir).read("loaded_rows"))


def write_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incoming rows with each save mode, to both an existing and a missing target.

    Each of the eight writes uses a separate target. Its result row contains the outcome ('written',
    'skipped', or 'refused' with an error) and the target's state after the write.
    """
    data = DataFolder(spark, data_dir)
    existing_df = data.read("loaded_rows")
    batch_df = data.read("sent_rows").select(*ROW_COLUMNS)

    def try_write(mode: str, target_existed: bool) -> tuple:
        if target_existed:
            target = WorkingCopy(existing_df, DEFAULT_DATASET, "loaded_rows")
        else:
            target = make_scratch_table(spark, "loaded_rows", schema=ROW_SCHEMA)
        try:
            outcome = "skipped" if target.write(batch_df, mode).skipped else "written"
        except TableExistsError:
            outcome = "refused"
        after = state.table_state(target.read())
        return mode, target_existed, outcome, after.row_count, after.max_id

    cases = [
        (mode, target_existed)
        for mode in SAVE_MODES
        for target_existed in (True, False)
    ]
    return from_records(
        spark,
        _run_concurrently(spark, try_write, cases),
        "save_mode string, target_existed boolean, outcome string, "
        "rows_after bigint, max_id_after bigint",
    )


def copy_table_formats(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    dataset: str = DEFAULT_DATASET,
    table: str = "loaded_rows",
    formats: Sequence[str] = STORAGE_FORMATS,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy the target to each storage format, read the copies back and return their union.

    Each copy is written to the table ``<table>_<format>`` in the dataset. All values are preserved.
    """
    data = DataFolder(spark, data_dir, work_dir)
    source_df = data.read(table)
    open_table = functools.partial(
        data.output_table, schema=source_df.schema, options=options
    )

    def copy_as(storage_format: str) -> DataFrame:
        target = open_table(
            f"{table}_{storage_format}", dataset, storage_format=storage_format
        )
        target.write(source_df, "overwrite")
        return target.read().select(lit(storage_format).alias("storage_format"), "*")

    return functools.reduce(
        DataFrame.unionByName, _run_concurrently(spark, copy_as, zip(formats))
    )


def compact_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the target into a table partitioned by load month and summarise each partition.

    Frequent small appends produce many small files, which are slow to scan. The output contains
    exactly the same rows and is reconciled against the source. A rerun overwrites it.
    """
    data = DataFolder(spark, data_dir, work_dir)
    output = monthly_table(spark, data.work_dir, DEFAULT_DATASET, "monthly_rows")
    compact(data.read("loaded_rows"), output)
    return month_summary(output)


def _run_concurrently(
    spark: SparkSession, job: Callable, arguments: Iterable[tuple]
) -> list:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), *args)
            for args in arguments
        ]
        return [future.result() for future in futures]
