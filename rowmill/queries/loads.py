"""Load jobs that run on a working copy of a data folder's target tables.

If no batch size is given, it is derived from the target's row count.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from rowmill.operators.generate import generate_batch
from rowmill.operators.staged_lines import FIELD_TYPES
from rowmill.operators.state import table_state
from rowmill.plans import load, tally
from rowmill.plans.ingest import ingest_lines
from rowmill.plans.resumable import JOURNAL_SCHEMA, ResumableLoader
from rowmill.schema import ROW_COLUMNS, ROW_SCHEMA
from rowmill.sources.files import make_scratch_table
from rowmill.sources.inputs import DEFAULT_DATASET, DataFolder
from rowmill.sources.records import from_records

DEFAULT_OP_TYPE = "insert"


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    dataset: str = DEFAULT_DATASET,
    table: str = "loaded_rows",
    batch_size: int | None = None,
    op_type: str = DEFAULT_OP_TYPE,
) -> DataFrame:
    """Append one batch of synthetic rows to the target and reconcile the row counts.

    Batch ids run from ``start_id`` (the max existing id plus 1) to ``end_id`` (exclusive). The
    default batch size is 1,000 plus half the target's row count. The single result row contains the
    counts before and after, their ``delta`` from the expected growth, and the formatted run times.
    A count mismatch is only reported. A missing target, a failed write or a non-empty target with
    only null ids raises an error. The reconciliation and 20 stored ids are also printed to stderr.
    """
    target = DataFolder(spark, data_dir, work_dir).working_copy(table, dataset)
    report = load.run_load(
        target, _get_batch_size if batch_size is None else batch_size, op_type
    )
    print(report, file=sys.stderr)
    return from_records(spark, [report.as_record()], load.REPORT_SCHEMA)


def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the batch that the next load would append, without writing it.

    Use this as a dry run or to pass the rows to another writer. All values except op_time are
    determined by the row's id and the batch size.
    """
    state = table_state(DataFolder(spark, data_dir).read("loaded_rows"))
    return generate_batch(
        spark, state.next_id, _get_batch_size(state.row_count), DEFAULT_OP_TYPE
    )


def load_from_empty(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create a target, load it twice and return it. Ids start at 1 and continue across loads.

    The loads use op_type 'first' and 'second'. Each has a batch size of 100 plus a quarter of the
    row count of loaded_rows.
    """
    data = DataFolder(spark, data_dir, work_dir)
    batch_size = 100 + data.read("loaded_rows").count() // 4
    target = data.output_table("new_rows", schema=ROW_SCHEMA)
    load.create_target(target)
    for op_type in ("first", "second"):
        load.run_load(target, batch_size, op_type)
    return target.read()


def append_and_tally(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append all incoming rows unchanged, reconcile row counts and return the updated target.

    Use this for externally generated batches. Keys are not validated and timestamps are not reset,
    so duplicate rows and ids are preserved. The reconciliation is printed to stderr.
    """
    data = DataFolder(spark, data_dir, work_dir)
    target = data.working_copy("loaded_rows")
    counts = tally.append_and_tally(target, data.read("sent_rows").select(*ROW_COLUMNS))
    print(counts, file=sys.stderr)
    return target.read()


def fill_to_goal(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load batches until the target has grown by a third plus 350 rows, reconciling each batch.

    The batch size is 100 plus an eighth of the initial row count; the last batch may be smaller.
    Each batch starts from the persisted state, so an interruption loses at most one batch. Returns
    one row per batch.
    """
    target = DataFolder(spark, data_dir, work_dir).working_copy("loaded_rows")
    size = target.read().count()
    results = load.fill_to_goal(
        target, size + 350 + size // 3, 100 + size // 8, DEFAULT_OP_TYPE
    )
    return from_records(
        spark,
        [
            (
                number,
                batch.before.next_id,
                batch.rows_written,
                batch.after.row_count,
                batch.tallied,
            )
            for number, batch in enumerate(results, start=1)
        ],
        "round_no int, start_id bigint, rows_written bigint, rows_after bigint, tallied boolean",
    )


def rerun_safe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failures before and after an append to show that a batch is written exactly once.

    The first attempt stops after reserving its ids, and the second right after writing its rows.
    The third reuses the same idempotency token and is a no-op. The fourth is a new load.
    """
    target = DataFolder(spark, data_dir).working_copy("loaded_rows")
    journal = make_scratch_table(spark, "journal", schema=JOURNAL_SCHEMA)
    batch_size = 1000 + target.read().count() // 10

    attempts = []
    for token, should_append in (("a", False), ("a", True), ("a", True), ("b", True)):
        loader = ResumableLoader(target, journal)
        claim = loader.claim(token, batch_size, DEFAULT_OP_TYPE)
        added = loader.land(claim) if should_append else 0
        after = table_state(target.read())
        attempts.append(
            (len(attempts) + 1, claim.start_id, added, after.row_count, after.max_id)
        )
    return from_records(
        spark,
        attempts,
        "attempt int, start_id bigint, rows_added bigint, rows_after bigint, max_id_after bigint",
    )


def ingest_staged_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest staged lines that match the schema, quarantine the rest and return each line's status.

    A valid line has seven comma-separated fields, a 32-bit id and finite floats. Its ``verdict`` is
    'ok', with the parsed values, or the first validation error: 'field_count', 'id_missing',
    'id_malformed', 'id_overflow' or 'float_malformed'. The combined row count of the two tables is
    reconciled against the number of input lines.
    """
    data = DataFolder(spark, data_dir, work_dir)
    target = data.output_table("ingested_rows", schema=ROW_SCHEMA)
    if not target.exists():
        load.create_target(target)
    quarantine = data.output_table("quarantined_lines")
    report = ingest_lines(data.read("staged_lines"), target, quarantine, "ingest")
    return report.lines.select("line_id", "verdict", *FIELD_TYPES)


def _get_batch_size(row_count: int) -> int:
    return 1000 + row_count // 2
