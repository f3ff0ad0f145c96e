"""Write to a target and reconcile the resulting row counts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowmill.errors import IdOverflowError, SchemaMismatchError
from rowmill.operators.state import TableState, table_state
from rowmill.sources.table import Table

log = logging.getLogger(__name__)

MAX_ID_BY_TYPE = {"smallint": 2**15 - 1, "int": 2**31 - 1, "bigint": 2**63 - 1}


@dataclass(frozen=True)
class Tally:
    """A target's state before and after a write, and the expected change in row count."""

    before: TableState
    after: TableState
    rows_expected: int
    rows_written: int

    @property
    def delta(self) -> int:
        """The target's actual row count minus its expected row count."""
        return self.after.row_count - self.before.row_count - self.rows_expected

    @property
    def tallied(self) -> bool:
        """Whether the row counts reconcile, as they do when there are no concurrent writers."""
        return self.delta == 0

    def __str__(self) -> str:
        status = (
            "rows tally"
            if self.tallied
            else f"rows do not tally, off by {self.delta:+}"
        )
        return (
            f"{self.before.row_count} rows before, {self.rows_written} written, "
            f"{self.after.row_count} after: {status}"
        )


def append_and_tally(
    target: Table,
    batch_df: DataFrame,
    rows_expected: int | None = None,
    before: TableState | None = None,
) -> Tally:
    """Append a batch without checking keys, then read the target back to reconcile row counts.

    The target should grow by ``rows_expected``, which defaults to the number of rows written. A
    mismatch is reported rather than raised because the rows are already stored. Pass a freshly read
    state as ``before`` to avoid a scan.
    """
    before = before or table_state(target.read())
    rows_written = target.write(conform_to_schema(batch_df, target.layout)).rows_written
    return _verify_write(
        target,
        before,
        rows_written if rows_expected is None else rows_expected,
        rows_written,
    )


def rewrite_and_reconcile(
    target: Table,
    df: DataFrame,
    expected_growth: int = 0,
    before: TableState | None = None,
) -> Tally:
    """Overwrite the target only if its row count changes by exactly ``expected_growth``.

    If the write fails or the counts do not match, the target keeps its existing rows.
    """
    before = before or table_state(target.read())
    rows_written = target.replace(df, expected_rows=before.row_count + expected_growth)
    return _verify_write(target, before, expected_growth, rows_written)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match the column order, name casing and types of ``schema``, such as a 32-bit ``ID``."""
    if sorted(map(str.lower, df.columns)) != sorted(map(str.lower, schema.names)):
        raise SchemaMismatchError(
            f"cannot store the columns {df.columns} as {schema.names}"
        )
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        [df[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )


def validate_id_capacity(target: Table, last_id: int) -> None:
    """Raise before anything is written if ``last_id`` would overflow the target's id column."""
    id_type = next(
        field.dataType.simpleString()
        for field in target.layout
        if field.name.lower() == "id"
    )
    if last_id > MAX_ID_BY_TYPE.get(id_type, MAX_ID_BY_TYPE["bigint"]):
        raise IdOverflowError(
            f"id {last_id} does not fit the target's {id_type} id column"
        )


def _verify_write(
    target: Table, before: TableState, rows_expected: int, rows_written: int
) -> Tally:
    tally = Tally(before, table_state(target.read()), rows_expected, rows_written)
    log.log(logging.INFO if tally.tallied else logging.WARNING, "%s: %s", target, tally)
    return tally
