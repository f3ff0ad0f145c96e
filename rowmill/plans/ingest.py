"""Ingestion of untyped batch files: store valid rows and quarantine invalid lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowmill.operators.generate import with_audit_columns
from rowmill.operators.staged_lines import FIELD_TYPES, parse_lines
from rowmill.plans.tally import conform_to_schema
from rowmill.sources.table import RowCountObserver, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """The parsed lines with their verdicts, and the read, stored and quarantined counts."""

    lines: DataFrame
    lines_read: int
    rows_stored: int
    lines_quarantined: int

    @property
    def tallied(self) -> bool:
        """Whether the stored and quarantined counts add up to the number of lines read."""
        return self.rows_stored + self.lines_quarantined == self.lines_read

    def __str__(self) -> str:
        return (
            f"{self.lines_read} lines read, {self.rows_stored} stored, "
            f"{self.lines_quarantined} quarantined: lines {'' if self.tallied else 'do not '}tally"
        )


def ingest_lines(
    lines_df: DataFrame, target: Table, quarantine: Table, op_type: str
) -> IngestReport:
    """Append valid lines to the target as one load with audit columns, and quarantine the rest.

    ``lines_df`` has file_name, line_no and raw_line. The quarantine stores these plus the verdict.
    """
    observer = RowCountObserver(lines_df)
    valid_df = parse_lines(observer.rows).filter("verdict = 'ok'").select(*FIELD_TYPES)
    target_result = target.write(
        conform_to_schema(with_audit_columns(valid_df, op_type), target.layout)
    )

    parsed_df = parse_lines(lines_df)
    invalid_df = parsed_df.filter("verdict != 'ok'").select(
        "file_name", "line_no", "verdict", "raw_line"
    )
    quarantine_result = quarantine.write(invalid_df)

    report = IngestReport(
        parsed_df,
        observer.count,
        target_result.rows_written,
        quarantine_result.rows_written,
    )
    log.log(
        logging.INFO if report.tallied else logging.WARNING, "%s: %s", target, report
    )
    return report
