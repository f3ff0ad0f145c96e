"""Load, validate and maintain tables of reproducible synthetic data on Spark."""

from rowmill.errors import RowmillError
from rowmill.operators.generate import (
    generate_batch,
    with_audit_columns,
    with_synthetic_values,
)
from rowmill.operators.state import TableState, table_state
from rowmill.plans.load import LoadReport, create_target, fill_to_goal, run_load
from rowmill.plans.resumable import ResumableLoader
from rowmill.plans.tally import Tally, append_and_tally
from rowmill.sources.files import FileTable, WorkingCopy
from rowmill.sources.run_log import RunLog
from rowmill.sources.table import Table
from rowmill.sources.warehouse import CatalogTable, WarehouseTable

__all__ = [
    "CatalogTable",
    "FileTable",
    "LoadReport",
    "ResumableLoader",
    "RowmillError",
    "RunLog",
    "Table",
    "TableState",
    "Tally",
    "WarehouseTable",
    "WorkingCopy",
    "append_and_tally",
    "create_target",
    "fill_to_goal",
    "generate_batch",
    "run_load",
    "table_state",
    "with_audit_columns",
    "with_synthetic_values",
]
