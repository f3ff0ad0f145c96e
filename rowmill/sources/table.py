"""Storage-independent table interface used by the jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmill.errors import (
    MissingTableError,
    TableExistsError,
    TallyError,
    WriteFailedError,
)
from rowmill.sources.location import Location
from rowmill.sources.scratch import materialize, get_checkpoint_folder

CREATION_MODES = ("ignore", "errorifexists")
SAVE_MODES = ("append", "overwrite", *CREATION_MODES)
SPARK_ERRORS = (PySparkException, Py4JJavaError)
ALREADY_EXISTS_ERROR_CLASSES = ("PATH_ALREADY_EXISTS", "TABLE_OR_VIEW_ALREADY_EXISTS")


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written, and whether the write was skipped because of its save mode."""

    rows_written: int
    skipped: bool = False


class RowCountObserver:
    """Counts rows during the action that consumes them, avoiding a separate pass."""

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        self.rows = rows.observe(self._observation, F.count("*").alias("rows"))

    @property
    def count(self) -> int:
        """The observed row count. Only available after the action has run."""
        return self._observation.get["rows"]


class Table(ABC):
    """A table identified by dataset and name."""

    def __init__(self, spark: SparkSession, dataset: str, name: str):
        self.spark = spark
        self.dataset = dataset
        self.name = name
        self._layout: StructType | None = None

    def __str__(self) -> str:
        return f"{self.dataset}.{self.name}"

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""

    @abstractmethod
    def _scan(self) -> DataFrame:
        """Read the table, assuming it exists."""

    @abstractmethod
    def _save(self, rows: DataFrame, mode: str) -> None:
        """Write in 'append' or 'overwrite' mode, which every data source supports."""

    def _create(self, rows: DataFrame) -> None:
        """Create the table. Where possible, implementations should fail if it already exists."""
        self._save(rows, "append")

    def read(self) -> DataFrame:
        """Return the table's current rows. Call again after a write to see the new data."""
        if not self.exists():
            raise MissingTableError(f"table {self} does not exist")
        rows = self._scan()
        self._layout = rows.schema
        return rows

    @property
    def layout(self) -> StructType:
        """The schema cached by the last read, which avoids listing a large table's files again."""
        return self._layout or self.read().schema

    def write(self, rows: DataFrame, mode: str = "append") -> WriteResult:
        """Write the rows using a Spark save mode. Every mode creates the table if it is missing."""
        if mode not in SAVE_MODES:
            raise ValueError(
                f"unknown save mode {mode!r}; choose from {', '.join(SAVE_MODES)}"
            )
        if mode == "overwrite" and self.exists():
            return WriteResult(self.replace(rows))
        observer = RowCountObserver(rows)
        with self.writing():
            if mode in ("append", "overwrite"):
                self._save(observer.rows, "append")
            elif not self._create_unless_present(observer.rows):
                if mode == "ignore":
                    return WriteResult(0, skipped=True)
                raise TableExistsError(f"table {self} exists already")
        return WriteResult(observer.count)

    def replace(self, rows: DataFrame, expected_rows: int | None = None) -> int:
        """Overwrite the table with rows that may be derived from it, and return the row count.

        The table is not modified until the new rows are staged and their count is validated.
        The staged data is retained until the overwrite succeeds.
        """
        observer = RowCountObserver(rows)
        checkpoint_dir = Location(self.spark, get_checkpoint_folder(self.spark))
        with self.writing(), checkpoint_dir.staging_folder(
            "rowmill-replacement"
        ) as staging_dir:
            staged_df = materialize(observer.rows, staging_dir.path)
            self._check_count(observer.count, expected_rows)
            self._save(staged_df, "overwrite")
        return observer.count

    def _create_unless_present(self, rows: DataFrame) -> bool:
        if self.exists():
            return False
        try:
            self._create(rows)
        except AnalysisException as error:
            if error.getCondition() not in ALREADY_EXISTS_ERROR_CLASSES:
                raise
            return False
        return True

    def _check_count(self, actual: int, expected: int | None) -> None:
        if expected not in (None, actual):
            raise TallyError(
                f"rewriting {self} gave {actual} rows instead of {expected}"
            )

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Re-raise Spark and storage errors from the block as ``WriteFailedError``."""
        try:
            yield
        except (*SPARK_ERRORS, OSError) as error:
            raise WriteFailedError(
                f"writing to {self} failed: {summarize_error(error)}"
            ) from error


def summarize_error(error: Exception) -> str:
    """Return a Spark error message as a single line, without the Java stack trace."""
    return " ".join(str(error).split("\n\tat ")[0].split())
