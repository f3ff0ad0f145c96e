"""Batch and streaming access to the input tables in a data folder.

Each table is stored as ``<name>.parquet``, either a single file or a folder of files.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rowmill.errors import MissingTableError
from rowmill.schema import TABLE_SCHEMAS
from rowmill.sources.files import FileTable, WorkingCopy
from rowmill.sources.location import Location
from rowmill.sources.scratch import make_scratch_path

DEFAULT_DATASET = "test"

# Cap the micro-batch size so that a large backlog is processed incrementally.
BYTES_PER_TRIGGER = 64 * 2**30
# By default, Spark silently skips files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT = "36500d"


class DataFolder:
    """Provides access to the tables in a read-only data folder.

    Writes go to a separate work folder. Reusing ``work_dir`` lets a job resume from an earlier
    job's output. Without it, writes go to scratch space and are deleted on application exit.
    """

    def __init__(self, spark: SparkSession, path: str, work_dir: str | None = None):
        self.spark = spark
        self._folder = Location(spark, path)
        self._work_dir = work_dir

    @cached_property
    def work_dir(self) -> str:
        """The root folder for working copies and output tables, organized by dataset and name."""
        return self._work_dir or make_scratch_path(self.spark, "work")

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table using ``schema``, falling back to its declared schema, then to inference."""
        schema = schema or TABLE_SCHEMAS.get(name)
        return self.spark.read.load(self._locate(name).path, "parquet", schema)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream using its declared schema."""
        return read_parquet_stream(
            self.spark, self._locate(name).path, TABLE_SCHEMAS[name]
        )

    def working_copy(self, name: str, dataset: str = DEFAULT_DATASET) -> WorkingCopy:
        """Return a writable shallow clone of a table."""
        return WorkingCopy(self.read(name), dataset, name, self.work_dir)

    def output_table(
        self, name: str, dataset: str = DEFAULT_DATASET, **kwargs
    ) -> FileTable:
        """Return an output table in the work folder. ``kwargs`` are passed to FileTable."""
        return FileTable(self.spark, self.work_dir, dataset, name, **kwargs)

    def _locate(self, name: str) -> Location:
        location = self._folder / f"{name}.parquet"
        if not location.exists():
            raise MissingTableError(f"there is no table {name} in {self._folder.path}")
        return location


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream a single Parquet file or the files arriving in a folder, regardless of file age."""
    if Location(spark, path).is_file():
        # The file source only accepts a folder or a glob, so convert the file path to a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    options = {"maxBytesPerTrigger": bytes_per_trigger, "maxFileAge": NO_FILE_AGE_LIMIT}
    return spark.readStream.load(path, "parquet", schema, **options)
