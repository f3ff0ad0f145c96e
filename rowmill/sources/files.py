"""File-based tables, each stored in its own folder."""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, unix_micros, when
from pyspark.sql.types import StructType

from rowmill.errors import SettingsError
from rowmill.functions.clock import utc_now
from rowmill.sources.location import Location
from rowmill.sources.scratch import make_scratch_path
from rowmill.sources.table import RowCountObserver, Table

# A name is one path segment: no separators, glob characters or dots (used by auxiliary folders).
TABLE_NAME_PATTERN = re.compile(r"[^/\\:.*?\[\]{}]+")

# By default, text formats truncate microseconds, trim whitespace, split rows at line breaks, drop
# NUL characters next to quotes, and read malformed records as nulls.
TEXT_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}
LOSSLESS_OPTIONS = {
    "json": TEXT_FORMAT_OPTIONS,
    "csv": {
        **TEXT_FORMAT_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class FileTable(Table):
    """A table stored under ``root/dataset/name`` in any file format that Spark supports.

    Values round-trip losslessly in Parquet, ORC, JSON and CSV. JSON and CSV require an explicit
    ``schema``. Writing a timestamp within the last second of 1969 to ORC fails, because it would
    be read back one second later.

    Replaced data is kept as a backup in a sibling folder, ``name.replaced-<time>``. If set,
    ``keep_replaced`` limits how many recent backups are retained. Only data written by this
    process is ever deleted; pre-existing data is left for its owner to clean up.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dataset: str,
        name: str,
        *,
        storage_format: str = "parquet",
        schema: StructType | str | None = None,
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        keep_replaced: int | None = None,
    ):
        for identifier in (dataset, name):
            if not TABLE_NAME_PATTERN.fullmatch(identifier):
                raise SettingsError(f"{identifier!r} cannot name a dataset or table")
        super().__init__(spark, dataset, name)
        self.storage_format = storage_format
        self.schema = schema
        self.options = {**LOSSLESS_OPTIONS.get(storage_format, {}), **(options or {})}
        self.partition_by = list(partition_by)
        self.keep_replaced = keep_replaced
        self._replaced: list[Location] = []
        self._dataset_folder = Location(spark, root) / dataset
        self._home = self._dataset_folder / name
        self._outgoing = self._dataset_folder / f"{name}.outgoing"

    @property
    def folder(self) -> Location:
        """The data folder, or ``name.outgoing`` if a replace was interrupted between renames."""
        if not self._home.exists() and self._outgoing.exists():
            return self._outgoing
        return self._home

    def exists(self) -> bool:
        return self.folder.exists()

    def replace(self, df: DataFrame, expected_rows: int | None = None) -> int:
        """Write to a staging folder, validate the row count, then swap it with the table folder."""
        observer = RowCountObserver(df)
        with self.writing():
            staging_folder = self._dataset_folder.temporary_folder(
                f"{self.name}.incoming"
            )
            self._save_to(staging_folder, observer.rows, "append")
            self._check_count(observer.count, expected_rows)
            if self._home.exists():
                self._retire_outgoing()
                self._home.rename_to(self._outgoing)
            staging_folder.rename_to(self._home)
            self._retire_outgoing()
        if self.keep_replaced is not None:
            self.free_replaced(self.keep_replaced)
        return observer.count

    def replaced_folders(self) -> list[Location]:
        """List the table's backup folders, newest first, including those from other processes."""
        names = reversed(self._dataset_folder.names())
        return [
            self._dataset_folder / n
            for n in names
            if n.startswith(f"{self.name}.replaced-")
        ]

    def free_replaced(self, keep: int = 0) -> None:
        """Delete backups of data written by this process, except among the latest ``keep``."""
        while len(self._replaced) > keep:
            self._replaced.pop(0).remove_if_own()

    def _scan(self) -> DataFrame:
        options = self.options
        if self.storage_format == "csv":
            # Nulls are written as empty fields and empty strings as "". The reader distinguishes
            # them only if nullValue is a sentinel that never occurs in the data.
            options = {"nullValue": uuid.uuid4().hex, **options}
        return self.spark.read.load(
            self.folder.path, self.storage_format, self.schema, **options
        )

    def _save(self, df: DataFrame, mode: str) -> None:
        self._save_to(self.folder, df, mode)

    def _create(self, df: DataFrame) -> None:
        self._save_to(self._home, df, "errorifexists")

    def _save_to(self, folder: Location, df: DataFrame, mode: str) -> None:
        if self.storage_format == "orc":
            timestamp_cols = (name for name, dtype in df.dtypes if dtype == "timestamp")
            df = df.withColumns(
                {name: _validate_orc_timestamp(name) for name in timestamp_cols}
            )
        writer = df.write.options(**self.options)
        writer.save(folder.path, self.storage_format, mode, self.partition_by or None)

    def _retire_outgoing(self) -> None:
        if self._outgoing.exists():
            backup = (
                self._dataset_folder
                / f"{self.name}.replaced-{utc_now():%Y%m%dT%H%M%S%f}"
            )
            self._outgoing.rename_to(backup)
            self._replaced.append(backup)


class WorkingCopy(FileTable):
    """A writable shallow clone of a table, created without copying any data.

    The clone stores only the rows written to it. Reads union these with the source table until the
    clone's contents are replaced. The source is never modified and must not change while the clone
    is in use.

    The clone is stored in scratch space unless ``root`` names a persistent folder to reopen it from.
    """

    def __init__(
        self, source_df: DataFrame, dataset: str, name: str, root: str | None = None
    ):
        spark = source_df.sparkSession
        root = root or make_scratch_path(spark, "copy")
        super().__init__(spark, root, dataset, name, schema=source_df.schema)
        self._original = source_df
        if not self.exists():
            self._marker.touch()

    @property
    def _marker(self) -> Location:
        return self.folder / "_INCLUDES_ORIGINAL"

    def own_rows(self) -> DataFrame:
        """Return only the rows written to the clone."""
        return super()._scan()

    def _scan(self) -> DataFrame:
        written_df = self.own_rows()
        return (
            self._original.unionByName(written_df)
            if self._marker.exists()
            else written_df
        )


def make_scratch_table(spark: SparkSession, name: str, **kwargs) -> FileTable:
    """Return a scratch table that does not exist yet. ``kwargs`` are passed to FileTable."""
    return FileTable(
        spark, make_scratch_path(spark, "table"), "scratch", name, **kwargs
    )


def _validate_orc_timestamp(name: str) -> Column:
    error_expr = raise_error(
        f"ORC cannot store a {name} within the last second of 1969"
    )
    return when(unix_micros(name).between(-999_000, -1), error_expr).otherwise(
        col(name)
    )
