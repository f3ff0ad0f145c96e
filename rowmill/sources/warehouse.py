"""Tables backed by a cloud data warehouse or a Spark catalog."""

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rowmill.errors import SettingsError
from rowmill.sources.table import SPARK_ERRORS, Table, summarize_error

TABLE_NOT_FOUND_PATTERN = re.compile(
    r"\btable\b.*\bnot found|\bnot found: table\b", re.IGNORECASE
)


class WarehouseTable(Table):
    """A cloud warehouse table, identified by project, dataset and name.

    The warehouse's Spark connector must be on the classpath. It writes each batch to the staging
    bucket, then loads it from there in one step. ``options`` are forwarded to the connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        project: str,
        dataset: str,
        name: str,
        *,
        staging_bucket: str,
        connector: str = "bigquery",
        options: Mapping[str, str] | None = None,
    ):
        if not staging_bucket:
            raise SettingsError(
                f"loading {project}.{dataset}.{name} needs a staging bucket"
            )
        super().__init__(spark, dataset, name)
        self.project = project
        self.connector = connector
        # Map the table identifier and staging bucket to the connector's option names.
        self.options = {
            "project": project,
            "parentProject": project,
            "dataset": dataset,
            "table": name,
            "temporaryGcsBucket": staging_bucket,
            **(options or {}),
        }

    def __str__(self) -> str:
        return f"{self.project}.{super().__str__()}"

    def exists(self) -> bool:
        try:
            self._scan()
        except SPARK_ERRORS as error:
            if "DATA_SOURCE_NOT_FOUND" in summarize_error(error):
                raise SettingsError(
                    f"the {self.connector} connector is not installed"
                ) from error
            if TABLE_NOT_FOUND_PATTERN.search(summarize_error(error)):
                return False
            raise
        return True

    def _scan(self) -> DataFrame:
        return self.spark.read.load(format=self.connector, **self.options)

    def _save(self, rows: DataFrame, mode: str) -> None:
        rows.write.save(format=self.connector, mode=mode, **self.options)

    def _create(self, rows: DataFrame) -> None:
        try:
            self._save(rows, "errorifexists")
        except AnalysisException as error:
            # Some connectors only support the append and overwrite save modes.
            if error.getCondition() != "UNSUPPORTED_DATA_SOURCE_SAVE_MODE":
                raise
            super()._create(rows)


class CatalogTable(Table):
    """A table in the session's current catalog, such as a Hive metastore."""

    @property
    def _identifier(self) -> str:
        return ".".join(
            f"`{part.replace('`', '``')}`" for part in (self.dataset, self.name)
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._identifier)

    def _scan(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._identifier)
        return self.spark.table(self._identifier)

    def _save(self, rows: DataFrame, mode: str) -> None:
        if self.exists():
            # insertInto preserves the format and partitioning, but resolves columns by position.
            rows.select(self._scan().columns).write.mode(mode).insertInto(
                self._identifier
            )
        else:
            self._create(rows)

    def _create(self, rows: DataFrame) -> None:
        rows.write.saveAsTable(self._identifier, mode="errorifexists")
