"""Load and validate CLI settings from a TOML or YAML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from rowmill.errors import SettingsError
from rowmill.operators.generate import validate_random_source
from rowmill.schema import ROW_SCHEMA
from rowmill.sources.files import FileTable
from rowmill.sources.table import Table
from rowmill.sources.warehouse import CatalogTable, WarehouseTable

# Fields required for each target kind, in addition to the dataset and table name.
REQUIRED_FIELDS_BY_KIND = {
    "files": ("root",),
    "catalog": (),
    "warehouse": ("project", "staging_bucket"),
}
SELF_DESCRIBING_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class TargetSettings:
    """The ``target`` section: table location and storage options."""

    dataset: str
    table: str
    kind: str = "files"
    root: str | None = None
    format: str = "parquet"
    project: str | None = None
    staging_bucket: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.kind not in REQUIRED_FIELDS_BY_KIND:
            raise SettingsError(
                f"target.kind must be one of {', '.join(REQUIRED_FIELDS_BY_KIND)}"
            )
        for field_name in REQUIRED_FIELDS_BY_KIND[self.kind]:
            if not getattr(self, field_name):
                raise SettingsError(
                    f"a target of kind {self.kind} needs target.{field_name}"
                )

    def open(
        self, spark: SparkSession, suffix: str = "", schema: str | None = ROW_SCHEMA
    ) -> Table:
        """Return the target table, or one of its auxiliary tables if ``suffix`` is given."""
        table_name = self.table + suffix
        if self.kind == "catalog":
            return CatalogTable(spark, self.dataset, table_name)
        if self.kind == "warehouse":
            return WarehouseTable(
                spark,
                self.project,
                self.dataset,
                table_name,
                staging_bucket=self.staging_bucket,
                options=self.options,
            )
        return FileTable(
            spark,
            self.root,
            self.dataset,
            table_name,
            storage_format=self.format,
            schema=None if self.format in SELF_DESCRIBING_FORMATS else schema,
            options=self.options,
        )


@dataclass(frozen=True)
class LoadSettings:
    """The ``load`` section: batch generation options."""

    rows: int = 1000
    op_type: str = "insert"
    randomness: str = "seeded"

    def __post_init__(self) -> None:
        if type(self.rows) is not int:
            raise SettingsError("load.rows must be a whole number")
        validate_random_source(self.randomness)


@dataclass(frozen=True)
class Settings:
    """A parsed settings file. The ``spark`` section is passed to the SparkSession."""

    target: TargetSettings
    load: LoadSettings
    spark: Mapping[str, str]

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load and validate settings, parsing ``.yaml``/``.yml`` as YAML and others as TOML."""
        try:
            sections = dict(_parse_settings_file(Path(path)))
            settings = cls(
                TargetSettings(**sections.pop("target", {})),
                LoadSettings(**sections.pop("load", {})),
                sections.pop("spark", {}),
            )
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(f"{path}: {error}") from error
        if sections:
            raise SettingsError(f"{path}: unknown section {', '.join(sections)}")
        return settings


def _parse_settings_file(path: Path) -> dict:
    text = path.read_text("utf-8")
    if path.suffix not in (".yaml", ".yml"):
        return tomllib.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise SettingsError("reading YAML settings needs PyYAML") from error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(error) from error
