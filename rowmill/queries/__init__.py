"""Predefined jobs and reports over a data directory.

Each query takes a SparkSession and the directory path, and returns a DataFrame. The input is never
modified: queries that write use a working copy or a new table. These are stored in ``work_dir`` if
the query accepts one and it is provided, and otherwise in scratch space.

``sql/`` holds DuckDB reference implementations of many queries, which the tests compare against.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from rowmill.queries import (
    audits,
    columns,
    loads,
    repairs,
    statistics,
    storage,
    streams,
    targets,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in (
            loads,
            storage,
            columns,
            targets,
            audits,
            repairs,
            streams,
            statistics,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the available DuckDB SQL by query name. It reads views named after the tables."""
    files = sorted(
        resources.files(__name__).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
