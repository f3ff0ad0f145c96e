"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are materialized there to truncate lineage and survive executor loss. Each
application creates its own folder and deletes it on exit.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rowmill.errors import SettingsError
from rowmill.sources.location import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, defaulting to the system temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise SettingsError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty scratch folder, which the caller may delete before the application exits."""
    return Location(spark, _get_current_folder(spark)).temporary_folder(prefix)


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch data when it completes, so long-running jobs don't fill the disk."""
    with Location(spark, _get_current_folder(spark)).staging_folder("step") as folder:
        token = _step_folder.set(folder.path)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to an empty folder (a scratch path by default) and read it back."""
    spark = df.sparkSession
    path = path or make_scratch_path(spark, "rows")
    df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute an integer aggregate (0 if null) in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"] or 0


def _get_current_folder(spark: SparkSession) -> str:
    return _step_folder.get() or _get_application_folder(
        spark, get_checkpoint_folder(spark)
    )


@functools.lru_cache(maxsize=8)
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return Location(spark, parent).temporary_folder("rowmill").path
