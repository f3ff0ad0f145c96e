"""Move expired rows from the targets to an archive.

The job updates two tables and may be interrupted between them. Expired rows are therefore staged
first, where readers cannot see them. The targets are then rewritten, and only then are the staged
rows committed to the archive with a single rename. A later run that finds staged rows completes the
move if they are no longer in the targets.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull

from rowmill.errors import TallyError
from rowmill.scale.joins import lookup_join
from rowmill.schema import TABLE_SCHEMAS
from rowmill.sources.files import FileTable
from rowmill.sources.scratch import materialize_with_metric


class Archive(FileTable):
    """Expired rows from all targets, stored in one subdirectory per retention run."""

    def __init__(self, spark: SparkSession, root: str, dataset: str, name: str):
        schema = TABLE_SCHEMAS["target_rows"]
        options = {"recursiveFileLookup": "true"}
        super().__init__(spark, root, dataset, name, schema=schema, options=options)
        self.set_aside = FileTable(
            spark, root, dataset, f"{name}_set_aside", schema=schema
        )
        if not self.exists():
            (self.folder / "_CREATED").touch()

    def admit(self) -> DataFrame:
        """Commit the staged rows to the archive and read them from their new location."""
        run_dir = self.folder / f"pass-{uuid.uuid4().hex}"
        self.set_aside.folder.rename_to(run_dir)
        return self.spark.read.schema(self.schema).parquet(run_dir.path)


def archive_expired_rows(
    targets: FileTable, archive: Archive, cutoff: datetime
) -> DataFrame:
    """Archive rows with an op_time before the cutoff, except those with their target's maximum id.

    Returns one row per target with its counts and remaining id range, read back after the write.
    Superseded data written by this process is cleaned up only after every target reconciles.
    """
    targets_df = targets.read()
    if (
        archive.set_aside.exists()
        and not archive.set_aside.read().exceptAll(targets_df).isEmpty()
    ):
        archive.admit()

    is_expired = col("op_time") < cutoff
    agg_exprs = count("*").alias("rows_before"), F.max("id").alias("top_id")
    before_df, row_count = materialize_with_metric(
        targets_df.groupBy("target_id").agg(*agg_exprs), F.sum("rows_before")
    )
    expired_df = lookup_join(
        targets_df.filter(is_expired), before_df.drop("rows_before"), ["target_id"]
    )
    has_max_id = expr("(id = top_id) IS TRUE")

    staged_count = archive.set_aside.replace(
        expired_df.filter(~has_max_id).select(targets_df.columns)
    )
    if staged_count:
        unexpired_df = targets_df.filter(~is_expired | isnull("op_time"))
        retained_df = unexpired_df.union(
            expired_df.filter(has_max_id).select(targets_df.columns)
        )
        targets.replace(retained_df, expected_rows=row_count - staged_count)
    archived_counts_df = (
        archive.admit().groupBy("target_id").agg(count("*").alias("rows_archived"))
    )

    after_df = (
        targets.read()
        .groupBy("target_id")
        .agg(
            count("*").alias("rows_after"),
            count_if(is_expired).alias("old_rows_kept"),
            F.min("id").alias("min_id_after"),
            F.max("id").alias("max_id_after"),
        )
    )
    report_df, mismatch_count = materialize_with_metric(
        before_df.drop("top_id")
        .join(archived_counts_df, "target_id", "left")
        .join(after_df, "target_id", "left")
        .fillna(0, ["rows_archived", "rows_after", "old_rows_kept"]),
        expr("count_if(rows_archived + rows_after != rows_before)"),
    )
    if mismatch_count:
        raise TallyError(
            f"{mismatch_count} targets of {targets} do not tally with the archive"
        )
    targets.free_replaced()
    archive.set_aside.free_replaced()
    return report_df
