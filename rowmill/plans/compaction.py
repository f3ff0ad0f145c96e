"""Compaction of a target table fragmented by many small appends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from rowmill.functions.clock import utc_month
from rowmill.operators.state import table_state
from rowmill.plans.tally import Tally, rewrite_and_reconcile
from rowmill.scale.sizing import MAX_ROWS_PER_TASK, compute_task_count
from rowmill.schema import ROW_SCHEMA
from rowmill.sources.files import FileTable


def monthly_table(spark: SparkSession, root: str, dataset: str, name: str) -> FileTable:
    """Return a table partitioned by the UTC month of op_time."""
    schema = f"{ROW_SCHEMA}, load_month string"
    return FileTable(
        spark, root, dataset, name, schema=schema, partition_by=["load_month"]
    )


def compact(
    df: DataFrame, output: FileTable, rows_per_file: int = MAX_ROWS_PER_TASK
) -> Tally:
    """Overwrite a monthly table with ``df`` and reconcile the row count against the input.

    Rows are range-partitioned evenly by month and id, so a large month gets many files and a small
    one a single file. Each file is sorted by id, which lets a filter on ids skip most files.
    """
    source_state = table_state(df)
    num_partitions = compute_task_count(
        df.sparkSession, source_state.row_count, -(-rows_per_file // 8), rows_per_file
    )
    # Use the input partition id as the last key so that a heavily duplicated id can still be split.
    sorted_df = (
        df.withColumn("load_month", utc_month(col("op_time")))
        .withColumn("_origin", spark_partition_id())
        .repartitionByRange(num_partitions, "load_month", "id", "_origin")
        .drop("_origin")
        .sortWithinPartitions("load_month", "id")
    )
    return rewrite_and_reconcile(output, sorted_df, before=source_state)


def month_summary(table: FileTable) -> DataFrame:
    """Return the row count, load count, id range and file count of each month partition."""
    return (
        table.read()
        .groupBy("load_month", "op_time", col("_metadata.file_path").alias("file"))
        .agg(
            count("*").alias("rows"),
            F.min("id").alias("low"),
            F.max("id").alias("high"),
        )
        .groupBy("load_month")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("op_time").alias("load_count"),
            F.min("low").alias("min_id"),
            F.max("high").alias("max_id"),
            count_distinct("file").alias("file_count"),
        )
    )
