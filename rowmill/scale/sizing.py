"""DataFrame size estimation and partition sizing."""

from pyspark.sql import DataFrame, SparkSession

# Below the minimum, a task is not worth its overhead. At the maximum, it writes a ~140 MB file.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which ignores growth caused by an explode."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame, known_bytes: int | None = None) -> bool:
    """Check whether the size, estimated if not given, fits the session's broadcast threshold."""
    size_bytes = estimate_size_bytes(df) if known_bytes is None else known_bytes
    return size_bytes <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()


def compute_task_count(
    spark: SparkSession,
    num_rows: int,
    fewest: int = MIN_ROWS_PER_TASK,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> int:
    """Return a task count that keeps every task within ``max_rows_per_task``.

    Use as many of the available cores as possible while giving each task at least ``fewest`` rows.
    """
    return max(
        1,
        -(-num_rows // max_rows_per_task),
        min(spark.sparkContext.defaultParallelism, num_rows // fewest),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive per-row work.

    A table already large enough to use every core is returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df)
        >= num_cores * _get_sql_conf(spark).filesMaxPartitionBytes()
    ):
        return df
    return df.repartition(num_cores, partition_key)


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
