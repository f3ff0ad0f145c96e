"""Synthetic row generation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when, zeroifnull

from rowmill.errors import SettingsError
from rowmill.functions import synthetic
from rowmill.functions.clock import utc_now
from rowmill.functions.portable import portable_draws
from rowmill.functions.twister import seeded_draws
from rowmill.scale.sizing import compute_task_count

# "seeded" matches Python's random.Random(id); "portable" derives values from MD5 hashes of the id.
RANDOM_SOURCES = {"seeded": seeded_draws, "portable": portable_draws}


def validate_random_source(name: str) -> None:
    """Raise ``SettingsError`` if ``name`` is not a supported random source."""
    if name not in RANDOM_SOURCES:
        raise SettingsError(
            f"randomness must be one of {', '.join(RANDOM_SOURCES)}, not {name!r}"
        )


def with_synthetic_values(
    df: DataFrame, batch_size: Column | int, key: str = "id", randomness: str = "seeded"
) -> DataFrame:
    """Add the six synthetic columns to any DataFrame with an integer key, without a shuffle.

    ``batch_size`` is a positive integer or a column of positive integers. A null batch size or key
    propagates to the values that depend on it.
    """
    if isinstance(batch_size, int) and batch_size <= 0:
        raise SettingsError(f"the batch size must be positive, not {batch_size}")
    validate_random_source(randomness)
    row_id = col(key).cast("bigint")
    size = lit(batch_size)
    draws = RANDOM_SOURCES[randomness](zeroifnull(row_id), greatest(size, lit(1)))
    has_inputs = row_id.isNotNull() & size.isNotNull()
    number, letters = (
        when(has_inputs, col("_draws")[name]) for name in ("number", "letters")
    )
    columns = {
        "clustered": synthetic.clustered(row_id, size).cast("float"),
        "scattered": synthetic.scattered(row_id, size).cast("float"),
        "randomised": synthetic.randomised(number, size).cast("float"),
        "random_string": letters,
        "small_vc": synthetic.small_vc(row_id),
        "padding": synthetic.padding(),
    }
    return df.withColumn("_draws", draws).withColumns(columns).drop("_draws")


def with_audit_columns(
    df: DataFrame, op_type: str, op_time: datetime | None = None
) -> DataFrame:
    """Add constant ``op_type`` and ``op_time`` columns. ``op_time`` defaults to the current time.

    The timestamp is a literal in the query plan, so it is the same across actions and retries.
    """
    return df.withColumns(
        {"op_type": lit(op_type).cast("string"), "op_time": lit(op_time or utc_now())}
    )


def generate_batch(
    spark: SparkSession,
    start_id: int,
    batch_size: int,
    op_type: str,
    op_time: datetime | None = None,
    randomness: str = "seeded",
) -> DataFrame:
    """Generate ``batch_size`` rows with consecutive ids from ``start_id``; none for a size <= 0."""
    num_rows = max(batch_size, 0)
    ids = spark.range(num_rows, numPartitions=compute_task_count(spark, num_rows))
    ids = ids.withColumn("id", ids.id + start_id)
    rows = with_synthetic_values(ids, max(num_rows, 1), randomness=randomness)
    return with_audit_columns(rows, op_type, op_time)
