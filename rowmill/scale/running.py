"""Running totals over groups of any size, up to a whole table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from rowmill.sources.scratch import materialize_with_metric

# Maps each output column to its aggregate function and source column.
AggregateSpecs = dict[str, tuple[Callable[[str], Column], str]]


def with_running_totals(
    df: DataFrame,
    *,
    by: Sequence[str] = (),
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows in each group.

    ``sums`` and ``maxima`` map output columns to source columns. The first row of a group has a
    sum of 0 and a null maximum. Rows are sorted ascending with nulls last; tie order is undefined.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    evenly, regardless of group boundaries. The window is evaluated per partition, and groups that
    span partitions are combined with their aggregates from preceding partitions. The partitioned
    data is materialized because Spark would choose different boundaries on recomputation.
    """
    sums, maxima = sums or {}, maxima or {}
    if not by:
        single_group_df = df.withColumn("_all", lit(True))
        result_df = with_running_totals(
            single_group_df, by=["_all"], order=order, sums=sums, maxima=maxima
        )
        return result_df.drop("_all")

    agg_specs = {name: (F.sum, source) for name, source in sums.items()}
    agg_specs |= {name: (F.max, source) for name, source in maxima.items()}
    partitioned_df, num_partitions = _range_partition(df, [*by, *order])

    window = _preceding_rows_window(["_slice", *by], order)
    result_df = (
        (
            partitioned_df.repartitionById(num_partitions, "_slice")
            if num_partitions > 1
            else partitioned_df
        )
        .withColumns(
            {
                name: agg_fn(source).over(window)
                for name, (agg_fn, source) in agg_specs.items()
            }
        )
        .fillna(0, list(sums))
    )
    if num_partitions == 1:
        return result_df.drop("_slice")

    # Only a partition's first group can start in an earlier one, so at most one row each is broadcast.
    offsets_df = broadcast(_compute_partition_offsets(partitioned_df, by, agg_specs))
    return (
        result_df.withColumn("_group", struct(*by))
        .join(offsets_df, ["_slice", "_group"], "left")
        .select(
            *df.columns,
            *(
                (col(name) + zeroifnull(f"_carried.{name}")).alias(name)
                for name in sums
            ),
            *(greatest(name, f"_carried.{name}").alias(name) for name in maxima),
        )
    )


def with_rank(
    df: DataFrame, *, by: Sequence[str] = (), order: Sequence[str]
) -> DataFrame:
    """Add ``rank``, the zero-based row number within each group."""
    ones_df = df.withColumn("_one", lit(1))
    return with_running_totals(ones_df, by=by, order=order, sums={"rank": "_one"}).drop(
        "_one"
    )


def _range_partition(df: DataFrame, sort_keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the materialized rows with their partition ID in ``_slice``, and the partition count."""
    # Use the input partition ID as a tiebreaker so that large runs of equal keys can be split.
    partitioned_df = (
        df.withColumn("_slice", spark_partition_id())
        .repartitionByRange(*map(asc_nulls_last, sort_keys), "_slice")
        .withColumn("_slice", spark_partition_id())
    )
    materialized_df, max_partition_id = materialize_with_metric(
        partitioned_df, F.max("_slice")
    )
    return materialized_df, max_partition_id + 1


def _compute_partition_offsets(
    partitioned_df: DataFrame, by: Sequence[str], agg_specs: AggregateSpecs
) -> DataFrame:
    """For each group that continues into a partition, aggregate its preceding partitions."""
    window = _preceding_rows_window(["_group"], ["_slice"])
    offset_cols = (
        agg_fn(name).over(window).alias(name) for name, (agg_fn, _) in agg_specs.items()
    )
    return (
        partitioned_df.groupBy("_slice", struct(*by).alias("_group"))
        .agg(
            *(
                agg_fn(source).alias(name)
                for name, (agg_fn, source) in agg_specs.items()
            )
        )
        .withColumns(
            {
                "_carried": struct(*offset_cols),
                "_continues": count("*").over(window) > 0,
            }
        )
        .filter("_continues")
        .select("_slice", "_group", "_carried")
    )


def _preceding_rows_window(by: Sequence[str], order: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*by).orderBy(*map(asc_nulls_last, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
