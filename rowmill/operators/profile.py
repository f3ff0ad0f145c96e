"""Statistics of the synthetic columns, for choosing test predicates and spot checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rowmill.functions.clock import utc_month
from rowmill.functions.numbers import is_finite
from rowmill.scale.id_sets import count_packed_ids, pack_ids, unpack_ids
from rowmill.scale.joins import lookup_join
from rowmill.scale.running import with_running_totals
from rowmill.scale.sizing import compute_task_count
from rowmill.schema import FLOAT_COLUMNS, TEXT_COLUMNS, VALUE_COLUMNS
from rowmill.sources.records import from_records
from rowmill.sources.scratch import materialize_with_metric

# HLL sketches with 2**15 registers have a standard error of about 0.6%.
SKETCH_BITS = 15
# Approximate percentiles have a relative rank error of at most 1/5000.
QUANTILE_ACCURACY = 5000
# Each scan task builds a sketch and a single task merges them all, so cap the number of tasks.
MAX_SKETCH_TASKS = 8192
SAMPLES_PER_LOAD = 20

SKETCHED_COLUMNS = {
    "distinct_ids": "id",
    "distinct_randomised": "randomised",
    "distinct_strings": "random_string",
}


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min, max and mean of each synthetic column.

    Min, max and mean use the finite values of float columns and the lengths of string columns.
    """
    structs = [
        f"('{name}' column_name, {name} number, string(NULL) text)"
        for name in FLOAT_COLUMNS
    ]
    structs += [
        f"('{name}' column_name, float(NULL) number, {name} text)"
        for name in TEXT_COLUMNS
    ]
    measure = coalesce(_finite_or_null("number").cast("double"), length("text"))
    profile = (
        rows.selectExpr(f"inline(array({', '.join(structs)}))")
        .groupBy("column_name", "number", "text")
        .agg(count("*").alias("rows"))
        .withColumns(
            {"measure": measure, "is_null": expr("number IS NULL AND text IS NULL")}
        )
        .groupBy("column_name")
        .agg(
            expr("sum(if(is_null, rows, 0)) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("min(measure) AS min_measure"),
            expr("max(measure) AS max_measure"),
            expr(
                "sum(measure * rows) / sum(if(measure IS NULL, NULL, rows)) AS mean_measure"
            ),
        )
    )
    return _include_missing_columns(profile, VALUE_COLUMNS).fillna(
        0, ["null_count", "distinct_count"]
    )


def column_correlations(rows: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations of id with each float column's finite values."""
    finite_values = rows.select(
        "id", *(_finite_or_null(name).alias(name) for name in FLOAT_COLUMNS)
    )
    # Rounding can give a constant column a tiny nonzero variance, so compare min and max instead.
    pearson = (
        _unpivot_float_columns(finite_values)
        .groupBy("column_name")
        .agg(
            expr("count(*) AS pair_count"),
            expr("min(id) < max(id) AND min(value) < max(value) AS varies"),
            expr(
                "try_divide(covar_pop(id, value), stddev_pop(id) * stddev_pop(value)) pearson"
            ),
        )
    )
    correlations = pearson.join(_spearman(finite_values), "column_name")
    return _include_missing_columns(correlations, FLOAT_COLUMNS).selectExpr(
        "column_name",
        "coalesce(pair_count, 0) AS pair_count",
        "if(varies, pearson, NULL) AS pearson",
        "if(varies, spearman, NULL) AS spearman",
    )


def approx_distinct_counts(rows: DataFrame) -> DataFrame:
    """Estimate distinct ids and random values per UTC load month, plus an overall 'all' row.

    The table is scanned once: the overall estimates come from merging the monthly sketches.
    """
    coalesced = rows.coalesce(MAX_SKETCH_TASKS)
    # HLL sketches do not support floats and ignore empty strings, so hash the values first.
    monthly = coalesced.groupBy(utc_month(col("op_time")).alias("load_month")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(when(isnotnull(name), xxhash64(name)), SKETCH_BITS).alias(
                alias
            )
            for alias, name in SKETCHED_COLUMNS.items()
        ),
    )
    overall = monthly.agg(
        lit("all").alias("load_month"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(alias).alias(alias) for alias in SKETCHED_COLUMNS),
    )
    estimates = {alias: hll_sketch_estimate(alias) for alias in SKETCHED_COLUMNS}
    return monthly.unionByName(overall).withColumns(estimates)


def approx_column_quantiles(rows: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of each float column's finite values."""
    quantiles = expr(
        f"array({', '.join(f'{percent / 100}D' for percent in range(1, 100))})"
    )
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(_finite_or_null(name)).alias("value_count"),
            percentile_approx(
                _finite_or_null(name), quantiles, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in FLOAT_COLUMNS
    )
    return (
        rows.coalesce(MAX_SKETCH_TASKS)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode("estimates"))
        .selectExpr(
            "column_name", "pos + 1 AS percentile_no", "value_count", "col AS estimate"
        )
    )


def spot_check_sample(
    rows: DataFrame, sample_size: int = SAMPLES_PER_LOAD, seed: int = 0
) -> DataFrame:
    """Take a deterministic, uniform sample of each load's distinct ids by lowest hash."""
    packed_ids, id_count = materialize_with_metric(
        pack_ids(rows, ["op_time"]), count_packed_ids()
    )
    # Spark would size partitions by the bitmaps' small byte size, not by the number of ids in them.
    repartitioned = packed_ids.repartition(
        compute_task_count(rows.sparkSession, id_count, fewest=1), "op_time", "word"
    )
    load_window = Window.partitionBy("op_time")
    # Spark applies the rank limit in every task before the shuffle, so even the largest load
    # sends only a few rows per task to its window partition.
    hash_rank = row_number().over(
        load_window.orderBy(xxhash64(lit(seed), "op_time", "id"), "id")
    )
    return (
        unpack_ids(repartitioned)
        .withColumn("luck", hash_rank)
        .filter(col("luck") <= sample_size)
        .withColumn("place", row_number().over(load_window.orderBy("id")))
        .join(
            packed_ids.groupBy("op_time").agg(count_packed_ids().alias("load_ids")),
            "op_time",
            "left",
        )
        .select("op_time", "place", "load_ids", "id")
    )


def _spearman(finite_values: DataFrame) -> DataFrame:
    """Compute the Spearman correlation per column from exact sums of doubled average ranks.

    Id ranks are summed per value before the values are ranked, so values are never used as join
    keys and frequent ones cannot skew a join.
    """
    per_id = finite_values.groupBy("id").agg(
        *(count(name).alias(name) for name in FLOAT_COLUMNS)
    )
    id_ranks = with_running_totals(
        per_id, order=["id"], sums={f"before_{name}": name for name in FLOAT_COLUMNS}
    ).selectExpr(
        "id", *(f"2 * before_{name} + {name} + 1 rank_{name}" for name in FLOAT_COLUMNS)
    )

    stack_args = ", ".join(f"'{name}', {name}, rank_{name}" for name in FLOAT_COLUMNS)
    per_value = (
        lookup_join(finite_values, id_ranks, ["id"])
        .selectExpr(
            f"stack({len(FLOAT_COLUMNS)}, {stack_args}) AS (column_name, value, x)"
        )
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("n"),
            expr("sum(double(x)) x"),
            expr("sum(double(x) * x) xx"),
        )
    )
    ranked = with_running_totals(
        per_value, by=["column_name"], order=["value"], sums={"before": "n"}
    )
    # The doubled ranks of n rows have mean n + 1, regardless of ties.
    return (
        ranked.withColumn("y", expr("double(2 * before + n + 1)"))
        .groupBy("column_name")
        .agg(
            expr("sum(n) * pow(sum(n) + 1, 2) AS base"),
            expr("sum(xx) AS xx"),
            expr("sum(x * y) AS xy"),
            expr("sum(n * y * y) AS yy"),
        )
        .withColumn(
            "spearman", expr("try_divide(xy - base, sqrt((xx - base) * (yy - base)))")
        )
        .select("column_name", "spearman")
    )


def _unpivot_float_columns(df: DataFrame) -> DataFrame:
    return df.unpivot("id", list(FLOAT_COLUMNS), "column_name", "value").dropna(
        subset="value"
    )


def _finite_or_null(name: str) -> Column:
    return when(is_finite(col(name)), col(name))


def _include_missing_columns(results: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per column name, with nulls for columns that have no results."""
    expected_columns = from_records(
        results.sparkSession, zip(names), "column_name string"
    )
    return expected_columns.join(results, "column_name", "left")
