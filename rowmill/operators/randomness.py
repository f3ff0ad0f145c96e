"""Statistical tests of whether the random columns follow their expected distributions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    col,
    count,
    count_distinct,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from rowmill.functions import synthetic
from rowmill.functions.twister import LETTER_COUNT, LETTERS
from rowmill.operators.coverage import RunCoverage
from rowmill.scale.joins import lookup_join
from rowmill.sources.scratch import materialize


def string_collisions(rows: DataFrame) -> DataFrame:
    """Find random strings shared by different ids, a sign of reused random state or placeholders.

    Nearly all strings are unique and can be ruled out by hash alone. Only the remaining candidates
    are compared in full.
    """
    strings = rows.filter("random_string IS NOT NULL").select(
        "id", "random_string", xxhash64("random_string").alias("hash")
    )
    hashes = strings.groupBy("hash").agg((F.min("id") < F.max("id")).alias("shared"))
    shared_hashes = materialize(hashes.filter("shared").select("hash"))
    return (
        lookup_join(strings, shared_hashes, ["hash"], "left_semi")
        .groupBy("random_string")
        .agg(
            count_distinct("id").alias("id_count"),
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .filter("id_count > 1")
    )


def letter_frequencies(rows: DataFrame) -> DataFrame:
    """Count each letter at each position of the distinct well-formed random strings.

    ``z_score`` is the deviation from a uniform distribution, in standard deviations.
    """
    strings = rows.select("random_string").filter(
        synthetic.is_random_string(col("random_string"))
    )
    # Add one zero-weight string per letter so that letters that never occur still get a row.
    zero_weight_strings = rows.sparkSession.range(
        len(LETTERS), numPartitions=1
    ).selectExpr(
        f"repeat(substring('{LETTERS}', int(id) + 1, 1), {LETTER_COUNT}) random_string",
        "0 weight",
    )
    string_count = F.sum("observed").over(Window.partitionBy("letter_pos"))
    deviation = len(LETTERS) * col("observed") - string_count
    return (
        strings.distinct()
        .withColumn("weight", lit(1))
        .unionByName(zero_weight_strings)
        .selectExpr(
            "weight",
            "binary(random_string) AS codes",
            f"explode(sequence(1, {LETTER_COUNT})) AS letter_pos",
        )
        .groupBy("letter_pos", expr("ascii(substring(codes, letter_pos, 1)) AS letter"))
        .agg(F.sum("weight").alias("observed"))
        .withColumn("letter", char("letter"))
        .withColumn(
            "z_score", try_divide(deviation, sqrt((len(LETTERS) - 1) * string_count))
        )
    )


def randomised_chi_square(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the chi-square statistic of ``randomised`` for each batch size n.

    The expected distribution covers 0 to n - 1, with 0 twice as likely as any other value. A row's
    batch size comes from its covering run with the lowest run_id.
    """
    value = col("randomised")
    batch_size = col("run.num_rows")
    frequencies = (
        RunCoverage(runs)
        .with_first_run(rows.select("op_time", "id", "randomised"))
        .filter(batch_size >= 2)
        .groupBy(
            batch_size.alias("batch_size"),
            when(synthetic.is_randomised(value, batch_size), value).alias("value"),
        )
        .agg(count("*").alias("rows"))
    )
    # sum((O - E)^2 / E) equals sum(O^2 / E) minus the total count. In that form, unobserved values
    # contribute nothing and can be left out.
    return (
        frequencies.groupBy("batch_size")
        .agg(
            expr("sum(if(value IS NULL, 0, rows)) AS valid_rows"),
            expr("sum(if(value IS NULL, rows, 0)) AS invalid_rows"),
            expr("sum(if(value = 0, rows, 0)) AS zero_rows"),
            expr(
                "sum(pow(rows, 2) / if(value = 0, 2, 1)) FILTER (WHERE value >= 0) AS squares"
            ),
        )
        .withColumn(
            "chi_square",
            expr(
                "try_divide(squares * (batch_size + 1L) - pow(valid_rows, 2), valid_rows)"
            ),
        )
        .drop("squares")
    )
