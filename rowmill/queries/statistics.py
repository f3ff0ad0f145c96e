"""Statistics on the synthetic columns and load times."""

from pyspark.sql import DataFrame, SparkSession

from rowmill.operators import capacity, profile, randomness, skipping
from rowmill.sources.inputs import DataFolder


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six synthetic columns: null counts, distinct counts, ranges and lengths.

    Returns one row per column, with exact counts. Statistics cover the finite values of float
    columns and the lengths of string columns.
    """
    return profile.column_profile(DataFolder(spark, data_dir).read("loaded_rows"))


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between id and each of the three float columns.

    This determines how well a filter on the column can skip files clustered by id. The Pearson and
    Spearman correlations are both exact and use only rows where the column is finite.
    """
    return profile.column_correlations(DataFolder(spark, data_dir).read("loaded_rows"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ids and random values, per load month and overall.

    Sketches allow a single scan without shuffling rows, with an error of about 1%. Row counts are
    exact. The overall total is reported under the month 'all'.
    """
    return profile.approx_distinct_counts(
        DataFolder(spark, data_dir).read("loaded_rows")
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the float columns, for choosing predicates of known selectivity.

    Returns one row per column and percentile from 1 to 99. Each estimate is a finite value that
    occurs in the column.
    """
    return profile.approx_column_quantiles(
        DataFolder(spark, data_dir).read("loaded_rows")
    )


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 ids from each load.

    This lets spot checks cover more than a load's first rows. Distinct ids are sampled uniformly,
    regardless of duplicates, and each load is sampled independently.
    """
    return profile.spot_check_sample(DataFolder(spark, data_dir).read("loaded_rows"))


def string_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find random strings that are shared by multiple ids.

    Random 50-letter strings do not collide by chance, so these indicate placeholders or reused
    random state. Each string is returned with its id count, row count and id range.
    """
    return randomness.string_collisions(DataFolder(spark, data_dir).read("loaded_rows"))


def letter_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test that all 52 letters are uniformly distributed at each position of the random strings.

    Each of the 2,600 rows counts the distinct well-formed strings with a given letter at a given
    position. ``z_score`` is the distance from the expected count, in standard deviations.
    """
    return randomness.letter_frequencies(
        DataFolder(spark, data_dir).read("loaded_rows")
    )


def randomised_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square goodness-of-fit test on the random numbers for each batch size.

    The expected distribution is uniform over 0 to n - 1, except that 0 has double weight. A
    ``chi_square`` far above n - 1 indicates a poor fit. Rows that match no logged run have no batch
    size and are excluded.
    """
    data = DataFolder(spark, data_dir)
    return randomness.randomised_chi_square(
        data.read("loaded_rows"), data.read("load_runs")
    )


def load_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model load duration from batch size and executor count, and predict the holdout runs.

    Every fifth run is held out and returned with its actual and predicted duration in seconds,
    which shows how reliable the model is for planning loads.
    """
    return capacity.predict_holdout_runs(DataFolder(spark, data_dir).read("load_runs"))


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak of concurrent runs and executors, for cluster sizing.

    A run counts toward every day it spans. Overlapping runs are also at risk of race conditions.
    """
    return capacity.peak_demand(DataFolder(spark, data_dir).read("load_runs"))


def block_skipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the target a lookup on each float column scans with data skipping.

    Each block spans 1,000 ids, and each distinct finite value counts as one lookup. A
    ``read_share`` near 0 means min/max statistics prune well; near 1, they are ineffective.
    """
    return skipping.block_skipping(DataFolder(spark, data_dir).read("loaded_rows"))
