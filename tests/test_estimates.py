"""Tests for sketches, samples and models against exact results and holdout data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import isfinite
from pathlib import Path
from statistics import mean, median

import pytest
from pyspark.sql.functions import expr

from rowmill.operators import capacity, profile
from rowmill.queries import statistics
from rowmill.schema import FLOAT_COLUMNS
from rowmill.sources.inputs import DataFolder
from tests.building import run, make_runs_df
from tests.comparing import to_sorted_records, run_sql


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, odd_dir, sample_dir):
    return (
        odd_dir
        if request.param == "odd"
        else str(Path(sample_dir).with_name(request.param))
    )


@pytest.mark.usefixtures("foreign_zone")
def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        """SELECT coalesce(month, 'all'), count(*),
                  count(DISTINCT id), count(DISTINCT randomised), count(DISTINCT random_string)
           FROM (SELECT *, strftime(make_timestamp(epoch_us(op_time)), '%Y-%m') AS month
                 FROM loaded_rows)
           GROUP BY ROLLUP (month)""",
        data_dir,
    )
    approx_counts = to_sorted_records(
        statistics.approx_distinct_counts(spark, data_dir)
    )
    for estimate, expected in zip(
        approx_counts, to_sorted_records(exact_counts), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    result = to_sorted_records(statistics.approx_column_quantiles(spark, data_dir))
    for column in FLOAT_COLUMNS:
        sql = f"SELECT {column} FROM loaded_rows WHERE isfinite({column}) ORDER BY 1"
        values = run_sql(sql, data_dir)[0].to_pylist()
        quantiles = [record[1:] for record in result if record[0] == column]
        assert [record[:2] for record in quantiles] == [
            (percent, len(values)) for percent in range(1, 100)
        ]
        assert [record[2] for record in quantiles] == sorted(
            record[2] for record in quantiles
        )
        for percent, count, estimate in quantiles:
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (percent / 100 + 0.002) * count + 1
            assert upper_rank >= (percent / 100 - 0.002) * count - 1


@pytest.mark.usefixtures("either_size")
def test_sample_selects_up_to_twenty_distinct_ids_per_load(spark, odd, odd_dir):
    ids_by_load = defaultdict(set)
    sampled_ids = defaultdict(list)
    for record in odd["loaded_rows"]:
        ids_by_load[record.op_time].add(record.id)
    for op_time, rank, id_count, row_id in to_sorted_records(
        statistics.spot_check_sample(spark, odd_dir)
    ):
        sampled_ids[op_time].append(row_id)
        assert (rank, id_count) == (
            len(sampled_ids[op_time]),
            len(ids_by_load[op_time]),
        )
    for op_time, stored_ids in ids_by_load.items():
        assert sampled_ids[op_time] == sorted(set(sampled_ids[op_time]) & stored_ids)
        assert len(sampled_ids[op_time]) == min(20, len(stored_ids))


def test_sample_is_uniform_and_independent_of_duplicates_and_other_loads(spark):
    rows_df = spark.range(20_000).selectExpr(
        "id % 100 AS id", "timestamp_seconds(id div 100) op_time"
    )
    sample = to_sorted_records(profile.spot_check_sample(rows_df))
    assert 0.47 < mean(row_id < 50 for *_, row_id in sample) < 0.53
    duplicated_df = rows_df.union(rows_df.filter("id < 10")).filter(
        "unix_seconds(op_time) < 50"
    )
    assert (
        to_sorted_records(profile.spot_check_sample(duplicated_df.repartition(5)))
        == sample[: 50 * 20]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_load_time_model_beats_median_baseline_on_holdout_runs(
    spark, sample_dir, scale
):
    data_dir = str(Path(sample_dir).with_name(scale))
    usable_runs_df = capacity.filter_usable_runs(
        DataFolder(spark, data_dir).read("load_runs")
    )
    durations = dict(
        to_sorted_records(usable_runs_df.select("run_id", "elapsed_seconds"))
    )
    baseline = median(seconds for run_id, seconds in durations.items() if run_id % 5)

    result = to_sorted_records(statistics.load_time_model(spark, data_dir))
    assert [record[:2] for record in result] == [
        item for item in durations.items() if item[0] % 5 == 0
    ]
    error = median(abs(predicted - actual) / actual for _, actual, predicted in result)
    assert error < 0.4 * median(
        abs(baseline - actual) / actual for _, actual, _ in result
    )


def test_predictions_ignore_holdout_durations_and_outliers(spark):
    def compute_duration(size, executors):
        return 10 + executors + 2 * size / executors

    run_log = [
        run(
            i,
            1,
            i % 70,
            executors=1 + i % 4,
            elapsed_seconds=compute_duration(i % 70, 1 + i % 4),
        )
        for i in range(400)
    ]
    run_log += [
        run(401, 1, 30, elapsed_seconds=1e9),
        run(402, 1, 30, elapsed_seconds=1e-9),
    ]
    runs_df = make_runs_df(spark, run_log)
    result = to_sorted_records(capacity.predict_holdout_runs(runs_df))
    assert [r[2] for r in result] == pytest.approx([r[1] for r in result], rel=0.05)

    modified_df = runs_df.withColumn(
        "elapsed_seconds", expr("if(run_id % 5 = 0, 1, elapsed_seconds)")
    )
    assert [
        r[2] for r in to_sorted_records(capacity.predict_holdout_runs(modified_df))
    ] == [r[2] for r in result]


@pytest.mark.parametrize(
    "times",
    [[], [30.0], [30.0, 30.0, 30.0], [50.0, 5.0], [1e-300, 1e300, 1.0], [1e308, 1e307]],
)
def test_predictions_are_positive_and_finite_with_any_training_runs(spark, times):
    run_log = [
        run(i, 1, 10 * i, elapsed_seconds=duration)
        for i, duration in enumerate(times, start=1)
    ]
    run_log += [
        run(0, 1, 0),
        run(-5, 1, 2**31 - 1, executors=1),
        run(10, 1, 5, executors=None),
    ]
    predictions = [
        r[2]
        for r in to_sorted_records(
            capacity.predict_holdout_runs(make_runs_df(spark, run_log))
        )
    ]
    assert len(predictions) == 2
    assert all(
        isfinite(value) and value > 0 if times else value is None
        for value in predictions
    )
