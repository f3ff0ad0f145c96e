"""Capacity planning: load duration, peak concurrency and target growth."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    timestamp_seconds,
    unix_date,
)

from rowmill.functions.clock import SECONDS_PER_DAY, utc_date
from rowmill.functions.numbers import floor_div, is_finite
from rowmill.operators.run_log import with_run_timing
from rowmill.scale.running import with_running_totals

FORECAST_DAYS = 30
# Every fifth run is held out for model evaluation.
HOLD_OUT_EVERY = 5

# Load time is a fixed startup cost plus terms for executor count and rows per executor. The square
# root term lets the per-row cost decrease as rows per executor grow.
LOAD_TIME_FEATURES = (
    "double(executors)",
    "num_rows / executors",
    "sqrt(num_rows / executors)",
)
# The log residual at which a run's weight is halved.
TYPICAL_LOG_ERROR = 0.25
# Durations are clamped to within this factor of a fast run's, to keep the arithmetic finite.
MAX_RATIO = 1e9


@dataclass(frozen=True)
class LoadTimeModel:
    """A regression model that predicts load duration in seconds from num_rows and executors."""

    unit: float
    start_up: float
    coefficients: tuple[float, ...]

    @classmethod
    def fit(cls, runs: DataFrame) -> LoadTimeModel | None:
        """Fit on usable runs, or return None if there are none.

        Durations are normalized by ``unit``, the 5th percentile of elapsed time. The first pass
        minimizes relative error. The second does the same, but downweights runs with large
        first-pass residuals, such as stragglers.
        """
        unit = runs.agg(percentile_approx("elapsed_seconds", 0.05)).first()[0]
        if unit is None:
            return None
        duration = _clamp(col("elapsed_seconds") / unit, 1 / MAX_RATIO, MAX_RATIO)
        weight = F.pow(greatest(duration, lit(1.0)), -2)

        initial_model = cls(unit, *_fit_least_squares(runs, duration, weight))
        residual = log(duration / (initial_model.seconds() / unit)) / TYPICAL_LOG_ERROR
        return cls(
            unit,
            *_fit_least_squares(runs, duration, weight / (1 + residual * residual)),
        )

    def seconds(self) -> Column:
        """Predict the duration, clamped to stay positive and finite even when extrapolating."""
        terms = zip(self.coefficients, LOAD_TIME_FEATURES, strict=True)
        prediction = sum(
            (coef * expr(feature) for coef, feature in terms), lit(self.start_up)
        )
        return _clamp(prediction * self.unit, self.unit / 2, sys.float_info.max)


def filter_usable_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with a valid batch size, executor count and elapsed time."""
    measured = runs.filter("num_rows >= 0 AND executors > 0 AND elapsed_seconds > 0")
    return measured.filter(is_finite(col("elapsed_seconds")))


def predict_holdout_runs(runs: DataFrame) -> DataFrame:
    """Train on 80% of the usable runs and return actual and predicted durations for the rest."""
    usable_runs = filter_usable_runs(runs)
    is_holdout = col("run_id") % HOLD_OUT_EVERY == 0
    model = LoadTimeModel.fit(usable_runs.filter(~is_holdout))
    return usable_runs.filter(is_holdout).select(
        "run_id",
        col("elapsed_seconds").alias("actual_seconds"),
        (model.seconds() if model else lit(None).cast("double")).alias(
            "predicted_seconds"
        ),
    )


def growth_forecast(rows: DataFrame, days_ahead: int = FORECAST_DAYS) -> DataFrame:
    """Forecast each target's size ``days_ahead`` after its last UTC load day by least squares."""
    # Aggregate by day first, so each target's window partition has at most one row per day.
    daily_counts = (
        rows.filter("op_time IS NOT NULL")
        .groupBy("target_id", unix_date(utc_date(col("op_time"))).alias("day"))
        .count()
    )
    cumulative_window = Window.partitionBy("target_id").orderBy("day")
    return (
        daily_counts.select(
            "target_id",
            (col("day") - F.min("day").over(cumulative_window)).alias("x"),
            F.sum("count").over(cumulative_window).alias("y"),
        )
        .groupBy("target_id")
        .agg(
            expr("count(*) AS load_days"),
            expr("regr_slope(y, x) AS rows_per_day"),
            expr(
                f"avg(y) + regr_slope(y, x) * (max(x) + {days_ahead} - avg(x)) forecast_rows"
            ),
        )
        .filter("load_days > 1")
    )


def peak_demand(runs: DataFrame) -> DataFrame:
    """Return the peak concurrent runs and executors for each UTC day with an active run.

    Only runs with valid timestamps and a positive duration count. Concurrent runs can race for
    ids, and the peak executor count is the cluster size that was required.
    """
    deltas = (
        with_run_timing(runs)
        .filter("seconds > 0")
        .selectExpr(
            "greatest(executors, 0) AS executors",
            "stack(2, unix_seconds(started), 1, unix_seconds(finished), -1) AS (at, step)",
        )
        .groupBy("at")
        .agg(
            expr("count_if(step > 0) AS starts"),
            expr("sum(step) AS runs"),
            expr("sum(step * executors) AS executors"),
        )
    )
    concurrency = with_running_totals(
        deltas,
        order=["at"],
        sums={"runs_on": "runs", "executors_on": "executors"},
        maxima={"since": "at"},
    )
    # A daily peak occurs at a start or finish event, or is carried over from the day before.
    day, prev_event_day = (
        floor_div(t, SECONDS_PER_DAY) for t in (col("at") - 1, col("since"))
    )
    midnight_carryover = (
        concurrency.filter((col("runs_on") > 0) & (prev_event_day < day))
        .withColumn("day", explode(sequence(prev_event_day + 1, day)))
        .selectExpr(f"day * {SECONDS_PER_DAY}", "0", "runs_on", "executors_on")
    )
    return (
        concurrency.selectExpr(
            "at", "starts", "runs_on + runs runs", "executors_on + executors busy"
        )
        .filter("runs > 0")
        .union(midnight_carryover)
        .groupBy(utc_date(timestamp_seconds("at")).alias("run_day"))
        .agg(
            F.sum("starts").alias("runs_started"),
            F.max("runs").alias("peak_runs"),
            F.max("busy").alias("peak_executors"),
        )
    )


def _fit_least_squares(
    runs: DataFrame, duration: Column, weight: Column
) -> tuple[float, tuple[float, ...]]:
    features = array_to_vector(array(*map(expr, LOAD_TIME_FEATURES)))
    examples = runs.withColumns(
        {"label": duration, "weight": weight, "features": features}
    )
    # Light regularization keeps the fit well-defined with a constant feature or few runs.
    model = LinearRegression(weightCol="weight", solver="normal", regParam=1e-6).fit(
        examples
    )
    return model.intercept, tuple(map(float, model.coefficients))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
