"""Numeric predicates and arithmetic with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")


def floor_div(value: Column, divisor: int) -> Column:
    """Compute exact integer division by a positive divisor, rounding toward negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )
