"""Validate stored rows against the rules used to generate their values."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    rint,
    struct,
    try_divide,
    when,
)

from rowmill.functions import synthetic
from rowmill.operators.coverage import RunCoverage
from rowmill.operators.generate import with_synthetic_values
from rowmill.scale.joins import lookup_join
from rowmill.schema import FLOAT_COLUMNS, ROW_SCHEMA, VALUE_COLUMNS
from rowmill.sources.scratch import materialize, materialize_with_metric

RELATIVE_TOLERANCE = 1e-6
MAX_BATCH_SIZE = 2**31 - 1
INVALID_ROW_SCHEMA = f"{ROW_SCHEMA}, batch_size int, broken_columns array<string>"

CLAIM_KEYS = ["id", "op_time"]
KEY_BYTES = 16
IS_INVALID = "size(broken_columns) > 0"


def validate_rows(rows: DataFrame, coverage: RunCoverage) -> DataFrame:
    """Return each row's id, op_time, ``segment``, ``batch_size`` and ``is_broken`` flag.

    The batch size comes from the covering run with the lowest run_id. Without one, the three float
    columns cannot be checked. A null fails any rule that is checked. String columns are validated
    during the scan and excluded from the join. ``looks_sound`` marks rows that would be valid for
    some batch size.
    """
    projected = rows.select(
        *CLAIM_KEYS, *FLOAT_COLUMNS, _all_rules_pass(_text_rules()).alias("texts_hold")
    )
    batch_size = col("run.num_rows")
    text_rules_pass = col("texts_hold")
    return coverage.with_first_run(projected).select(
        *CLAIM_KEYS,
        "segment",
        batch_size.alias("batch_size"),
        (~(text_rules_pass & _all_rules_pass(_float_rules(batch_size)))).alias(
            "is_broken"
        ),
        (text_rules_pass & infer_batch_size().isNotNull()).alias("looks_sound"),
    )


def infer_batch_size() -> Column:
    """Infer the batch size for which a row's floats are valid, or null if none can be inferred.

    Since clustered is (id - 1) / n, the result is exact for batch sizes up to 8 million.
    """
    implied_size = rint(try_divide(col("id") - 1, col("clustered").cast("double")))
    batch_size = when(implied_size.between(1, MAX_BATCH_SIZE), implied_size).cast(
        "bigint"
    )
    return when(_all_rules_pass(_float_rules(batch_size)), batch_size)


class RuleAudit:
    """Identifies a target's invalid rows without shuffling the valid ones.

    Joining a few columns with the run log finds the id and op_time of each invalid row. A second
    scan can detect most of these rows from their own values. Only self-consistent rows that
    contradict the log need a lookup by key, and those keys are usually few enough to broadcast.
    """

    def __init__(self, rows: DataFrame, runs: DataFrame):
        self._columns = rows.columns
        invalid_keys, lookup_key_count = materialize_with_metric(
            validate_rows(rows, RunCoverage(runs))
            .filter("is_broken")
            .groupBy(*CLAIM_KEYS, "batch_size")
            .agg(bool_or("looks_sound").alias("hidden")),
            count_if("hidden"),
        )
        lookup_keys = invalid_keys.filter("hidden").drop("batch_size")
        lookup_bytes = lookup_key_count * KEY_BYTES
        flagged = lookup_join(
            rows, lookup_keys, CLAIM_KEYS, lookup_bytes=lookup_bytes, salt=False
        )
        is_known_valid = (
            isnull("hidden")
            & infer_batch_size().isNotNull()
            & _all_rules_pass(_text_rules())
        )
        self._clear = flagged.filter(is_known_valid)
        rules = _float_rules(col("batch_size")) | _text_rules()
        invalid_columns = (
            when(passes, None).otherwise(name) for name, passes in rules.items()
        )
        self._suspects = (
            flagged.filter(~is_known_valid)
            .join(invalid_keys.drop("hidden"), CLAIM_KEYS, "left")
            .withColumn("broken_columns", array_compact(array(*invalid_columns)))
            .select(*rows.columns, "batch_size", "broken_columns")
        )

    def broken_rows(self) -> DataFrame:
        """Return the rows that violate a rule, with their ``batch_size`` and ``broken_columns``."""
        return self._suspects.filter(IS_INVALID)

    def mend(self, randomness: str = "seeded") -> tuple[DataFrame, DataFrame]:
        """Return the rows repaired by ``regenerate_invalid_values`` and all rows after the repair."""
        candidates = materialize(self._suspects)
        repaired = materialize(
            regenerate_invalid_values(candidates.filter(IS_INVALID), randomness)
        )
        unchanged = candidates.filter(f"batch_size IS NULL OR NOT {IS_INVALID}")
        parts = (df.select(self._columns) for df in (self._clear, unchanged, repaired))
        return repaired, functools.reduce(DataFrame.union, parts)


def broken_rows(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows that violate a rule, with their ``batch_size`` and ``broken_columns``."""
    return RuleAudit(rows, runs).broken_rows()


def count_violations(invalid_rows: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, per id and op_time."""
    return (
        invalid_rows.select(
            "id", "op_time", explode("broken_columns").alias("column_name")
        )
        .groupBy("id", "op_time", "column_name")
        .agg(count("*").alias("bad_rows"))
    )


def regenerate_invalid_values(
    invalid_rows: DataFrame, randomness: str = "seeded"
) -> DataFrame:
    """Regenerate each row's invalid values, leaving its valid values unchanged.

    Only rows with a batch size can be repaired, so only those are returned.
    """
    repairable = invalid_rows.filter("batch_size IS NOT NULL").withColumn(
        "old", struct(*VALUE_COLUMNS)
    )
    repaired_columns = {
        name: expr(f"if(array_contains(broken_columns, '{name}'), {name}, old.{name})")
        for name in VALUE_COLUMNS
    }
    regenerated = with_synthetic_values(
        repairable, col("batch_size"), randomness=randomness
    )
    return regenerated.withColumns(repaired_columns).drop("old")


def find_random_value_mismatches(
    rows: DataFrame, runs: DataFrame, randomness: str = "seeded"
) -> DataFrame:
    """Find logged rows whose random values differ from those expected for their id and batch size.

    This detects edits that leave a value well-formed, which the rules cannot. Null and NaN always
    count as mismatches. ``mismatch`` holds the column name, or 'both'.
    """
    stored = rows.select(
        *CLAIM_KEYS, struct("randomised", "random_string").alias("stored")
    )
    covered = RunCoverage(runs).with_first_run(stored).filter("run IS NOT NULL")
    mismatch = """
        CASE WHEN stored.random_string <=> random_string
                 THEN if(stored.randomised <=> randomised, NULL, 'randomised')
             ELSE if(stored.randomised <=> randomised, 'random_string', 'both') END
    """
    return with_synthetic_values(
        covered, col("run.num_rows"), randomness=randomness
    ).selectExpr(
        "run.run_id",
        *CLAIM_KEYS,
        # A filter would be pushed below the projection and generate the values a second time.
        f"explode(array_compact(array({mismatch}))) AS mismatch",
        "stored.randomised",
        "randomised AS expected_randomised",
        "stored.random_string",
        "random_string AS expected_string",
    )


def _float_rules(batch_size: Column) -> dict[str, Column]:
    """Return a validation predicate per float column. All pass when the batch size is null."""
    row_id = col("id")
    rules = {
        "clustered": _is_close("clustered", synthetic.clustered(row_id, batch_size)),
        "scattered": _is_close("scattered", synthetic.scattered(row_id, batch_size)),
        "randomised": synthetic.is_randomised(col("randomised"), batch_size),
    }
    return {name: batch_size.isNull() | passes for name, passes in rules.items()}


def _text_rules() -> dict[str, Column]:
    return {
        "random_string": synthetic.is_random_string(col("random_string")),
        "small_vc": synthetic.is_small_vc(col("small_vc"), col("id")),
        "padding": col("padding") == synthetic.padding(),
    }


def _all_rules_pass(rules: dict[str, Column]) -> Column:
    return functools.reduce(operator.and_, rules.values()).eqNullSafe(True)


def _is_close(name: str, expected: Column) -> Column:
    return F.abs(col(name) - expected) <= F.abs(expected) * RELATIVE_TOLERANCE
