"""A combined data quality report for deciding whether a target is ready to publish."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, zeroifnull

from rowmill.operators.coverage import SEGMENT_KEYS, RunCoverage
from rowmill.operators.id_checks import find_packed_id_gaps, repeated_ids
from rowmill.operators.reconcile import reconcile_packed
from rowmill.operators.row_rules import validate_rows
from rowmill.scale.id_sets import pack_ids
from rowmill.sources.scratch import materialize


def audit_summary(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per check, counting its ``findings`` and the invalid, extra or missing rows.

    The target is scanned twice: once for duplicate ids, and once for a narrow join with the run
    log, whose packed result is reused by all other checks.
    """
    coverage = RunCoverage(runs)
    counts = count("*").alias("rows"), count_if("is_broken").alias("broken")
    packed = materialize(pack_ids(validate_rows(rows, coverage), SEGMENT_KEYS, *counts))
    unlogged = (
        packed.filter("segment IS NULL").groupBy("op_time").agg(expr("sum(rows) rows"))
    )
    covered = packed.filter("segment IS NOT NULL")
    damaged_runs = reconcile_packed(covered, runs, coverage).filter("NOT intact")
    # Check name -> (findings, SQL expression for the number of rows affected per finding).
    checks = {
        "repeated_ids": (repeated_ids(rows), "row_count - 1"),
        "id_gaps": (find_packed_id_gaps(packed), "missing_ids"),
        "stopped_runs": (runs.filter("finished_text IS NULL"), "greatest(num_rows, 0)"),
        "damaged_runs": (damaged_runs, "ids_missing + extra_rows"),
        "unlogged_loads": (unlogged, "rows"),
    }
    summaries = (
        findings.selectExpr(
            f"'{name}' AS check_name",
            "count(*) AS findings",
            f"coalesce(sum({rows_affected_sql}), 0) AS rows_affected",
        )
        for name, (findings, rows_affected_sql) in checks.items()
    )
    invalid_count = zeroifnull(F.sum("broken"))
    rule_summary = packed.select(lit("broken_rows"), invalid_count, invalid_count)
    return functools.reduce(DataFrame.union, [*summaries, rule_summary])
