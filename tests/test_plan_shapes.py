"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import lit

from rowmill import generate_batch
from rowmill.operators.coverage import RunCoverage, get_claimed_ranges
from rowmill.operators.profile import spot_check_sample
from rowmill.queries import audits, statistics, storage
from rowmill.scale.grid import BlockGrid
from rowmill.scale.id_cover import IdPruningFilter
from rowmill.scale.sizing import estimate_size_bytes
from rowmill.sources.inputs import DataFolder
from tests.building import at, row, make_rows_df, run, make_runs_df, settings

LONG_RUNS = [run(number, number * 2**31, 2**31 - 1, at()) for number in range(9)]
SINGLE_ROW_RUNS = [run(number, number, 1, at()) for number in range(9, 900)]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_batch_generation_uses_one_udf_call_and_no_shuffle(spark, plan_of):
    plan = plan_of(generate_batch(spark, 1, 10**9, "insert"))
    assert "Exchange" not in plan
    assert plan.count("_draw_arrow(") == 1
    assert "splits=500" in plan


def test_portable_batch_uses_no_python_udf(spark, plan_of):
    assert "Python" not in plan_of(
        generate_batch(spark, 1, 100, "insert", randomness="portable")
    )


@pytest.mark.parametrize("query", [storage.table_state_sql, storage.preview_ids])
def test_state_and_preview_scan_only_id_column_once(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<id:bigint>"]
    assert "rangepartitioning" not in plan


def test_sample_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(statistics.spot_check_sample(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*20, Partial", plan)


def test_single_load_is_sampled_in_parallel(spark, plan_of):
    df = spark.range(200_000).withColumn("op_time", lit(at()))
    assert re.search(
        r"word#\w+, 8\), REPARTITION_BY_NUM", plan_of(spot_check_sample(df))
    )


def test_batch_id_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    id_filter = IdPruningFilter(spark.range(40, 51).union(spark.range(900, 901)))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(
            DataFolder(spark, sample_dir).read("loaded_rows").filter(id_filter.holds_id)
        )
    assert "And(GreaterThanOrEqual(id,40),LessThanOrEqual(id,50))" in plan
    assert "And(GreaterThanOrEqual(id,900),LessThanOrEqual(id,900))" in plan


def test_monthly_and_overall_estimates_share_one_scan(spark, sample_dir, plan_of):
    estimates_df = statistics.approx_distinct_counts(spark, sample_dir)
    estimates_df.collect()
    assert plan_of(estimates_df).count("FileScan") == 1


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    "query", [audits.overlapping_runs, audits.reconcile_runs, statistics.randomised_fit]
)
def test_range_joins_use_block_as_join_key(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop", plan)
    assert re.search(r"Join \[[^\]]*block#", plan)


def test_few_long_runs_use_broadcast_join(spark, plan_of):
    coverage = RunCoverage(make_runs_df(spark, LONG_RUNS))
    assert "BroadcastHashJoin" in plan_of(
        coverage.with_first_run(make_rows_df(spark, [row(1)]))
    )


def test_dense_short_runs_split_only_their_own_block(spark):
    grid = BlockGrid(
        get_claimed_ranges(make_runs_df(spark, LONG_RUNS + SINGLE_ROW_RUNS)),
        by=["op_time"],
    )
    assert grid.pieces.count() <= grid.most_pieces < 40_000


def test_identical_ranges_do_not_split_blocks(spark):
    runs_df = make_runs_df(
        spark, [run(number, 1, 2**30, at()) for number in range(900)]
    )
    assert BlockGrid(get_claimed_ranges(runs_df), by=["op_time"]).pieces.count() == 900


def test_small_run_log_is_not_broadcast_when_split_ranges_exceed_threshold(
    spark, plan_of
):
    runs_df = make_runs_df(spark, LONG_RUNS + SINGLE_ROW_RUNS)
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": str(estimate_size_bytes(runs_df))},
    ):
        joined_df = RunCoverage(runs_df).with_first_run(make_rows_df(spark, [row(1)]))
        assert re.search(r"SortMergeJoin .*segment#", plan_of(joined_df))
