"""Tests for the scan and shuffle counts of audits and repairs with broadcast joins disabled."""

import re
from contextlib import redirect_stdout
from io import StringIO
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit
from pyspark.sql.classic.dataframe import DataFrame

from rowmill import with_audit_columns, with_synthetic_values
from rowmill.operators.coverage import RunCoverage
from rowmill.operators.repair import apply_id_mapping
from rowmill.operators.row_rules import validate_rows
from rowmill.operators.state import TableState, table_state
from rowmill.queries import audits, repairs
from rowmill.sources.files import make_scratch_table
from rowmill.sources.inputs import DataFolder
from rowmill.sources.scratch import materialize
from tests.building import at, run, make_runs_df, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan nodes of every write and collect in a single list."""
    plan_nodes = []

    def patch_action(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            with redirect_stdout(StringIO()) as plan:
                get_df(self).explain("formatted")
            plan_nodes.extend(plan.getvalue().split("\n\n"))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(DataFrameWriter, "save", lambda writer: writer._df)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    patch_action(DataFrame, "collect", lambda df: df)
    return plan_nodes


def count_scans(nodes, dir_name):
    return sum(bool(re.search(rf"Location: .*/{dir_name}\b", node)) for node in nodes)


def full_row_shuffles(nodes):
    """Count exchanges that shuffle full rows, as columns or inside a child partial aggregate."""
    return sum(
        "random_string#" in node
        or bool(re.search(r"partial_min\(.*random_string#", child))
        for child, node in pairwise(nodes)
        if re.match(r"\(\d+\) Exchange", node)
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (repairs.dedupe_table, "loaded_rows"),
        (repairs.upsert_sent_rows, "loaded_rows"),
        (repairs.rollback_stopped_runs, "loaded_rows"),
        (repairs.reassign_colliding_ids, "loaded_rows"),
        (repairs.resume_stopped_loads, "loaded_rows"),
        (repairs.close_id_gaps, "target_rows"),
    ],
)
def test_repair_is_limited_to_three_scans_one_full_row_shuffle_and_read_back(
    spark, odd_dir, monkeypatch, plans, query, table
):
    # Avoid a working copy: it is a union, so its plan shows two partial scans and shuffles.
    target = make_scratch_table(spark, "repaired")
    target.write(DataFolder(spark, odd_dir).read(table))
    monkeypatch.setattr(DataFolder, "working_copy", lambda *_: target)
    query(spark, odd_dir)
    assert 2 <= count_scans(plans, "repaired") <= 3 + 1
    assert full_row_shuffles(plans) == (query is not repairs.resume_stopped_loads)


@pytest.mark.parametrize(
    "query", [repairs.resume_stopped_loads, audits.verify_random_values]
)
def test_generator_runs_once(spark, odd_dir, plans, query):
    query(spark, odd_dir).collect()
    assert sum(node.count("_draw_arrow(") for node in plans) == 1


@pytest.mark.parametrize("query", [audits.audit_summary, audits.row_rule_audit])
def test_audit_scans_twice_and_prunes_text_columns_before_log_join(
    spark, odd_dir, plans, query
):
    query(spark, odd_dir).collect()
    assert count_scans(plans, "loaded_rows") == 2
    block_shuffles = [
        node
        for node in plans
        if re.search(r"hashpartitioning\(op_time#\d+, block#", node)
    ]
    assert block_shuffles
    assert not any(
        re.search("random_string|small_vc|padding", node) for node in block_shuffles
    )


@pytest.mark.parametrize("join", ["rollback", "audit", "reassign"])
def test_hot_key_triggers_adaptive_skew_join(spark, join):
    ids_df = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 7, id) id", "id AS seed"
    )
    rows_df = materialize(
        with_audit_columns(with_synthetic_values(ids_df, 100, "seed"), "insert", at())
    )
    run_log = [run(n, 100 * n, 100, at(), finished_text=None) for n in range(0, 600, 2)]
    coverage = RunCoverage(make_runs_df(spark, run_log))
    mapping_df = (
        spark.range(9)
        .selectExpr("id old_id", "-id new_id")
        .withColumn("op_time", lit(at()))
    )
    joined_df = {
        "rollback": coverage.not_left_by_stopped_runs(rows_df),
        "audit": validate_rows(rows_df, coverage),
        "reassign": apply_id_mapping(rows_df, mapping_df),
    }[join]
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, skew_conf):
        joined_df.toArrow()
    assert (
        "Join(skew=true)" in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_table_state_scans_source_without_statistics_once(spark):
    rows_scanned = spark.sparkContext.accumulator(0)
    ids_rdd = spark.sparkContext.parallelize([(1,), (2,), (3,)]).map(
        lambda x: rows_scanned.add(1) or x
    )
    assert table_state(spark.createDataFrame(ids_rdd, "id bigint")) == TableState(3, 3)
    assert rows_scanned.value == 3
