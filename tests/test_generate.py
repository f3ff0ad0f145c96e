"""Tests for generating batches and adding synthetic columns to existing tables."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, length
from pyspark.sql.types import StructType

from rowmill import generate_batch, with_synthetic_values
from rowmill.queries import columns, loads
from rowmill.schema import ROW_SCHEMA
from rowmill.sources.records import from_records
from tests.building import at, row, settings
from tests.comparing import sort_rows, to_sorted_records, expected_synthetic_values


@pytest.mark.parametrize(
    ("start_id", "size"),
    [(1, 100), (1, 1), (7, 1), (101, 2), (-5, 12), (2**31 - 2, 5), (2**63 - 3, 3)],
)
def test_batch_matches_expected_rows(spark, start_id, size):
    batch_df = generate_batch(spark, start_id, size, "insert", at(1))
    assert to_sorted_records(batch_df) == [
        row(i, at(1), size) for i in range(start_id, start_id + size)
    ]


@pytest.mark.parametrize("size", [5, 0, -3])
def test_batch_matches_schema_and_is_empty_for_non_positive_size(spark, size):
    batch_df = generate_batch(spark, 1, size, "insert")
    assert (
        batch_df.schema.simpleString() == StructType.fromDDL(ROW_SCHEMA).simpleString()
    )
    assert len(batch_df.collect()) == max(size, 0)


def test_values_are_independent_of_arrow_batch_size(spark):
    expected = [row(row_id, at(), 45_000) for row_id in range(1, 45_001)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11000"}):
        assert (
            to_sorted_records(generate_batch(spark, 1, 45_000, "insert", at()))
            == expected
        )


def test_batch_op_time_is_constant_across_actions(spark):
    op_times_df = generate_batch(spark, 1, 30, "insert").select("op_time").distinct()
    assert len(to_sorted_records(op_times_df)) == 1
    assert to_sorted_records(op_times_df) == to_sorted_records(
        op_times_df.filter("true")
    )


def test_small_vc_padding_depends_on_id_value_not_digit_count(spark):
    lengths = dict(
        to_sorted_records(
            generate_batch(spark, 1, 100, "x").select("id", length("small_vc"))
        )
    )
    assert [lengths[row_id] for row_id in (1, 9, 10, 48, 49, 100)] == [
        49,
        41,
        41,
        3,
        2,
        3,
    ]


@pytest.mark.parametrize("randomness", ["seeded", "portable"])
def test_randomised_zero_is_twice_as_likely_as_other_values(spark, randomness):
    values_df = with_synthetic_values(spark.range(20_000), 4, randomness=randomness)
    counts = Counter(
        value for (value,) in to_sorted_records(values_df.select("randomised"))
    )
    assert [counts[value] for value in range(5)] == pytest.approx(
        [8000, *[4000] * 3, 0], rel=0.05
    )


def test_supports_per_row_batch_sizes_and_null_keys(spark):
    keys_df = from_records(
        spark, [(5, 3), (5, 2**40), (None, 3), (6, None)], "key int, n bigint"
    )
    assert to_sorted_records(with_synthetic_values(keys_df, col("n"), "key")) == [
        (5, 3, *expected_synthetic_values(5, 3)),
        (5, 2**40, *expected_synthetic_values(5, 2**40)),
        (6, None, None, None, None, None, *expected_synthetic_values(6, 1)[4:]),
        (None, 3, None, None, None, None, None, "x" * 50),
    ]


def test_fixed_batch_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        with_synthetic_values(spark.range(1), 0)


def test_next_batch_starts_after_max_id(spark, odd, odd_dir):
    size = 1000 + len(odd["loaded_rows"]) // 2
    start_id = max(record.id for record in odd["loaded_rows"]) + 1
    batch = to_sorted_records(loads.next_batch(spark, odd_dir))
    assert batch == [
        row(i, batch[0][-1], size) for i in range(start_id, start_id + size)
    ]


@pytest.mark.usefixtures("foreign_zone")
def test_enrich_preserves_source_data_and_adds_columns(spark, odd, odd_dir):
    audit_values = ("enrich", datetime(2025, 1, 1, tzinfo=UTC))
    expected = [
        (*order, *expected_synthetic_values(order[0], 15000), *audit_values)
        for order in odd["orders"]
    ]
    assert to_sorted_records(columns.enrich_keyed_table(spark, odd_dir)) == sort_rows(
        expected
    )
