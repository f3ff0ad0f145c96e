"""Tests for variable-length random text and timestamp formatting."""

import re
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from rowmill.functions import clock, text
from rowmill.functions.numbers import floor_div
from rowmill.queries import columns
from rowmill.sources.records import from_records
from tests.comparing import to_sorted_records


def test_sized_text_columns(spark, odd, odd_dir):
    result = to_sorted_records(columns.sized_text_columns(spark, odd_dir))
    assert len({letters for _, letters, *_ in result}) == len(odd["part"])
    for (_, size), (_, letters, count, padded, filler) in zip(
        odd["part"], result, strict=True
    ):
        assert re.fullmatch("[a-zA-Z]{200}", letters)
        assert filler == "ab" * 100
        if size is None:
            assert (count, padded) == (None, None)
        else:
            assert count == max(0, 39 - size)
            assert re.fullmatch(rf"[#*_]{{{count}}}{size}", padded)


@pytest.mark.parametrize("alphabet", [text.LETTERS, "#*_", "aж😀"])
def test_adjacent_characters_are_uniform_and_independent(spark, alphabet):
    texts = to_sorted_records(
        spark.range(2000).select(text.random_text(col("id"), 201, alphabet))
    )
    for offset in (0, 1):
        bigram_counts = Counter(
            value[i : i + 2] for (value,) in texts for i in range(offset, 200, 2)
        )
        num_bins = len(alphabet) ** 2
        expected = bigram_counts.total() / num_bins
        assert set(bigram_counts) == {a + b for a in alphabet for b in alphabet}
        chi_square = sum(
            (observed - expected) ** 2 / expected for observed in bigram_counts.values()
        )
        assert chi_square < num_bins + 5 * (2 * num_bins) ** 0.5


def test_random_text_depends_only_on_its_seed(spark):
    text_col = text.random_text(col("id"), col("id").cast("int"))
    baseline = to_sorted_records(
        spark.range(30, numPartitions=1).select("id", text_col)
    )
    assert [len(value) for _, value in baseline] == list(range(30))
    assert (
        baseline
        == to_sorted_records(spark.range(90).repartition(7).select("id", text_col))[:30]
    )


def test_empty_alphabet_is_rejected(spark):
    with pytest.raises(ValueError, match="alphabet"):
        text.random_text(col("id"), 5, "")


@pytest.mark.usefixtures("foreign_zone")
def test_formatted_timestamps_round_trip_in_utc(spark):
    timestamp = timestamp_seconds("id")
    seconds_df = spark.range(-100_000, 1_800_000_000, 1_234_567).union(
        spark.range(1_710_028_800, 1_710_057_600, 599)
    )
    formatted_df = seconds_df.select("id", clock.clock_text(timestamp).alias("text"))
    for epoch, formatted, parsed in to_sorted_records(
        formatted_df.select("*", clock.parse_timestamp(formatted_df.text))
    ):
        assert parsed == datetime.fromtimestamp(epoch, UTC)
        assert formatted == clock.format_timestamp(parsed)


def test_fractional_digits_repeat_seconds_field():
    assert (
        clock.format_timestamp(datetime.fromtimestamp(1700000007.9, UTC))
        == "14/11/2023 22:13:27.27"
    )


@pytest.mark.usefixtures("foreign_zone")
def test_calendar_fields_are_utc(spark):
    timestamp = lit(datetime(2024, 3, 1, 0, 59, 59, 999_999, UTC))
    fields = [
        clock.utc_date(timestamp),
        clock.utc_month(timestamp),
        clock.utc_hour_start(timestamp),
    ]
    expected = (date(2024, 3, 1), "2024-03", datetime(2024, 3, 1, tzinfo=UTC))
    assert to_sorted_records(spark.range(1).select(fields)) == [expected]


def test_floor_division_is_exact_across_bigint_range(spark):
    values = [-(2**63), -1001, -1000, -1, 0, 999, 1000, 2**63 - 1]
    result = from_records(spark, zip(values), "v bigint").select(
        floor_div(col("v"), 1000)
    )
    assert to_sorted_records(result) == [(value // 1000,) for value in values]
