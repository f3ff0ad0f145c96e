"""Queries that apply the column generators to ordinary tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from rowmill.functions import clock, text
from rowmill.operators.generate import with_audit_columns, with_synthetic_values
from rowmill.scale.sizing import repartition_if_small
from rowmill.sources.inputs import DataFolder

# Fixed so that a key's generated values do not depend on the table size or when the query runs.
ENRICH_BATCH_SIZE = 15000
ENRICH_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def enrich_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the six synthetic columns and two audit columns to orders, based on the order key.

    This adds a target's test columns to any table with an integer key. The key is used as the id,
    even when it is zero or negative, and existing columns are unchanged.
    """
    orders_df = repartition_if_small(
        DataFolder(spark, data_dir).read("orders"), "o_orderkey"
    )
    enriched_df = with_synthetic_values(orders_df, ENRICH_BATCH_SIZE, "o_orderkey")
    return with_audit_columns(enriched_df, "enrich", ENRICH_TIME)


def portable_random_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random number and string per order that any SQL engine can recompute from its key.

    The values come from MD5 hashes instead of a seeded generator, so a copy in another system can
    be verified there. They have the same distributions as the seeded columns.
    """
    keys_df = repartition_if_small(
        DataFolder(spark, data_dir).read("orders", "o_orderkey bigint"), "o_orderkey"
    )
    enriched_df = with_synthetic_values(
        keys_df, ENRICH_BATCH_SIZE, "o_orderkey", "portable"
    )
    return enriched_df.select("o_orderkey", "randomised", "random_string")


def sized_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 200 random letters, a randomly padded size and a filler string for each part.

    Uses the text generators with custom widths and alphabets to reach a desired row size. The pad
    length is 39 minus the part size, floored at zero. The output is deterministic for each part.
    """
    parts_df = DataFolder(spark, data_dir).read("part", "p_partkey bigint, p_size int")
    key_col = col("p_partkey")
    size_col = col("p_size")
    width = 40
    return repartition_if_small(parts_df, "p_partkey").select(
        key_col,
        text.random_text(key_col, 200).alias("random_text"),
        text.pad_count(size_col, width).alias("pad_count"),
        text.padded_number(size_col, width, "#*_", seed=key_col).alias("padded_size"),
        text.filler("ab", 100).alias("filler"),
    )


def clock_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's time as epoch seconds and as a formatted UTC timestamp string.

    Uses the run log format, ``dd/MM/yyyy HH:mm:ss.ss`` (the seconds appear twice), regardless of
    the session time zone.
    """
    events_df = DataFolder(spark, data_dir).read(
        "events", "event_id bigint, ts timestamp_ltz"
    )
    return events_df.select(
        "event_id",
        unix_seconds("ts").alias("epoch_seconds"),
        clock.clock_text(col("ts")).alias("clock_text"),
    )
