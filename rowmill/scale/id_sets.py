"""Exact id sets stored as bitmaps, with 64 ids per row.

Bit b of ``bits`` in the row for a given ``word`` represents the id ``word * 64 + b``. Loads write
consecutive ids contiguously, so packing reduces the data by up to 64x before the first shuffle.
Duplicate ids map to the same bit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from rowmill.scale.joins import lookup_join
from rowmill.scale.ranges import RangeStats, block_index, split_ranges
from rowmill.scale.running import with_running_totals
from rowmill.sources.scratch import materialize

WORD_BITS = 6
ID_BITMASK_EXPR = "1L << int(id & 63)"
BITS_BELOW_ID_EXPR = "bits & ~(-1L << int(id & 63))"


def id_word_index() -> Column:
    """Return the index of the bitmap word that contains the row's id."""
    return block_index("id", WORD_BITS).alias("word")


def count_packed_ids() -> Column:
    """Return an aggregate expression that counts the distinct ids in a bitmap."""
    return expr("coalesce(sum(bit_count(bits)), 0)")


def pack_ids(df: DataFrame, by: Sequence[str] = (), *aggregates: Column) -> DataFrame:
    """Pack each group's ids into a bitmap, with optional aggregates. Null ids get a null word."""
    bits = expr(f"bit_or({ID_BITMASK_EXPR})").alias("bits")
    return df.groupBy(*by, id_word_index()).agg(bits, *aggregates)


def unpack_ids(bitmap_df: DataFrame, bits_col: str = "bits") -> DataFrame:
    """Explode a bitmap into one row per set bit, with its ``id``."""
    word_ids = expr(
        f"explode(sequence(word << {WORD_BITS}, (word << {WORD_BITS}) + 63))"
    )
    nonzero_words = bitmap_df.filter(f"{bits_col} != 0")
    return nonzero_words.withColumn("id", word_ids).filter(
        f"getbit({bits_col}, int(id & 63)) = 1"
    )


def with_id_stored(
    df: DataFrame, existing_df: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Add an ``id_stored`` flag for ids found in ``existing_df``. See lookup_join for ``probe``."""
    probe = (df if probe is None else probe).select(id_word_index())
    joined = lookup_join(
        df.select("*", id_word_index()), pack_ids(existing_df), ["word"], probe=probe
    )
    return joined.selectExpr(
        *df.columns, "getbit(bits, int(id & 63)) <=> 1 AS id_stored"
    )


def with_id_rank(
    df: DataFrame, bitmap_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``id_rank``, the number of ids in the group's bitmap that are lower than the row's id.

    The rank is null for rows whose group is not in ``bitmap_df``.
    """
    words = bitmap_df.selectExpr(*by, "word", "bits", "bit_count(bits) AS ids")
    running_df = with_running_totals(
        words, by=by, order=["word"], sums={"ids_before": "ids"}
    )
    joined = df.select("*", id_word_index()).join(
        materialize(running_df), [*by, "word"], "left"
    )
    return joined.selectExpr(
        *df.columns, f"ids_before + bit_count({BITS_BELOW_ID_EXPR}) AS id_rank"
    )


def find_missing_ids(
    ranges: DataFrame, stats: RangeStats, existing_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``id`` in each range that is missing from its group in ``existing_df``."""
    expected = split_ranges(ranges, stats, WORD_BITS).withColumnRenamed("block", "word")
    range_mask = "(-1L >>> int(63 - (last_id - first_id))) << int(first_id & 63)"
    missing = lookup_join(
        expected, pack_ids(existing_df, by), [*by, "word"]
    ).withColumn("bits", expr(f"({range_mask}) & ~coalesce(bits, 0)"))
    return unpack_ids(missing).drop("word", "bits", "first_id", "last_id")


def find_id_gaps(bitmap_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each maximal range of missing ids between two existing ids in a group."""
    words = bitmap_df.dropna(subset="word").select(
        *by, "word", "bits", _max_id_in_word("bits").alias("top")
    )
    running_df = with_running_totals(
        words, by=by, order=["word"], maxima={"top_before": "top"}
    )

    # A gap can only end where a run of set bits starts; most words just continue the previous run.
    carry_bit = f"bigint(top_before + 1 <=> (word << {WORD_BITS}))"
    run_starts = running_df.withColumn(
        "beginnings", expr(f"bits & ~((bits << 1) | {carry_bit})")
    )
    previous_id = coalesce(_max_id_in_word(BITS_BELOW_ID_EXPR), "top_before")
    return (
        unpack_ids(run_starts, "beginnings")
        .withColumn("first_id", previous_id + 1)
        .filter("first_id IS NOT NULL")
        .selectExpr(
            *by, "first_id", "id - 1 AS last_id", "id - first_id AS missing_ids"
        )
    )


def _max_id_in_word(bits_expr: str) -> Column:
    """Return the word's highest id that is set in ``bits_expr``, or null if no bits are set."""
    return expr(f"(word << {WORD_BITS}) + (length(bin(nullif({bits_expr}, 0))) - 1)")
