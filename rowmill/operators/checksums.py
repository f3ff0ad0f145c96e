"""Checksums for comparing two copies of a target without transferring their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, xxhash64

from rowmill.functions.numbers import floor_div
from rowmill.scale.id_sets import count_packed_ids, pack_ids
from rowmill.schema import ROW_COLUMNS

IDS_PER_BLOCK = 1000


def value_hash(columns: Sequence[str]) -> Column:
    """Hash the given columns, adding a null indicator for each because Spark's hash skips nulls."""
    return xxhash64(*(part for name in columns for part in (isnull(name), name)))


def block_checksums(rows: DataFrame, ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Compute the row count, distinct id count and checksum of all nine columns per id block.

    Row hashes are summed exactly, so row order does not matter and duplicates never cancel out.
    """
    hashed = rows.select(
        "id",
        floor_div(col("id"), ids_per_block).alias("block_no"),
        value_hash(ROW_COLUMNS).cast("decimal(28, 0)").alias("hash"),
    )
    packed = pack_ids(
        hashed, ["block_no"], expr("count(*) rows"), expr("sum(hash) hash")
    )
    return packed.groupBy("block_no").agg(
        F.sum("rows").alias("row_count"),
        count_packed_ids().alias("id_count"),
        expr("md5(concat(sum(rows), ':', sum(hash))) AS checksum"),
    )


def differing_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two ``block_checksums`` results and classify each mismatched block.

    Each side can be computed where its table is stored; only the checksums need to be transferred.
    """
    left = left.alias("ours")
    right = right.alias("theirs")
    return (
        left.join(right, "block_no", "full")
        .filter("ours.checksum IS DISTINCT FROM theirs.checksum")
        .selectExpr(
            "block_no",
            """CASE WHEN ours.checksum IS NULL OR theirs.checksum IS NULL THEN 'one_sided'
                    WHEN ours.id_count != theirs.id_count THEN 'id_count'
                    WHEN ours.row_count != theirs.row_count THEN 'row_count'
                    ELSE 'contents' END AS difference""",
            "coalesce(ours.row_count, 0) AS our_rows",
            "coalesce(theirs.row_count, 0) AS their_rows",
        )
    )
