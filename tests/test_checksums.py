"""Test block checksums."""

from collections import defaultdict

from rowmill.operators.checksums import block_checksums
from rowmill.queries import audits
from tests.building import at, row, make_rows_df
from tests.comparing import to_sorted_records

A, B = row(1, small_vc=None, padding="p"), row(2)
CHANGED_ROW_CASES = {
    "removed": [A],
    "two copies added": [A, B, B, B],
    "values swapped between ids": [A._replace(id=2), B._replace(id=1)],
    "values swapped between columns": [
        A,
        B._replace(clustered=B.scattered, scattered=B.clustered),
    ],
    "value moved past a null": [A._replace(small_vc="p", padding=None), B],
    "null made empty": [A._replace(small_vc=""), B],
    "text moved across columns": [A._replace(padding="pi", op_type="nsert"), B],
    "case": [A._replace(padding="P"), B],
    "white space": [A._replace(padding="p "), B],
    "a microsecond": [A._replace(op_time=at(0, 1)), B],
}


def compute_checksums(spark, rows):
    return dict(
        to_sorted_records(
            block_checksums(make_rows_df(spark, rows)).select("block_no", "checksum")
        )
    )


def test_each_change_produces_distinct_checksum(spark):
    versions = [[A, B], *CHANGED_ROW_CASES.values()]
    assert len({compute_checksums(spark, rows)[0] for rows in versions}) == len(
        versions
    )


def test_checksum_is_independent_of_row_order_and_other_blocks(spark):
    assert (
        compute_checksums(spark, [A, B])[0]
        == compute_checksums(spark, [row(1000), B, row(-1), A])[0]
    )


def test_reports_row_and_distinct_id_counts_per_block(spark, odd, odd_dir):
    ids_by_block = defaultdict(list)
    for record in odd["loaded_rows"]:
        ids_by_block[record.id // 1000].append(record.id)
    expected = sorted(
        (block, len(ids), len(set(ids))) for block, ids in ids_by_block.items()
    )
    assert (
        to_sorted_records(audits.block_checksums(spark, odd_dir).drop("checksum"))
        == expected
    )
