"""Test holdout assignment and bounded sampling."""

import zlib
from collections import Counter

import pytest

from rowmill.errors import SettingsError
from rowmill.llm.sampling import bounded_sample, held_out, labelled_sample
from tests.comparing import to_sorted_records
from tests.llm.corpora import documents, labels


def test_holdout_assignment_uses_crc32_of_doc_id(spark):
    ids = [*range(-20, 200), 2**63 - 1]
    result_df = labels(spark, [(n, 0) for n in [*ids, None]]).select(
        "doc_id", held_out()
    )
    assert to_sorted_records(result_df) == [
        *((n, zlib.crc32(b"%d" % n) % 5 == 0) for n in ids),
        (None, True),
    ]


def test_strata_get_equal_quotas_regardless_of_partitioning(spark):
    rows = [(n, 1 if n < 30 else 2 if n < 500 else 3) for n in range(5000)]
    labels_df = labels(spark, [*rows, *[rows[0]] * 20, (None, 1), (9000, None)])
    sample = to_sorted_records(bounded_sample(labels_df, 300, by="label"))
    assert Counter(label for _, label in sample) == {1: 30, 2: 100, 3: 100}
    assert sample == to_sorted_records(
        bounded_sample(labels_df.repartition(7), 300, by="label")
    )
    assert bounded_sample(labels_df, 10).count() == 10
    assert bounded_sample(labels_df.limit(0), 10).isEmpty()


def test_rejects_more_strata_than_sample_size(spark):
    with pytest.raises(SettingsError, match="more values"):
        bounded_sample(labels(spark, [(n, n) for n in range(5)]), 4, by="label")


def test_labelled_sample_deduplicates_texts_and_ids(spark):
    documents_df = documents(
        spark, [(1, "a"), (2, "a"), (3, "b"), (3, "c"), (4, "unlabelled")]
    )
    sample_df = labelled_sample(
        documents_df, labels(spark, [(1, 1), (2, 1), (3, 0), (5, 0)]), 10
    )
    assert to_sorted_records(sample_df) == [("a", 1), ("b", 0)]
