"""Tests that compare scaled sketches against exact shingle sets."""

import re

import pytest

from rowmill.llm.fingerprints import (
    compare_texts,
    estimate_corpus_containment,
    build_corpus_sketch,
    merge,
    downsample_sketch,
    sketch,
)
from rowmill.sources.records import from_records
from tests.comparing import to_sorted_records
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    prose,
    with_conflicting_columns,
)


def reference_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def make_pairs_df(spark, rows):
    return from_records(spark, rows, "text string, other string")


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    full_sketch = sketch("text", scale=1)
    sketches = documents(spark, make_edge_case_rows()).select(
        "text",
        full_sketch,
        sketch("text", scale=8),
        downsample_sketch(sketch("text", scale=2), 8),
    )
    for text, all_hashes, sampled, downsampled in sketches.collect():
        assert len(all_hashes) == len(reference_shingles(text))
        assert (
            sampled
            == downsampled
            == sorted(value for value in all_hashes if value < 2**60)
        )


def test_containment_is_accurate_for_very_different_text_lengths(spark):
    passage, book = prose(1, 1500), prose(2, 40_000)
    rows = [
        (passage, f"{book} {passage}"),
        (f"{book} {passage}", passage),
        (f"{passage} {prose(3, 1500)}", f"{passage} {book}"),
        (passage, book),
    ]
    for row in compare_texts(make_pairs_df(spark, rows), ["other"]).collect():
        expected = len(
            reference_shingles(row.text) & reference_shingles(row.other)
        ) / len(reference_shingles(row.text))
        assert row.near_other == pytest.approx(
            expected, abs=0 if expected in (0, 1) else 0.06
        )


def test_equal_texts_match_and_empty_text_does_not_match_non_empty(spark):
    equal_pairs = [(text, text) for _, text in make_edge_case_rows()] + [
        (None, ""),
        ("a  b\nc", " a b c"),
    ]
    input_df = with_conflicting_columns(
        make_pairs_df(spark, equal_pairs), "fingerprint near_other"
    )
    for row in compare_texts(input_df, ["other"]).collect():
        assert (row.fingerprint, row.near_other) == (row.other_fingerprint, 1)
    dissimilar_df = compare_texts(
        make_pairs_df(spark, [(None, prose(1)), (prose(1), "")]), ["other"]
    )
    assert [row.near_other for row in dissimilar_df.collect()] == [0, 0]


def test_merged_sketches_equal_corpus_sketch(spark):
    first = prose(1, 500)
    second = f"{prose(2, 500)} {prose(1, 200)}"
    pair_df = make_pairs_df(spark, [(first, second)])
    (merged,) = pair_df.select(merge(sketch("text"), sketch("other"))).first()
    corpus_sketch = build_corpus_sketch(
        documents(spark, [(1, first), (2, second), (3, first), (4, None)])
    )
    assert to_sorted_records(corpus_sketch) == list(zip(merged))


def test_estimates_document_containment_from_corpus_sketch(spark, either_size):
    corpus_sketch = build_corpus_sketch(
        documents(spark, [(n, prose(n, 2000)) for n in range(5)])
    )
    rows = [
        (1, prose(9, 500)),
        (2, f"{prose(9, 2000)} {prose(4, 2000)}"),
        (3, None),
        (None, ""),
    ]
    rows += [(10 + n, prose(0, 100)) for n in range(20)]
    containment = dict(
        to_sorted_records(
            estimate_corpus_containment(documents(spark, rows), corpus_sketch)
        )
    )
    assert containment.pop(2) == pytest.approx(0.5, abs=0.06)
    assert containment == {1: 0, 3: 0, None: 0} | {10 + n: 1 for n in range(20)}


def test_sketch_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = (
        compare_texts(docs, ["source"])._jdf.queryExecution().executedPlan().toString()
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Exchange")
    )
    assert plan.count("split(") == 2


def test_empty_input_returns_empty_output(spark):
    assert compare_texts(make_pairs_df(spark, []), ["other"]).isEmpty()
    empty_df = documents(spark, [])
    assert estimate_corpus_containment(
        empty_df, build_corpus_sketch(empty_df)
    ).isEmpty()
