"""Test rule statistics against a reference implementation and the isolation forest on outliers."""

import re

import numpy as np
import pytest

from rowmill.llm import text_statistics
from rowmill.llm.isolation_forest import IsolationForest
from rowmill.llm.quality_rules import (
    apply_quality_rules,
    calibrate_threshold,
    compute_ratio_baselines,
)
from rowmill.llm.queries import rule_verdicts
from rowmill.sources.records import from_records
from tests.comparing import sort_rows, to_sorted_records, run_sql
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    labels,
    make_mixed_corpus,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    first_seen, repeated = {}, set()
    for i in range(len(words) - 4):
        first = first_seen.setdefault(tuple(words[i : i + 5]), i)
        if first != i:
            repeated |= {*range(first, first + 5), *range(i, i + 5)}
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_edge_case_statistics_match_reference(spark):
    boundary_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    rows = [*make_edge_case_rows(), (100, boundary_text), (101, boundary_text[:-3])]
    source_df = with_conflicting_columns(
        documents(spark, rows), "counts kept anomaly n_words label"
    )
    result_df = apply_quality_rules(
        source_df, labels(spark, [(20, 1), (21, None), (None, 0)])
    )
    assert to_sorted_records(result_df.drop("kept", "anomaly")) == sort_rows(
        reference_statistics(*r) for r in rows
    )
    assert all(row.kept != row.base_failed for row in result_df.collect())


def test_repeated_ngram_count_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(text_statistics, "hash", len, raising=False)
    rows = make_edge_case_rows()
    counts = text_statistics.text_statistics("text")
    result_df = documents(spark, rows).select("doc_id", counts["n_repeat_words"])
    assert to_sorted_records(result_df) == sort_rows(
        reference_statistics(*row)[::5] for row in rows
    )


def test_isolation_forest_rejects_outliers_that_pass_base_rules(spark, either_size):
    corpus = make_mixed_corpus(1500)
    labels_df = labels(
        spark, [(doc_id, is_good) for doc_id, _, is_good in corpus[:500]]
    )
    result_df = apply_quality_rules(
        documents(spark, [row[:2] for row in corpus]), labels_df
    )
    holdout_rows = to_sorted_records(
        result_df.filter("doc_id >= 500").select("doc_id", "kept", "base_failed")
    )
    assert sum(failed for _, _, failed in holdout_rows) < 20
    assert (
        np.mean([kept == corpus[doc_id][2] for doc_id, kept, _ in holdout_rows]) > 0.99
    )


def test_duplicated_outliers_are_still_rejected(spark):
    corpus = make_mixed_corpus(1500)
    corpus += [(n, corpus[15][1], 0) for n in range(1500, 4500)]
    labels_df = labels(
        spark, [(doc_id, is_good) for doc_id, _, is_good in corpus[:500]]
    )
    result_df = apply_quality_rules(
        documents(spark, [row[:2] for row in corpus]), labels_df
    )
    assert sum(row.kept != corpus[row.doc_id][2] for row in result_df.collect()) < 15


def test_ratio_baselines_are_robust_to_outliers_and_partitioning(spark):
    rows = [([n / 1000, 0.0, 5.0 if n > 995 else 0.1],) for n in range(1, 1001)]
    ratios_df = from_records(spark, rows, "ratios array<double>")
    assert compute_ratio_baselines(ratios_df)[:3] == pytest.approx(
        [1.98, 0, 0.2], rel=0.025
    )
    assert compute_ratio_baselines(ratios_df.repartition(7)) == compute_ratio_baselines(
        ratios_df
    )
    assert set(compute_ratio_baselines(ratios_df.limit(0))) == {0}


def test_baselines_adapt_to_corpus(spark):
    def format_as_table(doc_id, text):
        return text.replace(" ", " | ", doc_id % 20).replace("ka", "KA", doc_id % 30)

    corpus = make_mixed_corpus(1500)
    corpus = [
        (n, format_as_table(n, text) if is_good else text, is_good)
        for n, text, is_good in corpus
    ]
    labels_df = labels(
        spark, [(doc_id, is_good) for doc_id, _, is_good in corpus[:500]]
    )
    result_df = apply_quality_rules(
        documents(spark, [row[:2] for row in corpus]), labels_df
    )
    assert sum(row.kept != corpus[row.doc_id][2] for row in result_df.collect()) < 15


def test_anomaly_score_increases_with_distance_from_centre():
    rows = np.random.default_rng(0).normal(size=(2000, 3))
    forest = IsolationForest.grow(rows, trees=100, rows_per_tree=256)
    centre, edge, outlier = forest.anomaly_scores(
        np.array([[0.0] * 3, [1.5] * 3, [5.0] * 3])
    )
    assert centre < 0.45 < edge < 0.65 < outlier


@pytest.mark.parametrize("size", [0, 1, 2, 100])
def test_identical_rows_get_neutral_anomaly_score(size):
    forest = IsolationForest.grow(np.ones((size, 2)), trees=3, rows_per_tree=16)
    assert forest.anomaly_scores(np.ones((1, 2))) == pytest.approx([0.5])


def test_calibrated_threshold_minimizes_classification_errors(spark):
    scores = [0.3, 0.35, 0.4, 0.5, 0.7, 0.7, 0.8, 0.9]
    scores_df = from_records(spark, enumerate(scores), "doc_id bigint, anomaly double")
    labels_df = labels(spark, enumerate([1, 0, 1, 1, 0, 0, 1, 0]))
    assert calibrate_threshold(scores_df, labels_df) == pytest.approx(0.6, abs=0.001)


def test_empty_input_returns_empty_result(spark):
    assert apply_quality_rules(documents(spark, []), labels(spark, [])).isEmpty()


def test_sample_corpus_statistics_match_reference(spark, sample_dir):
    rows = to_sorted_records(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    result_df = rule_verdicts(spark, sample_dir)
    assert to_sorted_records(result_df.drop("kept", "anomaly")) == [
        reference_statistics(*row) for row in rows
    ]
    labelled_df = result_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.filter("NOT base_failed AND int(kept) != quality").count() <= 2
