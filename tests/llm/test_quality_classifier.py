"""Tests for the positive-unlabelled quality classifier, evaluated on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from rowmill.llm.quality_classifier import (
    drop_low_quality,
    estimate_prior,
    build_feature_table,
    fit_quality_model,
    quality_features,
)
from rowmill.llm.queries import quality_scores
from tests.comparing import to_sorted_records
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    make_corrupted_text,
    labels,
    make_mixed_corpus,
    prose,
    with_conflicting_columns,
)

CORPUS = make_mixed_corpus(2000)


def fit(spark, rows, **options):
    features_df = build_feature_table(documents(spark, [row[:2] for row in rows]))
    positive_labels = labels(
        spark, [(doc_id, 1) for doc_id, _, is_good in rows[:600] if is_good]
    )
    return fit_quality_model(features_df, positive_labels, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, CORPUS, max_examples=300)


def test_drops_low_quality_documents_without_negative_labels(spark, model):
    held_out_rows = make_mixed_corpus(2500)[2000:]
    input_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in held_out_rows]), "score features"
    )
    filtered_df = drop_low_quality(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert to_sorted_records(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id, _, is_good in held_out_rows if is_good
    ]


def test_prior_matches_positive_fraction_of_full_corpus(spark, model):
    assert model.prior == pytest.approx(0.8, abs=0.01)
    mostly_low_quality = [
        *CORPUS[:1000],
        *((n, make_corrupted_text(n), 0) for n in range(1000, 4000)),
    ]
    assert fit(spark, mostly_low_quality, max_examples=300).prior == pytest.approx(
        0.2, abs=0.02
    )


def test_many_unlabelled_duplicates_do_not_cause_false_negatives(spark):
    duplicates = [(n, prose(-1, 77), 1) for n in range(2000, 5000)]
    model = fit(spark, CORPUS + duplicates)
    good_docs = documents(spark, [row[:2] for row in CORPUS + duplicates[:1] if row[2]])
    assert drop_low_quality(good_docs, model).count() == good_docs.count()


def test_prior_is_estimated_from_positive_only_score_bins():
    positives = np.array([0, 0, 1000, 4000, 5000])
    negatives = np.array([6000, 3000, 1000, 0, 0])
    assert estimate_prior(positives, 3 * positives + 7 * negatives) == pytest.approx(
        0.3
    )


def test_scores_all_edge_case_texts(spark, model):
    scored_df = documents(spark, make_edge_case_rows()).select(
        "text", model.score(quality_features("text"))
    )
    for text, score in scored_df.collect():
        assert 0 <= score <= 1 if text and text.strip() else score == 0


@pytest.mark.parametrize("rows", [[], [(1, None)], make_edge_case_rows()], ids=len)
@pytest.mark.parametrize("trusted", [[], [None, 1, 20, 20, 35]], ids=len)
def test_fit_handles_missing_texts_and_labels(spark, rows, trusted):
    features_df = build_feature_table(documents(spark, rows))
    model = fit_quality_model(
        features_df, labels(spark, [(doc_id, 1) for doc_id in trusted])
    )
    assert (
        drop_low_quality(documents(spark, [(1, prose(4)), (2, "")]), model).count() == 1
    )


def test_sample_corpus_predictions_match_held_out_labels(spark, sample_dir):
    scores = quality_scores(spark, sample_dir)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    labelled_scores = scores.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_scores.filter("held_out")
        .agg(expr("avg(int(predicted = quality))"))
        .first()[0]
        > 0.9
    )
