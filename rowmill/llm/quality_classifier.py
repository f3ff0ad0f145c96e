"""A positive-unlabelled (PU) quality classifier trained on trusted documents and the corpus.

Given the class prior p, the fraction of good documents, risk can be estimated without negatives:

    p * loss(positives as good) + max(0, loss(corpus as bad) - p * loss(positives as bad))

Clamping at zero stops overfitting from making the estimate negative (Kiryo et al., 2017). The prior
is the minimum ratio of corpus to positive fractions above any score threshold (Garg et al., 2021).

Spark passes over materialized features compute the exact corpus loss, gradient and score histogram.
Between passes, cheap gradient steps run on a sample whose loss and gradient are corrected to match
the exact values (Jordan, Lee and Yang, 2019), so only a few passes are needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    when,
)

from rowmill.llm.expressions import let
from rowmill.llm.learning import Adam, lists_to_matrix, sigmoid, sum_over_partitions
from rowmill.llm.sampling import bounded_sample
from rowmill.llm.text_statistics import statistic_ratio, text_statistics
from rowmill.sources.scratch import materialize

THRESHOLD = 0.3
# Maximum size of both the trusted training set and the corpus sample used between passes.
MAX_EXAMPLES = 10_000
CORPUS_PASSES = 3
STEPS_PER_PASS = 150
LEARNING_RATE = 0.1
# Divided by the number of trusted documents, so smaller training sets are regularised more.
WEIGHT_DECAY = 0.15

# Each feature lies in [0, 1]. The model is piecewise linear in each feature, with these knots.
KNOTS = np.array([0, 0.03, 0.06, 0.1, 0.15, 0.22, 0.3, 0.4, 0.55, 0.75, 1])
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 50),
    ("n_punctuation", "word_chars", 50),
    ("n_upper", "word_chars", 50),
    ("n_digits", "word_chars", 50),
    ("n_repeat_words", "n_words", 10),
    ("n_echo_words", "n_words", 10),
    ("n_distinct_words", "n_words", 1),
    ("n_dup_lines", "n_lines", 1),
)
NUM_FEATURES = len(RATIO_FEATURES) + 2
SCORE_BINS = 200


@dataclass(frozen=True)
class QualityModel:
    """Piecewise-linear model weights and the estimated fraction of good documents."""

    weights: np.ndarray
    prior: float

    def score(self, features: Column | str) -> Column:
        """Score a ``quality_features`` column in [0, 1]; higher is better. Nulls score 0."""
        num_segments = len(KNOTS) - 1
        weights, knots, widths = map(lit, (self.weights, KNOTS, np.diff(KNOTS)))

        def compute_margin(values: Column) -> Column:
            def add_ramp(acc: Column, n: Column) -> Column:
                fraction = (
                    values[floor(n / num_segments)] - knots[n % num_segments]
                ) / widths[n % num_segments]
                return acc + weights[n] * least(greatest(fraction, lit(0)), lit(1))

            ramp_indices = sequence(lit(0), lit(NUM_FEATURES * num_segments - 1))
            return aggregate(ramp_indices, lit(float(self.weights[-1])), add_ramp)

        return let(
            features,
            lambda f: when(f.isNull(), 0).otherwise(1 / (1 + exp(-compute_margin(f)))),
        )


def quality_features(text: Column | str) -> Column:
    """Return the classifier's feature array for a text, or null if the text has no words."""
    stats = text_statistics(text)
    word_length = statistic_ratio(stats, "word_chars", "n_words") / 20
    log_length = log1p(stats["n_words"]) / 12
    features = array(
        *(statistic_ratio(stats, *spec) for spec in RATIO_FEATURES),
        word_length,
        log_length,
    )
    return when(stats["n_words"] > 0, features.cast("array<float>"))


def build_feature_table(documents: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``features`` for every row so the texts are read only once."""
    return materialize(
        documents.select("doc_id", quality_features("text").alias("features"))
    )


def fit_quality_model(
    corpus: DataFrame, trusted: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on the output of ``build_feature_table``, using trusted ``doc_id`` values as positives.

    Documents are deduplicated by features so that heavily duplicated ones are not learnt as low
    quality. Without any trusted text there is no training signal, and every document with words
    scores 0.5.
    """
    corpus = corpus.select("doc_id", "features").filter("features IS NOT NULL")
    trusted_ids = broadcast(bounded_sample(trusted.select("doc_id"), max_examples))
    examples = (
        corpus.join(trusted_ids, "doc_id")
        .groupBy("doc_id")
        .agg(expr("min(features) features"))
    )
    positives = _collect_design_matrix(_deduplicate_by_features(examples))
    if not len(positives):
        return QualityModel(np.zeros(positives.shape[1]), 1.0)
    corpus = materialize(_deduplicate_by_features(corpus))
    sample = _collect_design_matrix(bounded_sample(corpus, max_examples))

    # Any initial prior above half the true value ranks documents well enough to estimate it.
    model = _run_gradient_descent(
        QualityModel(np.zeros(sample.shape[1]), 0.6), positives, sample, 0
    )
    for _ in range(CORPUS_PASSES):
        corpus_loss_grad, histogram = _evaluate_corpus(corpus, model.weights)
        prior = estimate_prior(
            _histogram(sigmoid(positives @ model.weights)), histogram
        )
        correction = corpus_loss_grad - _negative_loss_and_gradient(
            sample, model.weights
        ) / len(sample)
        model = _run_gradient_descent(
            QualityModel(model.weights, prior), positives, sample, correction
        )
    return model


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns."""
    return documents.filter(model.score(quality_features("text")) >= threshold)


def estimate_prior(positive_hist: np.ndarray, corpus_hist: np.ndarray) -> float:
    """Estimate the fraction of good documents from the positive and corpus score histograms.

    Above a threshold that no bad document reaches, the ratio of the corpus tail fraction to the
    positive tail fraction equals the prior; lower thresholds overestimate it. Uses the threshold
    that minimises the ratio's upper confidence bound.
    """
    positive_tail, corpus_tail = (
        np.cumsum(h[::-1]) / h.sum() for h in (positive_hist, corpus_hist)
    )
    margin = np.sqrt(2 / positive_hist.sum()) + np.sqrt(2 / corpus_hist.sum())
    best_index = np.argmin((corpus_tail + margin) / np.maximum(positive_tail, 1e-12))
    return min(1.0, float(corpus_tail[best_index] / positive_tail[best_index]))


def _deduplicate_by_features(df: DataFrame) -> DataFrame:
    return df.groupBy("features").agg(F.min("doc_id").alias("doc_id"))


def _collect_design_matrix(sample: DataFrame) -> np.ndarray:
    return _build_design_matrix(sample.toArrow().sort_by("doc_id")["features"])


def _run_gradient_descent(
    model: QualityModel,
    positives: np.ndarray,
    sample: np.ndarray,
    correction: np.ndarray | int,
) -> QualityModel:
    """Minimise the non-negative PU risk, using the corrected sample as a proxy for the corpus."""
    weights = model.weights.copy()
    optimizer = Adam(LEARNING_RATE)
    for step in range(STEPS_PER_PASS):
        positive_term = (
            model.prior
            * _negative_loss_and_gradient(positives, weights)
            / len(positives)
        )
        negative_term = (
            _negative_loss_and_gradient(sample, weights) / len(sample)
            + correction
            - positive_term
        )
        # The sigmoid losses for the two labels sum to 1, so their gradients are opposite.
        gradient = -positive_term[1:] + (negative_term[0] > 0) * negative_term[1:]
        gradient += WEIGHT_DECAY / len(positives) * weights
        weights -= optimizer.step(gradient) * (1 - step / STEPS_PER_PASS)
    return QualityModel(weights, model.prior)


def _evaluate_corpus(
    corpus: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus mean of ``_negative_loss_and_gradient`` and the score histogram."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(SCORE_BINS + 1 + len(weights))
        for batch in batches:
            design = _build_design_matrix(batch["features"])
            sums += np.append(
                _histogram(sigmoid(design @ weights)),
                _negative_loss_and_gradient(design, weights),
            )
        return sums

    histogram, loss_grad = np.split(
        sum_over_partitions(corpus.select("features"), sum_partition), [SCORE_BINS]
    )
    return loss_grad / histogram.sum(), histogram


def _negative_loss_and_gradient(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total sigmoid loss with all rows labelled negative, followed by its gradient."""
    # Use einsum: these products are too small for multithreaded @, which stalls on a busy machine.
    scores = sigmoid(np.einsum("ij,j", design, weights))
    return np.append(scores.sum(), np.einsum("i,ij", scores * (1 - scores), design))


def _histogram(scores: np.ndarray) -> np.ndarray:
    return np.histogram(scores, SCORE_BINS, (0, 1))[0]


def _build_design_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Expand each feature into one clipped ramp per knot interval and append an intercept."""
    matrix = lists_to_matrix(features, NUM_FEATURES)
    ramps = np.clip((matrix[:, :, None] - KNOTS[:-1]) / np.diff(KNOTS), 0, 1)
    return np.hstack([*ramps.transpose(1, 0, 2), np.ones((len(matrix), 1))])
