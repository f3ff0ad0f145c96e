"""Quality filtering with two fixed rules and an isolation forest over text statistics.

The forest catches low-quality documents that no explicit rule covers. Labels are only used for
calibration: good documents set the baseline of each ratio, and the anomaly threshold is chosen to
minimize misclassifications on the labelled documents.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    greatest,
    lit,
    log,
    posexplode,
    when,
    zeroifnull,
    zip_with,
)

from rowmill.llm.isolation_forest import IsolationForest
from rowmill.llm.learning import lists_to_matrix
from rowmill.llm.sampling import bounded_sample
from rowmill.llm.text_statistics import statistic_ratio, text_statistics
from rowmill.scale.joins import lookup_join
from rowmill.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

NUM_TREES = 300
ROWS_PER_TREE = 64
SCORE_STEPS = 2000

REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Use ratios as features so that document length alone is not treated as an anomaly.
RULE_RATIOS = (
    ("word_chars", "n_words"),
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_punctuation", "word_chars"),
    ("n_upper", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_echo_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
# A ratio's baseline (its upper normal limit) is this margin times its quantile in good documents.
BASELINE_MARGIN = 2
BASELINE_QUANTILE = 0.99
# Growth factor of the log-scale histogram bins. Any corpus yields fewer than 2,000 bins per ratio.
RATIO_STEP = 1.025


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    num_trees: int = NUM_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Apply the quality rules to every document. ``labels`` maps ``doc_id`` to ``label``.

    Labels are 1 (good) or 0 (bad) and may cover only some documents. Returns ``doc_id``, the
    reported statistics, ``base_failed`` (fewer than 10 words, or over 20% of words in repeated
    n-grams), ``kept`` and the forest's ``anomaly`` score. Null or empty text has no words and fails.

    The forest is trained on at most ``num_trees * rows_per_tree`` documents, sampled from all that
    pass the fixed rules. It rejects nothing unless some passing documents are labelled bad.
    """
    counts = col("counts")
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    features_df = (
        materialize(documents.select("doc_id", text_statistics("text").alias("counts")))
        .withColumn("base_failed", (counts["n_words"] < MIN_WORDS) | too_repetitive)
        .withColumn(
            "ratios", array(*(statistic_ratio(counts, *pair) for pair in RULE_RATIOS))
        )
    )
    good_df = _join_labels(features_df.filter("NOT base_failed"), labels).filter(
        "label = 1"
    )
    baselines = lit(
        compute_ratio_baselines(good_df.select("counts", "ratios").distinct())
    )
    # Clamp ratios up to their baselines so that no split is wasted on the normal range. Otherwise
    # common kinds of low-quality text would score the same as normal documents.
    clamped = zip_with(
        "ratios", baselines, lambda ratio, baseline: greatest(ratio, baseline)
    )
    features_df = features_df.withColumn("ratios", clamped)

    sample_df = bounded_sample(
        features_df.filter("NOT base_failed"), num_trees * rows_per_tree
    )
    # Deduplicate so that heavily duplicated low-quality text does not look normal.
    deduped_df = sample_df.groupBy("counts", "ratios").agg(
        F.min("doc_id").alias("doc_id")
    )
    ratios = lists_to_matrix(
        deduped_df.toArrow().sort_by("doc_id")["ratios"], len(RULE_RATIOS)
    )
    forest = IsolationForest.grow(ratios, num_trees, rows_per_tree)

    scored_df = materialize(
        features_df.withColumn("anomaly", forest.anomaly("ratios")).drop("ratios")
    )
    threshold = calibrate_threshold(scored_df.filter("NOT base_failed"), labels)
    is_kept = ~col("base_failed") & (col("anomaly") <= threshold)
    stat_cols = (f"counts.{name}" for name in REPORTED_STATISTICS)
    return scored_df.select(
        "doc_id", *stat_cols, "base_failed", is_kept.alias("kept"), "anomaly"
    )


def compute_ratio_baselines(good_df: DataFrame) -> list[float]:
    """Compute the upper normal limit of each of the ``ratios`` over all rows (0 if no rows)."""
    bin_edge = F.pow(lit(RATIO_STEP), ceil(log(RATIO_STEP, "value")))
    histogram = (
        good_df.select(posexplode("ratios").alias("rule", "value"))
        .groupBy("rule", zeroifnull(bin_edge))
        .count()
        .collect()
    )
    baselines = [0.0] * len(RULE_RATIOS)
    for rule, rows in itertools.groupby(sorted(histogram), lambda row: row.rule):
        _, bin_edges, weights = zip(*rows, strict=True)
        quantile = np.quantile(
            bin_edges, BASELINE_QUANTILE, weights=weights, method="inverted_cdf"
        )
        baselines[rule] = BASELINE_MARGIN * float(quantile)
    return baselines


def calibrate_threshold(scored_df: DataFrame, labels: DataFrame) -> float:
    """Return the maximum ``anomaly`` score to keep, minimizing errors over all labelled rows."""
    histogram = (
        _join_labels(scored_df.select("doc_id", "anomaly"), labels)
        .groupBy(ceil(col("anomaly") * SCORE_STEPS))
        .agg(F.sum(when(col("label") == 0, -1).otherwise(1)))
        .collect()
    )
    if not histogram:
        return 1.0
    bins, good_minus_bad = np.transpose(sorted(histogram, reverse=True))
    # Rejecting the top k bins adds one error per good document and removes one per bad document.
    num_rejected = np.argmin(np.append(0, np.cumsum(good_minus_bad)[:-1]))
    if not num_rejected:
        return 1.0
    return float(bins[num_rejected - 1] - 1 + bins[num_rejected]) / 2 / SCORE_STEPS


def _join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``label`` on ``doc_id``. Conflicting labels resolve to bad."""
    resolved_labels = (
        labels.groupBy("doc_id").agg(F.min("label").alias("label")).dropna()
    )
    return lookup_join(df, resolved_labels, ["doc_id"], "inner")
