"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rowmill.llm.learning import lists_to_matrix


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as one complete binary tree per array row. Node n has children 2n, 2n + 1."""

    width: int
    split_features: np.ndarray
    split_values: np.ndarray
    # Path length of each leaf, normalised by the expected path length.
    relative_paths: np.ndarray

    @classmethod
    def grow(
        cls, rows: np.ndarray, trees: int, rows_per_tree: int, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on an independent random sample of the matrix rows."""
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(rows))
        max_depth = max(1, sample_size - 1).bit_length()
        shape = (trees, 2**max_depth)
        forest = cls(
            rows.shape[1], np.zeros(shape, np.int64), np.zeros(shape), np.ones(shape)
        )

        def split_node(tree: int, node: int, samples: np.ndarray) -> None:
            depth = node.bit_length() - 1
            candidate_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == max_depth or not len(candidate_features):
                path_length = (
                    depth + _expected_path_length(len(samples))
                ) / _expected_path_length(sample_size)
                forest.relative_paths[tree].reshape(2**depth, -1)[
                    node - 2**depth
                ] = path_length
                return
            feature = candidate_features[rng.integers(len(candidate_features))]
            threshold = rng.uniform(
                samples[:, feature].min(), samples[:, feature].max()
            )
            forest.split_features[tree, node], forest.split_values[tree, node] = (
                feature,
                threshold,
            )
            split_node(tree, 2 * node, samples[samples[:, feature] <= threshold])
            split_node(tree, 2 * node + 1, samples[samples[:, feature] > threshold])

        for tree in range(trees if sample_size > 1 else 0):
            split_node(tree, 1, rng.choice(rows, sample_size, replace=False))
        return forest

    def anomaly_scores(self, rows: np.ndarray) -> np.ndarray:
        """Score each matrix row in [0, 1]. Inliers score about 0.5 or less, outliers higher."""
        num_trees, num_leaves = self.relative_paths.shape
        row_indices = np.arange(len(rows))
        path_lengths = np.zeros(len(rows))
        for tree in range(num_trees):
            nodes = np.ones_like(row_indices)
            for _ in range(num_leaves.bit_length() - 1):
                values = rows[row_indices, self.split_features[tree][nodes]]
                nodes = 2 * nodes + (values > self.split_values[tree][nodes])
            path_lengths += self.relative_paths[tree][nodes - num_leaves]
        return 2 ** -(path_lengths / num_trees)

    def anomaly(self, features: Column) -> Column:
        """Return the anomaly score for an array column of features."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.anomaly_scores(lists_to_matrix(batch, self.width)))

        return arrow_udf(score_batch, "double")(features)


def _expected_path_length(num_rows: int) -> float:
    """Return the mean depth at which a fully grown tree isolates one of ``num_rows`` rows."""
    return sum(2 / n for n in range(2, num_rows + 1))
