"""Numerical utilities shared by the classifiers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sum_over_partitions(
    df: DataFrame, sum_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Apply ``sum_partition`` to each partition and return the flattened element-wise sum.

    All partial sums must have the same shape. They are aggregated on the cluster, so only the total
    is collected to the driver, regardless of the number of partitions.
    """

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum_partition(batches).ravel()
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    totals = (
        df.mapInArrow(emit_partial_sums, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    return totals.toArrow().sort_by("place").column(1).to_numpy()


class Adam:
    """Adam optimiser, which scales gradients to steps of similar size (Kingma and Ba, 2015)."""

    def __init__(self, learning_rate: float):
        self._rate = learning_rate
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the step to subtract from the parameters."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        return self._rate * self._mean / (1 - 0.9**self._steps) / rms
