"""Hamming similarity join for 64-bit fingerprints, using a range join on segment bit counts.

Each fingerprint is split into segments whose popcounts define a point on a grid. Flipping one bit
moves the point by at most one step, so the Manhattan distance between two points is a lower bound
on their Hamming distance. Each point is replicated to all cells within half the maximum distance.
Only points that share a cell are candidate pairs, and those are verified exactly.

Two-bit segments spread fingerprints over about 2^45 cells, so random collisions are fewer than the
fingerprints for up to about 10^10 fingerprints. The cost is about 50 narrow rows per fingerprint.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from rowmill.errors import SettingsError
from rowmill.scale.components import find_component_roots
from rowmill.scale.joins import lookup_join
from rowmill.sources.scratch import materialize, materialize_with_metric

BITS = 64
SEGMENT_BITS = 2
# Hot cells, which hold more fingerprints than this, are searched on a finer grid.
CELL_LIMIT = 8


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = SEGMENT_BITS,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """Return edges ``a``-``b`` spanning the connected components of pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct bigints in ``fingerprint`` and is scanned several times. A
    dense cluster yields a few edges per fingerprint rather than all of its pairs.

    To avoid skew, a hot cell emits a single marker row instead of its points. Those points, and any
    that share a cell with a marker, are searched recursively with half the segment width. Recursion
    ends at one-bit segments, where each fingerprint maps to its own cell.
    """
    if segment_bits not in (1, 2, 4, 8, 16):
        raise SettingsError(f"a segment cannot have {segment_bits} bits")
    points = fingerprints.select(
        "fingerprint", segment_counts(segment_bits).alias("cell")
    )
    hot_cells, hot_cell_count = materialize_with_metric(
        points.groupBy("cell").count().filter(col("count") > cell_limit).select("cell"),
        count("*"),
    )
    if not hot_cell_count:
        return _find_cell_matches(points, segment_bits, max_distance)

    sparse_points = lookup_join(points, hot_cells, ["cell"], "left_anti")
    with_markers = sparse_points.unionByName(hot_cells, allowMissingColumns=True)
    matches = materialize(_find_cell_matches(with_markers, segment_bits, max_distance))
    hot_fingerprints = lookup_join(points, hot_cells, ["cell"], "left_semi").select(
        "fingerprint"
    )
    unresolved = materialize(
        hot_fingerprints.union(matches.filter("b IS NULL").select("a").distinct())
    )
    refined_edges = find_hamming_edges(
        unresolved, max_distance, segment_bits // 2, cell_limit
    )
    return matches.filter("b IS NOT NULL").union(refined_edges)


def segment_counts(segment_bits: int) -> Column:
    """Return the grid point of ``fingerprint``: a bigint with each segment set to its popcount."""
    mask = 2**segment_bits - 1
    counts = (
        f"shiftleft(bigint(bit_count(shiftright(fingerprint, {offset}) & {mask})), {offset})"
        for offset in range(0, BITS, segment_bits)
    )
    return expr(" | ".join(counts))


def _find_cell_matches(
    points: DataFrame, segment_bits: int, max_distance: int
) -> DataFrame:
    """Return verified edges, plus rows with a null ``b`` for fingerprints in a marker's cell."""
    expanded = points
    for step in range((max_distance + 1) // 2):
        expanded = _expand_to_adjacent_cells(expanded, segment_bits)
        expanded = expanded.distinct() if step else expanded
    verify = functools.partial(_verify_cells, max_distance=max_distance)
    sorted_points = expanded.repartition("cell").sortWithinPartitions("cell")
    return sorted_points.mapInArrow(verify, "a bigint, b bigint")


def _expand_to_adjacent_cells(points: DataFrame, segment_bits: int) -> DataFrame:
    """Emit each point in its own cell and in every cell at Manhattan distance 1."""
    moves = [(0, 0), *itertools.product(range(0, BITS, segment_bits), (-1, 1))]
    moves_sql = ", ".join(
        f"({offset} AS low, {delta} AS change)" for offset, delta in moves
    )
    return (
        points.selectExpr("*", f"inline(array({moves_sql}))")
        .withColumn("ones", expr(f"shiftright(cell, low) & {2**segment_bits - 1}"))
        .filter(f"ones + change >= 0 AND ones + change <= {segment_bits}")
        .selectExpr(
            "fingerprint", "cell ^ shiftleft(ones ^ (ones + change), low) AS cell"
        )
    )


def _verify_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs in batches sorted by cell.

    A cell can span batches, so each batch's last cell is carried over to the next batch.
    """
    carryover = []
    for batch in batches:
        points = pa.concat_batches([*carryover, batch])
        cells = points["cell"].to_numpy()
        carryover = [points[np.searchsorted(cells, cells[-1]) :]]

        is_marker = points["fingerprint"].is_null().to_numpy(zero_copy_only=False)
        fingerprints = points["fingerprint"].drop_null().to_numpy()
        near_hot_cells = fingerprints[np.isin(cells[~is_marker], cells[is_marker])]
        yield pa.record_batch(
            {"a": near_hot_cells, "b": pa.nulls(len(near_hot_cells), pa.int64())}
        )
        yield _spanning_edges(
            _find_close_pairs(cells[~is_marker], fingerprints, max_distance)
        )


def _find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    pairs = [np.empty((2, 0), dtype=np.int64)]
    indices, offset = np.arange(len(cells)), 0
    while len(indices):
        offset += 1
        indices = indices[indices + offset < len(cells)]
        indices = indices[cells[indices] == cells[indices + offset]]
        candidates = fingerprints[np.stack([indices, indices + offset])]
        distances = np.bitwise_count((candidates[0] ^ candidates[1]).view(np.uint64))
        pairs.append(candidates[:, distances <= max_distance])
    return np.concatenate(pairs, axis=1)


def _spanning_edges(pairs: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(pairs.ravel(), return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
