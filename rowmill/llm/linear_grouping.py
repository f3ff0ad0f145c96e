"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

The input is the piece count per length, and the output is the sequence count per pattern. Neither
grows with the corpus, because the number of distinct lengths is bounded by the sequence capacity.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The solver stops once it is provably within this optimality gap, or at the iteration limit.
RELATIVE_GAP = 1e-4
PRICING_ROUNDS_PER_SIZE = 10


class Pattern(NamedTuple):
    """A layout of ordered (length, copies) pairs and the number of sequences that use it."""

    sequences: int
    content: tuple[tuple[int, int], ...] = ()

    @property
    def tokens(self) -> int:
        """The number of tokens per sequence."""
        return sum(length * copies for length, copies in self.content)

    def extended(self, num_sequences: int, length: int, copies: int = 1) -> "Pattern":
        """Return a pattern for ``num_sequences`` sequences with the given pieces appended."""
        return Pattern(num_sequences, (*self.content, (length, copies)))


def choose_patterns(
    counts: Mapping[int, int], capacity: int, num_groups: int, max_small_length: int
) -> list[Pattern]:
    """Return patterns that pack exactly the counted pieces into a near-minimal number of sequences.

    Lengths above ``max_small_length`` are sorted into ``num_groups`` groups of equal cardinality
    and rounded up to the group maximum. The configuration LP is solved over these few sizes, which
    are then replaced with the actual lengths. Small pieces, and large pieces left over from
    rounding down the fractional solution, are packed with best-fit decreasing.
    """
    large_counts = Counter(
        {n: count for n, count in counts.items() if max_small_length < n < capacity}
    )
    other_counts = Counter(counts) - large_counts
    groups = _group_lengths(large_counts, num_groups)
    sizes = np.array(sorted(groups), dtype=np.int64)
    demands = np.array([groups[size].total() for size in sizes], dtype=float)

    patterns = []
    for configuration, num_sequences in solve_configuration_lp(
        sizes, demands, capacity
    ):
        patterns += _expand_configuration(
            configuration, int(num_sequences + 1e-6), groups
        )
    return _best_fit_decreasing(patterns, sum(groups.values(), other_counts), capacity)


def sequence_count(patterns: list[Pattern]) -> int:
    """Return the total number of sequences in a packing."""
    return sum(pattern.sequences for pattern in patterns)


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[dict[int, int], float]]:
    """Solve the configuration LP by column generation (Gilmore and Gomory, 1961).

    Yields each configuration, as a mapping of size to copies, with its fractional sequence count.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands slightly, because equal demands make the simplex method stall.
    perturbed_demands = demands * (
        1 + 1e-7 * np.random.default_rng(0).random(len(sizes))
    )
    for _ in range(PRICING_ROUNDS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_problem(sizes, dual_prices, capacity)
        candidates = candidates[:, dual_prices @ candidates > 1 + RELATIVE_GAP]
        if not candidates.size:
            break
        basis, inverse = _pivot_improving_columns(
            basis, inverse, candidates, perturbed_demands
        )
    for copies, num_sequences in zip(basis.T, inverse @ demands, strict=True):
        used = np.flatnonzero(copies)
        yield dict(
            zip(sizes[used].tolist(), copies[used].tolist(), strict=True)
        ), num_sequences


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return one column per size: the highest-value configuration containing that size.

    A single unbounded knapsack produces all columns. Capacities that differ by less than the
    smallest size are solved as a batch. The DP tables are padded with infeasible negative
    capacities at the start.
    """
    value = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    copies = np.zeros((len(value), len(sizes)), dtype=np.int32)
    one_hot = np.eye(len(sizes), dtype=np.int32)
    for start in range(capacity + sizes[0], len(value) - sizes[0], sizes[0]):
        indices = np.arange(start, start + sizes[0])
        candidate_values = value[indices[:, None] - sizes] + dual_prices
        value[indices] = candidate_values.max(axis=1, initial=0)
        is_positive = value[indices] > 0
        indices = indices[is_positive]
        best_items = candidate_values.argmax(axis=1)[is_positive]
        copies[indices] = copies[indices - sizes[best_items]] + one_hot[best_items]
    return (copies[-1 - sizes] + one_hot).T


def _pivot_improving_columns(
    basis: np.ndarray, inverse: np.ndarray, candidates: np.ndarray, demands: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot in improving columns by the steepest-edge rule and return the basis and its inverse."""
    basis = basis.copy()
    tableau = np.column_stack([inverse @ demands, inverse, inverse @ candidates])
    solution, inverse, directions = np.split(tableau, [1, 1 + len(basis)], axis=1)
    for _ in range(candidates.shape[1]):
        savings = directions.sum(axis=0) - 1 - RELATIVE_GAP
        entering = np.argmax(savings / np.sqrt(1 + (directions**2).sum(axis=0)))
        if savings[entering] <= 0:
            break
        direction = directions[:, entering]
        eligible_rows = np.flatnonzero(direction > 1e-7)
        leaving = eligible_rows[
            np.argmin(solution[eligible_rows, 0] / direction[eligible_rows])
        ]
        pivot_row = tableau[leaving] / direction[leaving]
        tableau -= np.outer(direction, pivot_row)
        tableau[leaving], basis[:, leaving] = pivot_row, candidates[:, entering]
    return basis, inverse


def _group_lengths(counts: Counter, num_groups: int) -> dict[int, Counter]:
    """Map each rounded size to its actual length counts, merging groups with the same maximum."""
    remaining = counts.copy()
    cardinality = -(-counts.total() // num_groups)
    groups = defaultdict(Counter)
    while remaining:
        group = _take_longest(remaining, cardinality)
        groups[max(group)] += group
    return groups


def _take_longest(pool: Counter, limit: int) -> Counter:
    taken = Counter()
    for length in sorted(pool, reverse=True):
        if not limit:
            break
        taken[length] = min(pool[length], limit)
        limit -= taken[length]
    pool -= taken
    return taken


def _expand_configuration(
    configuration: dict[int, int], num_sequences: int, groups: dict[int, Counter]
) -> list[Pattern]:
    """Replace a configuration's rounded sizes with actual lengths, consumed from ``groups``."""
    num_sequences = min(
        num_sequences, *(groups[size].total() // n for size, n in configuration.items())
    )
    patterns = [Pattern(num_sequences)] if num_sequences > 0 else []
    for size in sorted(Counter(configuration).elements(), reverse=True):
        patterns = [
            pattern.extended(count, length)
            for pattern in patterns
            for length, count in _take_longest(groups[size], pattern.sequences).items()
        ]
    return patterns


def _best_fit_decreasing(
    patterns: list[Pattern], counts: Counter, capacity: int
) -> list[Pattern]:
    """Pack pieces with best-fit decreasing, handling all sequences of a pattern in one step."""
    by_free_space = [[] for _ in range(capacity)]
    for pattern in patterns:
        by_free_space[capacity - pattern.tokens].append(pattern)

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space = next(
                (n for n in range(length, capacity) if by_free_space[n]), capacity
            )
            # The sequence that received a piece is also the best fit for the next one.
            copies = min(free_space // length, remaining)
            best_fit = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else Pattern(remaining // copies)
            )
            num_filled = min(best_fit.sequences, remaining // copies)
            by_free_space[free_space - length * copies].append(
                best_fit.extended(num_filled, length, copies)
            )
            if num_filled < best_fit.sequences:
                by_free_space[free_space].append(
                    Pattern(best_fit.sequences - num_filled, best_fit.content)
                )
            remaining -= num_filled * copies
    return [pattern for patterns in by_free_space for pattern in patterns]
