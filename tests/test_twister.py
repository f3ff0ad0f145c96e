"""Tests that the vectorised Mersenne Twister matches Python's ``random.Random``."""

import random
import string

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rowmill.functions import twister

SEEDS = st.integers(0, 2**63) | st.sampled_from([0, 2**32 - 1, 2**32])
BOUNDS = st.integers(2, 2**63) | st.sampled_from(
    [2, 64, 65, 2**31, 2**32 - 1, 2**32, 2**32 + 1]
)


def draw_vectorized(pairs):
    seeds, bounds = (
        np.array(column, dtype=np.uint64) for column in zip(*pairs, strict=True)
    )
    numbers, char_codes = twister.generate_random_block(seeds, bounds)
    return [
        (int(n), letters.tobytes().decode())
        for n, letters in zip(numbers, char_codes, strict=True)
    ]


def draw_sequentially(pairs):
    results = []
    for seed, bound in pairs:
        rng = random.Random(seed)
        number = rng.randrange(bound)
        indices = [rng.randrange(52) for _ in range(50)]
        results.append(
            (number, "".join(string.ascii_letters[index] for index in indices))
        )
    return results


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.tuples(SEEDS, BOUNDS), min_size=1, max_size=40))
def test_matches_stdlib_for_any_seeds_and_bounds(pairs):
    assert draw_vectorized(pairs) == draw_sequentially(pairs)


def test_matches_stdlib_when_precomputed_outputs_are_exhausted(monkeypatch):
    pairs = [(seed, 2**33 if seed % 2 else 64) for seed in range(400)]
    for outputs_per_key in (3, 62):
        monkeypatch.setattr(twister, "OUTPUTS_PER_KEY", outputs_per_key)
        assert draw_vectorized(pairs) == draw_sequentially(pairs)


def test_known_seed_produces_expected_values():
    assert draw_vectorized([(1, 101)]) == [
        (17, "KZWeqhFWCEPyYngFbyBMWXaSCrUZoLgubbbPIayRnBUbHoWCFJ")
    ]
