"""Vectorised random value generation that matches ``random.Random(key)`` for each key.

Each row has its own Mersenne Twister (Matsumoto and Nishimura, 1998), seeded with its id. Seeding
takes about 1,250 sequential steps, which is too slow as a Spark expression, so this is the only
place where values are generated in Python. Each step is vectorised over a block of keys with numpy,
and only the first few outputs of each generator are computed.
"""

import random
import string
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Standard parameters of MT19937 and its array-based seeding.
STATE_WORDS = 624
TWIST_OFFSET = 397
TWIST_MATRIX = 0x9908B0DF
TOP_BIT = 0x80000000
TEMPER_B = 0x9D2C5680
TEMPER_C = 0xEFC60000
BASE_SEED = 19650218
KEY_FACTOR = 1664525
MIX_FACTOR = 1566083941

LETTERS = string.ascii_letters
LETTER_COUNT = 50

# A row consumes 63 outputs on average. Rare rows that need more fall back to random.Random.
OUTPUTS_PER_KEY = 80
# Large enough to amortise numpy call overhead; the generator states take 25 MB per block.
KEYS_PER_BLOCK = 10_000

_BASE_STATE = np.random.RandomState(BASE_SEED).get_state()[1]
_LETTER_CODES = np.frombuffer(LETTERS.encode("ascii"), dtype=np.uint8)


def seeded_draws(key: Column, highest: Column) -> Column:
    """Return a struct of a random ``number`` (0 to ``highest`` inclusive), then 50 ``letters``.

    Neither argument may be null, and ``highest`` must be positive.
    """
    random_udf = arrow_udf(_draw_arrow, "number bigint, letters string")
    return random_udf(key.cast("bigint"), highest.cast("bigint"))


def _draw_arrow(key: pa.Array, highest: pa.Array) -> pa.Array:
    seeds = np.abs(key.to_numpy()).astype(np.uint64)
    bounds = highest.to_numpy().astype(np.uint64) + np.uint64(1)
    numbers = np.empty(len(seeds), dtype=np.int64)
    codes = np.empty((len(seeds), LETTER_COUNT), dtype=np.uint8)
    for start in range(0, len(seeds), KEYS_PER_BLOCK):
        block = slice(start, start + KEYS_PER_BLOCK)
        numbers[block], codes[block] = generate_random_block(
            seeds[block], bounds[block]
        )
    letters = pa.array(codes.view(f"S{LETTER_COUNT}").ravel()).cast(pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(numbers), letters], ["number", "letters"]
    )


def generate_random_block(
    seeds: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each seed, generate a number below its bound, then the ASCII codes of 50 letters."""
    outputs = _generate_initial_outputs(_init_states(seeds))
    numbers, consumed = _rejection_sample(outputs, bounds)

    letter_indices = (outputs >> (32 - len(LETTERS).bit_length())).astype(np.uint8)
    accepted = (letter_indices < len(LETTERS)) & (
        np.arange(OUTPUTS_PER_KEY)[:, None] >= consumed
    )
    accepted_counts = accepted.cumsum(axis=0, dtype=np.uint8)
    is_complete = accepted_counts[-1] >= LETTER_COUNT
    letter_mask = accepted & (accepted_counts <= LETTER_COUNT) & is_complete

    codes = np.empty((len(seeds), LETTER_COUNT), dtype=np.uint8)
    codes[is_complete] = _LETTER_CODES.take(letter_indices.T[letter_mask.T]).reshape(
        -1, LETTER_COUNT
    )
    for row in np.flatnonzero(~is_complete):
        rng = random.Random(int(seeds[row]))
        numbers[row] = rng.randrange(int(bounds[row]))
        codes[row] = [ord(rng.choice(LETTERS)) for _ in range(LETTER_COUNT)]
    return numbers, codes


def _init_states(seeds: np.ndarray) -> np.ndarray:
    """Return the seeded generator states, as one column of 624 words per seed."""
    low = seeds.astype(np.uint32)
    high = (seeds >> 32).astype(np.uint32)
    key_terms = (low, np.where(high > 0, high + 1, low))
    state = np.repeat(_BASE_STATE[:, None], len(seeds), axis=1)
    mixed = np.empty_like(low)

    previous = state[0]
    for step in range(2 * STATE_WORDS - 1):
        index = 1 + step % (STATE_WORDS - 1)
        is_key_pass = step < STATE_WORDS
        np.right_shift(previous, 30, out=mixed)
        mixed ^= previous
        mixed *= KEY_FACTOR if is_key_pass else MIX_FACTOR
        previous = state[index]
        previous ^= mixed
        previous += key_terms[step % 2] if is_key_pass else 2**32 - index
    state[0] = TOP_BIT
    return state


def _generate_initial_outputs(state: np.ndarray) -> np.ndarray:
    """Twist and temper only the state words needed for the first outputs."""
    count = OUTPUTS_PER_KEY
    combined = (state[:count] & TOP_BIT) | (state[1 : count + 1] & (TOP_BIT - 1))
    words = (
        state[TWIST_OFFSET : TWIST_OFFSET + count]
        ^ (combined >> 1)
        ^ (combined & 1) * TWIST_MATRIX
    )
    words ^= words >> 11
    words ^= (words << 7) & TEMPER_B
    words ^= (words << 15) & TEMPER_C
    words ^= words >> 18
    return words


def _rejection_sample(
    outputs: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rejection-sample below each bound. Return the samples and the counts of outputs consumed.

    Each attempt takes as many high bits as the bound's bit length. Above 32 bits, one full output
    supplies the low word and the high bits of the next output supply the rest.
    """
    bit_lengths = np.searchsorted(
        1 << np.arange(64, dtype=np.uint64), bounds, "right"
    ).astype(np.uint64)
    numbers = np.zeros(len(bounds), dtype=np.uint64)
    consumed = np.zeros(len(bounds), dtype=np.int64)
    pending = np.arange(len(bounds))
    while len(pending):
        needs_two_words = bit_lengths[pending] > 32
        high_bits = (
            outputs[consumed[pending] + needs_two_words, pending]
            >> (64 - bit_lengths[pending]) % 32
        )
        numbers[pending] = np.where(
            needs_two_words,
            high_bits << 32 | outputs[consumed[pending], pending],
            high_bits,
        )
        consumed[pending] += 1 + needs_two_words
        pending = pending[
            (numbers[pending] >= bounds[pending])
            & (consumed[pending] < OUTPUTS_PER_KEY - 1)
        ]
    return numbers, consumed
